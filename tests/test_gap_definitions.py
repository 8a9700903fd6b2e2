"""Tests for the five care gap definitions, with one synthetic patient per difference."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gapscope.functions.frames import union_by_name
from gapscope.measures import DIABETES, HEART_FAILURE, Measure
from gapscope.operators import heart_failure
from gapscope.operators.lenient import stage_leniently
from gapscope.operators.measure_registry import (
    build_gap_registry,
    build_strict_gap_registry,
)
from gapscope.operators.snapshots import build_all_classes_snapshots
from gapscope.operators.staging import filter_records_as_of, stage_records
from gapscope.operators.summaries import get_gap_column_name
from gapscope.sources.extract import read_records
from tests.comparison import assert_same_rows
from tests.extracts import AS_OF, records

BOTH_CLASS_DRUG_CODES = ("866511", "29046")
ACTIVE_DIAGNOSIS = ("I50.9", "2022-01-01", None)


def make_patient_chart(
    diagnoses=(ACTIVE_DIAGNOSIS,),
    drugs=(),
    start="2024-01-01",
    stop=None,
    visit="2024-03-01",
    known=True,
):
    return {
        "patients": [{"birthdate": "1950-01-01"}] * known,
        "conditions": [
            {"code": code, "start": onset, "stop": end}
            for code, onset, end in diagnoses
        ],
        "medications": [{"code": code, "start": start, "stop": stop} for code in drugs],
        "encounters": [{"id": "visit", "start": visit}] * bool(visit),
    }


# Expected status per definition, in order: all classes, lenient, configured, ad hoc, active therapy.
HEART_FAILURE_CASES = {
    "no drugs": (make_patient_chart(), "gap gap gap gap gap"),
    "both classes": (make_patient_chart(drugs=BOTH_CLASS_DRUG_CODES), "ok ok ok ok ok"),
    "one class": (make_patient_chart(drugs=["866511"]), "gap gap ok ok ok"),
    "started 365 days ago": (
        make_patient_chart(drugs=BOTH_CLASS_DRUG_CODES, start="2023-07-01"),
        "ok ok ok ok ok",
    ),
    "started 366 days ago": (
        make_patient_chart(drugs=BOTH_CLASS_DRUG_CODES, start="2023-06-30"),
        "gap gap gap gap gap",
    ),
    "undated drugs": (
        make_patient_chart(drugs=BOTH_CLASS_DRUG_CODES, start=None),
        "gap gap gap gap gap",
    ),
    "stopped drugs": (
        make_patient_chart(drugs=BOTH_CLASS_DRUG_CODES, stop="2024-02-01"),
        "ok ok ok ok gap",
    ),
    "future drugs": (
        make_patient_chart(drugs=BOTH_CLASS_DRUG_CODES, start="2024-12-01"),
        "ok ok ok ok ok",
    ),
    "padded drug codes": (
        make_patient_chart(drugs=[" 866511", "29046 "]),
        "ok gap ok ok ok",
    ),
    "extra code alone": (make_patient_chart(drugs=["49276"]), "gap gap gap gap gap"),
    "extra code as second class": (
        make_patient_chart(drugs=["866511", "49276"]),
        "ok ok ok ok ok",
    ),
    "resolved today": (
        make_patient_chart([("I50.9", "2022-01-01", "2024-06-30")]),
        "out out out out out",
    ),
    "resolves later": (
        make_patient_chart([("I50.9", "2022-01-01", "2025-01-01")]),
        "gap out gap gap gap",
    ),
    "empty stop": (
        make_patient_chart([("I50.9", "2022-01-01", "")]),
        "out gap out out out",
    ),
    "later resolved": (
        make_patient_chart([ACTIVE_DIAGNOSIS, ("I50.9", "2023-01-01", "2023-02-01")]),
        "out gap gap gap gap",
    ),
    "same-day tie": (
        make_patient_chart([ACTIVE_DIAGNOSIS, ("I50.9", "2022-01-01", "2023-02-01")]),
        "gap gap gap gap gap",
    ),
    "another ends": (
        make_patient_chart([ACTIVE_DIAGNOSIS, ("I50.1", "2023-01-01", "2023-02-01")]),
        "gap gap gap gap gap",
    ),
    "seen a calendar year ago": (
        make_patient_chart(visit="2023-06-30"),
        "gap gap gap gap gap",
    ),
    "never seen": (make_patient_chart(visit=None), "out gap gap gap gap"),
    "unregistered": (
        make_patient_chart(drugs=BOTH_CLASS_DRUG_CODES, known=False),
        "out ok ok gap ok",
    ),
    "padded, lower case": (
        make_patient_chart([(" i50.9 ", "2022-01-01", None)]),
        "gap gap gap gap gap",
    ),
    "without the dot": (
        make_patient_chart([("I509", "2022-01-01", None)]),
        "gap gap gap gap out",
    ),
    "longer code": (
        make_patient_chart([("I50.22", "2022-01-01", None)]),
        "out out out out out",
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark) -> list[dict]:
    tables = {}
    for patient, (rows_by_table, _) in HEART_FAILURE_CASES.items():
        for table, rows in rows_by_table.items():
            patient_key = {"id" if table == "patients" else "patient": patient}
            tables.setdefault(table, []).extend(row | patient_key for row in rows)
    raw = records(spark, **tables)
    staged = stage_records(raw, AS_OF)
    registries = [
        heart_failure.build_all_classes_registry_from_records(staged, AS_OF),
        heart_failure.build_lenient_registry(stage_leniently(raw, AS_OF), AS_OF),
        build_gap_registry(staged, [HEART_FAILURE], AS_OF),
        heart_failure.compute_gap_flags(
            staged, HEART_FAILURE.diagnosis_codes, HEART_FAILURE.drug_codes
        ),
        heart_failure.build_active_therapy_registry(staged),
    ]
    return [
        dict(df.select("patient_id", get_gap_column_name(df)).collect())
        for df in registries
    ]


@pytest.mark.parametrize("patient", HEART_FAILURE_CASES)
def test_heart_failure_gap_status_per_definition(verdicts, patient):
    status_labels = {True: "gap", False: "ok", None: "out"}
    actual = " ".join(status_labels[registry.get(patient)] for registry in verdicts)
    assert actual == HEART_FAILURE_CASES[patient][1]


def test_lab_targets(spark):
    may_date = "2024-05-01"
    ok_reason = "Receiving appropriate therapy"
    lab_reason = "Out-of-range lab value"
    # Each case: (on a statin, readings, expected reason, expected has_gap using only the latest reading).
    cases = {
        "under": (True, [(may_date, "7.9")], ok_reason, False),
        "on the threshold": (True, [(may_date, "8.0")], lab_reason, True),
        "a hair under it": (True, [(may_date, "7.99996")], lab_reason, True),
        "both": (
            False,
            [(may_date, "9.1")],
            "Missing medication + out-of-range lab value",
            True,
        ),
        "untreated": (False, [], "Not on guideline-directed therapy", True),
        "improved": (
            True,
            [("2024-01-01", "9.0"), (may_date, "7.0")],
            lab_reason,
            False,
        ),
        "same day": (
            True,
            [(f"{may_date}T08:00:00Z", "9.0"), (f"{may_date}T09:00:00Z", "7.0")],
            lab_reason,
            True,
        ),
        "then pending": (
            True,
            [("2024-01-01", "9.0"), (may_date, "pending")],
            lab_reason,
            True,
        ),
        "too old": (True, [("2023-06-30", "9.0")], ok_reason, False),
    }
    raw = records(
        spark,
        conditions=[{"patient": patient, "code": "E11.9"} for patient in cases],
        encounters=[
            {"patient": patient, "id": "visit", "start": may_date} for patient in cases
        ],
        medications=[
            {"patient": patient, "code": "83367", "start": "2024-01-01"}
            for patient, (on_statin, *_) in cases.items()
            if on_statin
        ],
        observations=[
            {"patient": patient, "code": "4548-4", "date": reading_date, "value": value}
            for patient, (_, readings, *_) in cases.items()
            for reading_date, value in readings
        ],
    )
    staged = stage_records(raw, AS_OF)
    reasons_df = build_gap_registry(staged, [DIABETES], AS_OF).select(
        "patient_id", "gap_reason"
    )
    assert dict(reasons_df.collect()) == {
        patient: case[2] for patient, case in cases.items()
    }
    strict_df = build_strict_gap_registry(staged, [DIABETES], AS_OF).select(
        "patient_id", "has_gap"
    )
    assert dict(strict_df.collect()) == {
        patient: case[3] for patient, case in cases.items()
    }


def test_measure_without_drugs_or_encounter_requirement_marks_patients_untreated(spark):
    measure = Measure("WATCH", "anemia", ("D50.9",), encounter_required=False)
    staged = stage_records(
        records(spark, conditions=[{"patient": "a", "code": "D50.9"}]), AS_OF
    )
    registry_df = build_strict_gap_registry(staged, [measure], AS_OF)
    assert registry_df.collect() == [("WATCH", "a", False, False, True)]
    assert build_gap_registry(staged, [], AS_OF).isEmpty()


def test_snapshots_match_registries_built_per_date(spark, extracts):
    raw = read_records(spark, extracts["odd"])
    snapshot_dates = [date(2023, 7, 31), date(2024, 2, 29), AS_OF]
    expected_df = union_by_name(
        heart_failure.build_all_classes_registry_from_records(
            stage_records(filter_records_as_of(raw, as_of), as_of), as_of
        ).select(F.lit(as_of).alias("as_of_date"), "*")
        for as_of in snapshot_dates
    )
    assert_same_rows(
        build_all_classes_snapshots(
            stage_records(raw, AS_OF), snapshot_dates
        ).toArrow(),
        expected_df.toArrow(),
    )
