"""Tests for persistent views, mart failure recovery, quarantine replay and patient chart merging."""

from datetime import date

import pytest

from gapscope.measures import HEART_FAILURE
from gapscope.operators import history
from gapscope.operators.measure_registry import NO_GAP, UNTREATED, evaluate_gaps
from gapscope.operators.staging import stage_records
from gapscope.plans import marts
from gapscope.plans.chart_merge import RECORD_TABLES, merge_patient_charts
from gapscope.plans.replay import replay_quarantine, find_verdict_changes
from gapscope.plans.staging import read_staged, write_staged
from gapscope.plans.views import create_views
from gapscope.queries import jobs
from gapscope.records import CLINICAL_TABLES, RAW_LAYOUTS, Records
from gapscope.sources.database import Database, MissingTableError
from gapscope.sources.extract import read_measures, read_records
from tests.comparison import assert_same_rows
from tests.extracts import AS_OF, SMALL_CLINIC, make_dataframe, records
from tests.test_jobs import Stopped, stop


def build_loaded_database(spark, raw: Records) -> Database:
    database = Database.scratch(spark, "raw")
    for table in CLINICAL_TABLES:
        database.replace(table, raw[table].toDF(*map(str.upper, raw[table].columns)))
    return database


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_views_match_operator_output_in_new_session(spark, extracts, database, extract):
    raw = read_records(spark, extracts[extract])
    create_views(build_loaded_database(spark, raw).records(), AS_OF, database)
    staged = stage_records(raw, AS_OF)
    new_session = spark.newSession()
    patients_df = staged.patients
    expected = {f"stg_{table}": staged[table] for table in CLINICAL_TABLES} | {
        "int_patient_conditions": history.get_latest_patient_conditions(
            staged.conditions, patients_df, AS_OF
        ),
        "int_active_medications": history.medication_recency(
            staged.medications, patients_df
        ),
        "int_encounter_summary": history.summarize_encounters(
            staged.encounters, patients_df, AS_OF
        ),
    }
    for name, expected_df in expected.items():
        view_df = new_session.table(database.qualified(name))
        assert view_df.dtypes == expected_df.dtypes
        assert_same_rows(view_df.toArrow(), expected_df.toArrow())


def test_views_are_created_without_spark_jobs_and_reflect_reloads(
    spark, extracts, database
):
    source_db = build_loaded_database(spark, records(spark, **SMALL_CLINIC))
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    create_views(source_db.records(), AS_OF, database)
    create_views(read_records(spark, extracts["odd"]), AS_OF, database)
    assert set(tracker.getJobIdsForGroup()) <= jobs_before

    source_db.replace(
        "conditions",
        make_dataframe(spark, "conditions", SMALL_CLINIC["conditions"][:2]),
    )
    assert (
        spark.newSession().table(database.qualified("int_patient_conditions")).count()
        == 2
    )


def test_failure_in_last_mart_leaves_marts_and_views_unchanged(
    spark, database, monkeypatch
):
    raw = build_loaded_database(spark, records(spark, **SMALL_CLINIC)).records()

    def collect_tables():
        names = (
            marts.COHORT_TABLE,
            marts.REGISTRY_TABLE,
            marts.SUMMARY_TABLE,
            "stg_patients",
        )
        return [
            sorted(spark.newSession().table(database.qualified(n)).collect())
            for n in names
        ]

    marts.build_marts(raw, AS_OF, database)
    before = collect_tables()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(marts, "quality_summary", stop)
        marts.build_marts(raw, date(2030, 1, 1), database)
    assert collect_tables() == before
    marts.build_marts(raw, date(2030, 1, 1), database)
    assert all(new != old for new, old in zip(collect_tables(), before, strict=True))


def test_quarantine_replay_is_idempotent_and_recovers_from_failure(
    spark, database, monkeypatch
):
    unrepairable_row = {
        "patient": "cy",
        "code": "29046",
        "start": "31.12.2022",
        "stop": "soon",
    }
    medications = [
        {"patient": "cy", "code": "29046", "start": "2024-01-01", "stop": ""}
    ] * 2 + [unrepairable_row]
    write_staged(
        records(spark, **SMALL_CLINIC | {"medications": medications}), AS_OF, database
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Database, "replace", stop)
        replay_quarantine(jobs.KNOWN_CORRECTIONS, AS_OF, database)
    for condition_count, medication_count in ((1, 2), (0, 0)):
        assert replay_quarantine(jobs.KNOWN_CORRECTIONS, AS_OF, database).collect() == [
            ("conditions", condition_count, 0),
            ("medications", medication_count, 1),
            ("observations", 0, 0),
        ]
    quarantined_df = database.read("quarantine_medications")
    assert (
        quarantined_df.collect()
        == make_dataframe(spark, "medications", [unrepairable_row]).collect()
    )
    assert sorted(find_verdict_changes(database, [HEART_FAILURE], AS_OF).collect()) == [
        ("HF_GDMT_GAP", "cy", UNTREATED, NO_GAP, False, 0, 2, 0),
        ("HF_GDMT_GAP", "dee", None, UNTREATED, True, 1, 0, 0),
    ]
    with pytest.raises(MissingTableError, match="staged for 2024-07-01"):
        replay_quarantine({}, date(2024, 7, 1), database)
    for _ in range(2):
        write_staged(records(spark), AS_OF, database, ["medications"])
    assert read_staged(database, AS_OF).medications.count() == 0


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_quarantine_replay_matches_recompute_from_corrected_raw_tables(
    spark, extracts, extract
):
    extract_dir = extracts[extract]
    raw = read_records(spark, extract_dir)
    measures = read_measures(spark, extract_dir)
    corrected = Records(
        lambda t: raw[t].replace(jobs.KNOWN_CORRECTIONS, subset=RAW_LAYOUTS[t].dates)
    )
    old_verdicts, new_verdicts = (
        {
            row[:2]: row
            for row in evaluate_gaps(
                stage_records(tables, AS_OF), measures, AS_OF
            ).collect()
        }
        for tables in (raw, corrected)
    )
    old_reasons = {key: row.gap_reason for key, row in old_verdicts.items()}
    expected = {
        (*key, old_reasons.get(key), row.gap_reason, row.has_gap)
        for key, row in new_verdicts.items()
    }
    changes = jobs.replay_quarantine(spark, extract_dir).collect()
    assert (
        {row[:5] for row in changes}
        == {row for row in expected if row[2] != row[3]}
        != set()
    )


def test_chart_merge_deduplicates_records_and_is_idempotent(spark, database):
    # The SSN is synthetic.
    patients = [{"id": patient_id, "ssn": "999-00-0001"} for patient_id in "ab"]
    rows = [
        ("a", None),
        ("b", None),
        ("b", ""),
        ("unknown", None),
        (None, None),
        (None, None),
    ]
    conditions = [
        {"patient": patient, "code": "I10", "stop": stop} for patient, stop in rows
    ]
    raw = records(spark, patients=patients, conditions=conditions)
    assert {row[1:] for row in merge_patient_charts(raw, database).collect()} == {
        ("a", 2, 3, 2, 2, 1),
        ("unknown", 1, 1, 0, 1, 0),
        (None, 0, 2, 0, 1, 1),
    }
    merged = {table: database.read(f"merged_{table}") for table in RECORD_TABLES}
    assert merged["conditions"].columns == raw.conditions.columns
    rerun_rows = merge_patient_charts(
        Records.of(patients=raw.patients, **merged), database
    ).collect()
    assert [(row.moved_rows, row.repeated_rows) for row in rerun_rows] == [(0, 0)] * 3
