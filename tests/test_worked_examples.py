"""Boundary tests with hand-calculated expected results. All records are synthetic."""

import json
from datetime import date, timedelta

import pytest

from gapscope.queries import data_quality, heart_failure, measures, notes
from tests.extracts import AS_OF, write_extract

HF_MEASURE_NAME = "HF_GDMT_GAP"
BLOCKER, ACE = "866511", "29046"
MEASURE = {
    "measure_name": HF_MEASURE_NAME,
    "condition_name": "heart_failure",
    "icd10_codes": ["I50.9"],
    "drug_classes": [
        {
            "class_name": "blockers",
            "rxnorm_codes": [BLOCKER],
            "generic_names": ["carvedilol"],
        },
        {"class_name": "ace", "rxnorm_codes": [ACE], "generic_names": ["lisinopril"]},
    ],
    "lab_targets": [
        {
            "target_name": "level",
            "loinc_code": "1-1",
            "direction": "less_than",
            "threshold": 8.0,
        }
    ],
    "lookback_days": 365,
}


@pytest.fixture
def rows_of(spark, tmp_path_factory):
    def run_query(query, **tables):
        extract_dir = tmp_path_factory.mktemp("extract")
        write_extract(extract_dir, {"quality_measures": [MEASURE], **tables})
        return sorted(map(tuple, query(spark, str(extract_dir)).collect()), key=str)

    return run_query


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days)


def make_diagnoses(patients, start="2022-01-01", stop=None, code="I50.9"):
    return [
        {"patient": patient, "code": code, "start": start, "stop": stop}
        for patient in patients
    ]


def make_medication(patient, start, code=BLOCKER):
    return {"patient": patient, "code": code, "start": str(start)}


def visit(visit_id, patient, start, provider=None):
    return {
        "id": visit_id,
        "patient": patient,
        "start": str(start),
        "provider": provider,
    }


def reading(patient, observation_date, value):
    return {
        "patient": patient,
        "code": "1-1",
        "date": str(observation_date),
        "value": value,
    }


def make_log_lines(*entries):
    def serialize_entry(patient, abstracted_at, has_gap, confidence):
        result = {"has_care_gap": has_gap, "confidence_score": confidence}
        fields = {
            "patient_id": patient,
            "measure_name": HF_MEASURE_NAME,
            "abstracted_at": abstracted_at,
        }
        return json.dumps(fields | {"abstraction_result": result})

    return [
        {"line_no": n, "line": serialize_entry(*entry)}
        for n, entry in enumerate(entries)
    ]


def make_replies(*replies):
    return [
        dict(
            reply_id=n,
            note_id=note_id,
            model_used="m",
            reply_text=payload and json.dumps(payload),
        )
        for n, (note_id, payload) in enumerate(replies)
    ]


def test_scorecard_attributes_by_visit_count_then_date_then_name_and_allows_tied_ranks(
    rows_of,
):
    visits = [visit("1", "a", days_ago(365), "X"), visit("2", "a", days_ago(9), "X")]
    visits += [visit("3", "a", days_ago(0), "W")] * 3
    visits += [visit("4", "b", days_ago(2), "X"), visit("5", "b", days_ago(1), "Y")]
    visits += [
        visit("6", "c", f"{days_ago(1)}T01:00:00", "Z"),
        visit("7", "c", f"{days_ago(1)}T23:00:00", "a"),
    ]
    visits += [visit("8", "d", days_ago(366), "X"), visit("9", "d", days_ago(-1), "X")]
    tables = dict(
        conditions=make_diagnoses("abcd"),
        medications=[make_medication(p, days_ago(1)) for p in "abd"],
    )
    assert rows_of(measures.provider_gap_scorecard, encounters=visits, **tables) == [
        (HF_MEASURE_NAME, "X", 1, 0, 0.0, 1),
        (HF_MEASURE_NAME, "Y", 1, 0, 0.0, 1),
        (HF_MEASURE_NAME, "Z", 1, 1, 100.0, 3),
        (HF_MEASURE_NAME, "unattributed", 1, 0, 0.0, None),
    ]


def test_time_to_therapy_uses_discrete_percentiles(rows_of):
    days_to_therapy = dict(
        zip("abcdefghijk", [0, 10, 20, 30, 40, 50, 90, 91, 200, 300, -1], strict=True)
    )
    medications = [
        make_medication(p, date(2021, 7, 1) + timedelta(days))
        for p, days in days_to_therapy.items()
    ]
    conditions = make_diagnoses("abcdefghijklm", "2021-07-01")
    conditions += make_diagnoses("m", "2021-06-30", "2021-07-01")
    medications += [
        make_medication("l", days_ago(-1)),
        make_medication("m", days_ago(0)),
    ]
    actual = rows_of(
        measures.time_to_therapy, conditions=conditions, medications=medications
    )
    assert actual == [(HF_MEASURE_NAME, 12, 10, 7, 40, 200)]


def test_therapy_lapse_is_reported_at_most_90_days_ahead(rows_of):
    medications = [
        make_medication(p, days_ago(days))
        for p, days in zip("abcdee", [366, 365, 276, 275, 365, -5], strict=True)
    ]
    assert rows_of(
        measures.therapy_lapsing_soon,
        conditions=make_diagnoses("abcde"),
        medications=medications,
    ) == [
        (HF_MEASURE_NAME, "b", days_ago(365), days_ago(-1), 1),
        (HF_MEASURE_NAME, "c", days_ago(276), days_ago(-90), 90),
    ]


def test_lookback_sensitivity_boundaries_are_inclusive(rows_of):
    medications = [
        make_medication(p, days_ago(days))
        for p, days in zip("abcde", [90, 91, 365, 730, 731], strict=True)
    ]
    labs = [
        reading("a", days_ago(181), "8"),
        reading("b", days_ago(730), "9"),
        reading("c", days_ago(0), "7.9999"),
    ]
    tables = dict(
        conditions=make_diagnoses("abcde"), medications=medications, observations=labs
    )
    assert sorted(rows_of(measures.lookback_sensitivity, **tables)) == [
        (HF_MEASURE_NAME, 90, 5, 1, 0, 4, 80.0),
        (HF_MEASURE_NAME, 180, 5, 2, 0, 3, 60.0),
        (HF_MEASURE_NAME, 365, 5, 3, 1, 3, 60.0),
        (HF_MEASURE_NAME, 730, 5, 4, 2, 3, 60.0),
    ]


def test_month_absent_from_registry_ends_status_interval(rows_of):
    intervals = rows_of(
        heart_failure.gap_status_history,
        patients=[{"id": "a"}],
        conditions=make_diagnoses("a", "2023-12-31", "2024-02-29")
        + make_diagnoses("a", "2024-03-01"),
        encounters=[visit("1", "a", "2023-12-01")],
        medications=[make_medication("a", "2024-05-31")],
    )
    missing_both_reason = "Missing both beta-blocker and ACE/ARB"
    assert sorted(intervals) == [
        (
            "a",
            date(2023, 12, 31),
            date(2024, 1, 31),
            2,
            missing_both_reason,
            True,
            False,
        ),
        (
            "a",
            date(2024, 3, 31),
            date(2024, 4, 30),
            2,
            missing_both_reason,
            True,
            False,
        ),
        ("a", date(2024, 5, 31), AS_OF, 2, "Missing ACE inhibitor or ARB", True, True),
    ]


def test_missed_opportunities_are_evaluated_as_of_visit_date(rows_of):
    days_ago_by_visit = {"1": 301, "2": 300, "3": 300, "4": 101, "5": 100, "6": 50}
    visits = [
        visit(visit_id, "a", days_ago(days))
        for visit_id, days in days_ago_by_visit.items()
    ]
    visits += [
        visit("7", "b", days_ago(365)),
        visit("8", "b", days_ago(366)),
        visit("9", "b", days_ago(10)),
    ]
    actual = rows_of(
        measures.missed_opportunity_visits,
        conditions=make_diagnoses("a") + make_diagnoses("b", None, str(days_ago(10))),
        medications=[
            make_medication("a", days_ago(666)),
            make_medication("a", days_ago(100)),
            make_medication("b", days_ago(-30)),
        ],
        encounters=visits * 2,
    )
    assert sorted(actual) == [
        (HF_MEASURE_NAME, "a", days_ago(300), 2, days_ago(666), days_ago(100)),
        (HF_MEASURE_NAME, "a", days_ago(101), 1, days_ago(666), days_ago(100)),
        (HF_MEASURE_NAME, "b", days_ago(365), 1, None, days_ago(-30)),
    ]


def test_lab_is_overdue_one_day_after_lookback_window(rows_of):
    labs = [
        reading("a", days_ago(365), "7"),
        reading("b", days_ago(366), "9"),
        reading("d", days_ago(366), "?"),
    ]
    labs += [reading("c", days_ago(400), "7"), reading("c", days_ago(365), ">9")]
    tables = dict(
        conditions=make_diagnoses("abcd"),
        medications=[make_medication("b", days_ago(1))],
        observations=labs,
    )
    assert rows_of(measures.overdue_lab_tests, **tables) == [
        (HF_MEASURE_NAME, "b", "1-1", days_ago(366), "lapsed", True),
        (HF_MEASURE_NAME, "c", "1-1", days_ago(400), "unusable_result", False),
        (HF_MEASURE_NAME, "d", "1-1", None, "no_result", False),
    ]


def test_keywords_match_whole_words_per_sentence(rows_of):
    texts = [
        "No fever. Known hf on Carvedilol 3.125 mg.\nLisinopril stopped",
        "Suspected heart failure. HFpEF. carvedilol2",
        " Notable heart failure \ncarvedilol, lisinopril.",
        None,
    ]
    note_rows = [{"note_id": n, "clinical_note": text} for n, text in enumerate(texts)]
    assert [
        row[2:] for row in rows_of(notes.keyword_abstraction, clinical_notes=note_rows)
    ] == [
        (True, ["carvedilol"], ["lisinopril"], True, "Known hf on Carvedilol 3.125 mg"),
        (False, [], [], False, ""),
        (True, ["carvedilol", "lisinopril"], [], False, "Notable heart failure"),
        (False, [], [], False, ""),
    ]


def test_missing_heart_failure_measure_matches_no_medications_or_coded_patients(
    rows_of,
):
    tables = dict(
        quality_measures=[MEASURE | {"measure_name": "OTHER"}],
        clinical_notes=[
            {"note_id": 1, "patient_id": "a", "clinical_note": "HF on carvedilol"}
        ],
        model_replies=make_replies(
            (1, {"has_qualifying_diagnosis": True, "confidence_score": 1})
        ),
        conditions=make_diagnoses("a"),
    )
    quote = "HF on carvedilol"
    assert rows_of(notes.keyword_abstraction, **tables) == [
        (1, "a", True, [], [], False, quote)
    ]
    assert rows_of(notes.note_drug_reconciliation, **tables) == []
    assert rows_of(notes.uncoded_diagnoses, **tables) == [
        ("a", 1, 0, 1, None, None, "not_coded")
    ]


def test_uncoded_diagnoses_require_at_least_60_percent_confidence(rows_of):
    def make_payload(has_diagnosis, confidence):
        return {
            "has_qualifying_diagnosis": has_diagnosis,
            "confidence_score": confidence,
        }

    replies = [
        (0, make_payload(True, 0.6)),
        (0, None),
        (1, make_payload(True, 1)),
        (2, make_payload(False, 1)),
    ]
    replies += [
        (3, make_payload(True, 1)),
        (3, make_payload(True, 0.59)),
        (4, make_payload(True, 1)),
        (5, make_payload(True, 1)),
    ]
    coded_diagnoses = make_diagnoses("a", stop=str(AS_OF)) + make_diagnoses(
        "ac", code="I50.22"
    )
    assert rows_of(
        notes.uncoded_diagnoses,
        clinical_notes=[
            {"note_id": n, "patient_id": p} for n, p in enumerate("aaabcd")
        ],
        model_replies=make_replies(*replies),
        conditions=coded_diagnoses + make_diagnoses("d"),
    ) == [
        ("a", 2, 1, 1, None, None, "resolved"),
        ("c", 1, 0, 4, None, None, "related_code"),
    ]


def test_evidence_quotes_are_matched_literally_and_scored_per_model(rows_of):
    quotes = ["EF (35%)", "ef  (35%)\tTODAY", "EF .35%.", " \n", None]
    replies = [
        (1, {"evidence_quote": q, "confidence_score": 0.6 - (q is None) / 100})
        for q in quotes
    ]
    tables = dict(
        clinical_notes=[
            {"note_id": 1, "clinical_note": "🙂 EF (35%)\ntoday, EF (35%)"}
        ],
        model_replies=make_replies(
            *replies, (1, None), (1, "prose"), (1, "more prose")
        ),
    )
    assert [row[2:] for row in rows_of(notes.verify_evidence_quotes, **tables)] == [
        ("verbatim", 3),
        ("loose", None),
        ("not_found", None),
        ("no_quote", None),
        ("no_quote", None),
    ]
    assert rows_of(notes.model_scorecard, **tables) == [
        ("m", 8, 1, 2, 5, 20.0, 20.0, 20.0)
    ]


# According to the coded records, patients a-c have a care gap and patients d-f do not.
REVIEWED_TABLES = dict(
    conditions=make_diagnoses("abcdef"),
    medications=[make_medication(patient, days_ago(1)) for patient in "def"],
    audit_lines=make_log_lines(
        ("a", "2024-06-02", True, 0.6),
        ("a", "2024-06-01", None, 0.0),
        ("a", None, None, 0.0),
        ("b", "2024-06-01", True, 0.95),
        ("b", "2024-06-01", False, 0.9),
        ("c", "2024-06-01", None, 0.0),
        ("d", "2024-06-01", False, 0.59),
        ("e", "2024-06-01", True, 0.89),
        ("f", "2024-06-01", False, 0.9),
        ("stranger", "2024-06-01", True, None),
    ),
)


def test_review_queue_uses_latest_abstraction_per_patient(rows_of):
    assert [
        row[1:4] for row in rows_of(notes.human_review_queue, **REVIEWED_TABLES)
    ] == [
        ("b", "disagrees", 4),
        ("c", "no_verdict", 5),
        ("d", "low_confidence", 6),
        ("e", "disagrees", 7),
    ]


def test_agreement_overall_and_per_confidence_band(rows_of):
    assert rows_of(notes.abstraction_agreement, **REVIEWED_TABLES) == [
        (HF_MEASURE_NAME, 7, 1, 1, 1, 2, 1, 1, 60.0)
    ]
    bands = rows_of(notes.confidence_calibration, **REVIEWED_TABLES)
    assert sorted(row[1:] for row in bands) == [
        (1, 1, 100.0),
        (2, 1, 50.0),
        (2, 1, 50.0),
    ]


def test_detects_false_gaps_for_deceased_patients_and_split_charts(rows_of):
    patients = [
        {"id": "a", "deathdate": str(AS_OF)},
        {"id": "b", "deathdate": str(days_ago(-1))},
    ]
    patients += [{"id": patient_id, "ssn": "999-00-0001"} for patient_id in "bcd"]
    patients += [{"id": patient_id, "ssn": "999-00-0002"} for patient_id in "ae"]
    medications = [
        make_medication("c", days_ago(365)),
        make_medication("d", days_ago(365)),
        make_medication("e", days_ago(366)),
    ]
    tables = dict(
        patients=patients, conditions=make_diagnoses("ab"), medications=medications
    )
    assert rows_of(data_quality.deceased_with_open_gaps, **tables) == [
        ("a", AS_OF, 1, [HF_MEASURE_NAME])
    ]
    assert rows_of(data_quality.split_chart_gaps, **tables) == [
        (HF_MEASURE_NAME, "b", "b", "c", days_ago(365))
    ]
