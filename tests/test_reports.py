"""Tests for report operators on each registry schema and data quality checks on injected errors."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gapscope.functions.frames import create_literal_df
from gapscope.operators import checks, dashboard
from gapscope.operators.outreach import preview_outreach_list
from gapscope.operators.spot_checks import sample_gap_patients
from gapscope.operators.staging import stage_medications
from gapscope.operators.summaries import compute_headline_kpis
from tests.extracts import AS_OF, make_dataframe


@pytest.fixture(params=["has_gap", "has_care_gap"])
def registry(request, spark):
    return create_literal_df(
        spark,
        [("c", 70, True, "late"), ("a", 70, False, "fine"), ("b", None, True, "late")],
        f"patient_id string, age int, {request.param} boolean, gap_reason string",
    )


def test_headline_kpis(registry):
    assert compute_headline_kpis(registry).collect() == [(3, 1, 2, 66.7, 33.3)]
    assert compute_headline_kpis(registry.limit(0)).collect() == [(0, 0, 0, 0.0, 100.0)]


def test_gap_reason_counts_can_include_patients_without_gaps(registry):
    counts_df = dashboard.count_gap_reasons(registry, gaps_only=False)
    assert counts_df.collect() == [("late", 2, 1), ("fine", 1, 2)]


def test_care_funnel_counts_all_patients_as_seen_without_visit_flag(registry):
    assert [
        row.patients for row in dashboard.build_care_funnel(registry).collect()
    ] == [3, 3, 1]


def test_age_histogram_puts_identical_ages_in_first_bin(registry):
    assert {row[2:] for row in dashboard.compute_age_histogram(registry).collect()} == {
        (1, 70.0, 70.0, 1)
    }


def test_search_matches_each_available_column_separately(registry):
    matches_df = dashboard.search_registry(registry, ["^LATE$", "70.*true", "null"])
    assert matches_df.collect() == [("^LATE$", "c", 70, True, "late")]


def test_outreach_preview_lists_gap_patients_first(registry):
    assert [row.patient_id for row in preview_outreach_list(registry, 2).collect()] == [
        "b",
        "c",
    ]


def test_checks_detect_duplicates_and_inconsistent_gap_flags(spark):
    rows = [
        ("sound", True, True, False, ""),
        ("twice", True, False, False, ""),
        ("twice", False, False, True, ""),
        ("unknown", None, True, True, ""),
    ]
    flags_ddl = (
        "has_care_gap boolean, missing_beta_blocker boolean, missing_ace_arb boolean"
    )
    invalid_df = create_literal_df(
        spark, rows, f"patient_id string, {flags_ddl}, gap_reason string"
    )
    assert checks.check_duplicate_patients(invalid_df).collect() == [("twice", 2)]
    assert checks.check_gap_flags(invalid_df).collect() == rows[1:3]


@pytest.fixture
def prescriptions(spark):
    rows = [
        {"patient": patient, "code": str(code)}
        for patient in "ab"
        for code in range(25)
    ]
    return stage_medications(make_dataframe(spark, "medications", rows), AS_OF)


def test_sample_returns_ten_prescriptions_or_one_null_row_per_patient(
    registry, prescriptions
):
    sampled_rows = sample_gap_patients(registry, prescriptions, patients=5).collect()
    assert Counter(row.patient_id for row in set(sampled_rows)) == {"b": 10, "c": 1}
    assert len(sampled_rows) == 11 and ("c", None, None, None, None) in sampled_rows
    shuffled_df = prescriptions.repartition(3).sortWithinPartitions(
        F.desc("rxnorm_code")
    )
    assert set(sample_gap_patients(registry, shuffled_df, patients=5).collect()) == set(
        sampled_rows
    )


def test_sample_depends_on_seed_not_row_order(spark, prescriptions):
    gaps_df = create_literal_df(
        spark, [("b", True), ("c", True)], "patient_id string, has_gap boolean"
    )

    def sample_patient_id(registry_df, seed):
        return (
            sample_gap_patients(registry_df, prescriptions, seed=seed)
            .first()
            .patient_id
        )

    sampled_ids = [sample_patient_id(gaps_df, seed) for seed in range(8)]
    assert set(sampled_ids) == {"b", "c"}
    assert sample_patient_id(gaps_df.orderBy(F.desc("patient_id")), 0) == sampled_ids[0]
