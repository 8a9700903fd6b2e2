"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from gapscope.queries import heart_failure, measures, notes, staging
from gapscope.queries.inputs import EXTRACT_DATE, measure_verdicts


@pytest.fixture
def plan_of(spark, extracts, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(query, *args) -> str:
        result_df = query(spark, extracts["sf0.001"], *args)
        return result_df._jdf.queryExecution().executedPlan().toString()

    return explain


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_all_measures_use_one_pruned_scan_per_table_and_one_shuffle(plan_of):
    plan = plan_of(measure_verdicts, EXTRACT_DATE)
    period_columns = {"start", "stop", "patient", "code"}
    assert get_scanned_columns(plan) == [
        period_columns,
        period_columns,
        {"date", "patient", "code", "value"},
    ]
    assert count_shuffles(plan) == 1
    assert "Sort" not in plan


def test_lenient_registry_shuffles_evidence_and_patients_once_each(plan_of):
    assert count_shuffles(plan_of(heart_failure.gap_registry_lenient)) == 2


def test_active_therapy_summary_does_not_scan_patients(plan_of):
    assert "patients.parquet" not in plan_of(heart_failure.active_therapy_summary)


def test_gap_status_history_scans_each_table_once_for_all_snapshots(plan_of):
    assert len(get_scanned_columns(plan_of(heart_failure.gap_status_history))) == 4


@pytest.mark.parametrize(
    "query",
    [
        heart_failure.compare_gap_definitions,
        heart_failure.gap_closure_funnel,
        measures.missed_opportunity_visits,
        measures.overdue_lab_tests,
        notes.uncoded_diagnoses,
    ],
)
def test_each_table_is_scanned_once(plan_of, query):
    scanned_tables = re.findall(r"(\w+)\.parquet\]", plan_of(query))
    assert len(scanned_tables) == len(set(scanned_tables)) >= 3


def test_medication_ranking_reuses_join_shuffle(plan_of):
    assert count_shuffles(plan_of(staging.medication_recency)) == 2


@pytest.mark.parametrize(
    "query",
    [
        heart_failure.gap_registry_all_classes,
        measures.latest_lab_results,
        measures.therapy_days_covered,
        notes.human_review_queue,
    ],
)
def test_plan_has_no_window_operator(plan_of, query):
    assert "Window" not in plan_of(query)


@pytest.mark.parametrize("query", [notes.parse_abstractions, notes.filter_audit])
def test_json_is_parsed_once_per_row(plan_of, query):
    assert plan_of(query).count("parseJson") == 1
