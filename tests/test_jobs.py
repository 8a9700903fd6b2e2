"""Tests for batch job tables, exports, failure recovery and idempotency."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gapscope.measures import DIABETES, HEART_FAILURE, HYPERTENSION
from gapscope.notes.audit import parse_audit_log
from gapscope.operators.measure_registry import evaluate_gaps
from gapscope.operators.staging import filter_records_as_of, stage_records
from gapscope.plans import daily
from gapscope.plans.audit_export import export_audit_summary
from gapscope.plans.backfill import backfill_snapshots
from gapscope.plans.data_tests import run_data_tests
from gapscope.plans.full_run import run_heart_failure_pipeline
from gapscope.plans.gap_analysis import build_export_filenames, run_gap_analysis
from gapscope.plans.ingest import load_export
from gapscope.plans.marts import build_marts
from gapscope.plans.registry_sync import get_registry_table, sync_registry
from gapscope.plans.reports import refresh_dashboard
from gapscope.plans.staging import stage_with_quarantine, write_staged
from gapscope.queries.inputs import load_audit_entries
from gapscope.sources.audit_log import read_log_lines
from gapscope.sources.database import MissingTableError
from gapscope.sources.extract import read_measures, read_records
from gapscope.sources.keyed_table import KeyedTable
from tests.comparison import assert_same_rows, read_exported_rows
from tests.extracts import AS_OF, SMALL_CLINIC, make_dataframe, records, write_export

RUN_TIME = datetime(2024, 7, 1, 6, tzinfo=UTC)


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_, **__):
    raise Stopped


@pytest.fixture
def clinic(spark):
    return records(spark, **SMALL_CLINIC)


def test_load_export_is_idempotent_and_skips_missing_files(database, tmp_path):
    export_dir = write_export(
        tmp_path / "export", {"conditions": SMALL_CLINIC["conditions"]}
    )
    load_export(export_dir, database)
    report = {
        row.table_name: row for row in load_export(export_dir, database).collect()
    }
    assert len(report) == 8
    assert report["PATIENTS"] == ("PATIENTS", "skipped", None, None, None, None)
    assert (report["CONDITIONS"].status, report["CONDITIONS"].row_count) == (
        "loaded",
        5,
    )
    assert database.read("conditions").count() == 5


def test_missing_export_directory_fails_before_any_write(spark, database, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_export(str(tmp_path / "nowhere"), database)
    assert not spark.catalog.databaseExists(database.name)


def test_rejected_rows_are_quarantined_unchanged(spark, clinic, tmp_path):
    staged_df = stage_with_quarantine(clinic, "conditions", AS_OF, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine_conditions"))
    assert staged_df.count() == 4
    assert (
        quarantined_df.collect()
        == clinic.conditions.filter("patient = 'dee'").collect()
    )


def test_materialized_staging_preserves_results_and_supports_predicate_pushdown(
    clinic, database, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    staged = stage_records(clinic, AS_OF)
    measures = [HEART_FAILURE, DIABETES]
    gaps_df = evaluate_gaps(write_staged(clinic, AS_OF, database), measures, AS_OF)
    gaps_df.explain()
    plan = capsys.readouterr().out
    for pushed_filter in (
        "In(icd10_code",
        "In(rxnorm_code",
        "GreaterThanOrEqual(observation_date",
    ):
        assert pushed_filter in plan
    assert_same_rows(
        gaps_df.toArrow(), evaluate_gaps(staged, measures, AS_OF).toArrow()
    )


def test_marts_views_and_quarantine_are_unchanged_after_rerun(spark, clinic, database):
    first_result = build_marts(clinic, AS_OF, database, RUN_TIME).collect()
    assert build_marts(clinic, AS_OF, database, RUN_TIME).collect() == first_result
    expected_marts = {
        "mart_patient_cohort": ("cohort_generated_at", 3),
        "mart_gap_registry": ("gap_identified_at", 2),
        "mart_quality_summary": ("summary_generated_at", 1),
    }
    for table, (timestamp_col, row_count) in expected_marts.items():
        assert (
            database.read(table).select(F.col(timestamp_col) == RUN_TIME).collect()
            == [(True,)] * row_count
        )
    assert database.read("quarantine_conditions").count() == 1
    views = spark.sql(
        f"SHOW VIEWS LIKE '{database.name}_stg_*|{database.name}_int_*'"
    ).collect()
    assert len(views) == 8
    assert spark.table(f"{database.name}_int_active_medications").count() == 3


def test_data_tests_report_status_and_violating_rows(spark, clinic, extracts):
    assert run_data_tests(clinic, AS_OF).passed
    result = run_data_tests(read_records(spark, extracts["odd"]), AS_OF)
    assert not result.passed
    for test_name, failure_count, _ in result.report.collect():
        assert result.violations(test_name).count() == failure_count


def test_full_pipeline_exports_stored_results_in_outreach_order(
    spark, database, tmp_path
):
    export_dir = write_export(tmp_path / "export", SMALL_CLINIC)
    output_dir = tmp_path / "output"
    with pytest.raises(MissingTableError):
        refresh_dashboard(database)
    for _ in range(2):
        summary = run_heart_failure_pipeline(
            export_dir, AS_OF, database, str(output_dir), RUN_TIME
        ).collect()
    assert summary == [("HF_GDMT_GAP", "heart_failure", 4, 3, 1, 75.0, 25.0)]
    assert read_exported_rows(output_dir / "quality_summary.csv") == [
        {name: str(value) for name, value in summary[0].asDict().items()}
    ]
    outreach_rows = read_exported_rows(output_dir / "heart_failure_gap_registry.csv")
    assert [row["patient_id"] for row in outreach_rows] == ["bo", "cy", "dee", "al"]
    assert list(outreach_rows[0]) == database.read("mart_gap_registry").columns
    assert {row["gap_identified_at"] for row in outreach_rows} == {
        "2024-07-01T06:00:00.000Z"
    }
    assert spark.table(f"{database.name}_lenient_observations").count() == 1
    assert refresh_dashboard(database).count() == 3 * 2 * 3


def test_gap_analysis_exports_and_reports_every_measure(clinic, tmp_path):
    measures = [HEART_FAILURE, DIABETES, HYPERTENSION]
    analysis = run_gap_analysis(
        stage_records(clinic, AS_OF), measures, AS_OF, str(tmp_path), RUN_TIME
    )
    assert sorted(analysis.report.collect()) == [
        ("DM_CONTROL_GAP", "diabetes_type2", 1, 0, 1, 100.0, 0.0),
        ("HF_GDMT_GAP", "heart_failure", 3, 2, 1, 33.3, 66.7),
        ("HTN_CONTROL_GAP", "hypertension", 0, 0, 0, 0.0, 100.0),
    ]
    outreach_rows = read_exported_rows(tmp_path / "heart_failure_gaps_20240630.csv")
    assert [row["patient_id"] for row in outreach_rows] == ["cy", "al", "bo"]
    assert {row["identified_at"] for row in outreach_rows} == {
        "2024-07-01T06:00:00.000Z"
    }
    (header_only_file,) = (tmp_path / "hypertension_gaps_20240630.csv").glob("part-*")
    assert header_only_file.read_text().split() == [",".join(outreach_rows[0])]


def test_export_filenames_are_sanitized_and_unique():
    same_condition = replace(DIABETES, name="TWIN")
    path_traversal = replace(HEART_FAILURE, condition="../up")
    assert list(
        build_export_filenames(
            [DIABETES, same_condition, path_traversal], AS_OF
        ).values()
    ) == [
        "diabetes_type2_DM_CONTROL_GAP_gaps_20240630.csv",
        "diabetes_type2_TWIN_gaps_20240630.csv",
        "___up_gaps_20240630.csv",
    ]
    with pytest.raises(ValueError, match="same name"):
        build_export_filenames([DIABETES, DIABETES], AS_OF)


def test_audit_export_matches_returned_rows(spark, extracts, tmp_path):
    summary_df = export_audit_summary(
        load_audit_entries(spark, extracts["odd"]), str(tmp_path)
    )
    expected_df = summary_df.select(
        [F.col(name).cast("string") for name in summary_df.columns]
    ).fillna("")
    exported_rows = [
        tuple(row.values()) for row in read_exported_rows(tmp_path / "summary.csv")
    ]
    assert sorted(exported_rows) == sorted(expected_df.collect())


def test_missing_audit_log_exports_nothing(spark, tmp_path):
    entries_df = parse_audit_log(read_log_lines(spark, str(tmp_path / "no-log")))
    assert export_audit_summary(entries_df, str(tmp_path)).collect() == []
    assert load_audit_entries(spark, str(tmp_path)).collect() == []
    assert list(tmp_path.iterdir()) == []


def test_daily_refresh_can_be_rerun_after_interruption(
    spark, clinic, database, tmp_path, monkeypatch
):
    lines = [
        '{"abstracted_at": "2024-06-30T23:59:59Z"}',
        '{"abstracted_at": "2024-07-01"}',
        "{}",
    ]
    entries_df = parse_audit_log(
        make_dataframe(spark, "audit_lines", [{"line": line} for line in lines])
    )

    def run_refresh(as_of):
        return sorted(
            daily.daily_refresh(
                clinic, entries_df, as_of, database, str(tmp_path)
            ).collect()
        )

    run_refresh(date(2024, 2, 1))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(daily, "export_audit_summary", stop)
        run_refresh(AS_OF)
    assert run_refresh(AS_OF) == [
        (date(2024, 2, 1), 0, 0, None, 1),
        (AS_OF, 2, 1, 50.0, 2),
    ]
    assert len(read_exported_rows(tmp_path / "summary.csv")) == 2
    assert [
        row.patient for row in database.read("quarantine_conditions").collect()
    ] == ["dee"]


def test_rebuilding_one_snapshot_preserves_other_partitions(clinic, database):
    def get_may_partition_files(snapshots_df):
        return {path for path in snapshots_df.inputFiles() if "2024-05-31" in path}

    original_files = get_may_partition_files(
        backfill_snapshots(clinic, [date(2024, 5, 31), AS_OF], database)
    )
    rebuilt_df = backfill_snapshots(clinic, [AS_OF], database)
    assert original_files and get_may_partition_files(rebuilt_df) == original_files
    assert rebuilt_df.count() == 4


def test_synced_registry_matches_snapshot(spark, extracts, tmp_path, monkeypatch):
    raw = read_records(spark, extracts["odd"])
    measures = read_measures(spark, extracts["odd"])
    table = get_registry_table(spark, str(tmp_path))
    sync_registry(table, raw, measures, date(2023, 12, 31))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "upsert", stop)
        sync_registry(table, raw, measures, AS_OF)
    changes = sync_registry(table, raw, measures, AS_OF).collect()
    assert {row.change for row in changes} == {"inserted", "updated", "deleted"}
    snapshot_df = evaluate_gaps(
        stage_records(filter_records_as_of(raw, AS_OF), AS_OF), measures, AS_OF
    )
    assert_same_rows(table.read().toArrow(), snapshot_df.toArrow())
    paths_before = sorted(tmp_path.iterdir())
    assert sync_registry(table, raw, measures, AS_OF).isEmpty()
    assert sorted(tmp_path.iterdir()) == paths_before
