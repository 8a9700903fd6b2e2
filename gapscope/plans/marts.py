"""Rebuild the warehouse: staging views, history views and the three heart-failure marts."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from gapscope.functions.dates import run_timestamp
from gapscope.operators.heart_failure import (
    build_all_classes_registry,
    build_patient_cohort,
)
from gapscope.operators.staging import stage_records
from gapscope.operators.summaries import quality_summary
from gapscope.plans.staging import quarantine_all
from gapscope.plans.views import create_views
from gapscope.records import Records
from gapscope.sources.database import Database, StagedTable

COHORT_TABLE = "mart_patient_cohort"
REGISTRY_TABLE = "mart_gap_registry"
SUMMARY_TABLE = "mart_quality_summary"


def build_marts(
    raw: Records, as_of: date, database: Database, run_time: datetime | None = None
) -> DataFrame:
    """Rebuild the whole warehouse from raw tables and return the stored summary.

    Rows with unparseable dates are written to ``quarantine_<table>``. A failed run leaves the
    marts and views unchanged and can be retried without cleanup.
    """
    quarantine_all(raw, database)
    summary = replace_marts(stage_records(raw, as_of), as_of, database, run_time)
    create_views(raw, as_of, database)
    return summary


def replace_marts(
    staged: Records, as_of: date, database: Database, run_time: datetime | None = None
) -> DataFrame:
    """Write the cohort, registry and summary marts in dependency order, then publish all three."""
    run_ts = run_timestamp(run_time)

    def write_draft(table: str, df: DataFrame, timestamp_column: str) -> StagedTable:
        return database.draft(table, df.withColumn(timestamp_column, run_ts))

    cohort = write_draft(
        COHORT_TABLE, build_patient_cohort(staged, as_of), "cohort_generated_at"
    )
    registry_df = build_all_classes_registry(cohort.rows, staged.medications)
    registry = write_draft(REGISTRY_TABLE, registry_df, "gap_identified_at")
    summary = write_draft(
        SUMMARY_TABLE, quality_summary(registry.rows, as_of), "summary_generated_at"
    )
    database.publish(cohort, registry, summary)
    return summary.rows
