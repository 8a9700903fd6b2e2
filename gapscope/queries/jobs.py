"""Queries that run the batch jobs end to end on an extract."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscope.plans import (
    chart_merge,
    daily,
    gap_analysis,
    marts,
    registry_sync,
    replay,
)
from gapscope.plans.staging import write_staged
from gapscope.queries.inputs import (
    EXTRACT_DATE,
    load_audit_entries,
    load_staged_records,
)
from gapscope.sources.database import Database
from gapscope.sources.extract import read_measures, read_records
from gapscope.sources.scratch import new_scratch_path, materialize_to_parquet

# Three consecutive run dates. The second is repeated to simulate a rerun after a failure.
DAILY_RUN_DATES = (
    date(2024, 6, 28),
    date(2024, 6, 29),
    date(2024, 6, 29),
    EXTRACT_DATE,
)
# Malformed date values known to occur in exports, mapped to their corrected values.
KNOWN_CORRECTIONS = {"": None, "NULL": None, "31.12.2022": "2022-12-31"}


def build_quality_marts(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Rebuild the warehouse marts and return the stored quality summary."""
    raw = read_records(spark, folder)
    database = Database.scratch(spark, "marts")
    return marts.build_marts(raw, as_of, database).drop("summary_generated_at")


def run_gap_analysis(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Export an outreach list for each configured measure and return the combined registry."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    output_path = new_scratch_path(spark, "call-lists")
    return gap_analysis.run_gap_analysis(staged, measures, as_of, output_path).registry


def daily_refresh(
    spark: SparkSession, folder: str, days: Sequence[date] = DAILY_RUN_DATES
) -> DataFrame:
    """Run the daily refresh for each date in ``days`` in order and return the summary history."""
    raw = read_records(spark, folder)
    entries = materialize_to_parquet(load_audit_entries(spark, folder), "entries")
    database = Database.scratch(spark, "daily")
    output_path = new_scratch_path(spark, "audit-export")
    histories = [
        daily.daily_refresh(raw, entries, run_date, database, output_path)
        for run_date in days
    ]
    return histories[-1]


def registry_upsert(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DATE,
    baseline_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Write the baseline registry, upsert the registry for ``as_of`` and return the changes."""
    raw = read_records(spark, folder)
    measures = read_measures(spark, folder)
    table = registry_sync.get_registry_table(spark, new_scratch_path(spark, "registry"))
    registry_sync.sync_registry(table, raw, measures, baseline_date)
    return registry_sync.sync_registry(table, raw, measures, as_of)


def merge_patient_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated charts and count reassigned and duplicate rows per table and person."""
    raw = read_records(spark, folder)
    database = Database.scratch(spark, "merged")
    return chart_merge.merge_patient_charts(raw, database)


def replay_quarantine(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DATE,
    corrections: Mapping[str, str | None] = KNOWN_CORRECTIONS,
) -> DataFrame:
    """Stage records, replay quarantined rows with correctable dates and return changed verdicts."""
    database = Database.scratch(spark, "staged")
    write_staged(read_records(spark, folder), as_of, database, replay.REPLAYED_TABLES)
    replay.replay_quarantine(corrections, as_of, database)
    return replay.find_verdict_changes(database, read_measures(spark, folder), as_of)
