"""End-to-end heart-failure pipeline, from a CSV export to the dashboard's tables and files."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from gapscope.functions.dates import run_timestamp
from gapscope.operators.heart_failure import build_lenient_registry
from gapscope.operators.lenient import stage_leniently
from gapscope.operators.outreach import outreach_sort_order
from gapscope.operators.summaries import summarize_measures
from gapscope.plans.ingest import load_export
from gapscope.plans.marts import REGISTRY_TABLE, SUMMARY_TABLE
from gapscope.records import CLINICAL_TABLES, Records
from gapscope.sources.csv_files import export_csv
from gapscope.sources.database import Database

REGISTRY_EXPORT = "heart_failure_gap_registry.csv"
SUMMARY_EXPORT = "quality_summary.csv"


def run_heart_failure_pipeline(
    export_folder: str,
    as_of: date,
    database: Database,
    output_folder: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Ingest, stage leniently, write and export the registry and summary, and return the summary.

    Each step overwrites its output, so rerunning after a failure creates no duplicates. The tables
    share names with those of ``build_marts`` but have different schemas, so use a separate
    database for each job.
    """
    load_export(export_folder, database, CLINICAL_TABLES)
    staged = stage_leniently(Records(database.read), as_of)
    for table in CLINICAL_TABLES:
        database.expose(f"lenient_{table}", staged[table])
    registry = database.replace(
        REGISTRY_TABLE,
        build_lenient_registry(staged, as_of).withColumn(
            "gap_identified_at", run_timestamp(run_time)
        ),
    )
    summary = database.replace(SUMMARY_TABLE, summarize_measures(registry))
    export_csv(
        registry.orderBy(outreach_sort_order(registry)), output_folder, REGISTRY_EXPORT
    )
    export_csv(summary, output_folder, SUMMARY_EXPORT)
    return summary
