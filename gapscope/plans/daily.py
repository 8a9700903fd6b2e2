"""Daily refresh of the marts, summary history and audit export."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import utc_day
from gapscope.operators.staging import filter_records_as_of, stage_records
from gapscope.plans.audit_export import export_audit_summary
from gapscope.plans.marts import replace_marts
from gapscope.plans.staging import quarantine_all
from gapscope.records import Records
from gapscope.sources.database import Database
from gapscope.sources.scratch import materialize_to_parquet

HISTORY_TABLE = "summary_history"

_INPUT_TABLES = ("patients", "conditions", "medications", "encounters")


def daily_refresh(
    raw: Records,
    audit_entries: DataFrame,
    day: date,
    database: Database,
    output_folder: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Refresh the marts, summary history and audit export for ``day``, and return the history.

    Records and audit entries after ``day`` are ignored, so a missed day can be backfilled. Each
    step overwrites the output of any previous run for that day, and other days' history is
    preserved. Rows with unparseable dates are written to ``quarantine_<table>``.
    """
    quarantine_all(raw, database, _INPUT_TABLES)
    summary = replace_marts(
        stage_records(filter_records_as_of(raw, day), day), day, database, run_time
    )
    as_of_filter = F.isnull("abstracted_ts") | (utc_day("abstracted_ts") <= day)
    entries = materialize_to_parquet(audit_entries.filter(as_of_filter), "entries")
    history_row = summary.select(
        "as_of_date",
        F.col("total_patients_in_cohort").alias("total_patients"),
        "patients_with_gap",
        "gap_rate_pct",
        F.lit(entries.count()).cast("long").alias("audit_entries"),
    )
    history = database.replace_days(HISTORY_TABLE, history_row, [day])
    export_audit_summary(entries, output_folder)
    return history.select(history_row.columns)
