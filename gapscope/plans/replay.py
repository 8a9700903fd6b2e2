"""Correct and replay quarantined records, and report the resulting gap status changes."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import create_literal_df, alias_columns, union_by_name
from gapscope.functions.tasks import run_concurrently
from gapscope.measures import Measure
from gapscope.operators.evidence import MEASURE_KEY, merge_evidence
from gapscope.operators.measure_registry import gap_reason, build_measure_evidence
from gapscope.operators.staging import has_readable_dates, stage_records
from gapscope.plans.staging import quarantine_table_name, read_staged, staged_table_name
from gapscope.records import RAW_LAYOUTS, Records
from gapscope.sources.database import PART_COLUMN, Database

logger = logging.getLogger(__name__)

# Tables that gap status depends on.
REPLAYED_TABLES = ("conditions", "medications", "observations")


def replay_quarantine(
    corrections: Mapping[str, str | None], as_of: date, database: Database
) -> DataFrame:
    """Release quarantined rows whose dates parse after ``corrections``; return counts per table.

    A correction replaces an entire date value on an exact match; None sets it to null. The database
    must have been populated by ``write_staged``. Released rows are written to a new partition of
    the staged table, and the rest stay in quarantine unchanged. The partition is keyed by the
    quarantine table's version, so if a replay fails before updating the quarantine, a retry
    overwrites the same partition.
    """
    staged = read_staged(database, as_of)

    def apply_corrections(column: str) -> Column:
        corrected = F.col(column)
        for old_value, new_value in corrections.items():
            corrected = F.when(F.col(column) == old_value, F.lit(new_value)).otherwise(
                corrected
            )
        return corrected

    def replay_table(table: str) -> tuple[str, int, int]:
        quarantine_table = quarantine_table_name(table)
        columns = staged[table].columns
        quarantined = database.read(quarantine_table)
        repaired = quarantined.withColumn(
            "_original", F.struct(quarantined.columns)
        ).withColumns(
            {column: apply_corrections(column) for column in RAW_LAYOUTS[table].dates}
        )
        released = stage_records(Records.of(**{table: repaired}), as_of)[table].select(
            columns
        )
        database.replace_part(
            staged_table_name(table), database.version(quarantine_table), released
        )
        invalid = repaired.filter(~has_readable_dates(table)).select("_original.*")
        total = quarantined.count()
        remaining = database.replace(quarantine_table, invalid).count()
        logger.info(
            "%s: %d rows released, %d remain", table, total - remaining, remaining
        )
        return table, total - remaining, remaining

    counts = run_concurrently(database.spark, replay_table, REPLAYED_TABLES)
    return create_literal_df(
        database.spark, counts, "table_name string, released long, remaining long"
    )


def find_verdict_changes(
    database: Database, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Return registry rows that are new or have a different gap reason after all replays so far.

    Each stored row is read once: evidence from the original partition is used for both the old and
    the new gap status.
    """
    staged = Records(lambda table: database.read(staged_table_name(table)))
    original = Records(lambda table: staged[table].filter(F.col(PART_COLUMN) == 0))
    released = Records(lambda table: staged[table].filter(F.col(PART_COLUMN) > 0))
    old_evidence = build_measure_evidence(original, measures, as_of)
    evidence = merge_evidence(
        MEASURE_KEY,
        old_evidence.withColumns(
            {
                f"old_{name}": F.col(name)
                for name in old_evidence.drop(*MEASURE_KEY).columns
            }
        ),
        build_measure_evidence(released, measures, as_of),
    )
    is_treated = F.isnotnull("last_start_date")
    is_off_target = F.isnotnull("last_breach_date")
    old_reason = gap_reason(
        F.isnotnull("old_last_start_date"), F.isnotnull("old_last_breach_date")
    )
    gap_status = evidence.filter("is_diagnosed").select(
        alias_columns(
            quality_measure=F.col("measure_name"),
            patient_id=F.col("patient_id"),
            old_gap_reason=F.when(F.col("old_is_diagnosed"), old_reason),
            new_gap_reason=gap_reason(is_treated, is_off_target),
            has_gap=~is_treated | is_off_target,
        )
    )
    released_counts = (
        union_by_name(
            released[table].select("patient_id", *alias_columns(table=table))
            for table in REPLAYED_TABLES
        )
        .groupBy("patient_id")
        .agg(
            *[
                F.count_if(F.col("table") == t).alias(f"released_{t}")
                for t in REPLAYED_TABLES
            ]
        )
    )
    changed = gap_status.filter(
        ~F.col("old_gap_reason").eqNullSafe(F.col("new_gap_reason"))
    )
    return changed.join(released_counts, "patient_id").select(
        *gap_status.columns, *released_counts.columns[1:]
    )
