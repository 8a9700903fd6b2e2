"""Merge charts that belong to the same person and deduplicate their records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import (
    broadcast_if_small,
    alias_columns,
    coalesce_zero,
    union_by_name,
)
from gapscope.functions.tasks import run_concurrently
from gapscope.operators.linkage import link_duplicate_patients
from gapscope.records import Records
from gapscope.sources.database import Database

logger = logging.getLogger(__name__)

PERSON_TABLE = "patient_persons"
RECORD_TABLES = ("conditions", "medications", "encounters", "observations")


def merge_patient_charts(raw: Records, database: Database) -> DataFrame:
    """Overwrite the ``merged_<table>`` tables and return merge statistics per table and person.

    Patient IDs are remapped to person IDs, then exact duplicate rows are dropped. Values are not
    cleaned, and null or unregistered patient IDs are left unchanged. The raw tables are not
    modified, and the merge is idempotent.
    """
    person_links = database.replace(PERSON_TABLE, link_duplicate_patients(raw.patients))
    # Join only the few IDs that change. Materializing them also lets Spark split a skewed key.
    id_mapping = person_links.filter("patient_id != person_id").select(
        "patient_id", "person_id"
    )
    id_mapping = broadcast_if_small(
        id_mapping.toDF("patient", "_person"), id_mapping.count()
    )
    person_id = F.coalesce("_person", "patient")

    def merge_table(table: str) -> DataFrame:
        raw_df = raw[table]
        remapped = raw_df.join(id_mapping, "patient", "left").withColumn(
            "patient", person_id
        )
        merged = database.replace(
            f"merged_{table}", remapped.select(raw_df.columns).distinct()
        )
        total = raw_df.count()
        logger.info(
            "%s: %.1f%% of rows repeated",
            table,
            100 * (total - merged.count()) / (total or 1),
        )

        chart_counts = (
            raw_df.groupBy("patient").count().join(id_mapping, "patient", "left")
        )
        deduplicated = merged.select(alias_columns(person_id=F.col("patient"), kept=1))
        raw_count = F.sum("count")
        deduplicated_count = F.count("kept")
        return (
            union_by_name(
                [chart_counts.withColumn("person_id", person_id), deduplicated]
            )
            .groupBy(F.lit(table).alias("table_name"), "person_id")
            .agg(
                *alias_columns(
                    charts=F.count("patient"),
                    raw_rows=raw_count,
                    moved_rows=coalesce_zero(
                        F.sum(F.when(F.isnotnull("_person"), F.col("count")))
                    ),
                    kept_rows=deduplicated_count,
                    repeated_rows=raw_count - deduplicated_count,
                )
            )
        )

    return union_by_name(run_concurrently(database.spark, merge_table, RECORD_TABLES))
