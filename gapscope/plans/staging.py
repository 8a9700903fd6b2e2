"""Staging jobs that quarantine rejected rows for repair and persist staged rows for reuse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from gapscope.functions.frames import create_literal_df
from gapscope.functions.tasks import run_concurrently
from gapscope.operators.staging import get_rejected_rows, stage_records
from gapscope.records import CLINICAL_TABLES, Records
from gapscope.sources.database import (
    PART_COLUMN,
    Database,
    StagedTable,
    MissingTableError,
)
from gapscope.sources.filesystem import join_path, validate_overwrite_path

STAGING_DAY_TABLE = "stage_day"

# Columns that downstream operators filter on, per staged table.
_FILTER_COLUMNS = {
    "patients": ("patient_id",),
    "conditions": ("icd10_code",),
    "medications": ("rxnorm_code", "days_since_start"),
    "encounters": ("encounter_date",),
    "observations": ("loinc_code", "observation_date"),
}


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores the rejected rows of ``table``."""
    return f"quarantine_{table}"


def staged_table_name(table: str) -> str:
    """Return the name of the table that stores the staged rows of ``table``."""
    return f"stage_{table}"


def stage_with_quarantine(
    raw: Records, table: str, as_of: date, folder: str
) -> DataFrame:
    """Stage one table, writing its rejected rows unchanged to ``folder/quarantine_<table>``."""
    rejected = get_rejected_rows(raw[table], table)
    path = validate_overwrite_path(
        rejected.sparkSession, join_path(folder, quarantine_table_name(table))
    )
    rejected.write.mode("overwrite").parquet(path)
    return stage_records(raw, as_of)[table]


def quarantine_all(
    raw: Records, database: Database, tables: Sequence[str] = CLINICAL_TABLES
) -> None:
    """Overwrite the ``quarantine_<table>`` tables with the rows that staging rejects."""

    def write_quarantine(table: str) -> DataFrame:
        return database.replace(
            quarantine_table_name(table), get_rejected_rows(raw[table], table)
        )

    database.create()
    run_concurrently(database.spark, write_quarantine, tables)


def write_staged(
    raw: Records,
    as_of: date,
    database: Database,
    tables: Sequence[str] = CLINICAL_TABLES,
) -> Records:
    """Write the staged and quarantine tables for reuse across analyses.

    Filters on normalized codes or parsed dates cannot be pushed down to the raw files. The staged
    tables support predicate pushdown, and each file is sorted for Parquet data skipping. They are
    only valid for the given as-of date.
    """
    spark = database.spark
    staged = stage_records(raw, as_of)

    def write_drafts(table: str) -> list[StagedTable]:
        sorted_df = staged[table].sortWithinPartitions(*_FILTER_COLUMNS[table])
        return [
            database.draft(staged_table_name(table), sorted_df, in_parts=True),
            database.draft(
                quarantine_table_name(table), get_rejected_rows(raw[table], table)
            ),
        ]

    drafts = [
        draft
        for pair in run_concurrently(spark, write_drafts, tables)
        for draft in pair
    ]
    staging_dates = create_literal_df(
        spark, [(table, as_of) for table in tables], "name string, as_of_date date"
    )
    database.publish(*drafts, database.draft(STAGING_DAY_TABLE, staging_dates))
    return read_staged(database, as_of)


def read_staged(database: Database, as_of: date) -> Records:
    """Read the tables written by ``write_staged``, which must have been staged for ``as_of``."""
    staging_dates = dict(database.read(STAGING_DAY_TABLE).take(len(CLINICAL_TABLES)))

    def read_table(table: str) -> DataFrame:
        if staging_dates.get(table) != as_of:
            raise MissingTableError(
                f"{database.name} has no {table} staged for {as_of}"
            )
        return database.read(staged_table_name(table)).drop(PART_COLUMN)

    return Records(read_table)
