"""Ingest a folder of health-record CSV files into raw tables with string columns."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import (
    quoted_columns,
    create_literal_df,
    alias_columns,
    coalesce_zero,
    union_by_name,
)
from gapscope.functions.tasks import run_concurrently
from gapscope.records import CLINICAL_TABLES
from gapscope.sources.csv_files import read_raw_csv
from gapscope.sources.database import Database
from gapscope.sources.filesystem import join_path, exists, is_folder

logger = logging.getLogger(__name__)

# Tables an export may contain, each as <table>.csv.
EXPORT_TABLES = (*CLINICAL_TABLES, "procedures", "allergies", "careplans")


def load_export(
    folder: str, database: Database, tables: tuple[str, ...] = EXPORT_TABLES
) -> DataFrame:
    """Overwrite each raw table from its CSV file, skipping missing files.

    Returns a load report with one row per table. Its statistics are computed lazily from the
    stored tables.
    """
    spark = database.spark
    if not is_folder(spark, folder):
        raise FileNotFoundError(f"The export folder {folder} does not exist")
    paths = {table: join_path(folder, f"{table}.csv") for table in tables}
    found = [table for table in tables if exists(spark, paths[table])]
    missing = [table for table in tables if table not in found]
    if missing:
        logger.info("No file in %s for: %s", folder, ", ".join(missing))
    database.create()

    def load_table(table: str) -> DataFrame:
        return _profile_table(
            table, database.replace(table, read_raw_csv(spark, paths[table]))
        )

    skipped = create_literal_df(
        spark,
        [(table.upper(), "skipped") for table in missing],
        "table_name string, status string",
    )
    empty_stats = create_literal_df(
        spark,
        [],
        "column_names array<string>, row_count bigint, null_cells bigint, text_chars bigint",
    )
    return union_by_name(
        [skipped, empty_stats, *run_concurrently(spark, load_table, found)]
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    columns = quoted_columns(df)
    return df.agg(
        *alias_columns(
            table_name=table.upper(),
            status="loaded",
            column_names=df.columns,
            row_count=F.count("*"),
            null_cells=coalesce_zero(
                F.sum(sum(column.isNull().cast("long") for column in columns))
            ),
            text_chars=coalesce_zero(F.sum(F.length(F.concat_ws("", *columns)))),
        )
    )
