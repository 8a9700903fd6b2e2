"""Readers for extracts: folders with one ``<table>.parquet`` file or subfolder per table."""

from pyspark.sql import DataFrame, SparkSession

from gapscope.functions.frames import create_empty_df
from gapscope.measures import Measure
from gapscope.records import Records
from gapscope.schemas import TABLE_SCHEMAS
from gapscope.sources.definitions import measures_from_table
from gapscope.sources.filesystem import join_path, exists, is_folder

# Limit the input size per micro-batch so that a large backlog is processed incrementally.
BYTES_PER_BATCH = 256 * 2**30


def _table_path(folder: str, table: str) -> str:
    return join_path(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one extract table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(_table_path(folder, table))


def read_records(spark: SparkSession, folder: str) -> Records:
    """Return the extract's raw clinical tables."""
    return Records(lambda table: read_table(spark, folder, table))


def read_measures(spark: SparkSession, folder: str) -> list[Measure]:
    """Read the extract's measure definitions."""
    return measures_from_table(read_table(spark, folder, "quality_measures"))


def read_audit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extract's audit log lines. A missing log is treated as empty."""
    if not exists(spark, _table_path(folder, "audit_lines")):
        return create_empty_df(spark, TABLE_SCHEMAS["audit_lines"])
    return read_table(spark, folder, "audit_lines")


def stream_table(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read one extract table as a stream that also picks up part files added later."""
    path = _table_path(folder, table)
    if not is_folder(spark, path):
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path = join_path(folder, f"{{{table}.parquet}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)
