"""Append-only audit log, stored as JSON Lines files whose paths sort chronologically.

Each run adds a subfolder to the log folder, named after its timestamp and hashed batch ID.
"""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.functions.frames import create_literal_df
from gapscope.schemas import AUDIT_ENTRY_SCHEMA
from gapscope.sources.filesystem import (
    TASK_COMMIT_OPTIONS,
    join_path,
    exists,
    list_folder,
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
_LINES_SCHEMA = "line_no struct<file_path: string, file_block_start: long, place: long>, line string"


def read_log_lines(spark: SparkSession, log_path: str) -> DataFrame:
    """Read raw lines from a log folder or a single log file. A missing log is treated as empty.

    ``line_no`` is a struct that sorts in log order. Callers only use it for comparisons, and
    consecutive numbering would require another pass over the log.
    """
    return _read_lines(spark, [log_path] if exists(spark, log_path) else [])


def read_batch_lines(spark: SparkSession, log_path: str, batch_id: str) -> DataFrame:
    """Read the lines appended by all runs of one batch, without scanning the rest of the log."""
    run_folders = [
        name
        for name in list_folder(spark, log_path)
        if name.endswith(_hash_batch_id(batch_id))
    ]
    return _read_lines(spark, [join_path(log_path, name) for name in run_folders])


def append_entries(entries_df: DataFrame, log_path: str, batch_id: str) -> None:
    """Append one JSON line per audit entry. Existing lines are never modified.

    Each task commits its file on completion, so an interrupted run keeps the entries from its
    finished tasks and their paid model calls are not wasted.
    """
    json_line = F.to_json(F.struct(*AUDIT_ENTRY_SCHEMA.names), _JSON_OPTIONS)
    run_folder = join_path(
        log_path, f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{_hash_batch_id(batch_id)}"
    )
    entries_df.select(json_line).write.options(**TASK_COMMIT_OPTIONS).text(run_folder)


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()[:16]


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return create_literal_df(spark, [], _LINES_SCHEMA)
    row_id = F.monotonically_increasing_id().alias("place")
    return spark.read.text(paths, recursiveFileLookup=True).select(
        F.struct("_metadata.file_path", "_metadata.file_block_start", row_id).alias(
            "line_no"
        ),
        F.col("value").alias("line"),
    )
