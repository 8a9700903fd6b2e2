"""Abstract a batch of clinical notes, writing exactly one audit entry per extractor call."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gapscope.measures import HEART_FAILURE
from gapscope.notes.abstraction import (
    build_abstraction_requests,
    build_audit_entries,
    derive_audit_status,
    build_note_key,
    parse_abstractions,
)
from gapscope.notes.audit import compute_audit_stats, parse_audit_log
from gapscope.notes.extractors import Extractor
from gapscope.sources.audit_log import append_entries, read_batch_lines, read_log_lines
from gapscope.sources.scratch import materialize_to_parquet

logger = logging.getLogger(__name__)

NOTES_PER_CHUNK = 20_000


@dataclass(frozen=True)
class AbstractedBatch:
    """A batch's audit entries, as read back from the log, and statistics for the entire log.

    Each entry also includes ``note_id``, ``attempt`` and ``status``.
    """

    entries: DataFrame
    log_stats: Row

    def failing_notes(self) -> int:
        """Count the notes for which every attempt failed."""
        per_note = self.entries.groupBy("note_id").agg(
            F.every(F.isnotnull("error")).alias("fails")
        )
        return per_note.filter("fails").count()


def abstract_notes(
    notes: DataFrame,
    extractor: Extractor,
    log_path: str,
    batch_id: str,
    condition: str = HEART_FAILURE.condition,
    measure_name: str = HEART_FAILURE.name,
    attempt: int = 1,
    notes_per_piece: int | None = NOTES_PER_CHUNK,
) -> AbstractedBatch:
    """Run the extractor on the notes and append one audit entry per call, including failures.

    ``batch_id`` identifies this set of notes. A later ``attempt`` with the same ID processes only
    notes that have not yet succeeded, and preserves their failed entries. Rerunning an interrupted
    attempt skips the notes it has already logged.

    Notes are processed in chunks of about ``notes_per_piece``. Each chunk is logged before the next
    starts, so an interruption repeats at most one chunk of calls. Pass None to disable chunking
    when extractor calls are free.
    """
    spark = notes.sparkSession
    keyed = notes.withColumn(
        "note_key", build_note_key(batch_id, condition, measure_name)
    )
    processed = _read_batch_entries(spark, log_path, batch_id).filter(
        F.isnull("error") | (F.col("attempt") >= attempt)
    )
    audit_id = F.concat("note_key", F.lit(f"-{attempt}" if attempt > 1 else ""))
    pending = keyed.join(processed, "note_key", "left_anti").withColumn(
        "audit_id", audit_id
    )

    for chunk in _pieces(pending.drop("note_key"), notes_per_piece):
        results = parse_abstractions(
            extractor(build_abstraction_requests(chunk, condition, measure_name))
        )
        append_entries(
            build_audit_entries(results, condition, measure_name), log_path, batch_id
        )

    stats = compute_audit_stats(
        parse_audit_log(read_log_lines(spark, log_path))
    ).first()
    logger.info("Audit log %s: %s", log_path, stats.asDict())
    entries = keyed.select("note_id", "note_key").join(
        _read_batch_entries(spark, log_path, batch_id), "note_key"
    )
    return AbstractedBatch(entries.drop("note_key", "line_no"), stats)


def _read_batch_entries(spark: SparkSession, log_path: str, batch_id: str) -> DataFrame:
    """Read a batch's audit entries. An audit ID is the note key, plus ``-<attempt>`` on retries."""
    id_parts = F.split("audit_id", "-")
    attempt = F.coalesce(F.get(id_parts, 1).try_cast("int"), F.lit(1))
    entries = parse_audit_log(read_batch_lines(spark, log_path, batch_id))
    return entries.withColumns(
        {"note_key": id_parts[0], "attempt": attempt, "status": derive_audit_status()}
    )


def _pieces(pending: DataFrame, chunk_size: int | None) -> list[DataFrame]:
    num_chunks = math.ceil(pending.count() / chunk_size) if chunk_size else 1
    if num_chunks <= 1:
        return [pending] * num_chunks
    chunked = pending.withColumn(
        "piece", F.pmod(F.xxhash64("audit_id"), F.lit(num_chunks))
    )
    materialized = materialize_to_parquet(
        chunked.repartition("piece"), "pending-notes", partition="piece"
    )
    return [
        materialized.filter(F.col("piece") == i).drop("piece")
        for i in range(num_chunks)
    ]
