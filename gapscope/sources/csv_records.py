"""Splittable reader for multiline CSV files.

Spark's built-in multiline reader uses one task per file, because a task that starts mid-file cannot
tell whether it is inside a quoted value. This reader makes two passes. The first, a narrow one,
scans each split under both possible quote states, which determines every split's starting state.
The second assembles lines into records within each split. Only the fragments of records that cross
a split boundary are shuffled.
"""

import csv
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.functions.frames import alias_columns
from gapscope.functions.tasks import register_module_by_value

register_module_by_value(__name__)

# Matches any complete fields followed by a quoted field still open at the end of the line. A quote
# only opens a value when it is the first character of its field.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*$'

_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_SUMMARY_SCHEMA = "file string, offset long, first_line binary, ends_quoted array<boolean>, begun array<long>"
_FRAGMENT_SCHEMA = "position long, offset long, text binary, is_whole boolean"

Split = tuple[str, int]


class CsvRecords(NamedTuple):
    """The header's column names, and each data ``record`` as text with its 1-based ``position``."""

    header: list[str]
    records: DataFrame


def read_csv_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read raw records from a CSV file, or from a folder of part files in natural sort order.

    LF and CRLF line endings may be mixed, and blank lines are skipped. Mismatched headers or an
    unclosed quote raise ``ValueError`` before any record is read.
    """
    # Both passes must see the same splits, even if executors are added or removed between them.
    if spark.conf.get(_SPLIT_COUNT_SETTING, None) is None:
        spark.conf.set(_SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    lines_df = spark.read.text(path, lineSep="\n").select(
        alias_columns(
            file=F.col("_metadata.file_path"),
            offset=F.col("_metadata.file_block_start"),
            line=F.col("value").cast("binary"),
        )
    )
    # Safe to collect: one row per split, and Spark's planner already holds a list of all splits.
    summaries = (
        lines_df.mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA)
        .toArrow()
        .to_pylist()
    )
    if not summaries:
        raise ValueError(f"{path} has no header")
    header, start_states = _resolve_split_states(summaries)

    fragments_df = lines_df.mapInArrow(
        partial(_assemble_records, spark.sparkContext.broadcast(start_states)),
        _FRAGMENT_SCHEMA,
    )
    fragments_df = fragments_df.withColumn("text", F.col("text").cast("string"))
    records_df = fragments_df.filter("is_whole").select("position", "text")
    if any(in_quotes for in_quotes, _ in start_states.values()):
        sorted_fragments = F.sort_array(F.collect_list(F.struct("offset", "text")))[
            "text"
        ]
        fragments_by_record = fragments_df.filter("NOT is_whole").groupBy("position")
        records_df = records_df.union(
            fragments_by_record.agg(F.array_join(sorted_fragments, "\n"))
        )
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return CsvRecords(header, records_df.select("position", record.alias("record")))


def _resolve_split_states(
    summaries: list[dict],
) -> tuple[list[str], dict[Split, tuple[bool, int]]]:
    """Return the header, and each split's starting quote state and preceding record count."""

    def natural_sort_key(split: dict) -> tuple:
        tokens = re.split(r"([0-9]+)", split["file"])
        path_key = [int(token) if i % 2 else token for i, token in enumerate(tokens)]
        return path_key, split["file"], split["offset"]

    header, start_states, record_count = None, {}, 0
    for file, splits in groupby(
        sorted(summaries, key=natural_sort_key), itemgetter("file")
    ):
        in_quotes, record_count = False, record_count - 1
        for split in splits:
            if split["offset"] == 0:
                column_names = next(
                    csv.reader([split["first_line"].decode()], strict=True)
                )
                if not column_names or column_names != (
                    header := header or column_names
                ):
                    raise ValueError(
                        f"The header of {file} is missing or differs: {column_names}"
                    )
            start_states[file, split["offset"]] = in_quotes, record_count
            in_quotes, record_count = (
                split["ends_quoted"][in_quotes],
                record_count + split["begun"][in_quotes],
            )
        if in_quotes:
            raise ValueError(f"A quoted value in {file} is never closed")
    return header, start_states


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and count of record starts, for both starting states."""
    for (file, offset), blocks in groupby(
        _group_lines_by_split(batches), itemgetter(0)
    ):
        first_line = None
        in_quotes = [False, True]
        record_counts = [0, 0]
        for _, block in blocks:
            if offset == 0 and first_line is None:
                first_line = block.texts[0].as_py()
            for start_state in (0, 1):
                _, is_record_start, in_quotes[start_state] = block.follow(
                    in_quotes[start_state]
                )
                record_counts[start_state] += int(is_record_start.sum())
        summary = dict(file=file, offset=offset, first_line=first_line or b"")
        yield pa.RecordBatch.from_pylist(
            [summary | dict(ends_quoted=in_quotes, begun=record_counts)]
        )


def _assemble_records(
    start_states: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records, plus fragments of records that cross its boundaries."""
    for (file, offset), blocks in groupby(
        _group_lines_by_split(batches), itemgetter(0)
    ):
        in_quotes, preceding_count = start_states.value[file, offset]
        # Buffer the lines of an incomplete trailing record until the next batch.
        lines = pa.array([], pa.binary())
        positions = np.empty(0, np.int64)
        record_count = preceding_count
        for _, block in blocks:
            is_continuation, is_record_start, in_quotes = block.follow(in_quotes)
            block_positions = record_count + np.cumsum(is_record_start)
            is_header = (offset == 0) & (block_positions == preceding_count + 1)
            is_data_line = (is_continuation | is_record_start) & ~is_header
            record_count = block_positions[-1]
            lines = pa.concat_arrays([lines, block.texts.filter(is_data_line)])
            positions = np.concatenate([positions, block_positions[is_data_line]])
            flush_count = (
                np.searchsorted(positions, record_count)
                if in_quotes
                else len(positions)
            )
            yield _pieces(
                lines[:flush_count],
                positions[:flush_count],
                offset,
                shared=preceding_count,
            )
            lines = lines[flush_count:]
            positions = positions[flush_count:]
        yield _pieces(lines, positions, offset, shared=record_count)


def _pieces(
    lines: pa.Array, positions: np.ndarray, offset: int, shared: int
) -> pa.RecordBatch:
    """Concatenate lines by record. The record at position ``shared`` spans multiple splits."""
    unique_positions, start_indices = np.unique(positions, return_index=True)
    lines_by_record = pa.ListArray.from_arrays(
        np.append(start_indices, len(lines)).astype(np.int32), lines
    )
    return pa.record_batch(
        {
            "position": unique_positions,
            "offset": np.full(len(unique_positions), offset),
            "text": pc.binary_join(lines_by_record, b"\n"),
            "is_whole": unique_positions != shared,
        }
    )


class _LineBlock:
    """Consecutive lines, with each line's final quote state for both possible starting states."""

    def __init__(self, lines: pa.Array):
        self.texts = lines
        has_quote = _to_numpy_mask(pc.match_substring(lines, '"'))
        lines_with_quotes = lines.filter(has_quote)
        quote_prefixed_lines = pc.binary_join_element_wise(b'"', lines_with_quotes, b"")
        self._from_outside = np.zeros(len(lines), bool)
        self._from_inside = np.ones(len(lines), bool)
        self._from_outside[has_quote] = _to_numpy_mask(
            pc.match_substring_regex(lines_with_quotes, _UNCLOSED_QUOTE_PATTERN)
        )
        self._from_inside[has_quote] = _to_numpy_mask(
            pc.match_substring_regex(quote_prefixed_lines, _UNCLOSED_QUOTE_PATTERN)
        )
        self._is_blank = _to_numpy_mask(pc.equal(lines, b"")) | _to_numpy_mask(
            pc.equal(lines, b"\r")
        )

    def follow(self, in_quotes: bool) -> tuple[np.ndarray, np.ndarray, bool]:
        """Return the continuation-line mask, the record-start mask and the final quote state.

        Each line either resets the quote state to a fixed value, preserves it or toggles it.
        """
        resets = np.append(True, self._from_outside == self._from_inside)
        toggles = np.append(in_quotes, self._from_outside)
        last_reset_indices = np.maximum.accumulate(
            np.where(resets, np.arange(len(resets)), 0)
        )
        toggle_counts = np.cumsum(toggles)
        states = (
            toggle_counts - (toggle_counts - toggles)[last_reset_indices]
        ) % 2 == 1
        return states[:-1], ~states[:-1] & ~self._is_blank, bool(states[-1])


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, _LineBlock]]:
    """Yield a task's lines in blocks, starting a new block at each batch or split boundary."""
    for batch in batches:
        files = batch["file"]
        offsets = batch["offset"].to_numpy()
        is_split_boundary = _to_numpy_mask(pc.not_equal(files[1:], files[:-1])) | (
            offsets[1:] != offsets[:-1]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(is_split_boundary) + 1, len(batch)]
        ):
            yield (files[start].as_py(), int(offsets[start])), _LineBlock(
                batch["line"][start:end]
            )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
