"""Removes passages that already occur in an earlier document, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams, so identical windows have the same
minimiser. Adjacent windows usually share a minimiser and are shuffled to its bucket as one packed
string, a super-k-mer (Li et al., VLDB 2013). Each bucket then sorts its windows to find duplicates.

Bucket sizes are computed first, from hashes alone. This serves two purposes:

- Super-k-mers in singleton buckets are filtered out, so only repeated text is shuffled.
- Buckets larger than ``bucket_rows`` are salted. Each sub-bucket finds its local duplicates and
  emits a SHA-256 digest of each remaining window, to be matched across sub-buckets.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import alias_columns
from gapscope.llm import arrays
from gapscope.llm.columns import (
    unique_column_name,
    join_lookup,
    sanitize_text,
    with_struct_fields,
    split_words,
)
from gapscope.llm.words import Words, hash_ngrams
from gapscope.sources.scratch import materialize_to_parquet

WINDOW_WORDS = 50
BUCKET_ROWS = 512

_SUPER_KMERS_SCHEMA = "array<struct<minimiser: long, start: int, length: int>>"
_POSITION_COLUMNS = ("doc_id", "version", "start")
_MATCHES_SCHEMA = "doc_id long, version long, start long, end long, digest binary"
_RESULT_SCHEMA = """struct<
    n_words: long, n_removed: long, kept_text: string,
    removed_spans: array<struct<start: long, end: long>>
>"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_rows: int = BUCKET_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller integer id.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces)
    and ``removed_spans`` (word offsets, end exclusive). Windows are matched against the original
    input, not the deduplicated text. Rows that share an id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Nothing is removed from null texts or texts
    shorter than a window. Duplicate rows each get a result, empty input produces empty output, and
    existing columns with the same names as the output columns are replaced.
    """
    text_col = sanitize_text(text)
    id_col = F.col(doc_id).cast("long")
    # The version distinguishes rows that share an id.
    doc_key = F.struct(id_col.alias("doc_id"), F.xxhash64(text_col).alias("version"))
    texts = docs.filter(id_col.isNotNull()).select(
        doc_key.alias("doc"), text_col.alias("text")
    )

    packed = _pack_super_kmers(
        texts, _find_shared_super_kmers(texts, window_words), bucket_rows
    )
    buckets = packed.repartition("bucket").sortWithinPartitions(
        "minimiser", "bucket", *_POSITION_COLUMNS
    )
    matches = materialize_to_parquet(
        buckets.mapInArrow(
            partial(_find_bucket_duplicates, window_words), _MATCHES_SCHEMA
        ),
        "findings",
    )

    lookup_col = unique_column_name(docs, "found")
    with_spans = join_lookup(
        docs, doc_key, _collect_duplicate_spans(matches), lookup_col
    )
    udf_input = F.struct(
        text_col.alias("text"), F.col(lookup_col)["spans"].alias("spans")
    )
    return with_struct_fields(
        with_spans, arrays.map_slices(_remove_spans, udf_input, _RESULT_SCHEMA)
    ).drop(lookup_col)


def _find_shared_super_kmers(texts: DataFrame, window_words: int) -> DataFrame:
    """Return each document's super-k-mer spans and bucket sizes, excluding singleton buckets."""
    super_kmers = arrays.map_slices(
        partial(_extract_super_kmers, window_words), F.col("text"), _SUPER_KMERS_SCHEMA
    )
    spans = materialize_to_parquet(
        texts.select("doc", super_kmers.alias("found")), "super-kmers"
    )
    spans = spans.select("doc", F.inline("found"))
    bucket_sizes = spans.groupBy("minimiser").agg(F.count("*").alias("bucket_size"))
    candidates = spans.join(
        materialize_to_parquet(bucket_sizes.filter("bucket_size > 1"), "bucket-sizes"),
        "minimiser",
    )
    span = F.struct("minimiser", "bucket_size", "start", "length")
    return materialize_to_parquet(
        candidates.groupBy("doc").agg(F.collect_set(span).alias("places")), "shared"
    )


def _pack_super_kmers(
    texts: DataFrame, candidates: DataFrame, bucket_rows: int
) -> DataFrame:
    """Return one row per candidate super-k-mer, with its words packed into a single string."""

    def add_packed_text(span: Column) -> Column:
        words = F.slice("words", span["start"] + 1, span["length"])
        return span.withField("packed", F.array_join(words, " "))

    tokenized = texts.join(candidates, "doc").select(
        "doc", "places", F.explode(F.array(split_words(F.col("text")))).alias("words")
    )
    super_kmers = tokenized.select(
        "doc.*", F.inline(F.transform("places", add_packed_text))
    )
    n_salts = F.ceil(F.col("bucket_size") / bucket_rows)
    # Only the partition id distinguishes duplicate rows. It is stable across task retries.
    salt = F.pmod(F.xxhash64(*_POSITION_COLUMNS, F.spark_partition_id()), n_salts)
    return super_kmers.select(
        "minimiser",
        F.xxhash64("minimiser", salt).alias("bucket"),
        (n_salts > 1).alias("salted"),
        *_POSITION_COLUMNS,
        "packed",
    )


def _collect_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's duplicate spans, found within buckets or across sub-buckets."""
    unresolved = matches.filter(F.isnotnull("digest"))
    id_ranges = unresolved.groupBy("digest").agg(
        *alias_columns(earliest=F.min("doc_id"), latest=F.max("doc_id"))
    )
    shared_digests = materialize_to_parquet(
        id_ranges.filter("earliest < latest").drop("latest"), "contested-windows"
    )
    duplicates = (
        unresolved.join(shared_digests, "digest")
        .filter("earliest < doc_id")
        .drop("earliest")
    )
    spans = matches.filter(F.isnull("digest")).unionByName(duplicates)
    spans_by_doc = spans.groupBy(F.struct("doc_id", "version").alias("doc"))
    return materialize_to_parquet(
        spans_by_doc.agg(F.collect_set(F.struct("start", "end")).alias("spans")),
        "spans",
    )


def _extract_super_kmers(window_words: int, texts: pa.Array) -> pa.Array:
    """Return, for each text, the word spans whose consecutive windows share a minimiser."""
    words = Words(texts)
    # N-grams a quarter of a window long rarely recur by chance but still give long super-k-mers.
    ngram_words = max(window_words // 4, 1)
    min_hashes = hash_ngrams(words.hashes(), np.arange(len(words)), ngram_words)
    width = 1
    ngrams_per_window = window_words - ngram_words + 1
    while step := min(width, ngrams_per_window - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step

    windows, offsets = words.windows(window_words)
    minimisers = min_hashes[windows].view(np.int64)
    text_indices = arrays.parent_indices(offsets)
    # Periodic text has the same minimiser throughout, so split long runs to bound the row size.
    indices = np.arange(len(windows))
    run_start = np.maximum.accumulate(
        np.where(arrays.run_start_mask(text_indices, minimisers), indices, 0)
    )
    starts = np.flatnonzero((indices - run_start) % window_words == 0)
    super_kmers = arrays.records(
        minimiser=minimisers[starts],
        start=(starts - offsets[text_indices[starts]]).astype(np.int32),
        length=(np.diff(starts, append=len(windows)) + window_words - 1).astype(
            np.int32
        ),
    )
    return arrays.to_list_array(super_kmers, np.searchsorted(starts, offsets))


def _find_bucket_duplicates(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans per bucket, plus digests of the remaining windows in salted buckets."""
    for rows in arrays.iter_group_aligned_slices(
        map(_with_sort_group, map(_deduplicate_super_kmers, batches)), "unit"
    ):
        words = Words(rows["packed"])
        windows, offsets = words.windows(window_words)
        row_indices = arrays.parent_indices(offsets)
        word_ids = sliding_window_view(words.numbers(), window_words)[windows]
        is_duplicate = _duplicate_window_mask(
            word_ids, rows["doc_id"].to_numpy()[row_indices]
        )

        runs, run_offsets = arrays.flatten_lists(
            arrays.mask_to_spans(is_duplicate, offsets)
        )
        starts = runs.field("start").to_numpy()
        ends = runs.field("end").to_numpy()
        null_digests = pa.nulls(len(runs), pa.binary())
        yield _to_document_spans(
            rows,
            arrays.parent_indices(run_offsets),
            starts,
            ends + window_words - 1,
            null_digests,
        )

        unresolved = np.flatnonzero(
            ~is_duplicate & rows["salted"].to_numpy(zero_copy_only=False)[row_indices]
        )
        starts = unresolved - offsets[row_indices[unresolved]]
        digests = _hash_windows(words, windows[unresolved], window_words)
        yield _to_document_spans(
            rows, row_indices[unresolved], starts, starts + window_words, digests
        )


def _deduplicate_super_kmers(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Drop the extra super-k-mers produced by duplicate input rows. ``rows`` must be sorted."""
    return rows.filter(
        arrays.run_start_mask(*(rows[name].to_numpy() for name in _POSITION_COLUMNS))
    )


def _with_sort_group(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add a ``unit`` key for rows to be sorted together: a whole bucket, or one row if salted."""
    salted = rows["salted"].to_numpy(zero_copy_only=False)
    group_keys = rows["bucket"].to_numpy() ^ (salted * np.arange(len(rows)))
    return rows.append_column("unit", pa.array(group_keys))


def _duplicate_window_mask(word_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag the windows (rows of ``word_ids``) that also occur in a document with a smaller id."""
    window_keys = word_ids.view(f"S{word_ids.itemsize * word_ids.shape[1]}").ravel()
    order = np.argsort(window_keys, kind="stable")
    is_run_start = arrays.run_start_mask(window_keys[order])
    sorted_ids = doc_ids[order]
    min_ids = np.minimum.reduceat(sorted_ids, np.flatnonzero(is_run_start))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = sorted_ids > min_ids[np.cumsum(is_run_start) - 1]
    return is_duplicate


def _hash_windows(words: Words, windows: np.ndarray, window_words: int) -> pa.Array:
    if not len(windows):
        return pa.nulls(0, pa.binary())
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    spans = zip(
        offsets[windows].tolist(), offsets[windows + window_words].tolist(), strict=True
    )
    text_bytes = data.tobytes()
    return pa.array(
        [hashlib.sha256(text_bytes[start:end]).digest()[:16] for start, end in spans]
    )


def _to_document_spans(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: pa.Array,
) -> pa.RecordBatch:
    """Convert spans from super-k-mer offsets to document offsets."""
    offsets = rows["start"].to_numpy()[row_indices]
    doc_keys = {name: rows[name].take(row_indices) for name in ("doc_id", "version")}
    return pa.record_batch(
        {
            **doc_keys,
            "start": starts + offsets,
            "end": ends + offsets,
            "digest": digests,
        }
    )


def _remove_spans(tasks: pa.Array) -> pa.Array:
    words = Words(tasks.field("text"))
    spans, span_offsets = arrays.flatten_lists(tasks.field("spans"))
    word_offsets = words.bounds[arrays.parent_indices(span_offsets)]
    starts, ends = (
        spans.field(name).to_numpy() + word_offsets for name in ("start", "end")
    )
    is_removed = arrays.spans_to_mask(starts, ends, len(words))
    remaining_words = words.values.filter(~is_removed).view(pa.string())
    remaining_offsets = arrays.lengths_to_offsets(~is_removed)[words.bounds]
    return arrays.records(
        n_words=words.counts(),
        n_removed=words.counts() - np.diff(remaining_offsets),
        kept_text=pc.binary_join(
            arrays.to_list_array(remaining_words, remaining_offsets), " "
        ),
        removed_spans=arrays.mask_to_spans(is_removed, words.bounds),
    )
