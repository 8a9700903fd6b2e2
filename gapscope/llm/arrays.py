"""Helpers for processing Arrow batches as NumPy arrays in size-limited slices.

Ragged sequences are stored as one flat array plus ``offsets``: sequence ``i`` runs from
``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input slice.
SLICE_BYTES = 2**20
BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(batches: Iterable, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Split Arrow arrays or batches into slices of at most ``max_bytes``, or one row if larger."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            mid = len(batch) // 2
            yield from iter_slices([batch[:mid], batch[mid:]], max_bytes)
        elif len(batch):
            yield batch


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a column in size-limited slices. It must return one result per value.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured: several
    copies of each batch are held off-heap, and Spark's default assumes narrow rows.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_slices(batches))

    return F.arrow_udf(apply, return_type)(column)


def map_batches(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Like ``map_slices``, but multiple UDF columns can share one Python worker.

    The trade-off is that the results for a whole batch are held in memory at once.
    """

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_slices([batch])])

    return F.arrow_udf(apply, return_type)(column)


def iter_group_aligned_slices(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches sorted by ``key``, keeping all rows with the same key in one slice."""
    pending: list[pa.RecordBatch] = []
    for batch in iter_slices(batches):
        keys = batch[key].to_numpy()
        key_changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(key_changes):
            split_index = int(key_changes[-1]) + 1
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending, batch = [], batch[split_index:]
        elif pending and pending[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets into a flat array."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask covering the union of half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each sequence's runs of true values to a list of ``[start, end)`` spans."""
    indices = np.flatnonzero(mask)
    parents = np.searchsorted(offsets, indices, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(parents, indices - np.arange(len(indices)))
    )
    span_starts = indices[run_starts] - offsets[parents[run_starts]]
    spans = records(
        start=span_starts, end=span_starts + np.diff(run_starts, append=len(indices))
    )
    return to_list_array(
        spans, np.searchsorted(parents[run_starts], np.arange(len(offsets)))
    )
