"""Encodes texts as sets of shingle tokens, sorted in one global order with rare shingles first.

A token is a shingle's frequency level followed by 58 bits of its hash. Any global order produces
the same matches; this one keeps boilerplate and stock phrases out of the prefixes used for
candidate generation. Shingles observed to recur sort last, by count. The rest are ordered by word
length as a proxy for frequency, because short words are more common.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.llm import arrays
from gapscope.llm.words import Words, hash_ngrams

_HASH_BITS = 58
# Levels are stored per hash slot, so the lookup table has a fixed size regardless of the corpus.
_SLOT_BITS = 23
_LONG_WORD_BYTES = 8
_MAX_LEVEL = 31
_MIN_OCCURRENCES = 4
_COUNTING_BYTES = 16 * 2**20


class ShingleSetEncoder:
    """Encodes batches of texts as token sets. The constructor counts shingles in ``texts.text``."""

    def __init__(self, texts: DataFrame, shingle_words: int):
        count_fn = partial(_count_recurring_shingles, shingle_words)
        partial_counts = texts.select("text").mapInArrow(count_fn, "slot int, n long")
        totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n"))
        level = F.least(
            _LONG_WORD_BYTES + F.floor(F.log2("n")), F.lit(_MAX_LEVEL)
        ).cast("byte")
        recurring = totals.filter(F.col("n") >= _MIN_OCCURRENCES)
        slot_levels = recurring.select("slot", level.alias("level")).toArrow()
        levels = np.zeros(2**_SLOT_BITS, np.int8)
        levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
        self._levels = texts.sparkSession.sparkContext.broadcast(levels)
        self._shingle_words = shingle_words

    def __call__(self, texts: pa.Array) -> pa.Array:
        hashes, mean_word_bytes, offsets = _hash_shingles(texts, self._shingle_words)
        levels = self._levels.value.take(hashes >> (_HASH_BITS - _SLOT_BITS))
        tokens = (
            np.maximum(levels, _LONG_WORD_BYTES - mean_word_bytes) << _HASH_BITS
            | hashes
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            tokens[start:end].sort()
        distinct_mask = arrays.run_start_mask(tokens, arrays.parent_indices(offsets))
        return arrays.to_list_array(
            tokens[distinct_mask], arrays.lengths_to_offsets(distinct_mask)[offsets]
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's hash and mean word length, plus the offsets of each text's shingles.

    Only ASCII letters are lower-cased. A non-empty text shorter than a shingle yields one shingle.
    """
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts(), shingle_words)
    counts = words.counts() - widths + (widths > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    widths = np.repeat(widths, counts)
    hashes = hash_ngrams(words.hashes(), starts, widths) >> np.uint64(64 - _HASH_BITS)
    _, offsets = arrays.flatten_bytes(words.values)
    mean_word_bytes = (offsets[starts + widths] - offsets[starts]) // widths
    return hashes.view(np.int64), mean_word_bytes, arrays.lengths_to_offsets(counts)


def _count_recurring_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-slot counts of the shingles that recur within a batch of a few thousand texts."""
    for batch in arrays.iter_slices(batches, _COUNTING_BYTES):
        hash_chunks = [
            _hash_shingles(chunk, shingle_words)[0]
            for chunk in arrays.iter_slices([batch["text"]])
        ]
        hashes = np.sort(np.concatenate(hash_chunks))
        duplicate_slots = hashes[~arrays.run_start_mask(hashes)] >> (
            _HASH_BITS - _SLOT_BITS
        )
        slots, counts = np.unique(duplicate_slots.astype(np.int32), return_counts=True)
        yield pa.record_batch({"slot": slots, "n": counts + 1})
