"""Vectorised word splitting, dictionary encoding and hashing for a batch of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from gapscope.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# Lookup tables of word bytes, excluding ASCII whitespace and ASCII non-alphanumerics respectively.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


class Words:
    """Flattened words of a batch of texts. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        data, text_offsets = flatten_bytes(texts)
        in_word = word_bytes.take(data)
        prev_in_word = np.append(False, in_word)
        prev_in_word[text_offsets] = False
        is_start = in_word & ~prev_in_word[:-1]
        word_data = data[in_word]
        self.values = to_binary_array(
            word_data, np.append(np.flatnonzero(is_start[in_word]), len(word_data))
        )
        self.bounds = np.searchsorted(np.flatnonzero(is_start), text_offsets)

    def __len__(self) -> int:
        return len(self.values)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def numbers(self) -> np.ndarray:
        """Return a dictionary-encoded ID for each word, comparable only within this batch."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, stable across batches."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices of the ``size``-word windows in each text, and per-text offsets."""
        counts = np.maximum(self.counts() - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive hash for each short n-gram of ``hashes``."""
    max_length = int(np.max(lengths, initial=0))
    factors = splitmix64(np.arange(1, max_length + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(factors):
        total += hashes.take(starts + offset, mode="clip") * (
            factor * np.less(offset, lengths)
        )
    return splitmix64(total)
