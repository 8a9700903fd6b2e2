"""Byte-level BPE encoding and decoding. Both are narrow transformations, with no shuffle.

Each slice of texts is pre-tokenised with a vectorised scan. The resulting pieces are deduplicated,
and BPE merges run only on those missing from the task's cache.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.llm import arrays
from gapscope.llm.columns import sanitize_text, with_struct_fields
from gapscope.llm.pair_merging import PairMerger, Ranks
from gapscope.llm.pretokenize import Pretokenizer


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a file with one Base64-encoded token and its rank per line."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}


def encode(docs: DataFrame, ranks: Ranks, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, each token's starting UTF-8 byte offset in the text.

    The offsets map any range of IDs back to its source bytes. There are no special tokens, and null
    or empty text produces no tokens. Duplicate rows are preserved, empty input produces an empty
    result, and existing columns with the output names are overwritten.
    """
    return_type = "struct<token_ids: array<int>, token_offsets: array<int>>"
    return with_struct_fields(
        docs, arrays.map_slices(_Encoder(ranks), sanitize_text(text_col), return_type)
    )


def decode(encoded: DataFrame, ranks: Ranks, ids_col: str = "token_ids") -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, which may contain partial characters.

    A null list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """
    return encoded.withColumn(
        "decoded", arrays.map_batches(_TokenByteTable(ranks), F.col(ids_col), "binary")
    )


class _TokenByteTable:
    """Lookup table that decodes token IDs by gathering their bytes from one flat array."""

    def __init__(self, ranks: Ranks):
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Reserve one extra ID at the end as a sentinel for out-of-range IDs.
        ids = range(max(id_to_token) + 2)
        self._known = np.array([n in id_to_token for n in ids])
        self._data, self._offsets = arrays.flatten_bytes(
            pa.array([id_to_token.get(n, b"") for n in ids])
        )
        self.lengths = np.diff(self._offsets)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        flat_ids, list_offsets = arrays.flatten_lists(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy()
        sentinel_id = len(self.lengths) - 1
        ids = np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
        lengths = self.lengths[ids]
        data = self._data[arrays.concat_ranges(self._offsets[ids], lengths)]
        decoded = arrays.to_binary_array(
            data, arrays.lengths_to_offsets(lengths)[list_offsets]
        )
        has_unknown_id = arrays.segment_sums(~self._known[ids], list_offsets) > 0
        return decoded.take(pa.array(np.arange(len(decoded)), mask=has_unknown_id))


class _Encoder:
    """Encode a slice of texts as token IDs and offsets. Each task has its own copy and cache."""

    def __init__(self, ranks: Ranks):
        self._pretokenizer = Pretokenizer()
        self._merger = PairMerger(ranks)
        self._token_lengths = _TokenByteTable(ranks).lengths

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = arrays.flatten_bytes(texts)
        starts = self._pretokenizer.piece_starts(texts)
        pieces = arrays.to_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()

        packed_ids = self._merger.packed_ids(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        counts = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        piece_indices = pieces.indices.to_numpy()
        token_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[piece_indices], counts[piece_indices]
        )
        ids = np.frombuffer(b"".join(packed_ids), np.int32)[token_indices]

        token_offsets = arrays.lengths_to_offsets(self._token_lengths[ids])[:-1]
        list_offsets = np.searchsorted(token_offsets, text_offsets)
        token_offsets -= np.repeat(text_offsets[:-1], np.diff(list_offsets))
        return arrays.records(
            token_ids=arrays.to_list_array(ids, list_offsets),
            token_offsets=arrays.to_list_array(
                token_offsets.astype(np.int32), list_offsets
            ),
        )
