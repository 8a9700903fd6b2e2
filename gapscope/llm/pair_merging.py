"""Encodes pre-tokenized pieces as token ids using byte pair encoding (BPE), with a cache.

Repeatedly merges the adjacent pair that forms the lowest-ranked token, leftmost first on ties,
until no pair forms a token. A piece that is already in the vocabulary maps directly to its token.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

Ranks = Mapping[bytes, int]

CACHE_BYTES = 64 * 2**20

_CACHE_ENTRY_BYTES = 120
_SHORT_BYTES = 32
_NO_MERGE_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Applies BPE merges to pieces and caches the results. The cache is cleared when full."""

    def __init__(self, ranks: Ranks, cache_bytes: int = CACHE_BYTES):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"The vocabulary is not byte-level: it lacks byte {missing[0]}"
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged_ids = np.array([*merges.values(), _NO_MERGE_RANK], np.int32)
        self._cache: dict[bytes, bytes] = {}
        self._room = self._cache_bytes = cache_bytes

    def packed_ids(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each piece's token ids as packed int32 bytes. Expects distinct pieces."""
        if self._room < 0:
            self._cache, self._room = {}, self._cache_bytes
        cache, by_length = self._cache, defaultdict(list)
        for piece in [piece for piece in pieces if piece not in cache]:
            self._room -= _CACHE_ENTRY_BYTES + 5 * len(piece)
            if piece in self._ranks:
                cache[piece] = np.int32(self._ranks[piece]).tobytes()
            elif len(piece) > _SHORT_BYTES:
                cache[piece] = np.array(self._merge_long(piece), np.int32).tobytes()
            else:
                by_length[len(piece)].append(piece)
        cache.update(self._merge_short(by_length))
        return [cache[piece] for piece in pieces]

    def _merge_short(
        self, by_length: Mapping[int, list[bytes]]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Merge short pieces in a batch, as rows of a matrix that loses one column per step."""
        max_length = max(by_length, default=0)
        pieces = np.empty(0, object)
        parts = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_pieces = by_length[width]
            byte_ids = self._byte_ids[np.frombuffer(b"".join(new_pieces), np.uint8)]
            parts = np.concatenate([parts.ravel(), byte_ids]).reshape(-1, width)
            pieces = np.concatenate([pieces, np.array(new_pieces, object)])

            pairs = parts[:, :-1].astype(np.int64) << 32 | parts[:, 1:]
            merge_ranks = np.full_like(parts, _NO_MERGE_RANK)
            pair_indices = self._pairs.get_indexer(pairs.ravel())
            merge_ranks[:, :-1] = self._merged_ids[pair_indices].reshape(pairs.shape)
            rows = np.arange(len(parts))
            best_cols = merge_ranks.argmin(axis=1)
            done = merge_ranks[rows, best_cols] == _NO_MERGE_RANK
            packed = parts[done].view(f"V{4 * width}").ravel().tolist()
            yield from zip(pieces[done], packed, strict=True)

            parts[rows, best_cols] = merge_ranks[rows, best_cols]
            parts = parts[~done[:, None] & (np.arange(width) != best_cols[:, None] + 1)]
            pieces = pieces[~done]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece of any length in near-linear time using a heap of candidate spans."""
        get_rank, size = self._ranks.get, len(piece)
        # The part starting at byte i ends at part_ends[i], which is 0 once it is merged away.
        part_ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if 0 <= start < end and (rank := get_rank(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = part_ends[start]
            if middle and part_ends[middle] == end:
                part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start], end)
                push_candidate(start, part_ends[end])
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(part_ends) if end
        ]
