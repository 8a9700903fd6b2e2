"""Exact set similarity join within one tile, using relations between sets to reduce work.

Both optimisations follow Wang, Qin, Lin, Zhang and Chang (VLDB 2017):

- A token's posting list is split into blocks by set size, each sorted by token position. A block
  scan stops at the first entry whose position is too late to reach the required overlap.
- A set's overlaps with all other sets are computed incrementally from the cached overlaps of a
  similar set, by adding and subtracting only the tokens in which the two differ.
"""

from typing import NamedTuple

import numpy as np

from gapscope.llm.arrays import run_start_mask, parent_indices, concat_ranges


class JaccardThreshold(NamedTuple):
    """A Jaccard similarity threshold, stored as a fraction to avoid rounding errors."""

    numerator: int
    denominator: int

    def overlap(self, size, other_size):
        """Return the minimum overlap needed for sets of these sizes to match."""
        return -(
            -self.numerator * (size + other_size) // (self.numerator + self.denominator)
        )

    def smallest_partner(self, size):
        """Return the minimum size of a set that can match a set of ``size`` tokens."""
        return -(-self.numerator * size // self.denominator)


class Tile:
    """An inverted index over sets sorted by ascending size, each with tokens in the global order.

    Only sets flagged as ``indexed`` can be returned as the smaller set of a pair.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        indexed: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self._bounds = offsets
        self._sizes = np.diff(offsets)
        self._threshold = threshold
        set_indices = parent_indices(offsets)
        token_order = np.argsort(tokens, kind="stable")
        is_run_start = run_start_mask(tokens[token_order])
        self._tokens = np.empty(len(tokens), np.int64)
        self._tokens[token_order] = np.cumsum(is_run_start) - 1
        self._holders = set_indices[token_order]
        self._holder_bounds = np.append(np.flatnonzero(is_run_start), len(tokens))
        self._index_prefixes(indexed)
        self._answers = np.empty((len(indexed), len(indexed)), np.int32)
        self._answered = np.zeros(len(indexed), bool)

    def partners(
        self, probe: int, positions: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the eligible sets that precede ``probe`` and match it.

        A set is included only if the first common token is at one of the probe's ``positions``.
        """
        prefix_len = int(positions.max()) + 1
        position_mask = np.zeros(prefix_len + 1, bool)
        position_mask[positions] = True
        candidates = np.flatnonzero(
            (position_mask[self._first_common(probe, prefix_len)] & eligible)[:probe]
        )
        if not len(candidates):
            return candidates
        min_overlap = self._threshold.overlap(
            self._sizes[probe], self._sizes[candidates]
        )
        return candidates[self._overlaps(probe)[candidates] >= min_overlap]

    def _index_prefixes(self, indexed: np.ndarray) -> None:
        sizes = self._sizes
        prefix_lengths = (sizes - self._threshold.overlap(sizes, sizes) + 1) * indexed
        set_indices = np.repeat(np.arange(len(sizes)), prefix_lengths)
        position = concat_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
        token = self._tokens[self._bounds[set_indices] + position]
        order = np.lexsort((position, sizes[set_indices], token))
        self._entry_set, position, token = (
            set_indices[order],
            position[order],
            token[order],
        )

        is_block_start = run_start_mask(token, sizes[self._entry_set])
        self._block_start = np.flatnonzero(is_block_start)
        self._block_size = sizes[self._entry_set[is_block_start]]
        self._token_blocks = np.searchsorted(
            token[is_block_start], np.arange(len(self._holder_bounds))
        )
        self._block_and_position = (np.cumsum(is_block_start) - 1) * sizes[
            -1
        ] + position

    def _first_common(self, probe: int, prefix_len: int) -> np.ndarray:
        """Return, for each set, the position in the probe of their first common token.

        The token must be early enough in both sets to allow a match; the default is ``prefix_len``.
        """
        size = self._sizes[probe]
        tokens = self._set(probe)[:prefix_len]
        n_blocks = self._token_blocks[tokens + 1] - self._token_blocks[tokens]
        blocks = concat_ranges(self._token_blocks[tokens], n_blocks)
        position = np.repeat(np.arange(prefix_len), n_blocks)
        other_size = self._block_size[blocks]
        min_overlap = self._threshold.overlap(size, other_size)
        can_match = (
            (min_overlap <= other_size)
            & (other_size <= size)
            & (min_overlap <= size - position)
        )

        max_keys = blocks * self._sizes[-1] + other_size - min_overlap
        starts = self._block_start[blocks[can_match]]
        lengths = (
            np.searchsorted(self._block_and_position, max_keys[can_match], "right")
            - starts
        )
        first_positions = np.full(len(self._sizes), prefix_len)
        candidates = self._entry_set[concat_ranges(starts, lengths)]
        np.minimum.at(
            first_positions, candidates, np.repeat(position[can_match], lengths)
        )
        return first_positions

    def _overlaps(self, probe: int) -> np.ndarray:
        """Compute the probe's overlap with every set, reusing the nearest cached set if cheaper."""
        tokens = self._set(probe)
        cached = np.flatnonzero(self._answered)
        distances = len(tokens) + self._sizes[cached] - 2 * self._answers[cached, probe]
        if distances.min(initial=len(tokens)) < len(tokens):
            nearest = cached[distances.argmin()]
            base_tokens = self._set(nearest)
            added = _sorted_difference(tokens, base_tokens)
            removed = _sorted_difference(base_tokens, tokens)
            overlaps = self._answers[nearest] + self._held(added) - self._held(removed)
        else:
            overlaps = self._held(tokens)
        self._answers[probe], self._answered[probe] = overlaps, True
        return overlaps

    def _held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        starts = self._holder_bounds[tokens]
        postings = self._holders[
            concat_ranges(starts, self._holder_bounds[tokens + 1] - starts)
        ]
        return np.bincount(postings, minlength=len(self._sizes))

    def _set(self, index: int) -> np.ndarray:
        return self._tokens[self._bounds[index] : self._bounds[index + 1]]


def _sorted_difference(tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
    """Return the ``tokens`` that are not in ``other_tokens``, given two sorted sets."""
    return tokens[
        other_tokens.take(np.searchsorted(other_tokens, tokens), mode="clip") != tokens
    ]
