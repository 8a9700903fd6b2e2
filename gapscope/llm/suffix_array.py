"""Batched suffix array construction by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from gapscope.llm.arrays import run_start_mask, parent_indices


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array.

    Each LCP entry compares a suffix with its predecessor in sorted order. The last symbol must be
    unique. Suffixes are excluded from further sorting once their rank is unique, so typical prose
    is almost fully sorted after two doublings.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size, np.int32)
    # Indices into ``order`` that are still tied, and the sort keys for the next round.
    tied, keys = np.arange(size), symbols
    ranks_by_level = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        prefix_length = 2 ** len(ranks_by_level)
        ranks_by_level.append(rank)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            rank[order[tied]].astype(np.int64) * size
            + rank[order[tied] + prefix_length]
        )

    lcp = np.zeros(size, np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level[:-1]))):
        ranks_match = rank[order[:-1] + lcp[1:]] == rank[order[1:] + lcp[1:]]
        lcp[1:] += ranks_match * 2**level
    return order, lcp


def longest_repeat_lengths(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest substring at each position that repeats in its sequence.

    This is the depth of the innermost LCP interval containing the suffix at that position.
    """
    # Give each sequence a disjoint alphabet and its own sentinel so matches cannot cross sequences.
    parent_ids = parent_indices(offsets)
    seq_ids = np.arange(len(offsets) - 1)
    stride = int(symbols.max(initial=0)) + 2
    encoded = np.insert(
        parent_ids * stride + symbols + 1, offsets[1:], seq_ids * stride
    )
    order, lcp = build_suffix_array(encoded)
    depths = np.empty(len(encoded), np.int64)
    depths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return depths[np.arange(len(symbols)) + parent_ids]
