"""Kneser-Ney bigram models for two text classes, with a shared backoff model.

Each class discounts its bigram counts and redistributes that mass to its continuation counts, which
are discounted in turn. All discounted mass is pooled into a shared Kneser-Ney model, the final
backoff for both classes. The discount is a constant plus a multiple of the count expected at the
other class's rate. N-grams that are rare or only moderately more frequent in one class are thus
predicted from shared counts alone, so incidental differences in language or topic do not separate
the classes.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gapscope.llm import arrays
from gapscope.llm.characters import (
    LETTER,
    NUMBER,
    build_char_class_table,
    to_code_points,
)
from gapscope.llm.words import hash_ngrams

SHARED_DISCOUNT = 0.75
CLASS_DISCOUNT = 2.0
MAX_EXPECTED_RATIO = 8.0
SUBWORD_LENGTH = 6

_BOUNDARY = 0
_TOKEN_BITS = 31


class Tokenizer:
    """Splits lowercased words into short subwords so that inflections of a stem share counts."""

    def __init__(self, subword_length: int = SUBWORD_LENGTH):
        self._in_word = np.isin(build_char_class_table(), [LETTER, NUMBER])
        self._piece_letters = subword_length

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bigrams of hashed subwords and each text's offsets into them.

        Each text is padded with a boundary token at both ends.
        """
        code_points, offsets = to_code_points(
            pc.utf8_lower(pc.binary_join_element_wise(texts, "", " "))
        )
        word_boundaries = np.flatnonzero(
            np.diff(self._in_word.take(code_points), prepend=False)
        )
        word_starts = word_boundaries[::2]
        word_ends = word_boundaries[1::2]
        n_subwords = -((word_starts - word_ends) // self._piece_letters)
        subword_idx = arrays.concat_ranges(np.zeros_like(n_subwords), n_subwords)
        starts = np.repeat(word_starts, n_subwords) + subword_idx * self._piece_letters
        lengths = np.minimum(
            np.repeat(word_ends, n_subwords) - starts, self._piece_letters
        )
        hashes = hash_ngrams(code_points, starts, lengths) >> np.uint64(
            64 - _TOKEN_BITS
        )
        tokens = hashes.astype(np.int64) ^ (subword_idx > 0)
        offsets = np.searchsorted(starts, offsets)

        contexts = np.insert(tokens, offsets[:-1], _BOUNDARY)
        next_tokens = np.insert(tokens, offsets[1:], _BOUNDARY)
        return contexts << 32 | next_tokens, offsets + np.arange(len(offsets))


class ClassModels:
    """Bigram models for both classes, built from count arrays with one column per class.

    ``bigrams`` may omit rare bigrams, whose full count then goes to the next lower order, as in
    revised Kneser pruning (Siivola et al., 2007).
    """

    def __init__(
        self,
        tokens: np.ndarray,
        token_counts: np.ndarray,
        bigrams: np.ndarray,
        bigram_counts: np.ndarray,
    ):
        self._tokens = pd.Index(tokens)
        context_idx, next_idx = self._parts(bigrams)
        in_vocab = (context_idx >= 0) & (next_idx >= 0)
        self._bigrams = pd.Index(bigrams[in_vocab])
        # Every table ends in a sentinel row of zero counts, selected when a lookup returns -1.
        context_idx = np.append(context_idx[in_vocab], -1)
        next_idx = np.append(next_idx[in_vocab], -1)
        token_freqs, bigram_freqs = (
            np.vstack([c, np.zeros(2)]) for c in (token_counts, bigram_counts[in_vocab])
        )
        class_totals = np.maximum(token_freqs.sum(0), 1)

        def sum_by_token(token_idx: np.ndarray, counts: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(token_freqs), *counts.shape[1:]))
            np.add.at(sums, token_idx, counts)
            return sums

        context_counts = np.maximum(
            token_freqs, sum_by_token(context_idx, bigram_freqs)
        )
        class_bigrams = _discount_counts(bigram_freqs, class_totals)
        continuations = token_freqs - sum_by_token(next_idx, class_bigrams)
        class_tokens = _discount_counts(continuations, class_totals)
        self._own_pair = class_bigrams / np.maximum(context_counts, 1)[context_idx]
        self._after_pair = 1 - sum_by_token(context_idx, self._own_pair)
        self._own_token = class_tokens / np.maximum(continuations.sum(0), 1)
        self._after_token = 1 - self._own_token.sum(0)

        shared_bigrams = np.maximum(
            (bigram_freqs - class_bigrams).sum(1) - SHARED_DISCOUNT, 0
        )
        shared_contexts = (
            context_counts - sum_by_token(context_idx, class_bigrams)
        ).sum(1)
        shared_tokens = (continuations - class_tokens).sum(1) - sum_by_token(
            next_idx, shared_bigrams
        )
        shared_tokens = np.maximum(shared_tokens, SHARED_DISCOUNT)
        self._shared_pair = shared_bigrams / np.maximum(shared_contexts, 1)[context_idx]
        self._after_shared_pair = 1 - sum_by_token(context_idx, self._shared_pair)
        self._shared_token = shared_tokens / shared_tokens.sum()

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(next token | context) per class. Out-of-vocabulary tokens share one entry."""
        (context_idx, next_idx), bigram_idx = self._parts(
            bigrams
        ), self._bigrams.get_indexer(bigrams)
        shared_probs = (
            self._after_shared_pair[context_idx] * self._shared_token[next_idx]
        )
        shared_probs += self._shared_pair[bigram_idx]
        backoff_probs = (
            self._own_token.take(next_idx, 0)
            + self._after_token * shared_probs[:, None]
        )
        return (
            self._own_pair.take(bigram_idx, 0)
            + self._after_pair.take(context_idx, 0) * backoff_probs
        )

    def log_likelihoods(self, bigrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log-likelihood per class."""
        return np.add.reduceat(np.log(self.probabilities(bigrams)), offsets[:-1])

    def _parts(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of each bigram's context and next token."""
        return tuple(
            self._tokens.get_indexer(hashes)
            for hashes in (bigrams >> 32, bigrams % 2**32)
        )


def _discount_counts(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Return the class-specific counts that remain after discounting."""
    expected_counts = ((counts + 1) / class_totals)[:, ::-1] * class_totals
    return np.maximum(counts - CLASS_DISCOUNT - MAX_EXPECTED_RATIO * expected_counts, 0)
