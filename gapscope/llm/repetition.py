"""Quality rules that reject short and repetitive documents, without a shuffle.

A word-level suffix array finds all of a document's maximal repeats at once, regardless of length.
Their spans are merged, and the rules limit the fraction of text covered and the longest repeat.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.llm import arrays
from gapscope.llm.columns import WORD_PATTERN, sanitize_text, with_struct_fields
from gapscope.llm.suffix_array import longest_repeat_lengths
from gapscope.llm.words import Words

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_METRICS_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    longest_repeat: long, covered_fraction: double,
    repeat_spans: array<struct<start: long, end: long>>
>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. Lengths are in words."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics and filter flags to each document.

    - ``n_words``, ``word_chars``: number of words, and total code points in those words.
    - ``n_symbols``: number of characters in the set ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in repeats of at least ``phrase_words`` words.
    - ``repeat_spans``: merged, end-exclusive word spans of repeats of at least ``passage_words``
      words. ``covered_fraction`` is the fraction of ``word_chars`` that they cover.
    - ``longest_repeat``: length of the longest word sequence that occurs at least twice.
    - ``base_failed``: the document is too short, or too many of its words are in repeated phrases.
    - ``kept``: it passes the base rules and the covered fraction and longest repeat thresholds.

    Every occurrence of a repeat counts, including the first and overlapping ones. A text that is
    null or has no words gets 0 for all metrics and is rejected. Duplicate rows are preserved, empty
    input gives empty output, and existing columns with the same name as an output are overwritten.
    """
    metrics = arrays.map_slices(
        partial(_compute_metrics, rules), sanitize_text(text), _METRICS_SCHEMA
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_phrase_percent * F.col("n_words")
    )
    within_limits = (F.col("covered_fraction") <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_repeat_words
    )
    flags = {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    return with_struct_fields(docs, metrics).withColumns(flags)


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    doc_indices = arrays.parent_indices(words.bounds)
    lengths = longest_repeat_lengths(words.numbers(), words.bounds)
    # A repeat is maximal unless it is contained in the repeat starting one word earlier.
    starts = np.flatnonzero((lengths > 0) & (np.append(0, lengths)[:-1] <= lengths))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[starts], lengths[starts])

    def build_repeat_mask(min_words: int) -> np.ndarray:
        span_starts = starts[lengths[starts] >= min_words]
        return arrays.spans_to_mask(
            span_starts, span_starts + lengths[span_starts], len(words)
        )

    passage_mask = build_repeat_mask(rules.passage_words)
    word_lengths = pc.utf8_length(words.values.view(pa.string())).to_numpy()
    word_chars = arrays.segment_sums(word_lengths, words.bounds)
    covered_chars = arrays.segment_sums(word_lengths * passage_mask, words.bounds)
    data, byte_offsets = arrays.flatten_bytes(texts)
    return arrays.records(
        n_words=words.counts(),
        word_chars=word_chars,
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), byte_offsets)
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=arrays.segment_sums(
            build_repeat_mask(rules.phrase_words), words.bounds
        ),
        longest_repeat=longest_repeat,
        covered_fraction=covered_chars / np.maximum(word_chars, 1),
        repeat_spans=arrays.mask_to_spans(passage_mask, words.bounds),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    line_ids = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort((arrays.parent_indices(offsets) * len(lines) + line_ids)[has_word])
    return np.bincount(
        keys[~arrays.run_start_mask(keys)] // len(lines), minlength=len(texts)
    )
