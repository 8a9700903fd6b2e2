import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscope.llm.arrays import lengths_to_offsets
from gapscope.llm.repetition import QualityRules, apply_quality_rules
from gapscope.llm.suffix_array import longest_repeat_lengths
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table, split_words

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def find_repeated_positions(words, size):
    ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated = len(find_repeated_positions(words, 3))
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4))
def test_repeat_lengths_match_brute_force(sequences):
    def compute_repeat_length(seq, i):
        other_starts = [j for j in range(len(seq)) if j != i]
        lengths = range(len(seq) - i + 1)
        return max(
            (
                n
                for n in lengths
                for j in other_starts
                if seq[i : i + n] == seq[j : j + n]
            ),
            default=0,
        )

    symbols = np.array(sum(sequences, []), np.int32)
    actual = longest_repeat_lengths(
        symbols, lengths_to_offsets(np.array(list(map(len, sequences))))
    )
    assert actual.tolist() == [
        compute_repeat_length(seq, i) for seq in sequences for i in range(len(seq))
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na\r\nb <#>",
        "spam " * 200_000,
        "a b c",
        "a b c",
    ]
    for _ in range(200):
        words = generate_words(rng, rng.randrange(150), rng.choice([2, 6, 50]))
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", "é* "]) for word in words)
        )
    rules = QualityRules(passage_words=5)
    for row in apply_quality_rules(table(spark, enumerate(texts)), rules).collect():
        assert [row[name] for name in BASE_METRIC_COLUMNS] == compute_base_metrics(
            row.text
        )
        words = split_words(row.text)
        covered_positions = find_repeated_positions(words, 5)
        assert {
            i for span in row.repeat_spans for i in range(*span)
        } == covered_positions
        covered_chars = sum(len(words[i]) for i in covered_positions)
        assert row.covered_fraction == covered_chars / max(row.word_chars, 1)


def test_quality_rules_at_threshold_boundaries(spark):
    def make_text(n_words, n_repeated):
        words = [f"{n:05}" for n in range(n_words - n_repeated)]
        return " ".join(words + words[:n_repeated])

    cases = [
        (49, 0),
        (50, 0),
        (100, 15),
        (100, 16),
        (2000, 200),
        (2000, 201),
        (50, 9),
        (100, 26),
    ]
    result_df = apply_quality_rules(
        table(spark, enumerate(make_text(*case) for case in cases))
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.longest_repeat for row in rows] == [
        n_repeated for _, n_repeated in cases
    ]
    assert [row.base_failed for row in rows] == [True, *[False] * 6, True]
    assert [row.kept for row in rows] == [
        False,
        True,
        True,
        False,
        True,
        False,
        True,
        False,
    ]
