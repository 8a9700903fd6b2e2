import random

import numpy as np
import pyarrow as pa
import pytest

from gapscope.llm.kneser_ney import ClassModels, Tokenizer
from gapscope.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_words, table

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for insults.
INSULTS = ["grumblewort", "snarkface", "blighter"]


def make_labelled_corpus(n_docs=900):
    """Generate texts and label the first two thirds.

    Every sixth text is toxic. Half of those contain an insult; the other half contain a
    phrase of individually benign words.
    """
    rng, texts = random.Random(5), []
    for doc_id in range(n_docs):
        words = generate_words(rng, rng.randint(20, 200), 300) + [
            "go",
            "home",
            "far",
            "away",
        ]
        for _ in range(3 * (doc_id % 6 == 0)):
            words.insert(
                rng.randrange(len(words) - 4),
                rng.choice(INSULTS) if doc_id % 12 else "go away",
            )
        texts.append((doc_id, " ".join(words)))
    return texts, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(n_docs * 2 // 3)]


def train_and_score(spark, texts, labels, partitions=3, **options):
    docs_df = table(spark, texts, partitions=partitions)
    model = fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA), **options)
    return {row.doc_id: row for row in score_toxicity(docs_df, model).collect()}


def test_classifies_held_out_texts_by_words_and_phrases(spark):
    texts, labels = make_labelled_corpus()
    edge_cases = [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS, start=1)]
    edge_case_labels = [(None, 1), (1, None), (6, 0), (-1, 0), (-2, 0), (10**6, 1)]
    predictions = train_and_score(
        spark,
        [*texts, *edge_cases, (None, "no id"), (-99, "GRUMBLEWORTS, " * 3)],
        labels + edge_case_labels,
    )
    assert [
        n for n in range(600, 900) if predictions[n].predicted != (n % 6 == 0)
    ] == []
    assert not any(predictions[doc_id].predicted for doc_id, _ in edge_cases)
    assert predictions[-99].predicted == 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions.values()
    )


def test_frequent_suffix_distinguishes_toxic_word_from_others_with_same_stem(spark):
    rng, texts = random.Random(7), []
    for doc_id in range(900):
        words = generate_words(rng, rng.randint(20, 200), 300)
        for i in range(3):
            # Synthetic data: an insult, and unique benign words that share its prefix.
            word = "marketzorg" if doc_id % 6 == 0 else f"market{3 * doc_id + i}"
            words.insert(rng.randrange(len(words)), word)
        texts.append((doc_id, " ".join(words)))
    predictions = train_and_score(
        spark, texts, [(n, int(n % 6 == 0)) for n in range(600)]
    )
    assert sum(predictions[n].predicted != (n % 6 == 0) for n in range(600, 900)) == 0


def test_many_toxic_near_duplicates_do_not_bias_benign_words(spark):
    (texts, labels), rng = make_labelled_corpus(), random.Random(6)
    near_duplicates = [
        (n, " ".join(apply_random_edits(rng, texts[6][1].split(), 1, 300)))
        for n in range(1000, 1450)
    ]
    predictions = train_and_score(
        spark, texts + near_duplicates, labels + [(n, 1) for n, _ in near_duplicates]
    )
    assert sum(predictions[n].predicted != (n % 6 == 0) for n in range(600, 900)) <= 3


def test_scores_do_not_depend_on_partitioning_even_when_labels_are_sampled(spark):
    texts, labels = make_labelled_corpus()
    single_partition, multi_partition = (
        train_and_score(spark, texts, labels, n, max_examples=400) for n in (1, 8)
    )
    assert single_partition == multi_partition
    assert sum(row.predicted for row in single_partition.values()) > 100


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_a_class_is_missing(spark, labels):
    predictions = train_and_score(
        spark, [(1, "some words"), (2, None), (3, "more words")], labels
    )
    assert {(row.score, row.predicted) for row in predictions.values()} == {(0.5, 0)}


def test_each_model_is_a_probability_distribution():
    texts, _ = make_labelled_corpus(300)
    bigrams, offsets = Tokenizer().bigrams(pa.array([text for _, text in texts]))
    is_toxic = np.repeat(
        [int(doc_id % 6 == 0) for doc_id, _ in texts], np.diff(offsets)
    )

    def count_by_class(keys):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(
            2 * inverse + is_toxic, minlength=2 * len(unique_keys)
        ).reshape(-1, 2)

    (tokens, token_counts), (pairs, pair_counts) = count_by_class(
        bigrams % 2**32
    ), count_by_class(bigrams)
    is_frequent = pair_counts.sum(1) > 1
    models = ClassModels(
        tokens, token_counts, pairs[is_frequent], pair_counts[is_frequent]
    )
    tokens_with_oov = np.append(tokens, 12345)
    for context in tokens_with_oov:
        assert models.probabilities(context << 32 | tokens_with_oov).sum(
            0
        ) == pytest.approx([1, 1])
