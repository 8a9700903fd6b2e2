import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapscope.llm import fingerprints as sketches
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table


def estimate_similarities(spark, pairs):
    df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    df = df.select(
        "n",
        sketches.compute_sketch("a").alias("a"),
        sketches.compute_sketch("b").alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    estimates = (
        sketches.estimate_jaccard(a, b),
        sketches.estimate_containment(a, b),
        sketches.estimate_distinct_count(a),
    )
    return [tuple(row) for row in df.orderBy("n").select(*estimates).collect()]


def test_estimates_for_small_sets_are_exact(spark):
    pairs = [("a b c d e f g", "B  c d e f g h i"), ("a b", "a b"), ("a b", "b a")]
    pairs += [(None, " "), ("a", "")]
    assert estimate_similarities(spark, pairs) == [
        (0.4, 2 / 3, 3),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_for_large_sets_are_unbiased(spark):
    word_lists = [generate_words(random.Random(seed), 4004) for seed in range(60)]
    estimates = np.array(
        estimate_similarities(
            spark,
            [(" ".join(words[:2004]), " ".join(words[1000:])) for words in word_lists],
        )
    )
    assert estimates.mean(0) == pytest.approx([0.25, 0.5, 2000], rel=0.06)
    assert np.abs(estimates[:, 0] - 0.25).max() < 0.15


def test_merged_sketches_of_overlapping_chunks_match_full_document_sketch(spark):
    words = generate_words(random.Random(1), 30_000)
    chunks = [
        (0, " ".join(words[start : start + 704])) for start in range(0, 30_000, 700)
    ]
    rows = [*chunks, (1, " ".join(words)), (None, None)]
    merged_df = sketches.merge_sketches(
        sketches.fingerprint_documents(table(spark, rows)), ["doc_id"]
    )
    sketch_by_id = dict(merged_df.collect())
    assert sketch_by_id[0] == sketch_by_id[1] == sorted(set(sketch_by_id[1]))
    assert (len(sketch_by_id[1]), sketch_by_id[None]) == (sketches.SKETCH_SIZE, [])


def test_fingerprint_round_trips_to_sketch_and_uses_no_python_udfs(spark):
    result_df = sketches.fingerprint_documents(
        table(spark, enumerate([*EDGE_CASE_TEXTS, "a b " * 9]))
    )
    for row in result_df.withColumn(
        "read", sketches.sketch_from_hex(F.col("fingerprint"))
    ).collect():
        assert row.read == row.sketch
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
