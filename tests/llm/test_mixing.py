import random
from collections import Counter

import numpy as np
import pytest

from gapscope.llm.mixing import (
    BALANCED_TARGETS,
    FixedWeights,
    TemperatureWeights,
    sample_mixture,
    plan_mixture,
)
from gapscope.llm.topics import tag_topics
from tests.llm.corpora import sort_rows, table

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = {
    "topic": FixedWeights({"news": 1, "law": 1}),
    "lang": FixedWeights({"en": 0.6, "de": 0.3, None: 0.1}),
    "source": FixedWeights({"web": 0.4, "books": 0.35}, others=0.25),
}


def make_profiles(n_docs=6000):
    """Generate document profiles whose language depends on the source, so the targets interact."""
    rng, rows = random.Random(2), []
    for doc_id in range(n_docs):
        source = rng.choices(["web", "books", "mail", None], [6, 2, 1, 1])[0]
        lang = rng.choices(
            ["en", "de", None], [8, 1, 1] if source == "web" else [3, 6, 1]
        )[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice(["news", "news", "law"]),
                rng.randint(50, 150),
            )
        )
    return rows


def shares(rows, group_column, weight_column):
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_column]] += row[weight_column] * row.n_tokens
    return {value: n / token_counts.total() for value, n in token_counts.items()}


def test_all_marginals_match_targets_simultaneously(spark):
    rows = plan_mixture(
        table(spark, make_profiles(), PROFILES_SCHEMA), TARGETS, token_fraction=0.4
    ).collect()
    for weight_column, tolerance in (("probability", 1e-6), ("copies", 0.03)):
        assert shares(rows, "topic", weight_column) == pytest.approx(
            {"news": 0.5, "law": 0.5}, abs=tolerance
        )
        assert shares(rows, "lang", weight_column) == pytest.approx(
            TARGETS["lang"].weights, abs=tolerance
        )
        source_shares = shares(rows, "source", weight_column)
        assert [source_shares["web"], source_shares["books"]] == pytest.approx(
            [0.4, 0.35], abs=tolerance
        )
        sampled_tokens = sum(row[weight_column] * row.n_tokens for row in rows)
        assert sampled_tokens / sum(row.n_tokens for row in rows) == pytest.approx(
            0.4, abs=tolerance
        )
    assert {row.copies for row in rows} == {0, 1}
    assert {row.source_target for row in rows if row.source is None} == {0.25}


def test_sampling_rates_match_reference_raking_and_allow_oversampling(spark):
    token_counts = np.array([[900.0, 100.0], [200.0, 300.0]])
    profiles = [
        (2 * s + n, "ab"[s], "xy"[n], "", int(token_counts[s, n]))
        for s in (0, 1)
        for n in (0, 1)
    ]
    targets = {"source": FixedWeights({"a": 1, "b": 3}), "lang": TemperatureWeights(0)}
    plan_df = plan_mixture(
        table(spark, profiles, PROFILES_SCHEMA), targets, 2.0, max_epochs=100
    )

    fitted = token_counts.copy()
    for _ in range(200):
        fitted *= np.array([[750], [2250]]) / fitted.sum(1, keepdims=True)
        fitted *= 1500 / fitted.sum(0)
    rows = plan_df.orderBy("doc_id").collect()
    assert [row.probability for row in rows] == pytest.approx(
        (fitted / token_counts).ravel(), rel=1e-6
    )
    assert all(abs(row.copies - row.probability) < 1 for row in rows)
    assert sample_mixture(plan_df).count() == sum(row.copies for row in rows)


def test_small_source_is_fully_sampled_and_missing_source_weight_is_redistributed(
    spark,
):
    profiles = [
        (1, "big", "", "", 990),
        (2, "tiny", "", "", 10),
        (3, "unwanted", "", "", 1000),
    ]
    profiles += [(None, "big", None, None, None), (5, "big", "", "", -7)]
    targets = {"source": FixedWeights({"big": 1, "tiny": 1, "absent": 8})}
    rows = plan_mixture(table(spark, profiles, PROFILES_SCHEMA), targets).collect()
    rates = {row.source: row.probability for row in rows}
    assert rates == pytest.approx({"big": 500 / 990, "tiny": 1, "unwanted": 0})


@pytest.mark.parametrize("n_sources", [200, 1000])
def test_equal_sources_get_equal_rates_regardless_of_cardinality(spark, n_sources):
    profiles = [(n, f"site{n}", "en", "news", 100) for n in range(n_sources)]
    rows = plan_mixture(
        table(spark, profiles, PROFILES_SCHEMA), BALANCED_TARGETS
    ).collect()
    rates = [row.probability for row in rows]
    assert len(rates) == n_sources
    assert [min(rates), np.mean(rates), max(rates)] == pytest.approx([0.5] * 3)


def test_high_cardinality_sources_each_match_their_temperature_target(spark):
    sources = [None, *(f"site{n}" for n in range(399))]
    rng = random.Random(3)
    profiles = [
        (2 * n + lang_index, source, lang, "news", (400 + n) * rng.randint(8, 12))
        for n, source in enumerate(sources)
        for lang_index, lang in enumerate(["en", None])
    ]
    rows = plan_mixture(
        table(spark, profiles, PROFILES_SCHEMA), BALANCED_TARGETS
    ).collect()
    for column, target in BALANCED_TARGETS.items():
        token_counts = Counter()
        for row in rows:
            token_counts[row[column]] += row.n_tokens
        total = sum(n**target.exponent for n in token_counts.values())
        expected = {
            value: n**target.exponent / total for value, n in token_counts.items()
        }
        assert {row[column]: row[f"{column}_target"] for row in rows} == pytest.approx(
            expected
        )
        assert shares(rows, column, "probability") == pytest.approx(expected)


def test_sparse_cells_get_same_plan_with_broadcast_and_shuffle_joins(
    spark, settings, monkeypatch
):
    names = [None, *map(str, range(149))]
    profiles = [(n, name, name, name, 100 + n) for n, name in enumerate(names)]
    targets = dict.fromkeys(BALANCED_TARGETS, TemperatureWeights(0))
    broadcast_rows = plan_mixture(
        table(spark, profiles, PROFILES_SCHEMA, 1), targets
    ).collect()
    assert shares(broadcast_rows, "lang", "probability") == pytest.approx(
        dict.fromkeys(names, 1 / 150)
    )

    monkeypatch.setattr("gapscope.functions.frames.BROADCAST_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffle_rows = plan_mixture(
        table(spark, profiles, PROFILES_SCHEMA, 7), targets
    ).collect()
    assert sorted(shuffle_rows) == sorted(broadcast_rows)


def test_unlisted_values_are_pooled_and_sampling_is_independent_of_partitioning(spark):
    targets = {"source": FixedWeights({"web": 1}, others=1)}
    plans = [
        plan_mixture(
            table(spark, make_profiles(500), PROFILES_SCHEMA, n), targets
        ).collect()
        for n in (1, 7)
    ]
    assert sort_rows(plans[0]) == sort_rows(plans[1])
    assert shares(plans[0], "source", "probability")["web"] == pytest.approx(0.5)


def test_assigns_topic_with_most_keyword_matches(spark):
    texts = ["Patient: new DOSE, by license.", "server invoice", "plain words", None]
    rows = tag_topics(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [(row.topic, row.n_tokens) for row in rows] == [
        ("health", 8),
        ("computing", 2),
        ("general", 2),
        ("general", 0),
    ]
