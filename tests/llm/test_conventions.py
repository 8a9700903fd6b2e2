"""Contract tests for all operators: edge-case rows, empty tables and column name collisions."""

import pytest
from pyspark.sql import functions as F

from gapscope.llm import bpe
from gapscope.llm.fingerprints import fingerprint_documents
from gapscope.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from gapscope.llm.mixing import TemperatureWeights, plan_mixture
from gapscope.llm.personal_data import find_personal_data, redact
from gapscope.llm.repetition import apply_quality_rules
from gapscope.llm.sharding import assign_shards, balance_shards, shard_index
from gapscope.llm.style_tree import extract_main_text
from gapscope.llm.substring_dedup import remove_repeated_passages
from gapscope.llm.tables import read_vocabulary
from gapscope.llm.topics import tag_topics
from gapscope.llm.toxicity import fit_toxicity, score_toxicity
from gapscope.sources.scratch import new_scratch_path
from tests.llm.corpora import EDGE_CASE_TEXTS, table

INTERNAL_COLUMN_NAMES = [
    "_left",
    "_RIGHT",
    "_found",
    "_group",
    "_rate",
    "_hit",
    "digest",
    "doc",
    "a.b`c",
]
OUTPUT_COLUMN_NAMES = [
    "n_words",
    "SCORE",
    "spans",
    "size",
    "sketch",
    "copies",
    "token_ids",
    "n_chars",
]


def build_slot_map(docs):
    return balance_shards(docs, new_scratch_path(docs.sparkSession, "maps"), 4)


def make_labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))


OPERATORS = {
    "bpe": lambda docs: bpe.decode(
        bpe.encode(docs, read_vocabulary()), read_vocabulary()
    ),
    "mixing": lambda docs: plan_mixture(
        tag_topics(docs), {"topic": TemperatureWeights(0.5)}
    ),
    "substring_dedup": remove_repeated_passages,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, make_labels(docs))
    ),
    "style_tree": lambda docs: extract_main_text(docs, url="text", html="text"),
    "fingerprints": fingerprint_documents,
    "sharding": lambda docs: assign_shards(docs, build_slot_map(docs)),
    "repetition": apply_quality_rules,
    "personal_data": lambda docs: redact(find_personal_data(docs)),
}
NARROW_OPERATORS = {
    "jaccard_groups": jaccard_groups,
    "shard_index": lambda docs: shard_index(docs, build_slot_map(docs)),
}


@pytest.fixture
def odd_docs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "one"),
        (3, "one"),
        (3, "same id"),
    ]
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(99, 100).select(
        "id", F.unhex(F.lit("61FF2062C3")).cast("string")
    )
    extra_columns = [
        F.lit("mine").alias(name)
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    ]
    return table(spark, rows).union(invalid_utf8_df).select("*", *extra_columns)


@pytest.mark.parametrize("name", [*OPERATORS, *NARROW_OPERATORS])
def test_operator_preserves_row_count_and_extra_columns_on_edge_cases(odd_docs, name):
    result_df = (OPERATORS | NARROW_OPERATORS)[name](odd_docs)
    rows = result_df.drop("text").collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 5
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if name in OPERATORS:
        assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {
            "mine"
        }


def test_drop_near_duplicates_preserves_all_columns(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert (deduped_df.columns, deduped_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_TEXTS) + 3,
    )


@pytest.mark.parametrize("name", [*OPERATORS, *NARROW_OPERATORS])
def test_empty_input_returns_empty_result(spark, name):
    assert (OPERATORS | NARROW_OPERATORS)[name](table(spark, [])).collect() == []
