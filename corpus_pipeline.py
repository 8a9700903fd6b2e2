"""Build a cleaned, mixed and tokenised training corpus from a directory of raw documents.

Each stage reads the previous stage's full output from Parquet on shared storage, so losing an
executor only recomputes part of one stage. Every stage processes texts without truncation, drops
columns outside the documents schema, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm import bpe
from gapscope.llm.jaccard_join import drop_near_duplicates
from gapscope.llm.mixing import BALANCED_TARGETS, sample_mixture, plan_mixture
from gapscope.llm.personal_data import find_personal_data, redact
from gapscope.llm.tables import (
    DOCUMENT_COLUMNS,
    read_documents,
    read_training_labels,
    read_vocabulary,
)
from gapscope.llm.topics import tag_topics
from gapscope.llm.toxicity import fit_toxicity, score_toxicity
from gapscope.sources.scratch import materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. If the labels do not cover both classes, nothing is dropped.
    """
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return score_toxicity(docs, model).filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Duplicates share at least 80% of their five-word shingles. Documents without words never match.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with placeholders and recompute ``n_chars``.

    Documents with no personal data or no text are unchanged.
    """
    redacted = redact(find_personal_data(docs))
    n_chars = F.when(F.size("spans") > 0, F.char_length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to half its tokens, balanced by source, language and topic.

    A null source or language is its own category. Rows are sampled without replacement.
    """
    return sample_mixture(plan_mixture(tag_topics(docs), BALANCED_TARGETS)).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids``, which round-trip through ``bpe.decode``.

    A null or empty text has no tokens.
    """
    encoded = bpe.encode(docs, read_vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
