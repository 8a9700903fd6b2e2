"""Queries that run each operator with production settings on a full table in a corpus folder.

Texts and token lists are reported as digests, so that two runs can be compared cheaply.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm import arrays, bpe
from gapscope.llm.identifiers import BASE_KINDS
from gapscope.llm.jaccard_join import jaccard_groups
from gapscope.llm.mixing import BALANCED_TARGETS, plan_mixture
from gapscope.llm.personal_data import (
    IDENTIFIER_KIND,
    SECRET_KIND,
    find_personal_data,
    filter_spans_by_kind,
)
from gapscope.llm.repetition import apply_quality_rules
from gapscope.llm.sharding import balance_shards, shard_index
from gapscope.llm.style_tree import extract_main_text
from gapscope.llm.substring_dedup import remove_repeated_passages
from gapscope.llm.tables import (
    is_held_out,
    read_documents,
    read_pages,
    read_training_labels,
    read_vocabulary,
)
from gapscope.llm.topics import tag_topics
from gapscope.llm.toxicity import fit_toxicity, score_toxicity
from gapscope.sources.scratch import new_scratch_path, materialize_to_parquet

NUM_SHARDS = 16


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    ranks = read_vocabulary()
    decoded = bpe.decode(bpe.encode(read_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        arrays.map_batches(_hash_id_lists, F.col("token_ids"), "string").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a 50% token budget."""
    tagged = tag_topics(read_documents(spark, folder))
    profiles = materialize_to_parquet(
        tagged.select("doc_id", "source", "lang", "topic", "n_tokens"), "profiles"
    )
    return plan_mixture(profiles, BALANCED_TARGETS).withColumn(
        "selected", F.col("copies") > 0
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return word counts and output digests."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third's labels."""
    docs = read_documents(spark, folder)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        *("score", "predicted", "toxic_log_likelihood", "ordinary_log_likelihood"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page."""
    return extract_main_text(read_pages(spark, folder)).select(
        "page_id", "url", "text", "n_chars"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group and link count at 85% Jaccard similarity of 4-word shingles."""
    return jaccard_groups(
        read_documents(spark, folder), shingle_words=4, similarity=0.85
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 byte-balanced shards and a ``slot`` within that shard.

    ``grown_shard`` is null: after adding a shard, a document's assignment depends on all others.
    """
    docs = read_documents(spark, folder)
    slot_map = balance_shards(docs, new_scratch_path(spark, "slot-maps"), NUM_SHARDS)
    return shard_index(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics and quality filter flags."""
    return apply_quality_rules(read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "covered_fraction", "longest_repeat"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and digest of format-verifiable PII spans, plus all spans."""
    spans = F.col("spans")

    def format_spans(kinds: tuple[str, ...]) -> Column:
        return F.array_join(
            F.transform(filter_spans_by_kind(spans, kinds), _format_span), ","
        )

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_spans_by_kind(spans, (k,))).cast("long").alias(f"n_{k}")
            for k in BASE_KINDS
        ],
        F.sha2(format_spans(BASE_KINDS), 256).alias("base_sha256"),
        format_spans((*BASE_KINDS, IDENTIFIER_KIND, SECRET_KIND)).alias("spans"),
    )


def _format_span(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"], span["end"])


def _hash_id_lists(id_lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each list, serialized as little-endian unsigned 32-bit integers."""
    values, offsets = arrays.flatten_lists(id_lists)
    ids = values.to_numpy().astype("<u4")
    spans = zip(offsets[:-1], offsets[1:], strict=True)
    return pa.array(
        [hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans]
    )
