"""Exact Jaccard self-join on word shingles, returning connected components and link counts.

Document pairs are never materialized as rows. Each stage reduces the data without losing links:

1. Deduplicate identical texts.
2. Apply prefix filtering. Similar sets share several of their rarest tokens, so a set that shares
   too few with the rest of the corpus is pruned after shuffling only that prefix.
3. Compare the remaining sets in tiles (``set_blocks``), where ``set_join`` skips most comparisons.
4. Emit one spanning edge and one count per set from each tile, then compute connected components.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.frames import (
    broadcast_if_small,
    quoted_columns,
    alias_columns,
    coalesce_zero,
)
from gapscope.llm import arrays
from gapscope.llm.columns import (
    text_digest,
    unique_column_name,
    join_lookup,
    sanitize_text,
    with_struct_fields,
)
from gapscope.llm.set_blocks import all_links, resolve_components, spanning_links
from gapscope.llm.set_join import JaccardThreshold
from gapscope.llm.shingle_sets import ShingleSetEncoder
from gapscope.sources.scratch import materialize_to_parquet, written_for_now

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
SETS_PER_SLICE = 512

# Extend the minimum safe prefix by one token per this many, so the filter can require more matches.
_TOKENS_PER_EXTRA_MATCH = 25


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    slice_sets: int = SETS_PER_SLICE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``component_id`` is the smallest ID in the connected component, and ``n_links`` is the number of
    other rows linked directly, including duplicates. Text that is null or has no words is never
    linked. Rows with null IDs are linked normally, but ``component_id`` is null only if every ID in
    the component is null. ``slice_sets`` controls task size and does not affect the result. Other
    columns are ignored, and empty input produces empty output.
    """
    link_fn = partial(all_links, slice_sets=slice_sets)
    digests_df, linked_df = _match_similar_texts(
        docs.select(doc_id, text), shingle_words, similarity, link_fn
    )
    return digests_df.join(linked_df, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        coalesce_zero("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    slice_sets: int = SETS_PER_SLICE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep all unlinked rows and one row with the smallest ID per ``jaccard_groups`` component.

    Links are not counted, so cost stays linear in the size of a large near-duplicate group.

    Ties are broken by content, so exactly one copy of a duplicate row is kept. Rows without words
    are always kept. All columns are preserved, and empty input produces empty output.
    """
    link_fn = partial(spanning_links, slice_sets=slice_sets)
    digests_df, linked_df = _match_similar_texts(
        docs.select(doc_id, text), shingle_words, similarity, link_fn
    )
    group_col = unique_column_name(docs, "group")
    rank_col = unique_column_name(docs, "rank")
    digest = text_digest(sanitize_text(text))
    joined_df = join_lookup(
        docs, digest, broadcast_if_small(linked_df, linked_df.count()), group_col
    )
    is_canonical = F.col(group_col)["leads"] & F.col(group_col)[
        "component_id"
    ].eqNullSafe(F.col(doc_id))
    if digests_df.groupBy("digest", "doc_id").count().filter("count > 1").isEmpty():
        return joined_df.filter(F.isnull(group_col) | is_canonical).drop(group_col)

    # A second scan is needed only when rows have both the same ID and the same text.
    dedup_window = Window.partitionBy(digest).orderBy(
        F.md5(F.to_json(F.struct(*quoted_columns(docs))))
    )
    canonical_df = joined_df.filter(is_canonical).withColumn(
        rank_col, F.row_number().over(dedup_window)
    )
    unlinked_df = joined_df.filter(F.isnull(group_col)).drop(group_col)
    return unlinked_df.union(
        canonical_df.filter(F.col(rank_col) == 1).drop(group_col, rank_col)
    )


def _match_similar_texts(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    link_fn: Callable[[DataFrame, JaccardThreshold], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text ``digest`` and set ``size``, and each linked digest's component."""
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError("The similarity must be in (0, 1], and a shingle needs a word")
    threshold = JaccardThreshold(
        *Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
    )
    texts_df = docs.toDF("doc_id", "text").withColumn("text", sanitize_text("text"))
    encoder = ShingleSetEncoder(texts_df, shingle_words)
    texts_df = texts_df.withColumn("digest", text_digest(F.col("text")))

    prefixes = arrays.map_slices(
        partial(_compute_prefixes, encoder, threshold),
        F.col("text"),
        "struct<size: long, spare: long, prefix: array<long>>",
    )
    indexed_df = with_struct_fields(texts_df, prefixes).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with written_for_now(indexed_df.drop("text"), "prefixes") as prefixes_df:
        candidates_df = materialize_to_parquet(
            _filter_candidate_texts(prefixes_df), "texts"
        )
        digests_df = materialize_to_parquet(
            prefixes_df.select("doc_id", "digest", "size"), "rows"
        )

    candidate_texts_df = texts_df.join(
        broadcast_if_small(candidates_df, candidates_df.count()), "digest"
    )
    tokens = arrays.map_slices(encoder, F.col("text"), "array<long>").alias("tokens")
    candidate_texts_df = candidate_texts_df.filter(
        F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    with written_for_now(
        candidate_texts_df.select("set_id", "size", "copies", tokens), "sets"
    ) as sets_df:
        links_df = link_fn(sets_df, threshold)
    return digests_df, materialize_to_parquet(
        _assign_components(candidates_df, links_df), "groups"
    )


def _compute_prefixes(
    encoder: ShingleSetEncoder, threshold: JaccardThreshold, texts: pa.Array
) -> pa.Array:
    """Compute each set's ``size``, its ``prefix`` of rarest tokens, and its ``spare`` count.

    ``spare`` is how many prefix tokens can be unique to the set without ruling out a link.
    Linked sets have their first ``m`` common tokens within their first ``size - overlap + m``.
    """
    tokens, offsets = arrays.flatten_lists(encoder(texts))
    sizes = np.diff(offsets)
    min_overlap = threshold.smallest_partner(sizes)
    prefix_lengths = np.minimum(
        sizes - min_overlap + 1 + sizes // _TOKENS_PER_EXTRA_MATCH, sizes
    )
    min_matches = 1 + min_overlap // _TOKENS_PER_EXTRA_MATCH
    prefix = arrays.to_list_array(
        tokens.take(arrays.concat_ranges(offsets[:-1], prefix_lengths)),
        arrays.lengths_to_offsets(prefix_lengths),
    )
    return arrays.records(size=sizes, spare=prefix_lengths - min_matches, prefix=prefix)


def _filter_candidate_texts(prefixes_df: DataFrame) -> DataFrame:
    """Keep texts that have exact duplicates or share enough prefix tokens to allow a link."""
    by_token = prefixes_df.select("row", F.explode("prefix").alias("token")).groupBy(
        "token"
    )
    token_counts_df = by_token.agg(
        F.min("row").alias("set_id"), F.count("*").alias("holders")
    )
    unshared_counts_df = (
        token_counts_df.filter("holders = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )
    by_text = prefixes_df.filter("size > 0").groupBy("digest", "size", "spare")
    texts_df = by_text.agg(
        *alias_columns(
            set_id=F.min("row"), copies=F.count("*"), first_id=F.min("doc_id")
        )
    )
    candidates_df = texts_df.join(unshared_counts_df, "set_id", "left").filter(
        coalesce_zero("unshared") <= F.col("spare")
    )
    return candidates_df.drop("unshared", "spare")


def _assign_components(candidates_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``component_id``, ``n_links`` and ``leads`` for each linked text.

    ``leads`` is true for the component's canonical text.
    """
    components_df = resolve_components(links_df)
    link_counts_df = links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    texts_df = (
        candidates_df.join(components_df, "set_id", "left")
        .join(link_counts_df, "set_id", "left")
        .select(
            F.coalesce("component", "set_id").alias("component"),
            F.struct(
                F.isnull("first_id").alias("nameless"), "first_id", "digest"
            ).alias("text"),
            (coalesce_zero("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    linked_df = materialize_to_parquet(texts_df.filter("n_links > 0"), "linked")
    canonical_df = materialize_to_parquet(
        linked_df.groupBy("component").agg(F.min("text").alias("leader")), "firsts"
    )
    return linked_df.join(canonical_df, "component").select(
        "text.digest",
        F.col("leader.first_id").alias("component_id"),
        "n_links",
        (F.col("text.digest") == F.col("leader.digest")).alias("leads"),
    )
