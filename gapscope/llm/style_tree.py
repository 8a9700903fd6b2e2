"""Extracts the main text of web pages with a style tree per site (Yi, Liu and Li, KDD 2003).

A site's template has the same layout and text on every page, while its articles vary. Merging the
site's pages node by node separates the two: a node's importance is the entropy of its presentation
(its sequence of children) and its content (its text blocks) across pages.

The merge runs as two aggregations over hashes with map-side combining, so no task has to hold a
whole site. Pages are parsed a second time for pruning, which is cheaper than shuffling their text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import BROADCAST_ROWS, alias_columns
from gapscope.llm import arrays
from gapscope.llm.columns import (
    text_digest,
    unique_column_name,
    join_lookup,
    sanitize_text,
    with_struct_fields,
)
from gapscope.llm.page_pruning import extract_page_text
from gapscope.llm.page_tree import Page, hash_key
from gapscope.sources.scratch import materialize_to_parquet

MIN_IMPORTANCE = 0.5

# A block within varying text is boilerplate if it reaches both this page count and this fraction.
_TEMPLATE_MIN_PAGES = 5
_TEMPLATE_MIN_FRACTION = 0.9

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)
_FEATURES_SCHEMA = "array<struct<node: long, feature: long, chars: long>>"


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    broadcast_nodes: int = BROADCAST_ROWS,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add ``text``, the page's article with its blocks joined by blank lines, and ``n_chars``.

    A subtree is pruned if its importance is below ``min_importance`` times that of the page's body
    text. Subtrees that are mostly links or are marked up as menus, adverts, comments and similar
    are also pruned, since they can differ on every page. Only these heuristics apply to a page that
    is the only one from its site or has no host in its URL. Null HTML produces empty text;
    duplicate pages keep their text.

    The style tree is broadcast if it has at most ``broadcast_nodes`` nodes and is otherwise joined
    to the pages, with the same result. Empty input produces empty output, and existing columns with
    the same names as the output columns are replaced.
    """
    site = _extract_host(url)
    html_col = sanitize_text(html)
    page = F.struct(site.alias("site"), html_col.alias("html"))
    page_key = text_digest(F.concat(site, F.lit("/"), html_col))
    features = arrays.map_slices(_extract_features, page, _FEATURES_SCHEMA).alias(
        "features"
    )
    page_features = pages.filter(site != "").select(page_key.alias("page"), features)
    features = materialize_to_parquet(page_features, "page-features").select(
        "page", F.inline("features")
    )
    tree = materialize_to_parquet(_build_style_tree(features), "style-tree")

    lookup_col = unique_column_name(pages, "known")
    importance_by_key = {}
    if tree.count() <= broadcast_nodes:
        importance_by_key = {
            key: tuple(importance) for key, *importance in tree.take(broadcast_nodes)
        }
        udf_input = page
    else:
        keys = features.select(
            "page", F.explode(F.array("node", "feature")).alias("key")
        )
        page_nodes = keys.join(tree, "key").groupBy("page")
        page_nodes = page_nodes.agg(
            F.collect_set(F.struct(*tree.columns)).alias("nodes")
        )
        pages = join_lookup(
            pages,
            page_key,
            materialize_to_parquet(page_nodes, "page-nodes"),
            lookup_col,
        )
        udf_input = page.withField("nodes", F.col(lookup_col)["nodes"])

    prune_fn = partial(
        _prune,
        pages.sparkSession.sparkContext.broadcast(importance_by_key),
        min_importance,
    )
    extracted = arrays.map_slices(
        prune_fn, udf_input, "struct<text: string, n_chars: long>"
    )
    return with_struct_fields(pages, extracted).drop(lookup_col)


def _extract_host(url: str) -> Column:
    """Return the lower-cased host without ``www.``, or an empty string if there is none."""
    return F.regexp_extract(F.lower(sanitize_text(url)), _HOST_PATTERN, 1)


def _build_style_tree(features: DataFrame) -> DataFrame:
    """Compute importance scores for nodes shared by several pages and for their boilerplate blocks.

    A feature found on ``n`` of a node's ``m`` pages has entropy ``log n / log m``. Importance is 1
    minus the weighted mean feature entropy, which for styles is the entropy of their distribution.
    """
    feature_counts = features.groupBy("node", "feature")
    feature_counts = feature_counts.agg(
        F.count("*").alias("n"), F.sum("chars").alias("chars")
    )
    feature_counts = materialize_to_parquet(feature_counts, "feature-counts")
    n = F.col("n")
    m = F.col("m")
    chars = F.col("chars")
    is_style = chars == 0
    nodes = feature_counts.groupBy("node").agg(
        F.sum(F.when(is_style, n)).alias("m"),
        F.count_if(is_style).alias("n_styles"),
        F.sum(F.when(is_style, n * F.log(n))).alias("style_spread"),
        F.try_divide(F.sum(chars * F.log(n)), F.sum(chars)).alias("text_spread"),
    )
    nodes = materialize_to_parquet(nodes.filter(m > 1), "shared-nodes")

    def compute_importance(entropy: Column) -> Column:
        # Round so that floating-point summation order does not affect comparisons.
        return F.round(1 - F.coalesce(entropy, F.lit(0.0)) / F.log(m), 6)

    node_scores = nodes.select(
        F.col("node").alias("key"),
        "n_styles",
        compute_importance(F.col("style_spread") / m).alias("presentation"),
        compute_importance(F.col("text_spread")).alias("content"),
    )
    recurring = feature_counts.filter(~is_style & (n >= _TEMPLATE_MIN_PAGES)).join(
        nodes, "node"
    )
    boilerplate_scores = recurring.filter(n >= _TEMPLATE_MIN_FRACTION * m).select(
        *alias_columns(
            key=F.col("feature"),
            n_styles=1,
            presentation=0.0,
            content=compute_importance(F.log(n)),
        )
    )
    return node_scores.unionByName(boilerplate_scores)


def _parse_pages(pages: pa.Array) -> list[Page]:
    tag_cache: dict = {}
    rows = zip(
        pages.field("site").to_pylist(), pages.field("html").to_pylist(), strict=True
    )
    return [Page(site, html, tag_cache) for site, html in rows]


def _extract_features(pages: pa.Array) -> pa.Array:
    """Extract each node's style (with ``chars`` set to 0) and distinct text blocks, per page."""
    rows, counts = [], []
    for page in _parse_pages(pages):
        children: dict[int, list[int]] = {}
        for node in page.nodes:
            children.setdefault(node.key, []).extend(
                child.key for child in node.children
            )
        page_features = {
            (node, hash_key(str(style))): 0 for node, style in children.items()
        }
        page_features |= {
            (block.node.key, block.key): len(block.text) for block in page.blocks
        }
        rows += [(*feature, chars) for feature, chars in page_features.items()]
        counts.append(len(page_features))
    nodes, features, chars = np.array(rows, np.int64).T
    page_features = arrays.records(node=nodes, feature=features, chars=chars)
    return arrays.to_list_array(
        page_features, arrays.lengths_to_offsets(np.array(counts))
    )


def _prune(shared: Broadcast, min_importance: float, pages: pa.Array) -> pa.Array:
    importances = [shared.value] * len(pages)
    if pages.type.get_field_index("nodes") >= 0:
        importances = [
            {
                key: tuple(importance)
                for key, *importance in map(dict.values, nodes or [])
            }
            for nodes in pages.field("nodes").to_pylist()
        ]
    scored_pages = zip(_parse_pages(pages), importances, strict=True)
    texts = [
        extract_page_text(page, importance, min_importance)
        for page, importance in scored_pages
    ]
    return arrays.records(
        text=pa.array(texts), n_chars=pa.array(map(len, texts), pa.int64())
    )
