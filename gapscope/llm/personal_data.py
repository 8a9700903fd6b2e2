"""Finds and redacts personal data (PII) by bootstrapping (Brin 1998; Agichtein and Gravano 2000).

Seeds are values with a verifiable format and values that follow an unambiguous label. Their context
words form patterns, such as "reach me at _". Patterns and identifiers form a bipartite graph that
Spark scores iteratively: a pattern gains confidence from the trusted identifiers it matches, and
propagates it to its other matches. Every occurrence of a discovered identifier is tagged.

A pattern is also penalized for the ordinary words it matches anywhere in the corpus, so "the _" is
never trusted. Only mentions are shuffled, with identifiers represented as hashes.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gapscope.functions.frames import broadcast_if_small, alias_columns, coalesce_zero
from gapscope.llm import arrays
from gapscope.llm.columns import (
    text_digest,
    unique_column_name,
    join_lookup,
    sanitize_text,
)
from gapscope.llm.identifiers import find_base_spans, find_candidate_spans
from gapscope.llm.words import ALPHANUMERIC, Words, hash_ngrams
from gapscope.sources.scratch import materialize_to_parquet

IDENTIFIER_KIND = "identifier"
SECRET_KIND = "secret"

# Labels that mark the following identifier as a seed, mapped to that identifier's kind.
SEED_LABELS = {
    "api key": SECRET_KIND,
    "password": SECRET_KIND,
    "token": SECRET_KIND,
    "account number": IDENTIFIER_KIND,
    "iban": IDENTIFIER_KIND,
    "passport number": IDENTIFIER_KIND,
    "social security number": IDENTIFIER_KIND,
    "ssn": IDENTIFIER_KIND,
}

# Pattern window sizes, in words before (negative) or after (positive) an identifier.
_CONTEXT_WINDOWS = (-1, -2, -3, 2)
_CONTEXT_CHARS = 200
_CONTEXT_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# An unknown identifier penalizes a pattern half as much as an ordinary word does.
_UNKNOWN_WEIGHT = 0.5
# Fraction of trust propagated per iteration, which limits semantic drift away from the seeds.
_DAMPING = 0.9
_FILTER_BITS = 26
_MAX_BUFFERED_PHRASES = 500_000

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "instance": pa.binary(),
        "patterns": pa.list_(pa.int64()),
    }
)
_MENTIONS_SCHEMA = f"array<{from_arrow_type(_MENTION_TYPE).simpleString()}>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. A pattern needs ``min_confidence`` and ``min_support`` trusted values."""

    min_confidence: float = 0.5
    min_support: int = 3
    max_iterations: int = 5
    seed_labels: Mapping[str, str] = field(default_factory=SEED_LABELS.copy)


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig(), text_col: str = "text"
) -> DataFrame:
    """Add ``spans``: ``start``, exclusive ``end`` (in code points) and ``kind``, ordered by start.

    All base spans are included, even where two kinds overlap, and additional spans never overlap
    them. Null or empty texts have no spans. Duplicate texts get identical spans and do not increase
    a pattern's support. Duplicate rows are preserved, empty input gives empty output, and an
    existing ``spans`` column is overwritten.
    """
    clean_text = sanitize_text(text_col)
    texts = docs.select(clean_text.alias("text"))
    extract_mentions = partial(_extract_mentions, dict(config.seed_labels))
    mention_cols = F.inline(
        arrays.map_slices(extract_mentions, F.col("text"), _MENTIONS_SCHEMA)
    )
    keyed_texts = texts.withColumn("digest", text_digest(F.col("text")))
    mentions = materialize_to_parquet(
        keyed_texts.select("digest", mention_cols), "mentions"
    )

    trusted = _bootstrap_identifiers(texts, mentions, config)
    pii_mentions = mentions.join(trusted, "instance").fillna({"kind": IDENTIFIER_KIND})
    spans = F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("spans")
    spans_by_digest = materialize_to_parquet(
        pii_mentions.groupBy("digest").agg(spans), "spans"
    )

    n_spans = spans_by_digest.agg(coalesce_zero(F.sum(F.size("spans")))).first()[0]
    match_col = unique_column_name(docs, "hit")
    joined = join_lookup(
        docs,
        text_digest(clean_text),
        broadcast_if_small(spans_by_digest, n_spans),
        match_col,
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    return joined.withColumn(
        "spans", F.coalesce(F.col(match_col)["spans"], empty_spans)
    ).drop(match_col)


def redact(
    docs: DataFrame, spans_col: str = "spans", text_col: str = "text"
) -> DataFrame:
    """Replace each span in the text with its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one placeholder. Null texts and texts without spans are unchanged.
    """
    has_spans = F.size(spans_col) > 0
    task = F.struct(
        F.when(has_spans, sanitize_text(text_col)).alias("text"),
        F.col(spans_col).alias("spans"),
    )
    return docs.withColumn(
        text_col, F.coalesce(arrays.map_slices(_redact, task, "string"), text_col)
    )


def filter_spans_by_kind(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Return the spans of the given kinds, grouped in the order of ``kinds``."""

    def filter_kind(kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    return F.concat(*map(filter_kind, kinds))


def _bootstrap_identifiers(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Expand the seeds iteratively and return each trusted ``instance`` with its ``trust``."""
    seeds = (
        mentions.where(F.isnotnull("kind"))
        .select("instance", *alias_columns(trust=1.0))
        .distinct()
    )
    seeds = trusted = materialize_to_parquet(seeds, "seeds")
    edges = _build_pattern_graph(texts, mentions, config.min_support)
    n_trusted = seeds.count()
    for _ in range(config.max_iterations):
        positive = F.sum("trust")
        negative = (
            F.first("ordinary")
            + _UNKNOWN_WEIGHT * (F.first("instances") - positive)
            + 1
        )
        patterns = materialize_to_parquet(
            edges.join(trusted, "instance")
            .groupBy("pattern")
            .agg(
                *alias_columns(
                    confidence=positive / (positive + negative), support=F.count("*")
                )
            )
            .where(F.col("confidence") >= config.min_confidence)
            .where(F.col("support") >= config.min_support),
            "patterns",
        )
        if patterns.isEmpty():
            break

        noisy_or = _DAMPING * (1 - F.product(1 - F.col("confidence")))
        propagated = (
            edges.join(patterns, "pattern")
            .groupBy("instance")
            .agg(noisy_or.alias("trust"))
        )
        trust = F.round(F.max("trust"), 6).alias("trust")
        trusted = materialize_to_parquet(
            propagated.union(seeds).groupBy("instance").agg(trust), "instances"
        )
        n_previous, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_previous:
            break
    return trusted


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Return edges for patterns with enough ``instances``, plus ``ordinary`` word match counts."""
    matches = mentions.select("instance", F.explode("patterns").alias("pattern"))
    edges = materialize_to_parquet(
        matches.groupBy("pattern", "instance").count(), "edges"
    )
    match_counts = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("count").alias("fills")
    )
    patterns = materialize_to_parquet(
        match_counts.where(F.col("instances") >= min_support), "candidates"
    )

    # Broadcast a fixed-size bitmap of the phrases to count. The join drops false positives.
    bit = F.pmod("pattern", F.lit(2**_FILTER_BITS))
    mask = F.bit_or(F.pow(2, bit % 8).cast("short")).alias("mask")
    byte_masks = (
        patterns.groupBy((bit / 8).cast("int").alias("byte")).agg(mask).toArrow()
    )
    bitmap = np.zeros(2**_FILTER_BITS // 8, np.uint8)
    bitmap[byte_masks["byte"].to_numpy()] = byte_masks["mask"].to_numpy()
    count_phrases = partial(
        _count_phrases, texts.sparkSession.sparkContext.broadcast(bitmap)
    )
    partial_counts = texts.mapInArrow(count_phrases, "pattern long, n long")
    corpus_counts = partial_counts.groupBy("pattern").agg(F.sum("n").alias("n"))

    n_ordinary = F.greatest(F.col("n") - F.col("fills"), F.lit(0)).alias("ordinary")
    pattern_stats = patterns.join(corpus_counts, "pattern", "left").select(
        "pattern", "instances", n_ordinary
    )
    return materialize_to_parquet(
        edges.drop("count").join(
            materialize_to_parquet(pattern_stats, "fills"), "pattern"
        ),
        "graph",
    )


def _extract_mentions(seed_labels: Mapping[str, str], texts: pa.Array) -> pa.Array:
    """Extract each text's base and candidate spans, with their hashed values and patterns."""
    rows = []
    phrases = []
    windows = []
    n_patterns = []
    mention_counts = np.zeros(len(texts), np.int64)
    for text_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text = texts[text_index].as_py()
        spans = find_base_spans(text)
        for kind, start, end in spans + find_candidate_spans(text, spans):
            contexts = _extract_contexts(text, start, end)
            labels = (phrase.lower() for size, phrase in contexts.items() if size < 0)
            kind = kind or next(filter(None, map(seed_labels.get, labels)), None)
            rows.append((start, end, kind, xxhash.xxh3_128_digest(text[start:end])))
            phrases += contexts.values()
            windows += contexts
            n_patterns.append(len(contexts))
            mention_counts[text_index] += 1

    words = Words(pc.utf8_lower(pa.array(phrases, pa.string())), ALPHANUMERIC)
    keys = _hash_patterns(
        words.hashes(), words.bounds[:-1], np.array(windows, np.int64)
    )
    columns = [
        pa.array([row[i] for row in rows], _MENTION_TYPE[i].type) for i in range(4)
    ]
    patterns = arrays.to_list_array(
        keys, arrays.lengths_to_offsets(np.array(n_patterns, np.int64))
    )
    mentions = pa.StructArray.from_arrays(
        [*columns, patterns], fields=list(_MENTION_TYPE)
    )
    return arrays.to_list_array(mentions, arrays.lengths_to_offsets(mention_counts))


def _extract_contexts(text: str, start: int, end: int) -> dict[int, str]:
    """Return the phrase in each context window of a span, skipping windows with too few words."""
    before = _CONTEXT_WORD.findall(text, max(start - _CONTEXT_CHARS, 0), start)
    after = _CONTEXT_WORD.findall(text, end, end + _CONTEXT_CHARS)
    contexts = {
        size: before[size:] if size < 0 else after[:size] for size in _CONTEXT_WINDOWS
    }
    return {
        size: " ".join(words)
        for size, words in contexts.items()
        if len(words) == abs(size)
    }


def _hash_patterns(
    hashes: np.ndarray, starts: np.ndarray, windows: np.ndarray | int
) -> np.ndarray:
    return hash_ngrams(hashes, starts, np.abs(windows)).view(np.int64) ^ windows


def _count_phrases(
    bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the bitmap's phrases in a partition, whether or not they are next to an identifier."""
    totals: Counter[int] = Counter()
    for batch in arrays.iter_slices(batches):
        words = Words(pc.utf8_lower(batch["text"]), ALPHANUMERIC)
        hashes = words.hashes()
        for window in _CONTEXT_WINDOWS:
            keys = _hash_patterns(hashes, words.windows(abs(window))[0], window)
            bits = keys & (2**_FILTER_BITS - 1)
            in_bitmap = bitmap.value.take(bits >> 3) >> (bits & 7) & 1
            patterns, counts = np.unique(keys[in_bitmap > 0], return_counts=True)
            totals.update(dict(zip(patterns.tolist(), counts.tolist(), strict=True)))
        if len(totals) > _MAX_BUFFERED_PHRASES:
            yield _flush_counts(totals)
    yield _flush_counts(totals)


def _flush_counts(totals: Counter[int]) -> pa.RecordBatch:
    patterns, counts = (
        pa.array(column, pa.int64()) for column in (totals.keys(), totals.values())
    )
    totals.clear()
    return pa.record_batch({"pattern": patterns, "n": counts})


def _redact(tasks: pa.Array) -> pa.Array:
    def redact_text(text: str, spans: list[dict]) -> str:
        parts, offset = [], 0
        for span in spans:
            if span["start"] >= offset:
                parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
            offset = max(offset, span["end"])
        return "".join(parts) + text[offset:]

    return pa.array(
        [task["text"] and redact_text(**task) for task in tasks.to_pylist()],
        pa.string(),
    )
