"""Toxicity scoring based on the likelihood ratio of toxic and non-toxic language models.

Spark counts bigrams in the labelled texts by class and fold. After rare entries are pruned, the
counts for the two Kneser-Ney models are broadcast, so scoring needs no shuffle. Logistic
calibration maps the length-normalised log-likelihood ratio to a score. The calibration is fitted
on out-of-fold ratios because a model is overconfident on its own training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.llm import arrays
from gapscope.llm.columns import deterministic_rand, sanitize_text, with_struct_fields
from gapscope.llm.kneser_ney import ClassModels, Tokenizer
from gapscope.llm.words import hash_ngrams
from gapscope.sources.scratch import materialize_to_parquet

THRESHOLD = 0.7
MAX_EXAMPLES = 200_000
MAX_TRAINING_BYTES = 256 * 2**20

_NUM_FOLDS = 3
_COUNTING_GROUP_BYTES = 4 * 2**20
_MIN_CONTEXTS = 2
_MIN_BIGRAM_COUNT = 5
# Added to the text length so that one unusual word cannot dominate the score of a very short text.
_LENGTH_PRIOR = 100
# Ratios beyond this many nats per token are log-scaled so duplicates cannot dominate calibration.
_RATIO_SCALE = 0.05

_LIKELIHOODS_SCHEMA = (
    "struct<ordinary_log_likelihood: double, toxic_log_likelihood: double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Token and bigram counts per fold and class, with the logistic calibration parameters."""

    counts: Broadcast
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the full text of documents labelled 0 or 1.

    Training data is randomly downsampled to ``max_examples`` labels and ``max_training_bytes`` of
    text to bound the model size. IDs with conflicting labels are treated as toxic; null IDs and
    labels are ignored. If either class has no examples, every text scores 0.5.
    """
    examples = _select_training_examples(
        docs, labels, max_examples, max_training_bytes, doc_id, text, label
    )
    counts = docs.sparkSession.sparkContext.broadcast(_count_ngrams(examples))

    by_fold = examples.withColumn(
        "fold", F.col("group") % _NUM_FOLDS
    ).sortWithinPartitions("fold")
    inputs = F.struct("text", "fold")
    scored = with_struct_fields(
        by_fold, arrays.map_slices(_Scorer(counts), inputs, _LIKELIHOODS_SCHEMA)
    )
    ratio = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    doc_ratios = scored.groupBy("doc_id", "toxic").agg(F.max(ratio).alias("ratio"))
    table = doc_ratios.toArrow().sort_by("doc_id")
    scaled_ratios = np.arcsinh(table["ratio"].to_numpy() / _RATIO_SCALE)
    return ToxicityModel(
        counts, *_fit_logistic_curve(scaled_ratios, table["toxic"].to_numpy())
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add both length-normalised log-likelihoods, ``score`` and ``predicted``.

    ``score`` is the probability of toxicity under equal class priors, and ``predicted`` is 1 when
    it is at least ``threshold``. Both depend only on the text. Null or empty text is scored as
    having no evidence for either class. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the same names as the outputs are overwritten.
    """
    inputs = F.struct(sanitize_text(text).alias("text"), F.lit(-1).alias("fold"))
    scored = with_struct_fields(
        docs, arrays.map_slices(_Scorer(model.counts), inputs, _LIKELIHOODS_SCHEMA)
    )
    ratio = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    score = 1 / (
        1 + F.exp(-model.slope * F.asinh(ratio / _RATIO_SCALE) - model.intercept)
    )
    return scored.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _select_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    doc_id: str,
    text: str,
    label: str,
) -> DataFrame:
    """Sample training texts and assign each a counting ``group`` independent of partitioning."""
    typed_labels = labels.select(
        F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("toxic")
    )
    valid_labels = typed_labels.where(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = materialize_to_parquet(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "labels",
    )
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")

    n_bytes = labelled.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    sample = labelled.where(
        deterministic_rand(F.lit("sample"), "doc_id", "text") < max_bytes / n_bytes
    )
    n_groups = _NUM_FOLDS * (
        min(n_bytes, max_bytes) // (_NUM_FOLDS * _COUNTING_GROUP_BYTES) + 1
    )
    return sample.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), n_groups))


def _count_ngrams(examples: DataFrame) -> tuple[np.ndarray, ...]:
    """Return ``(tokens, token_counts, bigrams, bigram_counts)``, counted by fold and class."""
    groups = examples.repartition("group").distinct().sortWithinPartitions("group")
    partial_counts = groups.mapInArrow(
        partial(_count_group_bigrams, Tokenizer()), "bigram long, cell byte, n int"
    )
    count_cols = [f"n{cell}" for cell in range(2 * _NUM_FOLDS)]
    cell_counts = [
        F.when(F.col("cell") == cell, F.col("n")).otherwise(0)
        for cell in range(len(count_cols))
    ]
    # Counts are pre-aggregated per group, so another map-side aggregation would only cost memory.
    by_bigram = partial_counts.repartition("bigram").groupBy("bigram")
    bigrams = by_bigram.agg(*map(F.sum, cell_counts)).toDF("bigram", *count_cols)

    # Count each bigram under its token's negative key and, unless it is rare, under its own key.
    is_frequent = sum(map(F.col, count_cols)) >= _MIN_BIGRAM_COUNT
    bigram_key = F.when(is_frequent, F.col("bigram"))
    keyed = bigrams.select(
        F.explode(F.array(bigram_key, -1 - F.col("bigram") % 2**32)), *count_cols
    )
    sums = [F.sum(name).cast("int").alias(name) for name in count_cols]
    entries = (
        keyed.dropna()
        .groupBy(F.col("col").alias("key"))
        .agg(F.count("*").alias("n"), *sums)
    )
    # Keep frequent tokens even if they have only one context, such as the suffix of a long word.
    filtered = entries.where(is_frequent | (F.col("n") >= _MIN_CONTEXTS)).drop("n")

    table = filtered.toArrow().sort_by("key")
    keys = table["key"].to_numpy()
    counts = np.column_stack([table[name].to_numpy() for name in count_cols]).reshape(
        -1, _NUM_FOLDS, 2
    )
    return -1 - keys[keys < 0], counts[keys < 0], keys[keys >= 0], counts[keys >= 0]


def _count_group_bigrams(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count bigrams after deduplicating four-token phrases within each group and class.

    This prevents thousands of near-duplicates of one text from dominating their class.
    """
    for batch in arrays.iter_group_aligned_slices(batches, "group"):
        chunks = [
            _extract_phrases(tokenizer, chunk) for chunk in arrays.iter_slices([batch])
        ]
        phrases = pd.concat(chunks).drop_duplicates("phrase")
        for cell, bigrams in phrases.groupby("cell")["bigram"]:
            distinct, counts = np.unique(bigrams.to_numpy(), return_counts=True)
            cells = np.full(len(distinct), cell, np.int8)
            yield pa.record_batch(
                {"bigram": distinct, "cell": cells, "n": counts.astype(np.int32)}
            )


def _extract_phrases(tokenizer: Tokenizer, batch: pa.RecordBatch) -> pd.DataFrame:
    bigrams, offsets = tokenizer.bigrams(batch["text"])
    row_ids = arrays.parent_indices(offsets)
    starts = np.arange(len(bigrams))
    phrases = hash_ngrams(
        bigrams.view(np.uint64), starts, np.minimum(offsets[row_ids + 1] - starts, 3)
    )
    group_class_ids = (2 * batch["group"].to_numpy() + batch["toxic"].to_numpy())[
        row_ids
    ]
    cells = (group_class_ids % (2 * _NUM_FOLDS)).astype(np.int8)
    return pd.DataFrame(
        {
            "phrase": phrases.view(np.int64) ^ group_class_ids,
            "bigram": bigrams,
            "cell": cells,
        }
    )


class _Scorer:
    """Computes length-normalised, out-of-fold log-likelihoods for each text.

    Only one fold's models are cached at a time, so input should be sorted by fold.
    """

    def __init__(self, counts: Broadcast):
        self._counts = counts
        self._tokenizer = Tokenizer()
        self._without_fold: dict[int, ClassModels] = {}

    def __call__(self, tasks: pa.Array) -> pa.Array:
        folds = tasks.field("fold").to_numpy()
        result = np.empty((2, len(tasks)))
        for fold in np.unique(folds):
            bigrams, offsets = self._tokenizer.bigrams(
                tasks.field("text").filter(folds == fold)
            )
            totals = self._models(fold).log_likelihoods(bigrams, offsets)
            result[:, folds == fold] = totals.T / (np.diff(offsets) + _LENGTH_PRIOR)
        return arrays.records(
            ordinary_log_likelihood=result[0], toxic_log_likelihood=result[1]
        )

    def _models(self, fold: int) -> ClassModels:
        if fold not in self._without_fold:
            self._without_fold.clear()
            tokens, token_counts, bigrams, bigram_counts = self._counts.value
            is_train = np.arange(_NUM_FOLDS) != fold
            self._without_fold[fold] = ClassModels(
                tokens,
                token_counts[:, is_train].sum(1),
                bigrams,
                bigram_counts[:, is_train].sum(1),
            )
        return self._without_fold[fold]


def _fit_logistic_curve(
    scaled_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit ``(slope, intercept)`` by Newton's method with balanced classes and a small L2 penalty.

    Both are 0 if either class is missing or the fitted slope is not positive.
    """
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        return 0.0, 0.0
    weights = (class_sizes.min() / class_sizes)[labels]
    design = np.column_stack([scaled_ratios, np.ones(len(labels))])
    ridge = 0.1
    beta = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ beta / 2)
        gradient = design.T @ (weights * (probs - labels)) + ridge * beta
        hessian = (design.T * weights * probs * (1 - probs)) @ design + ridge * np.eye(
            2
        )
        beta -= np.linalg.solve(hessian, gradient)
    return (float(beta[0]), float(beta[1])) if beta[0] > 0 else (0.0, 0.0)
