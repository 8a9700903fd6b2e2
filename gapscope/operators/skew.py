"""Skew-aware joins for tables where a few hot keys account for a large share of the rows.

Most operators avoid skew by aggregating before they join. These helpers are for those that must
keep every row. Adaptive query execution does not help when the other side is an aggregate, because
it splits a skewed partition only if both sides come directly from a shuffle.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import is_true

HOT_KEY_MIN_ROWS = 10_000
MAX_HOT_KEYS = 5_000
_SAMPLES_PER_HOT_KEY = 100


def find_hot_keys(
    facts: DataFrame,
    key: str,
    min_rows: int = HOT_KEY_MIN_ROWS,
    max_keys: int = MAX_HOT_KEYS,
) -> list[Any]:
    """Return the most frequent keys among those with roughly ``min_rows`` rows or more.

    Counts are estimated from a sample. They affect only the join strategy, never the join result.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_counts = (
        facts.select(key)
        .dropna()
        .sample(fraction=fraction, seed=0)
        .groupBy(key)
        .count()
    )
    hot_key_counts = key_counts.filter(F.col("count") >= min_rows * fraction)
    return [row[key] for row in hot_key_counts.orderBy(F.desc("count")).take(max_keys)]


def split_skewed_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, hot_keys: list[Any]
) -> tuple[DataFrame, DataFrame]:
    """Join regular and hot keys separately and return the two results in that order.

    ``dimension`` has one row per key, so its hot-key subset has at most ``len(hot_keys)`` rows.
    That subset is broadcast to avoid shuffling the hot-key fact rows.
    """
    is_hot_key = F.col(key).isin(hot_keys)
    return (
        facts.filter(~is_true(is_hot_key)).join(dimension, key, how),
        facts.filter(is_hot_key).join(
            F.broadcast(dimension.filter(is_hot_key)), key, how
        ),
    )


def join_many_to_one(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, hot_keys: list[Any]
) -> DataFrame:
    """Perform a skew-aware inner, left or semi join to a dimension with one row per key."""
    if not hot_keys:
        return facts.join(dimension, key, how)
    regular_df, hot_df = split_skewed_join(facts, dimension, key, how, hot_keys)
    return regular_df.unionByName(hot_df)
