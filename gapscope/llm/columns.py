"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name.

    A generator expression ensures the struct is evaluated once, even if downstream filters use it.
    """
    fields = df.select(struct_col).schema[0].dataType.names
    temp_cols = [unique_column_name(df, field) for field in fields]
    expanded_df = df.select("*", F.inline(F.array(struct_col)).alias(*temp_cols))
    return expanded_df.withColumns(
        dict(zip(fields, map(F.col, temp_cols), strict=True))
    ).drop(*temp_cols)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on its first column, adding the rest as the struct ``output_col``.

    The struct is null for unmatched rows. ``lookup_df`` must have one row per key and should be
    materialized: both sides then come directly from a shuffle, so AQE can split skewed partitions.
    """
    lookup_key, *fields = lookup_df.columns
    left_key = unique_column_name(df, "left")
    right_key = unique_column_name(df, "right")
    right_df = lookup_df.select(
        F.col(lookup_key).alias(right_key), F.struct(*fields).alias(output_col)
    )
    joined_df = df.withColumn(left_key, join_key).join(
        right_df, F.col(left_key) == F.col(right_key), "left"
    )
    return joined_df.drop(left_key, right_key)
