"""General-purpose DataFrame and Column helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum row count for a broadcast hint: a few tens of megabytes for narrow rows.
BROADCAST_ROWS = 200_000


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with OR; false if there are none."""
    return reduce(or_, predicates, F.lit(False))


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with AND; true if there are none."""
    return reduce(and_, predicates, F.lit(True))


def is_true(flag: Column | str) -> Column:
    """Replace null with false in a boolean column."""
    return F.coalesce(flag, F.lit(False))


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0 in a numeric column."""
    return F.coalesce(number, F.lit(0))


def alias_columns(**columns: Any) -> list[Column]:
    """Alias each column to its keyword name, wrapping plain values as literals."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def explode_rows(rows: Iterable[Sequence[Column]]) -> Column:
    """Build a generator expression that explodes each input row into one row per column list."""
    return F.inline(F.array(*[F.struct(*row) for row in rows]))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tag_matches(
    df: DataFrame, predicates: Mapping[str, Column], tag_col: str
) -> DataFrame:
    """Emit each row once per matching predicate, tagged with its name, in a single scan."""
    names = F.array(
        *[F.when(predicate, name) for name, predicate in predicates.items()]
    )
    tagged_df = df.select(F.explode(names.cast("array<string>")).alias(tag_col), "*")
    return tagged_df.where(F.isnotnull(tag_col))


def with_columns_no_pushdown(df: DataFrame, **expensive_cols: Column) -> DataFrame:
    """Add columns that are evaluated once per row, after any filters on other columns.

    Catalyst inlines a regular column's expression into every filter that references it. A generator
    blocks pushdown of those filters while all others are still pushed below it.
    """
    return df.select("*", explode_rows([alias_columns(**expensive_cols)]))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame of config values as a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from joins and unions."""
    return create_literal_df(spark, [], schema.toDDL())


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``df`` if ``row_count`` is within the limit; otherwise Spark picks the join."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df
