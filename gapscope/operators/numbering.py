"""Distributed row numbering for groups too large for a window, which sorts a group in one task.

Rows are range-partitioned and sorted, splitting each group into chunks that fit in one task. A row
number is the position within the chunk plus the row count of the group's preceding chunks, so the
window only processes per-chunk counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.frames import broadcast_if_small
from gapscope.sources.scratch import checkpoint_rows


def add_distributed_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``row_number`` over ``keys`` and ``order_by``, distributing each group across tasks."""
    # Unique ids let identical rows be split across partitions. Checkpoint them before the shuffle
    # so that partition assignment is deterministic on task retry.
    with_ids = checkpoint_rows(
        df.withColumn("_serial", F.monotonically_increasing_id())
    )
    sort_cols = [*keys, *order_by, "_serial"]
    sorted_df = with_ids.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    chunk_key = F.struct(*keys, F.spark_partition_id().alias("_order"))
    indexed = checkpoint_rows(
        sorted_df.withColumns(
            {"_run": chunk_key, "_place": F.monotonically_increasing_id()}
        )
    )
    chunks = indexed.groupBy("_run").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    chunk_window = Window.partitionBy(*[f"_run.{key}" for key in keys]).orderBy(
        "_run._order"
    )
    prior_count = F.sum("size").over(chunk_window) - F.col("size")
    offsets = checkpoint_rows(
        chunks.select("_run", (prior_count - F.col("first")).alias("_shift"))
    )
    with_offsets = indexed.join(broadcast_if_small(offsets, offsets.count()), "_run")
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift") + 1).alias(output_col)
    )
