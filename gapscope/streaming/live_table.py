"""A stored table that is updated by a streaming query."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gapscope.functions.frames import create_empty_df
from gapscope.sources.filesystem import join_path
from gapscope.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def get_table_folder(folder: str) -> str:
    """Return the path of a streaming job's output table, next to its checkpoint."""
    return join_path(folder, "table")


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, resuming from the checkpoint in ``folder``.

    If ``every`` is a trigger interval, such as "5 minutes", the query runs until it is stopped.
    Otherwise it processes the available data and terminates. The last batch can be replayed after
    a restart, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(folder, "checkpoint"))
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Apply ``transform`` to the updated rows of a streaming aggregation and upsert them by key.

    There is no watermark, because records must be counted however late they arrive. Like the table,
    the state store holds one small row per key and never the input records.
    """
    spark = aggregated_df.sparkSession
    schema = transform(create_empty_df(spark, aggregated_df.schema)).schema
    table = KeyedTable(spark, get_table_folder(folder), schema, tuple(key_columns))
    query = start_stream(
        aggregated_df, lambda df: table.upsert(transform(df)), folder, every
    )
    return LiveTable(query, table.read)
