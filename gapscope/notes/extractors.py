"""Extractors that fetch a model reply for each request.

An extractor takes a DataFrame with a ``request`` column and returns the same rows with that column
replaced by ``model_used``, ``replied_at``, ``reply_text`` and ``call_error``.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapscope.functions.tasks import get_task_slots
from gapscope.notes.abstraction import get_latest_replies

Extractor = Callable[[DataFrame], DataFrame]
Client = Callable[[str], str]


def make_replay_extractor(
    model_replies: DataFrame, nth: int | None = None
) -> Extractor:
    """Create an offline extractor that replays each note's latest or ``nth`` recorded reply."""
    reply_columns = ("model_used", "replied_at", "reply_text", "call_error")
    if nth is None:
        replies = get_latest_replies(model_replies, *reply_columns)
    else:
        call_number = F.row_number().over(
            Window.partitionBy("note_id").orderBy("reply_id")
        )
        numbered_replies = model_replies.select(
            "note_id", *reply_columns, call_number.alias("call")
        )
        replies = numbered_replies.filter(F.col("call") == nth).drop("call")
    return lambda requests: requests.drop("request").join(replies, "note_id", "left")


def make_client_extractor(
    client_factory: Callable[[], Client],
    model_name: str | None,
    tasks: int | None = None,
    concurrency_per_task: int = 8,
) -> Extractor:
    """Create an extractor that calls a client for each note. ``client_factory`` runs once per task.

    Requests are repartitioned into ``tasks`` partitions (by default, the session's task slots),
    each with up to ``concurrency_per_task`` concurrent calls; together these limit the load on the
    service. Any exception raised by a call is recorded in that note's ``call_error``.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()

        def call_client(request: str) -> tuple[datetime, bytes | None, bytes | None]:
            reply = error = None
            try:
                reply = client(request).encode("utf-8", "replace")
            except Exception as exc:
                error = (str(exc) or type(exc).__name__).encode("utf-8", "replace")
            return datetime.now(UTC), reply, error

        with ThreadPoolExecutor(concurrency_per_task) as pool:
            for batch in batches:
                timestamps, replies, errors = zip(
                    *pool.map(call_client, batch["request"].to_pylist())
                )
                yield (
                    batch.drop_columns("request")
                    .append_column(
                        "replied_at", pa.array(timestamps, pa.timestamp("us", "UTC"))
                    )
                    .append_column("reply_text", pa.array(replies, pa.string()))
                    .append_column("call_error", pa.array(errors, pa.string()))
                )

    def extract(requests: DataFrame) -> DataFrame:
        reply_schema = StructType.fromDDL(
            "replied_at timestamp, reply_text string, call_error string"
        )
        output_schema = StructType([*requests.drop("request").schema, *reply_schema])
        num_partitions = tasks or get_task_slots(requests.sparkSession)
        replies = requests.repartition(num_partitions, "note_id").mapInArrow(
            process_batches, output_schema
        )
        return replies.withColumn("model_used", F.lit(model_name).cast("string"))

    return extract
