"""A large static key table, partitioned so that a small micro-batch scans little of it."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import broadcast_if_small
from gapscope.functions.tasks import get_task_slots
from gapscope.sources.filesystem import SUCCESS_MARKER, join_path, exists, list_folder
from gapscope.sources.scratch import checkpoint_rows

_FOLDER_PREFIX = "members-"
# Maximum number of IDs pushed down to the Parquet reader for data skipping in the sorted files.
_MAX_PUSHDOWN_IDS = 100


class MemberKeyTable:
    """Distinct keys that include ``patient_id``, hash-bucketed and sorted by that column.

    The keys are written to the job's folder on its first run and reused on restart.
    """

    def __init__(self, keys_df: DataFrame, folder: str):
        spark = keys_df.sparkSession
        committed_dirs = [
            name
            for name in list_folder(spark, folder)
            if name.startswith(_FOLDER_PREFIX)
            and exists(spark, join_path(folder, name, SUCCESS_MARKER))
        ]
        name = (
            committed_dirs[0]
            if committed_dirs
            else f"{_FOLDER_PREFIX}{uuid.uuid4().hex}-in-{get_task_slots(spark)}"
        )
        path = join_path(folder, name)
        n_buckets = int(name.rpartition("-")[2])
        self._bucket = F.pmod(F.xxhash64("patient_id"), F.lit(n_buckets)).cast("int")
        bucketed_df = keys_df.withColumn("bucket", self._bucket)
        if not committed_dirs:
            sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
                "bucket", "patient_id"
            )
            writer = sorted_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(path, partitionBy="bucket")
        self._stored = spark.read.schema(bucketed_df.schema).parquet(path)

    def among(self, batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch rows whose key is in the table, reading only matching buckets."""
        batch_df = checkpoint_rows(batch_df)
        row_count, buckets = batch_df.agg(
            F.count("*"), F.collect_set(self._bucket)
        ).first()
        pruned_df = self._stored.filter(F.col("bucket").isin(buckets)).drop("bucket")
        if 0 < row_count <= _MAX_PUSHDOWN_IDS:
            patient_ids = [
                row.patient_id for row in batch_df.select("patient_id").take(row_count)
            ]
            pruned_df = pruned_df.filter(F.col("patient_id").isin(patient_ids))
        return broadcast_if_small(batch_df, row_count).join(
            pruned_df, pruned_df.columns
        )
