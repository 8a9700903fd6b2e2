"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gapscope.sources.filesystem import join_path, remove_owned_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder. A cluster does not, because its
    executors would each see a different one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gapscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return join_path(
        get_scratch_root(spark), "gapscope", f"{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitioning and row order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, purpose: str, partition: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet, optionally partitioned by the ``partition`` column, and read it back.

    Unlike a checkpoint, the result supports column pruning and gives the join planner its true size.
    """
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, purpose), partition
    )


@contextmanager
def written_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large result like ``materialize_to_parquet``, then delete its files on exit."""
    folder = new_scratch_path(df.sparkSession, purpose)
    try:
        yield _write_and_read_back(df, folder)
    finally:
        remove_owned_folder(df.sparkSession, folder)


def _write_and_read_back(
    df: DataFrame, folder: str, partition: str | None = None
) -> DataFrame:
    df.write.parquet(folder, partitionBy=partition)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
