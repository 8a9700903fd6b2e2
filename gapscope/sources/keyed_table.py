"""Upserts on plain Parquet, for clusters without a transactional table format."""

import re
import time
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from gapscope.functions.frames import create_empty_df, union_by_name
from gapscope.sources.filesystem import (
    SUCCESS_MARKER,
    get_size_bytes,
    join_path,
    exists,
    list_folder,
    remove_owned_folder,
)

_VERSION_FOLDER_PATTERN = re.compile(r"([0-9]+)-(changes|whole|since-([0-9]+))")


class _VersionFolder(NamedTuple):
    """A folder holding the net changes for versions ``first`` through ``version``."""

    version: int
    first: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Assumes non-null keys and one writer.

    Each upsert writes only the changed rows to a new version folder. A folder is committed once
    Spark writes its ``_SUCCESS`` marker, so interrupted writes are never read. At ``merge_after``
    live folders the newest are compacted, back to the oldest one that is no larger than all newer
    ones combined. The base data is therefore only rewritten once the changes have grown to its size.

    Folders created by this writer are deleted ``grace_seconds`` after a compaction supersedes them.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: tuple[str, ...]
    merge_after: int = 16
    grace_seconds: float = 3600
    _expiry_of_own: dict[str, float] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty if nothing has been written."""
        return (
            self._net(self._live_folders())
            .filter("NOT _deleted")
            .select(*self.schema.names)
        )

    def upsert(self, df: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Atomically insert or update the rows in ``df`` and delete ``deleted_keys``.

        Rows contain full values rather than increments, so the operation is idempotent.
        """
        change_dfs = [
            df.select(*self.schema.names).withColumn("_deleted", F.lit(False))
        ]
        if deleted_keys is not None:
            change_dfs.append(
                deleted_keys.select(*self.keys).withColumn("_deleted", F.lit(True))
            )
        self._commit(union_by_name(change_dfs), "changes")
        if len(live_folders := self._live_folders()) >= self.merge_after:
            self._merge_newest(live_folders)
        for path, expiry in list(self._expiry_of_own.items()):
            if expiry <= time.monotonic():
                remove_owned_folder(self.spark, path)
                del self._expiry_of_own[path]

    def _merge_newest(self, live_folders: list[_VersionFolder]) -> None:
        sizes = [get_size_bytes(self.spark, folder.path) for folder in live_folders]
        merge_count = max(
            (i + 1 for i in range(2, len(live_folders)) if sizes[i] <= sum(sizes[:i])),
            default=2,
        )
        if merge_count == len(live_folders):
            self._commit(self._net(live_folders).filter("NOT _deleted"), "whole")
        else:
            self._commit(
                self._net(live_folders[:merge_count]),
                f"since-{live_folders[merge_count - 1].first}",
            )
        for path in self._expiry_of_own.keys() & {
            folder.path for folder in live_folders[:merge_count]
        }:
            self._expiry_of_own[path] = time.monotonic() + self.grace_seconds

    def _net(self, folders: list[_VersionFolder]) -> DataFrame:
        """Return the latest row or tombstone per key. The large oldest folder is only anti-joined."""
        if len(folders) < 2:
            return self._scan(folders)
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_row = F.max_by(
            F.struct(*value_columns, "_deleted", "_version"), "_version"
        ).alias("row")
        changes_df = self._scan(folders[:-1])
        latest_df = (
            changes_df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "row.*")
        )
        unchanged_df = self._scan(folders[-1:]).join(
            changes_df, list(self.keys), "left_anti"
        )
        return unchanged_df.unionByName(latest_df)

    def _commit(self, df: DataFrame, folder_suffix: str) -> None:
        version = max((folder.version for folder in self._folders()), default=0) + 1
        path = join_path(self.folder, f"{version:010d}-{folder_suffix}")
        writer = df.withColumn("_version", F.lit(version).cast("long")).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._expiry_of_own[path] = float("inf")

    def _folders(self) -> list[_VersionFolder]:
        """List all version folders, newest first."""
        folders = []
        for match in filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch, list_folder(self.spark, self.folder)
            ),
        ):
            first_version = 0 if match[2] == "whole" else int(match[3] or match[1])
            folders.append(
                _VersionFolder(
                    int(match[1]), first_version, join_path(self.folder, match[0])
                )
            )
        return folders[::-1]

    def _live_folders(self) -> list[_VersionFolder]:
        """List the committed folders that have not been superseded, newest first."""
        live_folders: list[_VersionFolder] = []
        for folder in self._folders():
            is_superseded = live_folders and folder.version >= live_folders[-1].first
            if not is_superseded and exists(
                self.spark, join_path(folder.path, SUCCESS_MARKER)
            ):
                live_folders.append(folder)
        return live_folders

    def _scan(self, folders: list[_VersionFolder]) -> DataFrame:
        metadata_fields = [
            StructField("_deleted", BooleanType()),
            StructField("_version", LongType()),
        ]
        schema = StructType([*self.schema.toNullable(), *metadata_fields])
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[folder.path for folder in folders]
        )
