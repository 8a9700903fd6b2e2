"""Read and overwrite tables in a catalog database."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from gapscope.functions.frames import create_empty_df
from gapscope.records import Records
from gapscope.sources.filesystem import (
    SUCCESS_MARKER,
    join_path,
    exists,
    write_marker,
    list_folder,
    validate_overwrite_path,
)
from gapscope.sources.scratch import new_scratch_path, materialize_to_parquet

DAY_COLUMN = "as_of_date"
PART_COLUMN = "part_no"

_COPY_FOLDERS = ("copy-a", "copy-b")
_VERSION_MARKER_PREFIX = "_VERSION-"


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been built."""


@dataclass(frozen=True)
class StagedTable:
    """A fully written table version that is not visible to readers until it is published."""

    table: str
    version: int
    folder: str
    rows: DataFrame


@dataclass(frozen=True)
class Database:
    """A catalog database of Parquet tables, each supporting one writer at a time.

    Each table is a folder under the database's ``location``, which defaults to the session's
    warehouse. Sessions without a persistent metastore rediscover the tables there. Each folder holds
    two alternating copies: readers use the published one while a job writes the other.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    _pointed_at: dict[str, str] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} is not a plain database name")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Return a uniquely named database in the shared scratch folder, for an isolated run."""
        name = f"gapscope_{purpose}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, new_scratch_path(spark, purpose))

    def create(self) -> None:
        """Create the database if it does not exist."""
        if self.spark.catalog.databaseExists(self.name):
            return
        statement = f"CREATE DATABASE IF NOT EXISTS {self.name}"
        if self.location:
            self.spark.sql(
                f"{statement} LOCATION :location", {"location": self.location}
            )
        else:
            self.spark.sql(statement)

    def expose(self, view: str, df: DataFrame) -> str:
        """Register ``df`` as the temporary view ``<database>_<view>`` and return that name."""
        df.createOrReplaceTempView(name := f"{self.name}_{view}")
        return name

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        The previous version stays readable until the write completes, including after a failure.
        """
        staged = self.draft(table, df)
        self.publish(staged)
        return staged.rows

    def draft(self, table: str, df: DataFrame, in_parts: bool = False) -> StagedTable:
        """Stage a table's next version. With ``in_parts``, write ``df`` as partition ``part_no=0``."""
        validate_overwrite_path(self.spark, self._folder(table), own=_COPY_FOLDERS)
        if self._entry(table).get("type", "EXTERNAL") != "EXTERNAL":
            raise FileExistsError(
                f"{self.qualified(table)} exists and was not made by these jobs"
            )
        version = self._catch_up(table) + 1
        folder = self._copy(table, version)
        schema = df.schema.toNullable()
        if in_parts:
            schema = schema.add(PART_COLUMN, IntegerType())
            truncate_writer = create_empty_df(self.spark, schema).write.option(
                "partitionOverwriteMode", "static"
            )
            truncate_writer.parquet(folder, "overwrite", partitionBy=PART_COLUMN)
        df.write.parquet(
            join_path(folder, f"{PART_COLUMN}=0") if in_parts else folder, "overwrite"
        )
        return StagedTable(
            table, version, folder, self.spark.read.schema(schema).parquet(folder)
        )

    def publish(self, *staged_tables: StagedTable) -> None:
        """Point each table at its staged version. This is a fast, metadata-only operation."""
        for staged in staged_tables:
            write_marker(
                self.spark,
                join_path(staged.folder, f"{_VERSION_MARKER_PREFIX}{staged.version}"),
            )
            self._register(staged.table, staged.folder, staged.rows.schema)
            self._pointed_at[staged.table] = staged.folder

    def version(self, table: str) -> int:
        """Return the table's latest published version, or 0 if it has never been published."""
        folder = self._folder(table)
        names = [
            name
            for copy_folder in _COPY_FOLDERS
            for name in list_folder(self.spark, join_path(folder, copy_folder))
        ]
        version_markers = [
            name for name in names if name.startswith(_VERSION_MARKER_PREFIX)
        ]
        return max(
            (
                int(name.removeprefix(_VERSION_MARKER_PREFIX))
                for name in version_markers
            ),
            default=0,
        )

    def replace_part(self, table: str, part_no: int, df: DataFrame) -> None:
        """Overwrite one ``part_no`` partition with ``df``, leaving the others unchanged."""
        partition_path = join_path(
            self._copy(table, self._catch_up(table)), f"{PART_COLUMN}={part_no}"
        )
        df.write.parquet(partition_path, "overwrite")
        self.spark.catalog.recoverPartitions(self.qualified(table))

    def replace_days(
        self, table: str, df: DataFrame, days: Sequence[date]
    ) -> DataFrame:
        """Overwrite the ``as_of_date`` partitions for ``days`` with ``df``.

        Other partitions are unchanged. Returns the full stored table.
        """
        folder = self._folder(table)
        partition_paths = {
            day: join_path(folder, f"{DAY_COLUMN}={day}") for day in days
        }
        existing_days = {
            day for day in days if exists(self.spark, partition_paths[day])
        }
        if existing_days:
            # Dynamic partition overwrite would leave stale rows in partitions with no new data.
            df = materialize_to_parquet(df, table)
            days_with_data = {
                row[0] for row in df.select(DAY_COLUMN).distinct().take(len(days))
            }
            empty_df = create_empty_df(self.spark, df.drop(DAY_COLUMN).schema)
            for day in existing_days - days_with_data:
                empty_df.write.mode("overwrite").parquet(partition_paths[day])
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DAY_COLUMN).parquet(folder)
        write_marker(self.spark, join_path(folder, SUCCESS_MARKER))
        self._declare(table, folder, df.schema, DAY_COLUMN)
        return self.spark.table(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the latest complete version of a table, with lowercase column names."""
        self._catch_up(table)
        qualified_name = self.qualified(table)
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.refreshTable(qualified_name)
            df = self.spark.table(qualified_name)
        elif exists(self.spark, join_path(self._folder(table), SUCCESS_MARKER)):
            df = self.spark.read.parquet(self._folder(table))
        else:
            raise MissingTableError(
                f"Table {qualified_name} is missing; run the job that builds it"
            )
        return df.toDF(*[name.lower() for name in df.columns])

    def records(self) -> Records:
        """Return the clinical tables loaded into this database."""
        return Records(self.read, self.name)

    def qualified(self, relation: str) -> str:
        """Return the database-qualified name of a table or persistent view."""
        return f"{self.name}.{relation}"

    def _entry(self, table: str) -> dict:
        """Return a table's catalog metadata, or an empty dict if it is not registered."""
        qualified_name = self.qualified(table)
        if not self.spark.catalog.tableExists(qualified_name):
            return {}
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {qualified_name} AS JSON"
        ).collect()
        return json.loads(description[0])

    def _catch_up(self, table: str) -> int:
        """Return the published version, syncing the catalog entry to it if missing or stale."""
        version = self.version(table)
        if version and (folder := self._copy(table, version)) != self._pointed_at.get(
            table
        ):
            catalog_location = self._entry(table).get("location", "")
            if catalog_location.rpartition("/")[2] != folder.rpartition("/")[2]:
                self._register(table, folder, self.spark.read.parquet(folder).schema)
            self._pointed_at[table] = folder
        return version

    def _register(self, table: str, folder: str, schema: StructType) -> None:
        """Set the table's location in one step, or recreate it if partitioned or its schema changed."""
        qualified_name = self.qualified(table)
        is_partitioned = PART_COLUMN in schema.names
        if self.spark.catalog.tableExists(qualified_name):
            if not is_partitioned and self.spark.table(qualified_name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION :folder",
                    {"folder": folder},
                )
                return
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self._declare(table, folder, schema, PART_COLUMN if is_partitioned else None)

    def _declare(
        self, table: str, folder: str, schema: StructType, partition_column: str | None
    ) -> None:
        self.create()
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION :folder",
            {"folder": folder},
        )
        if partition_column:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def _copy(self, table: str, version: int) -> str:
        return join_path(
            self._folder(table), _COPY_FOLDERS[(version - 1) % len(_COPY_FOLDERS)]
        )

    def _folder(self, table: str) -> str:
        if self.location:
            return join_path(self.location, table)
        if self.spark.catalog.databaseExists(self.name):
            return join_path(
                self.spark.catalog.getDatabase(self.name).locationUri, table
            )
        warehouse = self.spark.conf.get("spark.sql.warehouse.dir")
        return join_path(warehouse, f"{self.name.lower()}.db", table)
