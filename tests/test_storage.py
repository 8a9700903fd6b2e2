"""Tests for table storage, upserts and the shared scratch directory."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapscope.functions.frames import create_literal_df
from gapscope.sources.database import Database, MissingTableError
from gapscope.sources.filesystem import exists
from gapscope.sources.keyed_table import KeyedTable
from gapscope.sources.scratch import new_scratch_path, get_scratch_root, written_for_now
from tests.extracts import write_csv

MAY, JUNE = date(2024, 5, 31), date(2024, 6, 30)
KEY_VALUE_SCHEMA = "key string, value int"


def test_replace_overwrites_table_and_columns_are_read_in_lowercase(spark, database):
    database.replace("numbers", spark.range(5))
    database.replace("numbers", spark.range(2).toDF("Patient_ID"))
    assert database.read("numbers").columns == ["patient_id"]
    assert spark.table(f"{database.name}.numbers").count() == 2


def test_tables_missing_from_catalog_are_recovered_from_storage(spark, database):
    database.replace("numbers", spark.range(5))
    reopened_db = Database(spark, f"{database.name}_later", database.location)
    assert reopened_db.read("numbers").count() == 5
    assert reopened_db.replace("numbers", spark.range(1)).count() == 1


def test_missing_table_and_invalid_database_name_raise_clear_errors(spark, database):
    with pytest.raises(MissingTableError, match=f"{database.name}.absent"):
        database.read("absent")
    with pytest.raises(ValueError, match="plain database name"):
        Database(spark, "two words")


def simulate_failed_replace(database, table_name):
    failing_df = database.spark.range(8, numPartitions=4).filter(
        F.isnull(F.assert_true(F.col("id") < 7))
    )
    with pytest.raises(PySparkException):
        database.replace(table_name, failing_df)


def test_failed_write_preserves_existing_rows_and_needs_no_cleanup(spark, database):
    for row_count in (1, 2, 3):
        database.replace("numbers", spark.range(row_count))
        simulate_failed_replace(database, "numbers")
        reopened_db = Database(spark, f"{database.name}_{row_count}", database.location)
        assert (
            database.read("numbers").count()
            == reopened_db.read("numbers").count()
            == row_count
        )
        assert (
            spark.newSession().table(database.qualified("numbers")).count() == row_count
        )
    assert len(list(Path(database.location, "numbers").iterdir())) == 2


def test_reading_incomplete_or_unpublished_table_raises(spark, database):
    simulate_failed_replace(database, "failed")
    database.draft("unpublished", spark.range(1))
    for table_name in ("failed", "unpublished"):
        with pytest.raises(MissingTableError):
            database.read(table_name)


def test_stale_catalog_syncs_to_latest_published_version(spark, database):
    database.replace("numbers", spark.range(1))
    Database(spark, f"{database.name}_other", database.location).replace(
        "numbers", spark.range(2)
    )
    simulate_failed_replace(database, "numbers")
    assert spark.table(database.qualified("numbers")).count() == 2


def test_replace_rejects_managed_table(spark, database):
    database.create()
    spark.range(3).write.saveAsTable(database.qualified("theirs"))
    with pytest.raises(FileExistsError):
        database.replace("theirs", spark.range(1).toDF("other"))
    assert database.read("theirs").count() == 3


def test_replace_rejects_non_table_directory(spark, database):
    unrelated_file = Path(
        write_csv(Path(database.location) / "patients" / "letters.csv", [["keep"]])
    )
    with pytest.raises(FileExistsError):
        database.replace("patients", spark.range(1))
    assert unrelated_file.is_file()


def test_replace_days_overwrites_or_clears_only_given_dates(spark, database):
    def overwrite_days(rows, days):
        daily_df = create_literal_df(spark, rows, "value int, as_of_date date")
        return sorted(database.replace_days("daily", daily_df, days).collect())

    assert overwrite_days([], [MAY]) == []
    assert overwrite_days([(1, MAY), (2, JUNE), (3, JUNE)], [MAY, JUNE]) == [
        (1, MAY),
        (2, JUNE),
        (3, JUNE),
    ]
    assert overwrite_days([(4, JUNE)], [JUNE]) == [(1, MAY), (4, JUNE)]
    assert overwrite_days([(5, MAY)], [MAY, JUNE]) == [(5, MAY)]
    assert overwrite_days([], [MAY]) == []


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ("key",),
        merge_after=3,
    )


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, table):
    batches = [
        ({"a": 1, "b": 2}, []),
        ({"b": None, "c": 3}, ["a"]),
        ({"b": None, "c": 3}, ["a"]),
        ({"a": 4}, ["c", "never there"]),
        ({}, []),
    ]
    expected = {}
    assert table.read().collect() == []
    for updates, deleted_keys in batches:
        deleted_keys_df = create_literal_df(
            spark, [(key,) for key in deleted_keys], "key string"
        )
        table.upsert(
            create_literal_df(spark, list(updates.items()), KEY_VALUE_SCHEMA),
            deleted_keys_df,
        )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key not in deleted_keys
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert not any("0000000001" in path for path in table.read().inputFiles())


def test_small_upserts_are_compacted_and_expired_without_rewriting_large_table(
    spark, table, tmp_path
):
    large_df = spark.range(50_000).select(
        F.md5(F.hex("id")).alias("key"), F.lit(0).alias("value")
    )
    table.upsert(
        large_df.union(create_literal_df(spark, [("doomed", 0)], KEY_VALUE_SCHEMA))
    )
    table.upsert(create_literal_df(spark, [("a", 0)], KEY_VALUE_SCHEMA))
    reopened_table = replace(table, grace_seconds=0)
    for value in range(1, 5):
        deleted_keys_df = create_literal_df(
            spark, [("doomed",)] * (value == 1), "key string"
        )
        reopened_table.upsert(
            create_literal_df(spark, [("a", value)], KEY_VALUE_SCHEMA), deleted_keys_df
        )

    *earlier_dirs, compacted_dir = sorted(path.name for path in tmp_path.iterdir())
    assert earlier_dirs == ["0000000001-changes", "0000000002-changes"]
    assert compacted_dir.endswith("-since-2")
    assert table.read().filter("length(key) < 32").collect() == [("a", 4)]
    assert table.read().count() == 50_001


def test_uncommitted_upsert_is_ignored(spark, table, tmp_path):
    table.upsert(create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    uncommitted_df = create_literal_df(spark, [("a", 9)], KEY_VALUE_SCHEMA).withColumns(
        {"_deleted": F.lit(False), "_version": F.lit(2).cast("long")}
    )
    writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(str(tmp_path / "0000000002-changes"))
    assert table.read().collect() == [("a", 1)]
    table.upsert(create_literal_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: str(tmp_path)
        ),
    )
    first_path = new_scratch_path(session, "work")
    second_path = new_scratch_path(session, "work")
    assert first_path.startswith(str(tmp_path)) and first_path != second_path


def test_temporary_files_are_deleted_on_context_exit(spark):
    with written_for_now(spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3
        files = numbers_df.inputFiles()
    assert files and not any(exists(spark, path) for path in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
