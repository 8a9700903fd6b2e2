"""Tests that CSV reads and writes are lossless regardless of how files are split across tasks."""

import csv
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gapscope.functions.frames import create_literal_df
from gapscope.sources.csv_files import (
    export_csv,
    read_csv_text,
    read_notes,
    read_raw_csv,
)
from tests.comparison import read_exported_rows
from tests.extracts import write_csv


def make_edge_case_rows(n_rows: int, n_columns: int) -> list[list[str]]:
    """Generate rows of characters that CSV parsers often mishandle, with one long multiline field."""
    rng = random.Random(n_columns)
    characters = ["a", " ", '"', ",", "\n", "\r", "\r\n", "\\", "\x00", "#", "\t", "🙂"]
    rows = [
        [
            "".join(rng.choices(characters, k=rng.randint(0, 6)))
            for _ in range(n_columns)
        ]
        for _ in range(n_rows)
    ]
    rows[n_rows // 3][0] = 'a long, "long"\n\nnote\n' * 900
    return rows


@pytest.fixture(params=["128m", "7"])
def any_split(request, settings):
    """Run the test with unsplit files and with input splits shorter than most lines."""
    settings({"spark.sql.files.maxPartitionBytes": request.param})


def read_bytes(spark, tmp_path, content: bytes):
    (path := tmp_path / "cells.csv").write_bytes(content)
    return read_csv_text(spark, str(path), "place")


@pytest.mark.parametrize("split_bytes", ["128m", "4096"])
@pytest.mark.parametrize(
    ("width", "line_ending", "quoting"),
    [
        (3, "\n", csv.QUOTE_MINIMAL),
        (2, "\r\n", csv.QUOTE_ALL),
        (1, "\r\n", csv.QUOTE_MINIMAL),
    ],
)
def test_read_preserves_record_order(
    spark, settings, tmp_path, split_bytes, width, line_ending, quoting
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    header = ["a b", "c-d", "e"][:width]
    rows = make_edge_case_rows(1500, width)
    for part_number, part_rows in enumerate([rows[:1000], [], rows[1000:]]):
        path = tmp_path / f"part-{part_number}.csv"
        write_csv(
            path, [header, *part_rows], lineterminator=line_ending, quoting=quoting
        )
    df = read_csv_text(spark, str(tmp_path), "place")
    assert df.columns == [*header, "place"]
    expected = [(*row, row_number) for row_number, row in enumerate(rows, 1)]
    assert df.fillna("").orderBy("place").collect() == expected


def test_handles_bom_blank_lines_and_missing_trailing_newline(
    spark, tmp_path, any_split
):
    path = tmp_path / "cells.csv"
    path.write_bytes('\ufeff"a",b\r\n\r\n1,\r\n\r\n3,4'.encode())
    df = read_csv_text(spark, str(path), "place")
    assert df.columns == ["a", "b", "place"]
    assert sorted(df.collect()) == [("1", None, 1), ("3", "4", 2)]


def test_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path, any_split):
    rows = [["a.b", "c"], ["1,\n2"], ["3", "4"]]
    padded_df = read_csv_text(spark, write_csv(tmp_path / "short.csv", rows))
    assert sorted(padded_df.collect()) == [("1,\n2", None), ("3", "4")]
    assert padded_df.count() == 2
    path = write_csv(tmp_path / "long.csv", [*rows, ["5\n6", "", "7"]])
    with pytest.raises(SparkRuntimeException, match="more cells than the header"):
        read_csv_text(spark, path).collect()


@pytest.mark.parametrize("record", [b"p1,I50.9,,lost", b'p1,"I50".9'])
def test_rejects_malformed_records_regardless_of_column_pruning(
    spark, tmp_path, any_split, record
):
    df = read_bytes(spark, tmp_path, b"patient,code\n" + record)
    for action in (df.count, df.select("code").collect):
        with pytest.raises(
            SparkRuntimeException, match="Record 1 .* more cells than the header"
        ):
            action()


def test_unquoted_comma_raises_instead_of_truncating_note(spark, tmp_path, any_split):
    (path := tmp_path / "notes.csv").write_text(
        "visit,patient_id,clinical_note\nv1,p1,one, two\n"
    )
    with pytest.raises(SparkRuntimeException, match="more cells than the header"):
        read_notes(spark, str(path)).collect()


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        (
            b"id,height\n1,5'10\"\n2,6'\n3,5'2\"\n",
            [("1", "5'10\""), ("2", "6'"), ("3", "5'2\"")],
        ),
        (b"patient,code\np1,I50.9\r\np2,I10\r\n", [("p1", "I50.9"), ("p2", "I10")]),
        (b"patient,code\r\np1,I50.9\np2,I10\n", [("p1", "I50.9"), ("p2", "I10")]),
        (b'a,b\n1,2,,""\n3" wide,"x\n\ny"\n', [("1", "2"), ('3" wide', "x\n\ny")]),
    ],
)
def test_handles_stray_quotes_and_mixed_line_endings(
    spark, tmp_path, any_split, content, rows
):
    assert (
        read_bytes(spark, tmp_path, content).orderBy("place").drop("place").collect()
        == rows
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, any_split):
    write_csv(tmp_path / "part-0.csv", [["a", "b"], ["1", "2"]])
    write_csv(tmp_path / "part-1.csv", [["b", "a"], ["2", "1"]])
    with pytest.raises(ValueError, match="header of .*part-1.csv"):
        read_csv_text(spark, str(tmp_path))


def test_rejects_unclosed_quote_before_reading_records(spark, tmp_path, any_split):
    with pytest.raises(ValueError, match="never closed"):
        read_bytes(spark, tmp_path, b'a,b\n1,"open\n2,3\n4,5\n')


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    for part_number in (100_000, 99_999):
        write_csv(tmp_path / f"part-{part_number}.csv", [["number"], [part_number]])
    df = read_csv_text(spark, str(tmp_path), "place")
    assert df.orderBy("place").collect() == [("99999", 1), ("100000", 2)]


def test_large_file_is_read_in_parallel_without_a_shuffle(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    df = read_bytes(spark, tmp_path, b"a,b\n" + b'1,"two"\n' * 1000)
    assert df.select(F.spark_partition_id()).distinct().count() >= 8
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_raw_read_normalizes_headers_and_nulls_only_exact_markers(spark, tmp_path):
    rows = [
        ["birth date", "zip-code", "a.b"],
        ["NA", "02134", " NA"],
        ["", "null", "Null"],
    ]
    raw_df = read_raw_csv(spark, write_csv(tmp_path / "patients.csv", rows))
    assert raw_df.columns == ["BIRTH_DATE", "ZIP_CODE", "A.B"]
    assert raw_df.collect() == [(None, "02134", " NA"), (None, None, "Null")]


def test_notes_without_ids_get_untruncated_sequential_ids(spark, tmp_path):
    path = write_csv(
        tmp_path / "notes.csv", [["clinical_note"], [""], *[["NA"]] * 100_000]
    )
    notes_df = read_notes(spark, path).filter("note_id IN (1, 100001)")
    assert sorted(notes_df.collect()) == [(1, "P00001", ""), (100_001, "P100001", "NA")]


def test_missing_note_column_defaults_to_empty_string(spark, tmp_path):
    path = write_csv(
        tmp_path / "ids.csv", [["patient_id", "ward"], ["a", "3"], ["", "4"]]
    )
    assert sorted(read_notes(spark, path).collect()) == [(1, "a", ""), (2, "", "")]


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    rows = make_edge_case_rows(500, 2)
    for _ in range(2):
        path = export_csv(
            create_literal_df(spark, rows, "a string, b string"), tmp_path, "cells.csv"
        )
    assert [[row["a"], row["b"]] for row in read_exported_rows(path)] == rows


@pytest.mark.parametrize("precious", ["cells.csv", "cells.csv/notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, precious):
    write_csv(tmp_path / precious, [["keep"]])
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), tmp_path, "cells.csv")
    assert (tmp_path / precious).is_file()
