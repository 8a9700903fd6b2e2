"""Lossless reading and writing of UTF-8 CSV files with a header row.

A path may point to a single file or to a folder of part files with the same header. Multiline
values are supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.functions.frames import quoted_columns
from gapscope.functions.text import coalesce_empty
from gapscope.schemas import build_string_schema
from gapscope.sources.csv_records import read_csv_records
from gapscope.sources.filesystem import join_path, validate_overwrite_path

# Exact strings that represent a missing value in an export, in addition to the empty field.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Quotes are escaped by doubling. Unless charToEscapeQuoteEscaping is also set, the parser treats
# NUL as an escape character and drops it.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Matches a quoted field, or an unquoted field up to the next comma.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def read_csv_text(
    spark: SparkSession, path: str, position: str | None = None
) -> DataFrame:
    """Read a CSV into string columns named by its header. Empty and missing fields become null.

    ``position`` names an optional column holding the 1-based record number in file order. A record
    with a value after the last column, or with text after a closing quote, has misaligned fields
    and fails the read regardless of which columns are selected.
    """
    header, records_df = read_csv_records(spark, path)
    is_well_formed = F.col("record").rlike(
        rf'\A{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{0,{len(header) - 1}}}+(?:,(?:"")?)*+\z'
    )
    error_template = (
        "Record %d of %s has more cells than the header, or text after a closing quote"
    )
    malformed_error = F.raise_error(
        F.format_string(error_template, "position", F.lit(path))
    )
    validated_df = records_df.filter(
        F.when(is_well_formed, True).otherwise(malformed_error)
    )
    parsed_record = F.from_csv(
        "record", build_string_schema(header).toDDL(), _DIALECT
    ).alias("cells")
    position_columns = [F.col("position").alias(position)] if position else []
    return validated_df.select(parsed_record, "position").select(
        "cells.*", *position_columns
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an EHR export file, normalizing headers to ``UPPER_SNAKE`` and null markers to null."""
    raw_df = read_csv_text(spark, path)
    column_names = [
        name.upper().replace(" ", "_").replace("-", "_") for name in raw_df.columns
    ]
    null_markers = [F.lit(marker) for marker in ("", *NULL_MARKERS)]
    cleaned_columns = [
        F.when(~column.isin(null_markers), column) for column in quoted_columns(raw_df)
    ]
    return raw_df.select(cleaned_columns).toDF(*column_names)


def read_notes(spark: SparkSession, path: str) -> DataFrame:
    """Read notes as ``note_id`` (1-based, in file order), ``patient_id`` and ``clinical_note``.

    If the ID column is missing, patient IDs default to P00001, P00002 and so on. If the note column
    is missing, notes are empty. No value is null, and null markers such as NA are kept as text.
    """
    records_df = read_csv_text(spark, path, position="_position")
    fallbacks = {
        "patient_id": F.format_string("P%05d", "_position"),
        "clinical_note": F.lit(""),
    }
    return records_df.select(
        F.col("_position").alias("note_id"),
        *[
            (coalesce_empty(name) if name in records_df.columns else fallback).alias(
                name
            )
            for name, fallback in fallbacks.items()
        ],
    )


def export_csv(df: DataFrame, folder: str, name: str, quote_all: bool = False) -> str:
    """Write CSV part files with headers to ``folder/name``, named in row order, and return the path.

    Overwrites a previous export at that path, but refuses to overwrite anything else.
    """
    path = validate_overwrite_path(df.sparkSession, join_path(folder, name))
    writer = df.write.options(
        **_DIALECT, header=True, quoteAll=quote_all, timeZone="UTC"
    )
    writer.mode("overwrite").csv(path)
    return path
