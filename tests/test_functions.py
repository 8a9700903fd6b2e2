"""Unit tests for column expressions, using inputs with known expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gapscope.functions.dates import month_ends, utc_day
from gapscope.functions.frames import create_literal_df
from gapscope.functions.ordering import descending_iso_text
from gapscope.functions.parsing import (
    readable_day,
    try_parse_decimal,
    try_parse_timestamp,
)
from gapscope.functions.rates import pct, rounded_mean
from gapscope.functions.tasks import run_concurrently
from tests.extracts import INVALID_DATES


def evaluate(spark, expr_fn, inputs) -> dict:
    df = create_literal_df(
        spark, [(text,) for text in inputs], "text string"
    ).repartition(1)
    return dict(df.select("text", expr_fn(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_iso_dates(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = dict.fromkeys([*INVALID_DATES, None]) | {
        "2024-02-29": date(2024, 2, 29),
        "2024-06-30T23:59:59.999999Z": date(2024, 6, 30),
        "9999-12-31T00:00:00": date(9999, 12, 31),
    }
    assert evaluate(spark, readable_day, expected) == expected
    assert (
        evaluate(spark, lambda col: utc_day(try_parse_timestamp(col)), expected)
        == expected
    )


def test_parses_timestamps_as_utc_regardless_of_session_timezone(spark):
    micros = {
        "1970-01-01": 0,
        "1970-01-01T00:00:01.5": 1_500_000,
        "1969-12-31T23:59:59Z": -(10**6),
    }
    assert (
        evaluate(spark, lambda col: F.unix_micros(try_parse_timestamp(col)), micros)
        == micros
    )


def test_decimal_parsing_rounds_half_away_from_zero_without_overflow(spark):
    valid_cases = {
        " 7.99995 ": "8",
        "-7.99995": "-8",
        "+1.4e2": "140",
        ".5": "0.5",
        "5e-5": "0.0001",
        "999999.99994": "999999.9999",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid_inputs = [
        "999999.99995",
        "1e999999999",
        ">9",
        "NaN",
        "",
        "1 2",
        "9\t",
        "8d",
        "８",
        None,
    ]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert (
        evaluate(spark, lambda col: try_parse_decimal(col, 10, 4), expected) == expected
    )


def test_descending_key_reverses_iso_string_sort_order(spark):
    suffixes = ["", "Z", ".5", ".50", ".5Z", ".09Z"]
    inputs = [
        "1950-01-01",
        "1949-12-31",
        *[f"1950-01-01T00:00:00{suffix}" for suffix in suffixes],
    ]
    sort_keys = evaluate(spark, descending_iso_text, [*inputs, None])
    assert sorted(sort_keys, key=sort_keys.get) == [*sorted(inputs, reverse=True), None]


def test_pct_and_mean_round_half_up(spark):
    expected = {(1, 16): 6.3, (23, 80): 28.8, (1, 3): 33.3, (0, 5): 0.0, (0, 0): None}
    expected[(10**12, 16 * 10**12)] = 6.3
    counts_df = create_literal_df(spark, list(expected), "part long, whole long")
    assert [row[0] for row in counts_df.select(pct("part", "whole")).collect()] == [
        *expected.values()
    ]
    ages_df = create_literal_df(spark, [(70,), (70,), (70,), (71,), (None,)], "age int")
    assert ages_df.agg(rounded_mean("age")).first()[0] == 70.3


def test_month_ends_handles_year_boundary_and_leap_day():
    expected = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]
    assert (
        month_ends(date(2024, 2, 29), 3) == month_ends(date(2024, 3, 30), 3) == expected
    )


def test_run_concurrently_preserves_order_and_completes_other_tasks_on_failure(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(1 / divisor), [0, 1, 2])
    assert sorted(results) == [0.5, 1.0]
