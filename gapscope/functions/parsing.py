"""Strict parsers for date, timestamp and numeric strings.

Spark's casts accept values that are invalid in an export (``2024``, ``2024-1-5 noon``), so a regex
validates the format first and the cast only checks the calendar date or numeric range. Invalid
input returns null. Results do not depend on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?Z?"
_ISO_DATE_OR_TIME = rf"\A{_ISO_DATE}(?:{_ISO_TIME})?\z"
_ISO_DATE_LENGTH = len("YYYY-MM-DD")

_DIGITS = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+{_DIGITS} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_DIGITS}[eE][+-]?[0-9]++ *+\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an already validated ISO string as a timestamp. A date-only value is midnight UTC."""
    suffix = (
        F.when(text.endswith("Z"), "")
        .when(F.length(text) == _ISO_DATE_LENGTH, "T00:00:00Z")
        .otherwise("Z")
    )
    return F.concat(text, suffix).try_cast("timestamp")


def readable_day(text: Column) -> Column:
    """Parse the UTC date from ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z]``."""
    return F.when(
        text.rlike(_ISO_DATE_OR_TIME),
        F.substring(text, 1, _ISO_DATE_LENGTH).try_cast("date"),
    )


def try_parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp from any format that ``readable_day`` accepts."""
    return F.when(text.rlike(_ISO_DATE_OR_TIME), parse_iso_timestamp(text))


def try_parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero to ``scale`` places; null on overflow."""
    decimal_type = f"decimal({precision},{scale})"
    number = text.try_cast(decimal_type)
    # Rescaling a value such as 1e-999999999 would make the cast build a billion-digit number.
    underflows = F.abs(text.try_cast("double")) < 10.0 ** -(scale + 1)
    return F.when(text.rlike(_PLAIN_NUMBER), number).when(
        text.rlike(_SCIENTIFIC_NUMBER),
        F.when(underflows, F.lit(0).cast(decimal_type)).otherwise(number),
    )


def parse_iso_timestamp_sql(column: str) -> str:
    """Return the SQL equivalent of ``parse_iso_timestamp``, for use in views."""
    suffix = (
        f"CASE WHEN endswith({column}, 'Z') THEN '' "
        f"WHEN length({column}) = {_ISO_DATE_LENGTH} THEN 'T00:00:00Z' ELSE 'Z' END"
    )
    return f"try_cast({column} || {suffix} AS TIMESTAMP)"


def try_parse_date_sql(column: str) -> str:
    """Return the SQL equivalent of ``readable_day``, for use in views."""
    date_sql = f"try_cast(left({column}, {_ISO_DATE_LENGTH}) AS DATE)"
    return f"CASE WHEN {column} RLIKE r'{_ISO_DATE_OR_TIME}' THEN {date_sql} END"


def try_parse_decimal_sql(column: str, precision: int, scale: int) -> str:
    """Return the SQL equivalent of ``try_parse_decimal``, for use in views."""
    underflows = f"abs(try_cast({column} AS DOUBLE)) < 1e-{scale + 1}"
    return (
        f"try_cast(CASE WHEN {column} RLIKE r'{_PLAIN_NUMBER}' THEN {column} "
        f"WHEN {column} RLIKE r'{_SCIENTIFIC_NUMBER}' THEN if({underflows}, '0', {column}) END "
        f"AS DECIMAL({precision}, {scale}))"
    )
