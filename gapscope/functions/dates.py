"""Date arithmetic relative to an explicit as-of date, so that runs are reproducible."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def days_since(start_date: Column | str, as_of: date | Column) -> Column:
    """Return the number of days from ``start_date`` to ``as_of``; negative for a later start."""
    return F.datediff(F.lit(as_of), start_date)


def lookback_start(as_of: date, days: int) -> Column:
    """Return the lookback window's start date. It is constant-folded, allowing filter pushdown."""
    return F.date_sub(F.lit(as_of), days)


def age_in_year(birth_date: Column | str, as_of: date | Column) -> Column:
    """Return the age at the end of the as-of year."""
    return F.year(F.lit(as_of)) - F.year(birth_date)


def is_open(end_date: Column, as_of: date | Column) -> Column:
    """Check whether a record's end date is null or after the as-of date."""
    return F.coalesce(end_date > F.lit(as_of), F.lit(True))


def year_before(as_of: date | Column) -> Column:
    """Return the date one calendar year earlier. A leap day maps to 28 February."""
    return F.add_months(F.lit(as_of), -12)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return ``run_time`` (default: now) as a timestamp literal shared by all rows of a run."""
    return F.lit(run_time or datetime.now(UTC))


def month_ends(as_of: date, months: int) -> list[date]:
    """Return the latest ``months`` month-end dates on or before ``as_of``, oldest first."""
    dates, current = [], as_of + timedelta(days=1)
    for _ in range(months):
        current = current.replace(day=1) - timedelta(days=1)
        dates.append(current)
    return dates[::-1]
