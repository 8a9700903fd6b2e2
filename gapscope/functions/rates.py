"""Rate calculations for reports.

Rounding uses integer arithmetic, so a tie such as 23 of 80 (28.75%) always rounds up and is not
affected by floating-point error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_long(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("long")


def _divide_to_one_decimal(numerator: Column, denominator: Column) -> Column:
    tenths = F.call_function(
        "div",
        numerator * 20 + F.sign(numerator).cast("long") * denominator,
        denominator * 2,
    )
    return F.when(denominator > 0, tenths / 10)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a percentage, rounded half up to one decimal; null if ``denominator`` is 0."""
    return _divide_to_one_decimal(_to_long(numerator) * 100, _to_long(denominator))


def pct_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Like ``pct``, but return 0 if ``denominator`` is 0, for display on dashboard cards."""
    return F.coalesce(pct(numerator, denominator), F.lit(0.0))


def remaining_pct(rounded_pct: Column) -> Column:
    """Return the complement of a rounded percentage, so the displayed values sum to 100."""
    return F.round(100 - rounded_pct, 1)


def rounded_mean(column: str) -> Column:
    """Average an integer column, rounded half up to one decimal; null if it has no values."""
    return _divide_to_one_decimal(F.sum(column), F.count(column))
