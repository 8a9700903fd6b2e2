"""Sort keys for selecting one row per group with ``min`` or ``max`` instead of a window function.

Map-side partial aggregation means that even a billion-row group shuffles only one row per task.
Catalyst also prunes the aggregate when its columns are unused downstream.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that can differ at the same position in two ISO timestamps, in code-point order.
_ISO_CHARACTERS = ".0123456789Z"
# An epoch day beyond the year 9999.
_NULL_DATE_SENTINEL = 10_000_000


def nulls_last_sort_fields(*names: str) -> list[Column]:
    """Return struct fields that sort by the given columns, nulls last, preserving their names."""
    fields = []
    for name in names:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return fields


def descending_iso_text(text: Column | str) -> Column:
    """Return an ascending sort key that puts valid ISO strings in descending order, nulls last.

    Characters map to the reversed alphabet, and a high terminator makes a prefix sort after the
    longer strings that start with it.
    """
    inverted = F.translate(text, _ISO_CHARACTERS, _ISO_CHARACTERS[::-1])
    return F.concat_ws("", inverted, F.lit("~"))


def recency_key(start_date: Column | str, is_active: Column) -> Column:
    """Return an integer key that increases with the start date, with ``is_active`` in the low bit.

    A null start date counts as the latest, and active records win ties.
    """
    epoch_day = F.coalesce(F.unix_date(start_date), F.lit(_NULL_DATE_SENTINEL))
    return epoch_day * 2 + is_active.cast("int")


def latest_is_active(record_recency: Column) -> Column:
    """Aggregate ``recency_key`` values to check whether the latest record is active."""
    return F.max(record_recency).bitwiseAND(1) == 1
