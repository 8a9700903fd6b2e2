"""Text normalisation and matching helpers."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = " \t\n\r\f\v"


def trim_upper(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase. Tabs and line breaks are preserved."""
    return F.upper(F.trim(text))


def trim_lower(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase. Tabs and line breaks are preserved."""
    return F.lower(F.trim(text))


def remove_dots(code: Column) -> Column:
    """Remove all dots from a code."""
    return F.replace(code, F.lit("."), F.lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(_WHITESPACE))


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse whitespace, so that comparisons ignore formatting."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\n\r]+", " "))


def contains_any_term(text: Column, terms: Iterable[str]) -> Column:
    """Check whether any term occurs with no adjacent ASCII letter or digit, ignoring ASCII case."""
    # Running the lookbehind only after a match is several times faster than at every position.
    alternatives = "|".join(
        f"{term}(?<![a-z0-9]{term})" for term in map(re.escape, terms)
    )
    return text.rlike(f"(?i)(?:{alternatives})(?![a-z0-9])")
