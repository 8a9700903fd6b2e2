"""Rule-based detection of structured PII and other candidate identifiers in a single text."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Matches a token containing a digit or "@", plus any groups of digits that follow it.
_IDENTIFIER = re.compile(
    r"(?<![\w@./+-])(?=[A-Za-z_./+-]*+[0-9@])[\w@./+-]*\w"
    r"(?:(?<=[0-9])\)? \(?[0-9][0-9./-]*[0-9]\b)*",
    re.ASCII,
)
_MIN_IDENTIFIER_CHARS = 6


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``kind`` is None for unclassified candidates."""

    kind: str | None
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers and international phone numbers, in that order.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
    without retrying its substrings. Runs in time linear in the text length.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ipv4_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str, known_spans: list[Span]) -> list[Span]:
    """Find identifier-like spans that do not overlap ``known_spans``."""
    candidates, offset = [], 0
    for _, start, end in [
        *sorted(known_spans, key=lambda span: span.start),
        (None, len(text), 0),
    ]:
        candidates += [
            Span(None, *match.span())
            for match in _IDENTIFIER.finditer(text, offset, start)
        ]
        offset = max(offset, end)
    return [
        span for span in candidates if span.end - span.start >= _MIN_IDENTIFIER_CHARS
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email address spans.

    Searching outward from each "@" avoids a quadratic scan of long runs that contain none.
    """
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _NOT_DIGIT.sub("", match)
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", match)) <= 15
