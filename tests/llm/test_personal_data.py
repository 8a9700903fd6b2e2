"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscope.llm.identifiers import find_base_spans, find_candidate_spans
from gapscope.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table


def extract_digits(text):
    return [int(digit) for digit in re.sub("[^0-9]", "", text)]


def is_valid_card_number(digits):
    luhn_products = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    return (
        13 <= len(digits) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_products) % 10 == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    ("card", r"[0-9]([ -]?[0-9])+", lambda m: is_valid_card_number(extract_digits(m))),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (é07٣", "b.c", "@d.e", "1.2", ".255", ".256", "0000000"]
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    base_spans = find_base_spans(text)
    assert base_spans == find_reference_spans(text)
    assert not [
        c
        for c in find_candidate_spans(text, base_spans)
        for b in base_spans
        if c.start < b.end and b.start < c.end
    ]


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "7.", "a.", "@", "+7", "-"])
def test_long_runs_take_linear_time(unit):
    text = unit * 300_000
    assert len(find_candidate_spans(text, find_base_spans(text))) <= 1


def make_contact_notes():
    """Build texts where emails seed the "reach me at" pattern, whose handles seed "chat handle"."""
    texts = [f"Please reach me at user{n}@example.org today" for n in range(8)]
    texts += [f"You can reach me at: QX-{n}0417" for n in range(5)]
    texts += [f"Chat handle QX-{n}0417" for n in range(5)] + [
        "😀 chat handle zed_9981, bye"
    ]
    texts += [f"order number 5500{n}123" for n in range(9)] + [
        "order number 4111 1111 1111 1111"
    ]
    texts += [f"the 10.0.0.{n} host" for n in range(9)] + ["the model RX7-2000"]
    return texts + [
        " ".join(f"the {word}" for word in generate_words(random.Random(12), 200))
    ]


def collect_detected_pii(spark, texts, *options):
    rows = find_personal_data(table(spark, enumerate(texts)), *options).collect()
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
    }


def test_bootstrapping_discovers_new_identifiers_iteratively(spark):
    handles = {f"QX-{n}0417" for n in range(5)}
    for iterations, expected in ((1, handles), (5, handles | {"zed_9981"})):
        detected = collect_detected_pii(
            spark, make_contact_notes(), BootstrapConfig(max_iterations=iterations)
        )
        assert {value for kind, value in detected if kind == "identifier"} == expected


def test_duplicates_of_one_seed_do_not_create_a_pattern(spark):
    detected = collect_detected_pii(
        spark, ["see also a@example.org"] * 50 + ["see also ISO-9001"]
    )
    assert detected == {("email", "a@example.org")}


def test_redaction_replaces_spans_and_preserves_clean_texts(spark):
    pii_text = "é +1 (555) 010-9999, x.10.0.0.1@example.org; "
    pii_text += 'token = "0b96a8c8d7" 4111-1111-1111-1111.'
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "version 3.14 of 2024, 999.1.1.1 and 4111-1111-1111-1112",
    ]
    result_df = redact(
        find_personal_data(table(spark, enumerate([pii_text, pii_text, *clean_texts])))
    )
    redacted = 'é [PHONE], [EMAIL]; token = "[SECRET]" [CARD].'
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        redacted,
        redacted,
        *clean_texts,
    ]
