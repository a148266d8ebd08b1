"""Test PII pattern matching, validation, context scoring and redaction. All personal data here is synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries
from tallyloom.llm.pii import find_pii, find_spans, redact_pii
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = (
        int(d)
        for pos, digit in enumerate(extract_digits(text)[::-1])
        for d in str(digit * (1 + pos % 2))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_sample_matches_reference_spans(spark, sample_tables):
    result = {
        row["doc_id"]: row
        for row in queries.personal_data(spark, sample_tables).collect()
    }
    for doc_id, text in read_sample_rows(sample_tables, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert list(result[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert result[doc_id]["spans"].startswith(serialized_spans)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.. -+(😀1",
                "a@b.c",
                "255",
                "256",
                "007.",
                "1.2.3",
                "4111111111111111",
            ]
        )
    )
)
def test_linear_search_matches_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_spans(text) if span[0] in REFERENCE_PII_RULES
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, found",
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            {"iban": "GB82 WEST 1234 5698 7654 32"},
        ),
        ("pay GB83WEST12345698765432 now", {}),
        ("4111 1111 1111 1112", {}),
        ("call (212) 555-0100", {"local_phone": "(212) 555-0100"}),
        ("rooms 212 555 0100", {}),
        ("call +1 (212) 555-0100", {"phone": "+1 (212) 555-0100"}),
        ("it is 123-45-6789", {"ssn": "123-45-6789"}),
        ("invoice 123-45-6789", {}),
        ("routing 123456780 or 123456789", {"routing_number": "123456780"}),
        ("from 2001:db8::7 at 12:30:45", {"ipv6": "2001:db8::7"}),
        ('token = "0123456789abcdef"', {"secret": "0123456789abcdef"}),
        ('colour = "0123456789abcdef"', {}),
    ],
)
def test_validators_and_context_filter_matches(text, found):
    assert {kind: text[start:end] for kind, start, end, _ in find_spans(text)} == found


def test_context_adjusts_score_without_dropping_always_reported_span():
    scores = [
        find_spans(f"{word} 10.0.0.1")[0][3] for word in ("version", "and", "server")
    ]
    assert scores[0] < 0.5 < scores[1] < scores[2]


def test_redacts_edge_case_rows_in_place(spark):
    clean_rows = [
        *EDGE_CASE_ROWS,
        (20, "1" * 200_000),
        (21, "1." * 3 + "9" * 5000),
        (22, "@" * 50_000 + "+1" + " " * 50_000),
    ]
    pii_rows = [
        (23, "😀 x1.2.3.4@mail.test, +1 212 555 0100."),
        (24, "x " * 100_000 + "a@b.test"),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, clean_rows + pii_rows))
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns
    expected = [(23, "😀 [EMAIL], [PHONE]."), (24, "x " * 100_000 + "[EMAIL]")]
    assert_same_rows(redacted["doc_id", "text"].collect(), clean_rows + expected)
    counts = [(doc_id, 0) for doc_id, _ in clean_rows] + [(23, 3), (24, 1)]
    assert_same_rows(
        find_pii(docs).selectExpr("doc_id", "size(spans)").collect(), counts
    )
    assert find_pii(make_docs_df(spark, [])).collect() == []
