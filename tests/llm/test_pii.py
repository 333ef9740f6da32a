"""Tests for the PII parsers against reference regexes. All addresses, numbers and credentials here are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbwatch.llm import queries
from curbwatch.llm.pii import PATTERN_KINDS, find_personal_data, find_spans, redact
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *"@.+- ()aZ_é😀\n019٣",
    "255",
    "256",
    "1.2",
    "x.y",
    "4111 1111",
    "1111-1111",
    "000000",
    "+44",
    "0" * 9,
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


# Maps each PII type to its regex and the validator that a match must pass.
REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def expected_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=60).map("".join))
@settings(deadline=None, max_examples=1500)
def test_parsers_match_reference_regexes(text):
    assert find_spans(text) == expected_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 Jo.Doe@mail.example.com.", "😀 <EMAIL>."),
        ("a@b.c@d.e and a@b", "<EMAIL>@d.e and a@b"),
        ("10.0.0.0255.7 but 256.1.2.3.4", "<IP>.7 but 256.1.2.3.4"),
        ("4111-1111 1111 1111, 4111111111111112", "<CARD>, 4111111111111112"),
        ("+1 (555) 555-0100.) +1 555", "<PHONE>.) +1 555"),
        ("(see HTTPS://jo@host.example/a?b=1). http://", "(see <URL>). http://"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 please", "IBAN: <IBAN> please"),
        ("iban GB83WEST12345698765432", "iban GB83WEST12345698765432"),
        ("Account no. 12-345678, account 12", "Account no. <ACCOUNT>, account 12"),
        ("myaccount 1234567", "myaccount 1234567"),
        (
            'ACCESS_TOKEN = "made0up0value"; a token of 12345678',
            'ACCESS_TOKEN = "<SECRET>"; a token of 12345678',
        ),
        ("password: forgotten", "password: forgotten"),
    ],
)
def test_redaction_boundaries_and_validation(text, expected):
    assert redact(text, find_spans(text)) == expected


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "a@", "+1 ", "token=", "iban ", "http://", "account 1"]
)
def test_parses_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * (200_000 // len(unit)))
    assert time.process_time() - start_time < 5


def test_edge_case_rows_are_not_redacted(spark):
    result_df = find_personal_data(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "to x@y.example")])
    )
    expected = [
        *((doc_id, 0, text or "") for doc_id, text in EDGE_CASE_ROWS),
        (1, 1, "to <EMAIL>"),
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(spans) AS n_spans", "text"), expected
    )


def test_query_matches_reference_regexes_on_sample_data(spark, sample_dir, sample_rows):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in sample_rows:
        spans = [":".join(map(str, span)) for span in expected_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        ]
        assert results_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(results_by_id[doc_id].spans.split(","))
