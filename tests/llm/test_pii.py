"""Test PII span detection. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchlens.llm.pii import detect_pii, find_spans
from searchlens.llm.pii_recognizers import RECOGNIZERS
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_ids,
    collect_row_counts,
)

CARD = "4111 1111 1111 1111"


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(number):
    weighted_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 14 <= len(extract_digits(s)) <= 19
        and is_luhn_valid(extract_digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(extract_digits(s)) <= 15),
}
FRAGMENTS = [
    *"a0@.-+ (é",
    "255",
    "256",
    "1.2",
    ".3.4",
    "a@b.c",
    "+1 ",
    "555 12345",
    CARD,
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_patterns_with_hints_match_reference_detectors(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    recognizers = [r for r in RECOGNIZERS if r.always and re.search(r.hint, text)]
    actual = [span[:3] for span in find_spans(text, recognizers, 0.5)]
    assert actual == sorted(expected, key=lambda span: span[1])


def test_detection_uses_checksums_and_context(spark):
    expected = {
        f"😀 pay {CARD}, not 4111 1111 1111 1112": "😀 pay [CARD], not 4111 1111 1111 1112",
        "to DE89 3704 0044 0532 0130 00 TODAY": "to [IBAN] TODAY",
        "GB82WEST12345698765432 GB83WEST12345698765432": "[IBAN] GB83WEST12345698765432",
        "call (212) 555-0187": "call [LOCAL_PHONE]",
        "we saw 212 555 0187": "we saw 212 555 0187",
        "call +1 (212) 555-0187": "call [PHONE]",
        "it is 123-45-6789, not 000-45-6789": "it is [SSN], not 000-45-6789",
        "order 123-45-6789": "order 123-45-6789",
        "SIN 046 454 286": "SIN [SIN]",
        "at 2001:db8::8a2e:370:7334 at 12:30:45": "at [IPV6] at 12:30:45",
        'token = "0123456789abcdef"': 'token = "[CREDENTIAL]"',
        "me@10.0.0.1 and 10.0.0.256": "[EMAIL] and 10.0.0.256",
    }
    result = detect_pii(
        create_documents_df(spark, assign_ids(expected)), with_masked=True
    )
    actual = result.orderBy("doc_id").collect()
    assert [row.masked_text for row in actual] == list(expected.values())
    assert actual[0].spans == [("card", 6, 25, 0.7)]
    assert [span.kind for span in actual[5].spans] == ["phone"]
    assert [span.kind for span in actual[-1].spans] == ["email", "ip"]


@pytest.mark.parametrize(
    ("context", "score"), [("host", 0.85), ("at", 0.6), ("Version", 0.35)]
)
def test_context_adjusts_score_without_dropping_base_span(context, score):
    assert [
        span.score for span in find_spans(f"{context} 1.2.3.4", RECOGNIZERS, 0.5)
    ] == [score]


@pytest.mark.parametrize("run", ["a", "0", "1 ", "a.", "+1", "f:"])
def test_scans_long_repetitive_input_in_linear_time(run):
    start_time = time.process_time()
    spans = find_spans(run * 300_000 + ".1.1.1 @ = x@y.z", RECOGNIZERS, 0.5)
    assert spans[-1].kind == "email"
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_handles_edge_cases_and_empty_input(spark, rows):
    result = detect_pii(create_documents_df(spark, rows), with_masked=True)
    assert collect_row_counts(result, "doc_id", "masked_text") == Counter(
        (i, text or "") for i, text in rows
    )
