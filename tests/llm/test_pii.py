"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.pii import PiiDetector
from riskloom.llm.pii_examples import generate_labelled_sentences
from riskloom.llm.pii_spans import strict_spans
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@._+- (é😀0٣",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4242",
    "42" * 6,
    "+12345678",
]


def is_valid_match(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_labelled_sentences(spark))


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_patterns(text):
    matches = [
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    expected = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    assert strict_spans(text) == sorted(expected, key=lambda span: span[1])


def test_detector_outperforms_strict_rules_on_held_out_sentences(spark, detector):
    held_out_df = generate_labelled_sentences(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detector.detect(held_out_df).collect()
    truth, strict, predicted = (
        {(i, *span) for i, row in enumerate(rows) for span in row[column]}
        for column in ("truth", "strict_spans", "spans")
    )
    assert strict <= predicted
    assert (
        len(truth & predicted) / len(truth)
        > 0.93
        > 0.6
        > len(truth & strict) / len(truth)
    )
    assert len(truth & (predicted - strict)) / len(predicted - strict) > 0.95


def test_redacts_pii_based_on_format_and_context(spark, detector):
    long_runs = "x" * 300_000 + " " + "7" * 50_000
    expected = {
        "😀 mail jo@example.org, 10.0.0.7": "😀 mail [EMAIL], [IP]",
        "write to jo [at] example [dot] org now": "write to [EMAIL] now",
        "please call 5558675309 today": "please call [PHONE] today",
        "your order 5558675309 is late": "your order 5558675309 is late",
        "try +1 (826) 555-4081 190.137.223.204 next": "try [PHONE] [IP] next",
        "both 4242424242424242 4012888888881881 work": "both [CARD] [CARD] work",
        "see a@1.2.3.4.org": "see [EMAIL]",
        f"{long_runs} jo@example.org": f"{long_runs} [EMAIL]",
    }
    docs_df = make_documents_df(spark, [*enumerate(expected), *EDGE_CASE_ROWS])
    redacted_df = detector.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    actual = Counter(row[:2] for row in redacted_df.collect())
    assert actual == Counter([*enumerate(expected.values()), *EDGE_CASE_ROWS])


def test_detect_accepts_empty_input_and_fit_rejects_it(spark, detector):
    assert detector.detect(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="too few"):
        PiiDetector.fit(generate_labelled_sentences(spark, 0))
