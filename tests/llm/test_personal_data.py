"""Tests for weakly supervised PII detection and redaction. All names, numbers and keys are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchworks.llm.labellers import PII_KINDS, passes_luhn
from pitchworks.llm.personal_data import (
    estimate_reliability,
    find_personal_data,
    fit_span_classifier,
    redact,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    generate_text,
)

PII_EXAMPLES = {
    "Ñ write to jo.bo@mail.example.com.": ("email", "jo.bo@mail.example.com"),
    "build 10.0.0.255": ("ip", "10.0.0.255"),
    "4111 1111 1111 1111": ("card", "4111 1111 1111 1111"),
    "+1 (555) 555-0100": ("phone", "+1 (555) 555-0100"),
    "jo [at] gmail [dot] com": ("spelled_email", "jo [at] gmail [dot] com"),
    "pay DE89 3704 0044 0532 0130 00 now": ("iban", "DE89 3704 0044 0532 0130 00"),
    "amex 378282246310005": ("other_card", "378282246310005"),
    "SSN 123-45-6789": ("national_id", "123-45-6789"),
    "call (555) 555-0100": ("local_phone", "(555) 555-0100"),
    "from 2001:db8::8a2e:370:7334": ("ipv6", "2001:db8::8a2e:370:7334"),
    "born on 3/4/1980": ("birth_date", "3/4/1980"),
    'token = "0123456789abcdef0123456789abcdef"': (
        "secret",
        "0123456789abcdef0123456789abcdef",
    ),
    "lives at 12 Old Mill Road": ("address", "12 Old Mill Road"),
    "ask Jane Doe": ("name", "Jane Doe"),
    "Dear Zorbo Quill,": ("name", "Zorbo Quill"),
}
NON_PII_EXAMPLES = [
    "commit 0123456789abcdef0123456789abcdef",
    "version 1.2.3.400 of 2015-08-08",
    "order 4111 1111 1111 1112",
    "a look at the dot com years",
    "from 10 20 30 to Anna Bay",
    generate_text(1, 200).title(),
    "1" * 50_000 + ".1.1.1 " + "a" * 50_000 + "@",
    *EDGE_CASE_TEXTS,
]


def extract_digits(span: str) -> str:
    return re.sub(r"\D", "", span)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 16 <= len(extract_digits(span)) <= 19
        and passes_luhn(extract_digits(span)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "b@c.d",
    "1.1",
    ".255",
    ".256",
    "0000",
    "4111111111111111",
    "+1234",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_classifier(documents(spark, [*PII_EXAMPLES, *NON_PII_EXAMPLES]))


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=20,
        max_size=30,
    )
)
def test_rule_based_kinds_match_reference_rules(model, texts):
    for text, spans in zip(texts, model.spans(texts, 0.5)):
        assert [span[:3] for span in spans if span[0] in REFERENCE_RULES] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]


def test_detects_each_pii_kind_without_false_positives(spark, model):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    detected = collect_ordered_values(
        find_personal_data(documents(spark, texts), model), "personal_spans"
    )
    spans = [
        [(span.kind, text[span.start : span.end]) for span in row]
        for text, row in zip(texts, detected)
    ]
    assert spans == [[span] for span in PII_EXAMPLES.values()] + [[]] * len(
        NON_PII_EXAMPLES
    )


def test_random_labeller_gets_low_reliability():
    rng = np.random.default_rng(0)
    votes = rng.choice([-1, 1], (5000, 1)) * np.where(
        rng.random((5000, 4)) < [0.5, 0.95, 0.95, 0.95], 1, -1
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    kind_index = [kind.name for kind in PII_KINDS].index("ipv6")
    random_reliability, *other_reliabilities = estimate_reliability(
        np.full(len(counts), kind_index), patterns, counts
    )[kind_index]
    assert random_reliability < 0.75 < 0.8 < min(other_reliabilities)


def test_classifier_learns_context_not_covered_by_labellers(spark, model):
    keys = [f"{i * 7919:012x}abcdefabcdef" for i in range(150)]
    context_model = fit_span_classifier(
        documents(
            spark,
            [f"{generate_text(i, 1)} token vault {key}" for i, key in enumerate(keys)],
        )
    )
    assert [
        len(classifier.spans([f"vault {keys[3]}"], 0.5)[0])
        for classifier in (model, context_model)
    ] == [0, 1]


def test_redact_masks_pii_spans_and_preserves_other_text(spark, model):
    texts = ["é a@b.co, 1.2.3.4@b.co!", "é a@b.co, 1.2.3.4@b.co!", *NON_PII_EXAMPLES]
    assert (
        collect_ordered_values(redact(documents(spark, texts), model), "text")
        == ["é [EMAIL], [EMAIL]!"] * 2 + NON_PII_EXAMPLES
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert find_personal_data(empty_df, fit_span_classifier(empty_df)).isEmpty()
