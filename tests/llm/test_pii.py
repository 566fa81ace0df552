"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from itertools import islice, product

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.pii.candidates import (
    KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_rule_spans,
)
from shelfcast.llm.pii.detector import _threshold_for_precision, redact_pii
from shelfcast.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpora import by_id, documents


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(sum(map(int, str(x << n % 2))) for n, x in enumerate(digits[::-1])) % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 13 <= len(extract_digits(x)) <= 19
            and is_luhn_valid(extract_digits(x)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(extract_digits(x)) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_é😀@.+-() 07",
    "255",
    "256",
    "0000",
    "1.2.",
    "a@b.c",
    "4111 1111 ",
    "11111111",
    "+49",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None)
def test_rule_spans_match_reference_regexes(text):
    assert find_rule_spans(text) == find_reference_spans(text)
    assert all(
        re.search(PREFILTER_PATTERN, text[start:end])
        for _, start, end in find_rule_spans(text)
    )


@pytest.mark.parametrize("run", ["a", "7", "0", "1.", "a.", "+1", "a@", " at ", ":"])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    text = run * 100_000 + " @ dot 1.2.3.4"
    assert find_rule_spans(text)[-1].end == len(text)
    assert find_candidate_spans(text)


def test_model_improves_recall_over_rules_on_unseen_examples(pii_model):
    true_spans = set()
    rule_spans = set()
    model_spans = set()
    for n, (text, spans) in enumerate(
        islice(generate_synthetic_examples(seed=1), 1500)
    ):
        true_spans |= {(n, KINDS[kind], start, end) for kind, start, end in spans}
        rule_spans |= {
            (n, KINDS[kind], start, end) for kind, start, end in find_rule_spans(text)
        }
        model_spans |= {(n, *span[:3]) for span in pii_model.find(text)}
    assert rule_spans <= model_spans
    assert (
        len(rule_spans & true_spans) / len(true_spans)
        < 0.5
        < 0.92
        < len(model_spans & true_spans) / len(true_spans)
    )
    assert (
        len((model_spans - rule_spans) & true_spans) / len(model_spans - rule_spans)
        > 0.95
    )


def test_threshold_increases_to_meet_target_precision():
    probabilities = np.array([0.9, 0.8, 0.7, 0.6, 0.1])
    labels = np.array([1, 1, 0, 1, 0], bool)
    assert _threshold_for_precision(probabilities, labels, 0.75) == 0.5
    assert _threshold_for_precision(probabilities, labels, 0.9) == 0.8
    assert _threshold_for_precision(probabilities, ~labels, 0.9) == 1


def test_redacts_pii_in_handwritten_examples(spark, pii_model):
    cases = {
        "😀 Mail jo.doe@mail.example.com from 192.0.2.17.": "😀 Mail <EMAIL> from <IP>.",
        "Write to jo [at] example [dot] org today": "Write to <EMAIL> today",
        "The host 2001:db8::8a2e:7334 is down": "The host <IP> is down",
        "Cards 4111111111111111 5555555555554444 expired": "Cards <CARD> <CARD> expired",
        "Ring +1 (202) 555-0143 198.51.100.204 now": "Ring <PHONE> <IP> now",
        "We are on (202) 555-0178, daily": "We are on <PHONE>, daily",
        "Phone: 2025550199": "Phone: <PHONE>",
        "4111111111111111@example.com": "<EMAIL>",
        "Order 2025550199 shipped on 2021-03-14 at 12:30:45": None,
        "From 1990-1995 it grew to 3.500.000, or 3.14159265 times": None,
        "ISBN 978-3-161-48410-1, look at the dot product": None,
    }
    redacted = by_id(redact_pii(documents(spark, list(cases)), pii_model))
    assert [redacted[n].text for n in range(len(cases))] == [
        expected or text for text, expected in cases.items()
    ]
    assert redacted[0].pii_spans == [("email", 7, 30, True, 1), ("ip", 36, 46, True, 1)]
    assert not redacted[1].pii_spans[0].by_rule


def test_email_variants_yield_candidates_and_match_prefilter():
    at_variants = ["@", " @ ", " at ", " At ", " AT ", " [At] ", "(aT)", "{at}"]
    dot_variants = [".", " dot ", " Dot ", "[.]", " (.) ", " {dOt} "]
    texts = [
        f"jane{at}{host}{dot}com"
        for at, host, dot in product(at_variants, ["example", "ü-é"], dot_variants)
    ]
    assert [find_candidate_spans(text) for text in texts] == [
        [(0, 0, len(text))] for text in texts
    ]
    texts += [
        text
        for text, _ in islice(generate_synthetic_examples(seed=2), 1000)
        if find_candidate_spans(text)
    ]
    assert all(pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist())


def test_redacts_obfuscated_emails_without_other_pii_markers(spark, pii_model):
    texts = ["Contact jane at example.com", "Contact jane [At] example.com"]
    redacted = by_id(redact_pii(documents(spark, texts), pii_model))
    assert [row.text for row in redacted.values()] == ["Contact <EMAIL>"] * 2
