"""Tests for PII span detection, labeler-based scoring and redaction.

All names, addresses, numbers and credentials in this file are synthetic.
"""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyard.llm.columns import BROADCAST_BYTES_CONF
from tallyard.llm.pii import find_personal_data, redact_personal_data
from tallyard.llm.pii.labelers import LABELERS
from tallyard.llm.pii.model import estimate_labeler_accuracies, fit_span_classifier
from tallyard.llm.queries import personal_data
from tallyard.session import configured
from tallyard.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_document_rows,
    documents,
)
from tests.support import write_tables


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_rule_based_spans_match_reference_patterns(spark, tmp_path, medium_dir):
    rng = Random(3)
    fragments = """a@b.c _d@e.f x.y+z@mail.example.org @ . .. - + ( ) 1 25 256 007 0000000000012 1.2.3.4 10.0.0.256 😀 é
        4111111111111111 4111-1111-1111-1111 378282246310005 +4930123456 +1(555)010-9999 99999999999""".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randrange(25)))
        for _ in range(1500)
    ]
    texts += [
        *EDGE_CASE_TEXTS[:-2],
        *pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist(),
    ]
    result = collect_sorted_by_id(
        personal_data(
            spark, write_tables(tmp_path, documents=make_document_rows(texts))
        )
    )
    for text, row in zip(texts, result, strict=True):
        expected = find_reference_spans(text)
        assert (
            row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert [
            span
            for span in row["spans"].split(",")
            if span.partition(":")[0] in REFERENCE_PATTERNS
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        )


MASKING_CASES = {
    "Write 😀 to jo@example.org today.": "Write 😀 to [EMAIL] today.",
    "Dear Maria Keller, and Dr. Quill.": "Dear [PERSON], and Dr. [PERSON].",
    "My name is Zork Blenn.": "My name is [PERSON].",
    "She lives at 12 Elm Street, born on 3.4.1980.": "She lives at [ADDRESS], born on [BIRTHDATE].",
    "call (555) 010-9999 or +1 (555) 010-8888": "call [LOCALPHONE] or [PHONE]",
    "ssn: 123-45-6789": "ssn: [SSN]",
    "iban DE00 1234 5678 9012 3456 78 please": "iban [IBAN] please",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "mistyped 9000 1111 2222 3334 here": "mistyped [ACCOUNT] here",
    "+1 555 010 9999@example.org!": "[PHONE][EMAIL]!",
    "x1.2.3.4y@example.org and 5.6.7.8": "[EMAIL][IP] and [IP]",
}
NON_PII_TEXTS = [
    "commit 0123456789abcdef0123456789abcdef01234567 fixes it",
    "order number 9000111122223334 has shipped",
    "We met in New York at Victoria Station.",
    "Der Der Der Der Der",
    "In 1999 2000 2001 2002 2003 2004 prices rose by 12.5 or 300.1.1.1",
    None,
    "",
]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_redacts_pii_without_false_positives(spark, broadcast_bytes):
    with configured(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        redacted = collect_sorted_by_id(
            redact_personal_data(documents(spark, [*MASKING_CASES, *NON_PII_TEXTS]))
        )
    assert [row["text"] for row in redacted] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_handles_long_tokens_and_many_spans(spark):
    texts = [
        "a" * 10**6 + " 1@",
        "7" * 10**6,
        "1 " * 10**5,
        "x@" + "b." * 10**5 + "c",
        "é a@b.cd " * 20_000,
    ]
    texts += ["+1" + "(" * 10**5, "Ab" * 10**5, "A" + "b" * 10**5 + " Cd"]
    result = collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    assert [len(row["spans"]) for row in result] == [0, 0, 0, 1, 20_000, 0, 0, 0]
    assert result[4]["spans"][-1]["end"] == len(texts[4]) - 1


def make_evidence_df(spark, rows):
    return create_local_df(spark, rows, "votes array<int>, traits array<int>")


def test_estimates_labeler_accuracies_from_agreement_alone(spark):
    rng = np.random.default_rng(4)
    true_accuracies = np.linspace(0.6, 0.95, len(LABELERS))
    shape = (20_000, len(LABELERS))
    votes = rng.choice([-1, 1], (shape[0], 1)) * np.where(
        rng.random(shape) < true_accuracies, 1, -1
    )
    votes *= rng.random(shape) < 0.7
    estimated = estimate_labeler_accuracies(
        make_evidence_df(spark, [(row, [0, 1, 2]) for row in votes.tolist()])
    )
    assert estimated == pytest.approx(true_accuracies, abs=0.02)


def test_classifier_uses_features_when_all_labelers_abstain(spark):
    abstentions = [0] * len(LABELERS)
    rows = [
        ([vote, *abstentions[1:]], [10 + vote, 100 + n, 300 + n])
        for vote in (1, -1)
        for n in range(100)
    ]
    classifier = fit_span_classifier(make_evidence_df(spark, rows), max_examples=150)
    unlabeled_df = make_evidence_df(
        spark, [(abstentions, [11, 1, 2]), (abstentions, [9, 1, 2])]
    )
    positive_example_prob, negative_example_prob = (
        row[0] for row in unlabeled_df.select(classifier.probability()).collect()
    )
    assert negative_example_prob < 0.4 < 0.6 < positive_example_prob
