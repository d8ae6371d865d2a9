"""Tests that diagonal voting detects exact license phrases and notices with small word edits."""

from __future__ import annotations

import re
from random import Random

import pytest

from tallyard.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.queries import license_mentions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_document_rows,
    documents,
)
from tests.support import collect_sorted_rows, write_tables

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_base_phrases_match_brute_force_search(spark, tmp_path):
    rng = Random(5)
    fragments = [
        *BASE_LICENSE_PHRASES,
        *" ".join(BASE_LICENSE_PHRASES).split(),
        "UNDER THE MIT",
        "CC BY",
        "the mit license",
        "mİt",
        "license²",
        "2.0",
        "é",
    ]
    separators = [" ", " ", "-", ", ", "\n", "_", "\u00a0", ""]
    texts = [
        "".join(
            fragment + rng.choice(separators)
            for fragment in rng.choices(fragments, k=size)
        )
        for size in rng.choices(range(30), k=600)
    ]
    texts += [*EDGE_CASE_TEXTS, "cc by nc " * 5000]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        matches = [
            (start, label)
            for phrase, label in BASE_LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first = min(starts, default=None)
        last = max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                first,
                last,
                labels,
                labels,
                float(bool(matches)),
            )
        )
    assert (
        collect_sorted_rows(
            license_mentions(
                spark, write_tables(tmp_path, documents=make_document_rows(texts))
            )
        )
        == expected
    )


def collect_license_spans(spark, texts, *scan_args) -> list[list[tuple]]:
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts), *scan_args))
    return [
        [
            (span["label"], span["start"], span["end"], span["score"])
            for span in row["spans"]
        ]
        for row in rows
    ]


def test_each_template_matches_only_its_own_label(spark):
    spans_per_doc = collect_license_spans(
        spark, [f"Some words. {template.text} More words." for template in TEMPLATES]
    )
    for template, spans in zip(TEMPLATES, spans_per_doc):
        assert (template.label, 2, 2 + len(words_of(template.text)), 1.0) in spans
        assert {label for label, *_ in spans} == {template.label}


def test_neighbouring_diagonals_are_merged_and_verified(spark):
    words = words_of(NOTICES["mit"])
    n_words = len(words)
    variants = [
        [*words[:12], "really", "truly", *words[12:30], *words[31:]],
        [*words[:20], "changed", *words[21:]],
        [*words[:24], *["filler"] * 30, *words[24:]],
        [*words[24:], *words[:24]],
        words[:20],
        words * 2,
    ]
    assert collect_license_spans(spark, map(" ".join, variants)) == [
        [("mit", 0, n_words + 1, pytest.approx(1 - 3 / (n_words + 1)))],
        [("mit", 0, n_words, pytest.approx(1 - 1 / n_words))],
        [],
        [],
        [],
        [("mit", 0, n_words, 1.0), ("mit", n_words, 2 * n_words, 1.0)],
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(Exception, match="must have 3 to"):
        collect_license_spans(
            spark, ["the MIT licence"], [LicenseTemplate("mit", "MIT licence")]
        )


def test_finds_thousands_of_fuzzy_matches_in_one_document(spark):
    notice = "you may copy this work as long as you name its author"
    templates = [
        LicenseTemplate("own", notice, 0.7),
        LicenseTemplate("rival", notice.replace("author", "owner"), 0.7),
    ]
    (spans,) = collect_license_spans(
        spark, [f"{notice.replace('work', 'text')}. " * 5000], templates
    )
    assert spans == [
        ("own", start, start + 12, 1 - 1 / 12) for start in range(0, 60_000, 12)
    ]
