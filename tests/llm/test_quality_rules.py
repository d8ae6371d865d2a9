"""Tests that text metrics match a Python reference and outlier fences adapt to each group."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyard.llm.quality_rules import (
    compute_adaptive_fences,
    drop_low_quality,
    judge_quality,
    compute_text_metrics,
    build_signal_sketches,
)
from tallyard.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_document_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    make_input_df,
    collect_sorted_rows,
    write_tables,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_python_reference(spark, tmp_path):
    rng = Random(12)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "é😀 ",
        "\n",
        "\n",
        " \n",
        "\r\n",
        "\t",
        "#*$ ",
        "<%&|>",
        "a b a b a b a b a ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 9,
        "x " * 8,
        *("".join(rng.choices(fragments, k=size % 70)) for size in range(700)),
    ]
    verdicts = collect_sorted_rows(
        quality_verdicts(
            spark, write_tables(tmp_path, documents=make_document_rows(texts))
        )
    )
    assert [row[1:7] for row in verdicts] == [
        compute_reference_metrics(text or "") for text in texts
    ]
    assert not any(failed and kept for *_, failed, kept, _ in verdicts)


def test_uses_source_fences_with_language_fallback(spark):
    rng = Random(13)

    def make_markup() -> str:
        return random_text(rng, 60).replace(" ", " | ")

    rows = [("en", "news", random_text(rng, 60)) for _ in range(400)] + [
        ("en", None, make_markup()) for _ in range(60)
    ]
    rows += [("xx", "wiki", make_markup()) for _ in range(55)]
    rows += [
        ("en", "news", make_markup()),
        ("en", "tiny", make_markup()),
        ("xx", "tiny", make_markup()),
        (None, None, make_markup()),
    ]
    docs = [
        {"doc_id": n, "lang": lang, "source": source, "text": text}
        for n, (lang, source, text) in enumerate(rows)
    ]
    verdicts = collect_sorted_by_id(
        judge_quality(make_input_df(spark, "documents", *docs))
    )
    assert all(row["kept"] for row in verdicts[:-4])
    assert [row["kept"] for row in verdicts[-4:]] == [False, False, True, False]
    assert "symbols" in verdicts[-1]["outliers"]


def test_merged_sketches_match_full_dataset_quartiles(spark):
    lengths = np.random.default_rng(14).integers(3, 60, 500)
    metrics_df = compute_text_metrics(
        documents(spark, ["x" * length for length in lengths])
    )
    partial_sketches = [
        build_signal_sketches(metrics_df.where(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged_fences, full_fences = (
        compute_adaptive_fences(s).first().fences
        for s in (
            partial_sketches[0].union(partial_sketches[1]),
            build_signal_sketches(metrics_df),
        )
    )
    q1, q3 = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert merged_fences == full_fences
    assert merged_fences["word_length"].upper == pytest.approx(
        q3 + 3 * (q3 - q1), rel=0.02
    )


def test_small_batch_uses_fences_from_historical_sketches(spark):
    rng = Random(15)
    historical_sketches = build_signal_sketches(
        compute_text_metrics(
            documents(spark, [random_text(rng, 40) for _ in range(100)])
        )
    )
    uppercase_docs = documents(spark, [random_text(rng, 40).upper()])
    assert judge_quality(uppercase_docs).first().kept
    assert judge_quality(
        uppercase_docs, earlier_sketches=historical_sketches
    ).first().outliers == ["upper_case"]


def test_drop_low_quality_keeps_passing_rows_and_preserves_schema(spark):
    rng = Random(16)
    clean_texts = [random_text(rng, 40) for _ in range(60)]
    texts = [
        *clean_texts,
        *clean_texts[:2],
        random_text(rng, 40).upper(),
        random_text(rng, 19),
        *EDGE_CASE_TEXTS[:-1],
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert (
        collect_sorted_rows(filtered_df, "doc_id")
        == collect_sorted_rows(judge_quality(docs).where("kept"), "doc_id")
        == [(n,) for n in range(62)]
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert drop_low_quality(docs.limit(0)).isEmpty()
