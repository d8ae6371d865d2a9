"""Test TF-IDF term ranking on synthetic documents, including its read and shuffle volume."""

from __future__ import annotations

import math
import random

import pytest

from tallyard.operators.ranking import prune_top_n_candidates
from tallyard.plans.retrieval import terms
from tallyard.session import configured
from tallyard.sources.tables import create_local_df
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    count_records_read,
    count_records_shuffled,
    collect_sorted_rows,
    write_tables,
)

DOCUMENTS, WORDS = 300, 150


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    rng = random.Random(4)
    texts = [
        " ".join(f"w{word_id}" for word_id in rng.sample(range(400), WORDS))
        for _ in range(DOCUMENTS)
    ]
    texts += [None, "...", "w1 " * 40 + "g f e d c b a", "w2 " + "long" * 30, texts[0]]
    return write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )


def test_common_terms_are_not_shuffled_when_vocabulary_is_too_large_to_broadcast(
    spark, data_dir
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_count = count_records_shuffled(
            spark,
            lambda: assert_matches_reference_sql(spark, terms.tfidf_terms, data_dir),
        )
    assert shuffled_count < DOCUMENTS * WORDS / 5


def test_term_counts_are_read_only_twice(spark, data_dir):
    assert (
        count_records_read(spark, lambda: terms.tfidf_terms(spark, data_dir).collect())
        < 2.2 * DOCUMENTS * WORDS
    )


def test_tied_terms_in_duplicate_documents_are_not_shuffled(spark, tmp_path):
    texts = [
        " ".join(f"{'wé'[word_id % 2]}{word_id}" for word_id in range(WORDS))
    ] * DOCUMENTS + ["other"]
    duplicates_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_count = count_records_shuffled(
            spark,
            lambda: assert_matches_reference_sql(
                spark, terms.tfidf_terms, duplicates_dir
            ),
        )
    assert shuffled_count < DOCUMENTS * WORDS / 5


@pytest.mark.parametrize("common_terms", [0, 1, 100])
def test_null_and_duplicate_ids_add_terms_without_increasing_corpus_size(
    spark, tmp_path, monkeypatch, common_terms
):
    monkeypatch.setattr(terms, "COMMON_TERMS", common_terms)
    documents = [
        (1, "a b b"),
        (1, "a b b"),
        (2, "a c"),
        (2, None),
        (3, "a"),
        (None, "a d"),
        (4, ""),
        (5, "?"),
    ]
    edge_case_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in documents],
    )
    a = ("a", 1, 5, math.log(3 / 5))
    b = ("b", 2, 2, 2 * math.log(3 / 2))
    c, d = ((term, 1, 1, math.log(3)) for term in "cd")
    expected = [
        (1, 1, *b),
        (1, 2, *b),
        (2, 1, *c),
        (2, 2, *a),
        (3, 1, *a),
        (None, 1, *d),
        (None, 2, *a),
    ]
    assert_same_rows(
        collect_sorted_rows(terms.tfidf_terms(spark, edge_case_dir, k=2)), expected
    )


@pytest.mark.parametrize("common_terms", [0, 200])
def test_ranking_is_independent_of_common_term_limit(
    spark, data_dir, monkeypatch, common_terms
):
    monkeypatch.setattr(terms, "COMMON_TERMS", common_terms)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_matches_reference_sql(spark, terms.tfidf_terms, data_dir)


def test_top_n_candidates_include_near_ties_and_null_keys(spark):
    expected = [
        (None, 2.0),
        (None, 3.0),
        (1, 3.95),
        (1, 4.0),
        (1, 4.0),
        (1, 5.0),
        (2, 0.0),
    ]
    df = create_local_df(
        spark, [(1, 3.0), *expected, (None, 1.0)], "key long, score double"
    ).coalesce(1)
    assert (
        collect_sorted_rows(prune_top_n_candidates(df, "key", "score", 2, margin=0.1))
        == expected
    )


def test_upper_bound_scores_can_be_pruned_but_never_set_cutoff(spark):
    expected = [
        (1, 3.0, False),
        (1, 3.0, True),
        (1, 4.0, True),
        (1, 8.0, False),
        (1, 9.0, False),
        (2, 0.0, False),
    ]
    df = create_local_df(
        spark,
        [(1, 2.0, False), *expected, (1, 2.0, True)],
        "key long, score double, exact boolean",
    )
    assert_same_rows(
        collect_sorted_rows(
            prune_top_n_candidates(
                df.coalesce(1), "key", "score", 2, margin=0.1, exact="exact"
            )
        ),
        expected,
    )
