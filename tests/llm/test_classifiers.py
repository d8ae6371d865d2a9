"""Tests for the quality and toxicity models: numerical correctness and accuracy on held-out texts."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyard.llm.columns import BROADCAST_BYTES_CONF
from tallyard.llm.kneser_ney import DISCOUNT, fit_kneser_ney
from tallyard.llm.labels import get_labelled_texts
from tallyard.llm.quality_classifier import (
    NUM_FEATURES,
    QualityModel,
    dual_coordinate_descent,
    fit_quality,
)
from tallyard.llm.queries import quality_scores, toxicity_scores
from tallyard.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from tallyard.session import configured
from tallyard.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_document_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_input_df,
    collect_sorted_rows,
    write_tables,
)

CLASSIFIERS = {
    "quality": (quality_scores, 0, 5, 0.3),
    "toxic": (toxicity_scores, 1, 3, 0.7),
}


def make_examples_df(spark, rows):
    return create_local_df(spark, rows, "text string, label int")


def collect_scores(spark, model, texts) -> list[float]:
    return [
        row["score"]
        for row in collect_sorted_by_id(
            documents(spark, texts).withColumn("score", model.score())
        )
    ]


def collect_toxicity_scores(spark, model, texts) -> list[float]:
    return [
        row["score"]
        for row in collect_sorted_by_id(model.with_scores(documents(spark, texts)))
    ]


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_precision_and_recall_exceed_90_percent(spark, large_dir, label):
    query, fold, n_folds, threshold = CLASSIFIERS[label]
    scored = collect_sorted_by_id(query(spark, large_dir))
    for row in scored:
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % n_folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    true_labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{large_dir}/labels.parquet"), "doc_id", label
        )
    )
    confusion = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    )
    for value in (0, 1):
        tp = confusion[value, value]
        assert tp > 0.9 * (tp + confusion[value, 1 - value]) and tp > 0.9 * (
            tp + confusion[1 - value, value]
        )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path, medium_dir, label
):
    query, fold, n_folds, _ = CLASSIFIERS[label]
    docs, labels = (
        pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    for row in labels:
        row[label] ^= crc32(str(row["doc_id"]).encode()) % n_folds == fold
    data_dir = write_tables(
        tmp_path,
        documents=[row | {"lang": None, "source": None} for row in docs],
        labels=labels,
    )
    assert_same_rows(
        collect_sorted_rows(query(spark, data_dir)),
        collect_sorted_rows(query(spark, medium_dir)),
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
@pytest.mark.parametrize("values", [[], [1], [None, 0, 1, 7]], ids=str)
def test_scores_edge_case_texts_with_few_or_no_labels(spark, tmp_path, label, values):
    labels = [
        {"doc_id": doc_id, label: value}
        for doc_id, value in zip(range(len(EDGE_CASE_TEXTS)), values * 20)
    ]
    data_dir = write_tables(
        tmp_path, documents=make_document_rows(EDGE_CASE_TEXTS), labels=labels
    )
    scored = collect_sorted_by_id(CLASSIFIERS[label][0](spark, data_dir))
    assert (
        len(scored) == len(EDGE_CASE_TEXTS) and scored[0]["score"] == scored[1]["score"]
    )
    assert all(
        0 <= row["score"] <= 1 if values else row["score"] == 0.5 for row in scored
    )


def test_labelled_texts_exclude_duplicates_and_invalid_labels(spark):
    labels = [
        (0, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (4, 2),
        (5, 0),
        (None, 1),
        (9, 1),
    ]
    labels_df = make_input_df(
        spark,
        "labels",
        *({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels),
    )
    examples_df = get_labelled_texts(
        documents(spark, ["a", "a", "a", "b", "c", None]), labels_df, "toxic"
    )
    assert collect_sorted_rows(examples_df) == [("", 0), ("a", 0), ("a", 1)]


def test_dual_coordinate_descent_converges_to_minimum():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(80, 4))
    labels = np.sign(features @ [1, -2, 0.5, 0] + 0.5 + rng.normal(size=80))
    weights, bias = dual_coordinate_descent(
        [(np.arange(4), x) for x in features], labels, 4, 0.5, 1e-9, 20_000
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5
            * np.maximum(1 - labels * (features @ params[:4] + params[4]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-7
        for step in rng.normal(size=(2000, 5)) * 0.003
    )


def test_quality_model_fit_on_bounded_sample_generalises_to_unseen_words(spark):
    rng = Random(7)

    def make_low_quality_variants(text: str) -> list[str]:
        return [
            text.upper().replace(" ", "!! "),
            " ".join(word for word in text.split()[:8] for _ in range(6)),
        ]

    rows = [(random_text(rng, 50), 1) for _ in range(300)]
    rows += [
        (text, 0)
        for _ in range(40)
        for text in make_low_quality_variants(random_text(rng, 50))
    ]
    model = fit_quality(
        make_examples_df(spark, rows), max_examples=200, max_bytes=60_000
    )
    unseen_text = (
        "quite other words make up this plain and sober sentence about nothing much"
    )
    good_score, *bad_scores = collect_scores(
        spark, model, [unseen_text, *make_low_quality_variants(unseen_text)]
    )
    assert good_score > 0.7 and max(bad_scores) < 0.3


def test_quality_model_save_round_trips_and_rejects_overwrite(spark, out_dir):
    model = QualityModel(
        np.random.default_rng(7).normal(size=NUM_FEATURES).astype(np.float32), -0.1
    )
    model.save(out_dir)
    loaded = QualityModel.load(spark, out_dir)
    assert np.array_equal(loaded.weights, model.weights) and loaded.bias == model.bias
    with pytest.raises(Exception, match="already exists"):
        model.save(out_dir)


def test_kneser_ney_matches_reference_formula(spark):
    counts = np.random.default_rng(8).poisson(0.6, (2, 7, 7))
    counts[1, 3] = counts[:, 6] = counts[:, :, 6] = 0
    rows = [
        (history, symbol, *counts[:, history, symbol].tolist())
        for history, symbol in np.ndindex(7, 7)
    ]
    counts_df = create_local_df(
        spark, rows, "history long, symbol long, one long, other long"
    )
    models = fit_kneser_ney(
        counts_df.where("one + other > 0"), spark.range(7).toDF("symbol")
    )
    joined = collect_sorted_rows(
        models.with_probabilities(counts_df.select("history", "symbol"))
    )
    probs = np.array(joined)[:, 2:].T.reshape(counts.shape)
    packed = models.packed("symbol").probabilities(*np.indices((7, 7)).reshape(2, -1))
    assert np.reshape([packed["one"], packed["other"]], counts.shape) == pytest.approx(
        probs
    )
    continuations = [
        1 + sum(counts[:, history, symbol].sum() > 0 for history in range(7))
        for symbol in range(7)
    ]
    for (label, history, symbol), count in np.ndenumerate(counts):
        observed = counts[label, history]
        backoff = continuations[symbol] / sum(continuations)
        mass = (
            max(count - DISCOUNT, 0) + DISCOUNT * np.count_nonzero(observed) * backoff
        )
        assert probs[label, history, symbol] == pytest.approx(
            mass / observed.sum() if observed.any() else backoff
        )
    assert probs.sum(axis=2) == pytest.approx(1)


def test_toxicity_is_length_normalised_and_generalises_to_unseen_word_forms(spark):
    rng = Random(9)

    def make_toxic_text() -> str:
        return " ".join(
            f"{random_text(rng, 30)} Grumb{rng.choice(SYLLABLES)}!" for _ in range(3)
        )

    rows = [(random_text(rng, 90), 0) for _ in range(300)] + [
        (make_toxic_text(), 1) for _ in range(30)
    ]
    model = fit_toxicity(make_examples_df(spark, rows))
    toxic = f"{random_text(rng, 40)} GRUMBLY, {random_text(rng, 10)} "
    clean = random_text(rng, 50)
    texts = [
        toxic,
        toxic * 500,
        clean,
        random_text(rng, 30_000) + " grumbly",
        None,
        "",
        f"{clean * 200} {toxic * 300}",
    ]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(drop_toxic(documents(spark, texts), model))
    ] == [2, 3, 4, 5]
    assert collect_toxicity_scores(spark, model, [None, "?!"]) == pytest.approx(
        [31 / 332] * 2
    )


@pytest.mark.parametrize("broadcast_bytes", ["200000", "0"])
def test_model_above_broadcast_threshold_preserves_terms_and_scores(
    spark, broadcast_bytes
):
    rng = Random(10)
    insults = ["".join(rng.choices("cjqwxy", k=8)) for _ in range(400)] + ["ba" * 100]
    rows = [(random_text(rng, 60), 0) for _ in range(400)]
    rows += [
        (f"{random_text(rng, 20)} {' '.join(rng.sample(insults, 100))}", 1)
        for _ in range(60)
    ]
    texts = [
        *(f"{random_text(rng, 5)} {insult} {insult}" for insult in insults),
        random_text(rng, 50),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{insults[0]} {random_text(rng, gap)} {insults[1]} {random_text(rng, gap)}"
        for gap in range(4)
    ] * 2
    model = fit_toxicity(make_examples_df(spark, rows))
    expected = collect_toxicity_scores(spark, model, texts)
    symbols = dict(collect_sorted_rows(model.models.symbols, "symbol", "share"))
    assert len(symbols) > 1500 and f"{insults[-1]}_" in symbols
    assert "Exchange" not in get_executed_plan(
        drop_toxic(documents(spark, texts), model)
    )

    with configured(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        assert model.models.packed("symbol") is None
        assert collect_toxicity_scores(spark, model, texts) == pytest.approx(
            expected, rel=1e-9, abs=0
        )
        docs_df = with_conflicting_columns(documents(spark, texts))
        filtered_df = drop_toxic(docs_df, model)
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(filtered_df, "doc_id") == [
            (i,) for i, score in enumerate(expected) if score < 0.7
        ]


def test_saved_model_likelihoods_match_reference_implementation(spark, out_dir):
    rng, insults = Random(11), ["xq", "xw", "xy"]

    def extract_bigrams(text: str) -> list[tuple]:
        return list(
            pairwise(["", *(word if word in insults else "" for word in text.split())])
        )

    def make_mixed_text(n_words: int) -> str:
        return " ".join(rng.choices([*insults, "ba", "de"], k=n_words))

    rows = (
        [("ba de ba", 0)] * 200
        + [("ba xq de", 0)]
        + [(make_mixed_text(9), 1) for _ in range(20)]
    )
    counts = Counter(
        (label, *bigram) for text, label in rows for bigram in extract_bigrams(text)
    )
    continuations = Counter(
        ["", *insults, *(symbol for _, symbol in {key[1:] for key in counts})]
    )

    def bigram_probability(label: int, history: str, symbol: str) -> float:
        observed = [
            count for key, count in counts.items() if key[:2] == (label, history)
        ]
        discounted = max(counts[label, history, symbol] - DISCOUNT, 0)
        backoff = continuations[symbol] / continuations.total()
        return (
            (discounted + DISCOUNT * len(observed) * backoff) / sum(observed)
            if observed
            else backoff
        )

    def mean_log_likelihood(label: int, text: str) -> float:
        return np.mean(
            [
                np.log(bigram_probability(label, *bigram))
                for bigram in extract_bigrams(text)
            ]
        )

    texts = [make_mixed_text(1 + i % 8) for i in range(60)]
    expected = np.array(
        [[mean_log_likelihood(label, text) for label in (0, 1)] for text in texts]
    )
    fit_toxicity(make_examples_df(spark, rows)).save(out_dir)
    for broadcast_bytes in ("1000000", "0"):
        with configured(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
            scored = collect_sorted_by_id(
                ToxicityModel.load(spark, out_dir).with_likelihoods(
                    documents(spark, texts)
                )
            )
        assert np.array(
            [list(row["likelihoods"].values()) for row in scored]
        ) == pytest.approx(expected)


def test_oversized_terms_score_consistently_in_mixed_batches(spark):
    stem = "ba" * 100
    rows = [(stem, 0)] * 200 + [(f"{stem}x {stem}y {stem}y {stem}y", 1)] * 20
    model = fit_toxicity(make_examples_df(spark, rows))
    scores = collect_toxicity_scores(spark, model, [f"{stem}x", f"{stem}y", stem] * 20)
    assert collect_sorted_rows(model.models.symbols, "symbol") == [
        ("",),
        (f"{stem}x_",),
        (f"{stem}y_",),
    ]
    assert scores == scores[:3] * 20 and scores[0] == scores[1] > 0.7 > scores[2]
