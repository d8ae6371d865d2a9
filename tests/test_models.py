"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tallyard.models import lifecycle
from tallyard.models.accounts import (
    RFM_COLUMNS,
    SEGMENTS_TABLE,
    account_segments,
    repeat_purchase_model,
)
from tallyard.models.categories import product_category_model
from tallyard.models.logistics import demand_forecast, transit_time_model
from tallyard.models.recommendations import (
    CONTEXT_WINDOW,
    PRIOR_BUYERS,
    recommend_products,
)
from tallyard.models.reviews import TOPICS_TABLE, review_sentiment_model, review_topics
from tallyard.sources.store import Store
from tests.awkward import EdgeCaseGenerator, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

PURCHASES_SQL = """
    SELECT DISTINCT account_id, sku, placed_at < '2024-06-01' FROM (
        SELECT *, unnest(basket).sku AS sku
        FROM (FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1))
    WHERE order_status <> 'cancelled' AND account_id IS NOT NULL AND sku IS NOT NULL
"""
# Every edge-case table has rows both before and after this timestamp.
CUTOFF = datetime(2024, 3, 31)


def area_under_curve(predictions: pd.DataFrame, label_col: str) -> float:
    labelled = predictions.dropna(subset=label_col)
    is_positive = labelled[label_col].astype(bool)
    margins = np.subtract.outer(
        labelled.probability[is_positive].to_numpy(),
        labelled.probability[~is_positive].to_numpy(),
    )
    return (np.sign(margins).mean() + 1) / 2


@pytest.fixture
def run(spark, large_dir, out_dir):
    """Provide a function that runs a model on the large sample and returns its result and reported metrics."""
    return lambda job: (
        job(spark, large_dir, out_dir).toArrow().to_pandas(),
        lifecycle.read_metrics(spark, out_dir),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    request, spark, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    recommendations = defaultdict(list)
    for account, sku, is_before_cutoff in collect_sorted_rows(
        run_sql(data_dir, PURCHASES_SQL)
    ):
        (train_skus if is_before_cutoff else holdout_skus)[account].add(sku)
    for account, *recommendation in collect_sorted_rows(
        recommend_products(spark, data_dir, out_dir)
    ):
        recommendations[account].append(recommendation)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    skus_by_popularity = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    assert recommendations.keys() == train_skus.keys()
    successes = baseline_successes = 0
    for account, skus in train_skus.items():
        ranks, recommended, scores = zip(*recommendations[account])
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            sum(sku in buyer_counts and sku not in skus for sku in set(recommended))
            == 10
        )
        best_sellers = [
            sku for sku in skus_by_popularity[: len(skus) + 10] if sku not in skus
        ][:10]
        successes += not holdout_skus[account].isdisjoint(recommended)
        baseline_successes += not holdout_skus[account].isdisjoint(best_sellers)
    assert lifecycle.read_metrics(spark, out_dir) == {
        "successes": successes,
        "baseline_successes": baseline_successes,
    }
    assert successes >= 1.2 * baseline_successes or len(train_skus) < 2000


def test_recommendations_match_brute_force_scoring(spark, tmp_path, splitting):
    rng = EdgeCaseGenerator(4)
    skus = [f"SK-{i:02}" for i in range(70)]
    histories = [
        list(dict.fromkeys(rng.hot(skus) for _ in range(rng.randint(1, 8))))
        for _ in range(80)
    ]
    histories += [rng.sample(skus, 45), rng.sample(skus, 66), skus]
    buyer_counts = Counter(sku for history in histories for sku in history)
    cooccurrences = Counter()
    for history in histories:
        cooccurrences.update(
            (a, b)
            for (i, a), (j, b) in permutations(enumerate(history), 2)
            if abs(i - j) <= CONTEXT_WINDOW
        )

    def score(history: list[str], sku: str) -> float:
        prior = buyer_counts[sku] / len(histories)
        pair_scores = [
            (cooccurrences[owned_sku, sku] + PRIOR_BUYERS * prior)
            / (buyer_counts[owned_sku] + PRIOR_BUYERS)
            for owned_sku in history
        ]
        return max(prior, *pair_scores)

    expected, orders = [], []
    for account, history in enumerate(histories):
        ranked = sorted(
            (-score(history, sku), sku) for sku in skus if sku not in history
        )
        expected += [
            (account, rank, sku, -neg_score)
            for rank, (neg_score, sku) in enumerate(ranked[:10], start=1)
        ]
        for position, sku in enumerate(history):
            order = {
                "order_id": len(orders),
                "revision": 1,
                "order_status": "placed",
                "account_id": account,
            }
            orders.append(
                order
                | {
                    "placed_at": make_timestamp(hours=position),
                    "basket": [{"sku": sku}],
                }
            )
    assert_same_rows(
        collect_sorted_rows(
            recommend_products(spark, write_tables(tmp_path, shop_orders=orders))
        ),
        expected,
    )


def test_repeat_purchase_model_meets_auc_threshold_and_is_calibrated(run):
    result, metrics = run(repeat_purchase_model)
    assert metrics["auc"] == pytest.approx(area_under_curve(result, "ordered_again"))
    assert metrics["auc"] >= 0.74
    assert result.probability.mean() == pytest.approx(
        result.ordered_again.mean(), abs=0.05
    )


def test_sentiment_model_meets_auc_threshold(run):
    result, metrics = run(review_sentiment_model)
    assert metrics["auc"] == pytest.approx(area_under_curve(result, "is_positive"))
    assert metrics["auc"] >= 0.88
    assert result.probability.between(0, 1).all() and result.is_positive.isna().any()


def test_transit_time_model_beats_median_baseline(run):
    result, metrics = run(transit_time_model)
    assert metrics["mean_absolute_error"] == pytest.approx(
        (result.predicted_hours - result.actual_hours).abs().mean()
    )
    assert metrics["mean_absolute_error"] <= 0.75 * metrics["baseline_error"]


def test_demand_forecast_covers_two_weeks_within_error_threshold(run):
    result, metrics = run(demand_forecast)
    total_abs_error = (result.forecast_units - result.actual_units).abs().sum()
    assert set(result.groupby("depot").forecast_date.nunique()) == {14}
    assert metrics["error_share"] == pytest.approx(
        total_abs_error / result.actual_units.sum()
    )
    # At about 40 units per depot per day, random noise alone accounts for an error of 17%.
    assert metrics["error_share"] <= 0.28


def test_demand_forecast_fits_weekly_seasonality_per_high_volume_depot(spark, tmp_path):
    rng = np.random.default_rng(3)
    weekly_profiles = {"north": [9, 4, 4, 4, 4, 4, 0], "south": [3, 3, 3, 3, 3, 12, 15]}
    moves = [
        {
            "move_id": 10 * day + i,
            "depot": depot,
            "move_type": "issue",
            "moved_at": make_timestamp(day),
        }
        | {"units": rng.poisson(profile[day % 7] * (200 + day))}
        for day in range(122)
        for i, (depot, profile) in enumerate(weekly_profiles.items())
    ]
    result = (
        demand_forecast(spark, write_tables(tmp_path, stock_moves=moves + moves[::3]))
        .toArrow()
        .to_pandas()
    )
    assert (
        result.actual_units.sum() == sum(move["units"] for move in moves[-28:]) > 30_000
    )
    assert (
        result.forecast_units - result.actual_units
    ).abs().sum() <= 0.13 * result.actual_units.sum()


def test_category_model_meets_accuracy_threshold(run):
    result, metrics = run(product_category_model)
    labelled = result.dropna(subset="actual_root")
    assert metrics["accuracy"] == pytest.approx(
        (labelled.actual_root == labelled.predicted_root).mean()
    )
    assert metrics["accuracy"] >= 0.72 and result.predicted_root.notna().all()


def test_segments_have_low_inertia_and_are_stored_with_centroids(spark, run, out_dir):
    result, _ = run(account_segments)
    log_features = np.log1p(result[list(RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 5
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    stored = collect_sorted_rows(
        Store(spark, out_dir).read(SEGMENTS_TABLE), "segment", "size", "centre"
    )
    assert {segment: size for segment, size, _ in stored} == Counter(result.segment)
    assert np.array([centroid for *_, centroid in stored]) == pytest.approx(centroids)


@pytest.mark.parametrize("spends", [[], [5], [5, 5, 5], [5, 900], [5, 5, 900]])
def test_each_distinct_profile_gets_a_segment_when_fewer_profiles_than_segments(
    spark, tmp_path, spends
):
    order = {"revision": 1, "order_status": "placed", "placed_at": make_timestamp()}
    orders = [
        order | {"order_id": n, "account_id": n, "total_cents": cents}
        for n, cents in enumerate(spends)
    ]
    assignments = set(
        collect_sorted_rows(
            account_segments(spark, write_tables(tmp_path, shop_orders=orders)),
            "spend_cents",
            "segment",
        )
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(spends))
    )


def test_topic_model_recovers_synthetic_topics(spark, tmp_path, out_dir):
    # The reviews are generated from two disjoint vocabularies.
    vocabularies = [
        "parcel late courier box delivery tracking damaged slow",
        "fabric soft colour size fit cotton wash seam",
    ]
    rng = EdgeCaseGenerator(2)
    texts = [
        "the " + " ".join(rng.sample(vocabularies[review_id % 2].split(), 5))
        for review_id in range(400)
    ] + [None, "😀"]
    reviews = [
        {"review_id": review_id, "review_text": text}
        for review_id, text in enumerate(texts)
    ]
    result = (
        review_topics(spark, write_tables(tmp_path, reviews=reviews), out_dir, topics=2)
        .toArrow()
        .to_pandas()
    )
    assert result.groupby("review_id").weight.sum().tolist() == pytest.approx(
        [1] * len(texts)
    )
    dominant_topics = result[result.weight > 0.7]
    assert sorted(dominant_topics.review_id) == list(range(400))
    for review_id, words in zip(
        dominant_topics.review_id, dominant_topics.leading_words
    ):
        assert set(words.split()) == set(vocabularies[review_id % 2].split())
    assert Store(spark, out_dir).read(TOPICS_TABLE).count() == 2


def other_orders(order: dict) -> dict:
    return (
        {"account_id": 1, "basket": [{"sku": "SK-003"}]}
        if order["placed_at"] >= CUTOFF
        else {}
    )


def other_stars(review: dict) -> dict:
    return {"stars": 5} if review["posted_at"] >= CUTOFF else {}


def slower_delivery(scan: dict) -> dict:
    is_holdout_delivery = (
        scan["scanned_at"] >= CUTOFF and scan["scan_type"] == "delivered"
    )
    return (
        {"scanned_at": scan["scanned_at"] + timedelta(days=3)}
        if is_holdout_delivery
        else {}
    )


def other_units(move: dict) -> dict:
    return {"units": 500} if move["moved_at"] >= CUTOFF else {}


def other_category(product: dict) -> dict:
    return {"category_id": 29} if product["listed_on"] >= date(2023, 8, 1) else {}


@pytest.mark.parametrize(
    "job, options, table, altered, prediction",
    [
        (
            recommend_products,
            {},
            "shop_orders",
            other_orders,
            ["account_id", "rec_rank", "sku", "score"],
        ),
        (
            repeat_purchase_model,
            {"days": 4},
            "shop_orders",
            other_orders,
            ["account_id", "probability"],
        ),
        (
            review_sentiment_model,
            {},
            "reviews",
            other_stars,
            ["review_id", "probability"],
        ),
        (
            transit_time_model,
            {},
            "parcel_scans",
            slower_delivery,
            ["parcel_no", "predicted_hours"],
        ),
        (
            demand_forecast,
            {},
            "stock_moves",
            other_units,
            ["depot", "forecast_date", "forecast_units"],
        ),
        (
            product_category_model,
            {"cutoff": date(2023, 8, 1)},
            "products",
            other_category,
            ["sku", "predicted_root"],
        ),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark,
    awkward_dir,
    tmp_path,
    job: Callable,
    options: dict,
    table: str,
    altered: Callable,
    prediction: list[str],
):
    def get_predictions(data_dir: str) -> dict:
        rows = collect_sorted_rows(
            job(spark, data_dir, **{"cutoff": CUTOFF.date()} | options), *prediction
        )
        return {row[:-1]: row[-1] for row in rows}

    tables = generate_edge_case_tables()
    tables[table] = [row | altered(row) for row in tables[table]]
    before = get_predictions(awkward_dir)
    after = get_predictions(write_tables(tmp_path, **tables))
    assert before and np.isfinite(list(before.values())).all()
    assert {key: after[key] for key in before} == pytest.approx(before, abs=2e-6)


def test_empty_training_set_raises(spark, small_dir):
    with pytest.raises(ValueError, match="no examples"):
        review_sentiment_model(spark, small_dir, cutoff=date(2000, 1, 1))


@pytest.mark.parametrize("days_before", [[1], [1, 5, 5, 12, 20, 28]])
def test_repeat_purchase_model_scores_every_buyer_despite_short_history(
    spark, tmp_path, days_before
):
    order = {"revision": 1, "order_status": "placed"}
    orders = [
        order
        | {
            "order_id": i,
            "account_id": i % 4,
            "placed_at": datetime(2024, 6, 1) - timedelta(days),
        }
        for i, days in enumerate(days_before)
    ]
    predictions = collect_sorted_rows(
        repeat_purchase_model(spark, write_tables(tmp_path, shop_orders=orders)),
        "probability",
    )
    assert len(predictions) == min(len(orders), 4) and all(
        0 <= probability <= 1 for (probability,) in predictions
    )


def test_category_model_predicts_majority_class_when_training_titles_have_no_tokens(
    spark, tmp_path
):
    listings = [
        (2023, None, 1),
        (2023, "?", 2),
        (2023, "", 2),
        (2024, "oak lamp", 1),
        (2024, None, 1),
    ]
    products = [
        {
            "sku": str(i),
            "listed_on": date(year, 1, 1),
            "title": title,
            "category_id": root,
        }
        for i, (year, title, root) in enumerate(listings)
    ]
    data_dir = write_tables(
        tmp_path, products=products, categories=[{"category_id": 1}, {"category_id": 2}]
    )
    assert collect_sorted_rows(
        product_category_model(spark, data_dir), "sku", "predicted_root"
    ) == [("3", 2), ("4", 2)]


def test_category_model_uses_rarest_token_in_large_vocabulary(spark, tmp_path):
    filler = " ".join(f"w{i}" for i in range(2**18 + 1))
    listings = [
        (2023, filler, 1),
        (2023, filler, 1),
        (2023, "teapot", 2),
        (2024, "teapot", 2),
    ]
    products = [
        {
            "sku": str(i),
            "listed_on": date(year, 1, 1),
            "title": title,
            "category_id": root,
        }
        for i, (year, title, root) in enumerate(listings)
    ]
    data_dir = write_tables(
        tmp_path, products=products, categories=[{"category_id": 1}, {"category_id": 2}]
    )
    assert collect_sorted_rows(
        product_category_model(spark, data_dir), "predicted_root"
    ) == [(2,)]
