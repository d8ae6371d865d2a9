"""Tests for jobs that have no SQL equivalent, validated against exact counts and brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from tallyard.plans.catalogue.baskets import product_communities
from tallyard.plans.catalogue.titles import product_match_groups, product_match_pairs
from tallyard.plans.quality.profile import column_profile_approx
from tallyard.plans.retrieval.vectors import knn_approx, knn_exact
from tallyard.plans.web import sketches
from tallyard.plans.web.attribution import markov_attribution
from tallyard.plans.web.graphs import product_pagerank
from tallyard.sources.store import Store
from tallyard.twins import get_reference_sql
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_input_df,
    reference_connected_components,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_margin(estimate: int, exact_count: int, margin: float) -> bool:
    return abs(estimate - exact_count) <= max(2, margin)


def load_visitor_timelines(
    data_dir: str, columns: str, condition: str = "true"
) -> list[list[tuple]]:
    """Each visitor's hits in order, as (visitor_id, ts, hit_id, *columns)."""
    sql = f"""SELECT DISTINCT visitor_id, ts, hit_id, {columns} FROM web_hits
              WHERE visitor_id IS NOT NULL AND ts IS NOT NULL AND {condition}"""
    return [
        list(hits)
        for _, hits in groupby(
            collect_sorted_rows(run_sql(data_dir, sql)), key=lambda hit: hit[0]
        )
    ]


def test_approximate_column_profile_is_within_tolerance(spark, data_dir):
    hits = run_sql(data_dir, "FROM web_hits")
    profile = collect_sorted_rows(column_profile_approx(spark, data_dir))
    assert [column for column, *_ in profile] == sorted(hits.column_names)
    for column, row_count, null_count, estimate in profile:
        exact_count = len(hits[column].drop_null().unique())
        assert (row_count, null_count) == (hits.num_rows, hits[column].null_count)
        assert is_within_margin(estimate, exact_count, 0.05 * exact_count)


def test_rolling_visitor_estimates_are_within_tolerance(spark, data_dir):
    sql = "SELECT received_at::DATE, list(DISTINCT visitor_id) FROM web_hits WHERE visitor_id IS NOT NULL GROUP BY 1"
    daily_visitors = dict(collect_sorted_rows(run_sql(data_dir, sql)))
    result = collect_sorted_rows(sketches.rolling_visitors_approx(spark, data_dir))
    assert [(day - min(daily_visitors)).days for day, *_ in result] == list(
        range((max(daily_visitors) - min(daily_visitors)).days + 1)
    )
    for day, *estimates in result:
        for window_days, estimate in zip((1, 7, 28), estimates):
            exact_count = len(
                set().union(
                    *(
                        daily_visitors.get(day - timedelta(offset), [])
                        for offset in range(window_days)
                    )
                )
            )
            assert is_within_margin(estimate, exact_count, 0.05 * exact_count) and (
                estimate == 0
            ) == (exact_count == 0)


def test_visitor_sketches_merge_across_batches_and_long_gaps(spark):
    store = Store(spark)
    for visits in ([(0, "a"), (0, "b")], [(0, "b"), (0, ""), (40, "a")]):
        hits = [
            {"received_at": make_timestamp(day), "visitor_id": visitor}
            for day, visitor in visits
        ]
        sketches.add_daily_visitors(store, make_input_df(spark, "web_hits", *hits))
    assert [
        count
        for _, count in collect_sorted_rows(
            sketches.estimate_rolling_visitors(store, [2])
        )
    ] == [3, 3] + [0] * 38 + [1]


def test_load_time_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT date_trunc('week', received_at)::DATE, device, list(load_ms)
             FROM (SELECT DISTINCT * FROM web_hits WHERE load_ms >= 0) GROUP BY ALL"""
    groups = {
        (week, device): np.array(load_times)
        for week, device, load_times in collect_sorted_rows(run_sql(data_dir, sql))
    }
    result = collect_sorted_rows(sketches.load_time_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*group, len(load_times)) for group, load_times in groups.items()
    ]
    for week, device, count, *estimates in result:
        load_times = groups[week, device]
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in load_times
            assert (load_times < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (load_times <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_frequent_search_estimates_are_within_tolerance(spark, data_dir):
    sql = r"""SELECT DISTINCT hit_id, array_to_string(regexp_extract_all(lower(search_text), '[\p{L}\p{N}]+'), ' ')
              FROM web_hits WHERE hit_type = 'search'"""
    counts = Counter(
        phrase for _, phrase in collect_sorted_rows(run_sql(data_dir, sql)) if phrase
    )
    result = collect_sorted_rows(sketches.frequent_searches(spark, data_dir))
    search_count = counts.total()
    assert (
        {row[0] for row in result}
        >= {phrase for phrase in counts if counts[phrase] >= 0.005 * search_count}
        != set()
    )
    for phrase, estimate, total in result:
        assert total == search_count and counts[phrase] >= 0.004 * search_count
        assert abs(estimate - counts[phrase]) <= 0.001 * search_count


def test_audience_overlap_is_within_tolerance(spark, data_dir):
    sql = "SELECT channel, list(visitor_id) FROM web_hits WHERE (channel || visitor_id) IS NOT NULL GROUP BY 1"
    audiences = {
        channel: set(visitors)
        for channel, visitors in collect_sorted_rows(run_sql(data_dir, sql))
    }
    result = collect_sorted_rows(sketches.audience_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(audiences, 2))
    for channel_a, channel_b, reach, overlap in result:
        union_size = len(audiences[channel_a] | audiences[channel_b])
        intersection_size = len(audiences[channel_a] & audiences[channel_b])
        assert is_within_margin(
            reach, union_size, 0.03 * union_size
        ) and is_within_margin(overlap, intersection_size, 0.03 * union_size)


def test_removal_effects_match_markov_chain_solved_per_channel(spark, data_dir):
    start = object()
    success = object()
    failure = object()
    transitions = Counter()
    for hits in load_visitor_timelines(data_dir, "hit_type = 'purchase', channel"):
        purchase_position = next(
            (position for position, hit in enumerate(hits, start=1) if hit[3]), None
        )
        if journey := [
            hit[4] for hit in hits[:purchase_position] if hit[4] is not None
        ]:
            transitions.update(
                pairwise([start, *journey, success if purchase_position else failure])
            )
    channels = sorted({state for state, _ in transitions} - {start})
    counts = np.array(
        [
            [transitions[src, dst] for dst in [start, *channels, success, failure]]
            for src in [start, *channels]
        ]
    )

    def compute_conversion_probability(removed_channel: str | None) -> float:
        transition_matrix = (
            counts
            / counts.sum(axis=1, keepdims=True)
            * [[state != removed_channel] for state in [start, *channels]]
        )
        return np.linalg.solve(
            np.identity(len(transition_matrix)) - transition_matrix[:, :-2],
            transition_matrix[:, -2],
        )[0]

    effects = np.array(
        [
            1
            - compute_conversion_probability(channel)
            / compute_conversion_probability(None)
            for channel in channels
        ]
    )
    expected = zip(
        channels,
        counts.sum(axis=1)[1:].tolist(),
        effects.tolist(),
        (effects / effects.sum()).tolist(),
    )
    assert_same_rows(collect_sorted_rows(markov_attribution(spark, data_dir)), expected)


def test_removal_effects_are_null_without_purchases(spark, tmp_path):
    hits = [
        {"hit_id": hit_id, "visitor_id": "v", "ts": make_timestamp(), "channel": "ads"}
        for hit_id in range(2)
    ]
    assert collect_sorted_rows(
        markov_attribution(spark, write_tables(tmp_path, web_hits=hits))
    ) == [("ads", 2, None, None)]


def test_product_pagerank_uses_transitions_between_consecutive_views(
    spark, awkward_dir, splitting
):
    transitions = Counter(
        (prev_hit[3], next_hit[3])
        for hits in load_visitor_timelines(
            awkward_dir, "sku", "hit_type = 'view' AND sku IS NOT NULL"
        )
        for prev_hit, next_hit in pairwise(hits)
        if prev_hit[3] != next_hit[3]
        and next_hit[1] - prev_hit[1] <= timedelta(minutes=30)
    )
    skus = sorted({sku for transition in transitions for sku in transition})
    weights = np.array([[transitions[src, dst] for dst in skus] for src in skus])
    adjusted_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    scores = np.linalg.matrix_power(
        0.85 * adjusted_weights / adjusted_weights.sum(axis=1, keepdims=True)
        + 0.15 / len(skus),
        500,
    )[0]
    result = collect_sorted_rows(product_pagerank(spark, awkward_dir))
    assert [row[:3] for row in result] == list(
        zip(skus, weights.sum(axis=0), weights.sum(axis=1))
    )
    assert [row[3] for row in result] == pytest.approx(scores, rel=0.001)


def test_product_communities_meet_modularity_threshold_and_stay_within_components(
    spark, data_dir
):
    sql = """WITH lines AS (
                 SELECT DISTINCT order_id, unnest(basket).sku AS sku
                 FROM (FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
                 WHERE order_status <> 'cancelled')
             SELECT a.sku AS one, b.sku AS other, count(*) FROM lines a JOIN lines b USING (order_id)
             WHERE a.sku < b.sku GROUP BY ALL HAVING count(*) >= 2"""
    edges = collect_sorted_rows(run_sql(data_dir, sql))
    result = collect_sorted_rows(product_communities(spark, data_dir))
    weighted_degrees = Counter()
    members = defaultdict(list)
    for sku_a, sku_b, weight in edges:
        weighted_degrees.update({sku_a: weight, sku_b: weight})
    for sku, _, label in result:
        members[label].append(sku)
    community_by_sku = {sku: label for sku, _, label in result}
    component_by_sku = reference_connected_components(edge[:2] for edge in edges)
    assert {sku: degree for sku, degree, _ in result} == weighted_degrees
    assert all(
        label == min(skus) and len({component_by_sku[sku] for sku in skus}) == 1
        for label, skus in members.items()
    )

    intra_community_weight = sum(
        2 * weight
        for sku_a, sku_b, weight in edges
        if community_by_sku[sku_a] == community_by_sku[sku_b]
    )
    null_model_fraction = sum(
        (sum(weighted_degrees[sku] for sku in skus) / weighted_degrees.total()) ** 2
        for skus in members.values()
    )
    # Baskets in `awkward_dir` are randomly generated, so they have little community structure.
    assert intra_community_weight / weighted_degrees.total() - null_model_fraction >= (
        0.3 if len(result) >= 2000 else 0
    )


def test_product_match_groups_have_high_recall(spark, data_dir):
    expected_pairs = collect_sorted_rows(
        run_sql(data_dir, get_reference_sql(product_match_pairs)), "sku_a", "sku_b"
    )
    result = collect_sorted_rows(product_match_groups(spark, data_dir))
    master_by_sku = {sku: master_sku for sku, master_sku, _ in result}
    grouped_pairs = [
        pair
        for pair in expected_pairs
        if master_by_sku[pair[0]] == master_by_sku[pair[1]]
    ]
    group_sizes = Counter(master_by_sku.values())
    singletons = {
        sku: sku
        for (sku,) in collect_sorted_rows(run_sql(data_dir, "SELECT sku FROM products"))
    }
    assert master_by_sku == singletons | reference_connected_components(grouped_pairs)
    assert len(grouped_pairs) >= 0.95 * len(expected_pairs)
    assert all(size == group_sizes[master_sku] for _, master_sku, size in result)


def test_approximate_knn_meets_minimum_recall(spark, data_dir):
    expected_pairs = set(
        collect_sorted_rows(
            run_sql(data_dir, get_reference_sql(knn_exact)), "vec_id", "neighbor_id"
        )
    )
    actual_pairs = collect_sorted_rows(
        knn_approx(spark, data_dir), "vec_id", "neighbor_id"
    )
    assert len(set(actual_pairs)) == len(actual_pairs) <= len(expected_pairs)
    assert len(expected_pairs.intersection(actual_pairs)) >= 0.6 * len(expected_pairs)
