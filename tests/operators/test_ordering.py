"""Tests for ordered scans, ranking and quantiles against pure Python reference results."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyard.operators import ordering
from tallyard.operators.calendars import fill_missing_periods
from tallyard.operators.ordering import Ordering, add_row_index
from tallyard.operators.quantiles import compute_exact_percentiles
from tallyard.operators.ranking import (
    get_latest_per_key,
    deduplicate_by_key,
    get_top_n_per_group,
)
from tallyard.session import configured
from tallyard.sources.tables import create_local_df
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Skewed rows with two hot keys (one null) and many small groups. Long runs of null values span whole slices."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 200 + [f"k{rng.randrange(60)}" for _ in range(400)]
    return [
        (
            key,
            position,
            None if 200 < position < 500 else rng.choice([None, rng.randint(-9, 9)]),
        )
        for key, position in zip(keys, rng.sample(range(900), 900))
    ]


def sort_and_group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_scan_functions_match_python_reference(spark, rows, either_way):
    df = create_local_df(spark, rows + rows[::7], SCHEMA)
    key_ordering = Ordering.of(df, ["key"], ["place"])
    function_names = [
        "sum_before",
        "max_before",
        "last_before",
        "first_after",
        "previous",
        "following",
    ]
    scanned_df = key_ordering.scan(
        key_ordering.distinct(df),
        **{name: getattr(ordering, name)("value") for name in function_names},
    )

    expected = []
    for group in sort_and_group_by_key(rows):
        values = [None, *(value for _, _, value in group), None]
        for index, (_, position, _) in enumerate(group, start=1):
            before = [value for value in values[:index] if value is not None]
            after = [value for value in values[index + 1 :] if value is not None]
            nearest_non_null = [
                before[-1] if before else None,
                after[0] if after else None,
            ]
            lag_and_lead = [values[index - 1], values[index + 1]]
            expected.append(
                (
                    position,
                    sum(before),
                    max(before, default=None),
                    *nearest_non_null,
                    *lag_and_lead,
                )
            )
    assert_same_rows(
        collect_sorted_rows(scanned_df, "place", *function_names), expected
    )


def test_hot_key_is_split_into_small_slices(spark):
    num_rows = 300_000
    df = spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") < num_rows / 3, -1).otherwise(F.col("id") % 1000)
    )
    slice_sizes = collect_sorted_rows(
        Ordering.of(df, ["key"], ["id"])
        .with_slice(df, "slice")
        .groupBy("key", "slice")
        .count()
    )
    assert max(count for _, _, count in slice_sizes) < num_rows / 8
    assert {slice_id for key, slice_id, _ in slice_sizes if key != -1} == {0}


def test_deduplication_and_two_scans_share_one_shuffle_without_hot_keys(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    key_ordering = Ordering.of(df, ["key"], ["place"])
    first_scan_df = key_ordering.scan(
        key_ordering.distinct(df), total=ordering.sum_before("value")
    )
    assert (
        get_executed_plan(
            key_ordering.scan(first_scan_df, peak=ordering.max_before("total"))
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("hot_rows", [0, 800_000])
def test_large_table_scan_uses_more_tasks_than_configured_shuffle_partitions(
    spark, hot_rows
):
    num_rows = 1_500_000
    df = spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") < hot_rows, -1).otherwise(F.col("id") % 50_000)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        deduplicated_df = (
            Ordering.of(df, ["key"], ["id"])
            .distinct(df)
            .withColumn("task", F.spark_partition_id())
        )
        rows_per_task = [
            count
            for _, count in collect_sorted_rows(
                deduplicated_df.where(F.col("key") >= 0).groupBy("task").count()
            )
        ]
    assert sum(rows_per_task) == num_rows - hot_rows
    assert max(rows_per_task) < 300_000


def test_global_row_index_avoids_single_partition(spark, rows):
    indexed_df = add_row_index(
        create_local_df(spark, rows, SCHEMA), [], ["place"], "number"
    )
    assert "SinglePartition" not in get_executed_plan(indexed_df)
    assert collect_sorted_rows(indexed_df, "place", "number") == [
        (position, position) for position in range(900)
    ]


@pytest.mark.parametrize("built_in_limit", ["1000", "2"])
def test_returns_top_n_rows_per_group(spark, rows, built_in_limit):
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": built_in_limit}
    ):
        top_rows = collect_sorted_rows(
            get_top_n_per_group(
                create_local_df(spark, rows, SCHEMA), ["key"], ["place"], 4, "rank"
            )
        )
    assert_same_rows(
        top_rows,
        [
            (*row, rank)
            for group in sort_and_group_by_key(rows)
            for rank, row in enumerate(group[:4], start=1)
        ],
    )


def test_latest_per_key_preserves_nulls(spark, rows):
    latest_df = get_latest_per_key(
        create_local_df(spark, rows, SCHEMA), ["key"], ["place"]
    )
    assert_same_rows(
        collect_sorted_rows(latest_df),
        [group[-1] for group in sort_and_group_by_key(rows)],
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    for deduplicated_df in (
        get_latest_per_key(df, ["key"], ["place"]),
        deduplicate_by_key(df, ["key"]),
    ):
        map_side_plan = get_executed_plan(
            deduplicated_df.where(F.col("value") > 0).select("place")
        ).partition("Exchange")[2]
        assert "row_number(), 1, Partial" in map_side_plan
        assert deduplicated_df.count() == len(sort_and_group_by_key(rows))


def test_percentiles_are_exact(spark, either_way):
    rng = random.Random(5)
    values = {
        "wide": [rng.randrange(500) for _ in range(900)],
        "even": [1, 2, 3, 4],
        "single": [7],
    }
    bins = [
        (key, *value_count)
        for key in values
        for value_count in Counter(values[key]).items()
    ] + [("even", None, 9)]
    percents = {f"p{percent}": percent for percent in (1, 25, 50, 95, 100)}
    histogram_df = create_local_df(spark, bins, "key string, value int, n long")
    assert_same_rows(
        collect_sorted_rows(
            compute_exact_percentiles(
                histogram_df, "key", value="value", count="n", percents=percents
            )
        ),
        [
            (
                key,
                *(
                    sorted(group)[math.ceil(percent * len(group) / 100) - 1]
                    for percent in percents.values()
                ),
            )
            for key, group in values.items()
        ],
    )


def test_fills_missing_periods_with_zeros(spark):
    totals_df = create_local_df(
        spark, [("a", 1, 5), ("a", 3, 6), ("b", 3, 7)], "key string, day int, n int"
    )
    expected = [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 6),
        ("a", 4, 0),
        ("b", 3, 7),
        ("b", 4, 0),
    ]
    assert (
        collect_sorted_rows(
            fill_missing_periods(totals_df, "day", ["key"], last=F.lit(4))
        )
        == expected
    )
