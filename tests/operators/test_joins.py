"""Tests for join and interval operators, covering correctness against nested-loop references and skew handling."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyard.operators.intervals import (
    track_best_active_interval,
    count_concurrent_intervals,
    label_overlapping_intervals,
)
from tallyard.operators.joins import lookup_join, salted_join
from tallyard.operators.temporal import asof_join, band_join
from tallyard.session import configured
from tallyard.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_executed_plan,
    count_records_shuffled,
    collect_sorted_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
INTERVAL_SCHEMA = "key int, id int, since_at timestamp_ntz, until_at timestamp_ntz"


def make_timeline(seed: int, n_rows: int) -> list[tuple]:
    """Generate (key, id, time) rows with a hot key, tied timestamps and nulls."""
    rng = random.Random(seed)
    timestamps = [None, *(make_timestamp(hours=hour) for hour in range(20))]
    return [
        (rng.choice([0, 0, 0, 1, 2, 3, seed, None]), row_id, rng.choice(timestamps))
        for row_id in range(n_rows)
    ]


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    """Generate intervals, including overlapping, adjacent, zero-length, negative-length and open-ended ones."""
    rng, rows = random.Random(8), []
    for interval_id in range(150):
        start = rng.randrange(200)
        length = rng.choice([-1, 0, 1, 2, 3, 5, 20])
        end = (
            None
            if start > 180 and interval_id % 2
            else make_timestamp(hours=start + length)
        )
        rows.append(
            (rng.choice([0, 0, 1, 2]), interval_id, make_timestamp(hours=start), end)
        )
    return rows


def get_active_interval_ids(
    intervals: list[tuple], key: int, time: datetime
) -> list[int]:
    return [
        interval_id
        for interval_key, interval_id, start, end in intervals
        if interval_key == key and start <= time < (end or datetime.max)
    ]


@pytest.mark.parametrize("partitions", ["8", "2500"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, partitions
):
    df = spark.range(0, 90_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    df = df.withColumn("weight", F.rand(1))
    settings = NO_BROADCAST | {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with configured(spark, settings):
        joined = lookup_join(df, df.groupBy("key").count(), "key")
        means = joined.groupBy("key").agg(
            F.sum(F.col("weight") / F.col("count")).alias("mean")
        )
        assert "skew=true" in get_executed_plan(means.agg(F.max("mean")))


def test_salted_join_returns_each_pair_once_and_balances_partitions(spark):
    left = spark.range(900).select(
        F.greatest("id", F.lit(299)).alias("key"), F.col("id").alias("one")
    )
    right = spark.range(200, 900).select(
        F.greatest("id", F.lit(299)).alias("key"), F.col("id").alias("other")
    )
    with configured(spark, NO_BROADCAST):
        pairs = (
            salted_join(left, right, ["key"])
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    expected = [
        (left_id, right_id) for left_id in range(300) for right_id in range(200, 300)
    ] + [(n, n) for n in range(300, 900)]
    assert collect_sorted_rows(pairs, "one", "other") == expected
    assert (
        max(task["counts"] for task in pairs["task"].value_counts().to_pylist())
        < len(expected) / 3
    )


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_latest_preceding_row(spark, either_way, strict):
    rows = make_timeline(5, 150) + [(0, 0, make_timestamp(hours=3))] * 80
    history = make_timeline(6, 100)
    joined = asof_join(
        create_local_df(spark, rows, "key int, id int, time timestamp_ntz"),
        create_local_df(spark, history, "key int, version int, since timestamp_ntz"),
        "key",
        at="time",
        since="since",
        tiebreak="version",
        strict=strict,
    )

    def find_asof_match(key: int | None, time: datetime | None) -> tuple:
        candidates = [
            (valid_from, version)
            for history_key, version, valid_from in history
            if valid_from and time and history_key == key is not None
        ]
        return max(
            (
                row
                for row in candidates
                if row[0] < time or (row[0] == time and not strict)
            ),
            default=(None, None),
        )

    expected = [
        (key, row_id, time, *find_asof_match(key, time)) for key, row_id, time in rows
    ]
    assert_same_rows(
        collect_sorted_rows(joined, "key", "id", "time", "since", "version"), expected
    )


def test_band_join_excludes_lower_bound_and_includes_upper_bound(spark, either_way):
    left_rows = make_timeline(5, 120)
    right_rows = make_timeline(6, 120)
    band_width = timedelta(hours=7)
    pairs = band_join(
        create_local_df(spark, left_rows, "key int, one int, first_at timestamp_ntz"),
        create_local_df(spark, right_rows, "key int, other int, then_at timestamp_ntz"),
        ["key"],
        first_at="first_at",
        then_at="then_at",
        within=band_width,
    )
    assert collect_sorted_rows(pairs, "one", "other") == [
        (left_id, right_id)
        for left_key, left_id, start in left_rows
        for right_key, right_id, end in right_rows
        if None not in (left_key, start, end)
        and left_key == right_key
        and start < end <= start + band_width
    ]


def test_overlap_groups_start_after_gaps(spark, intervals, either_way):
    intervals_df = create_local_df(spark, intervals, INTERVAL_SCHEMA)
    labeled_df = label_overlapping_intervals(
        intervals_df,
        ["key"],
        start="since_at",
        end="until_at",
        identity="id",
        label="run",
    )
    valid_intervals = [
        (key, interval_id, start)
        for key, interval_id, start, end in intervals
        if end is None or end > start
    ]
    group_starts = [
        (key, start)
        for key, _, start in valid_intervals
        if not get_active_interval_ids(intervals, key, start - timedelta(minutes=1))
    ]
    assert collect_sorted_rows(labeled_df, "id", "run") == [
        (
            interval_id,
            max(
                time
                for group_key, time in group_starts
                if group_key == key and time <= start
            ),
        )
        for key, interval_id, start in valid_intervals
    ]


def test_concurrency_matches_active_interval_count(spark, intervals, either_way):
    intervals_df = create_local_df(spark, intervals, INTERVAL_SCHEMA)
    segments = collect_sorted_rows(
        count_concurrent_intervals(
            intervals_df, ["key"], start="since_at", end="until_at"
        )
    )
    segment_intervals = [
        (key, n_active, start, end) for key, start, end, n_active in segments
    ]
    for key in range(3):
        for time in (make_timestamp(hours=hour) for hour in range(230)):
            count = len(get_active_interval_ids(intervals, key, time))
            assert get_active_interval_ids(segment_intervals, key, time) == (
                [count] if count else []
            )


def test_best_active_interval_excludes_expired_intervals(spark, intervals, either_way):
    intervals_df = create_local_df(spark, intervals, INTERVAL_SCHEMA)
    states = track_best_active_interval(
        intervals_df,
        "key",
        start="since_at",
        end="until_at",
        identity="id",
        merit=F.col("id"),
    )
    sorted_states = collect_sorted_rows(
        states, "key", "step", "since", "running", "best"
    )
    final_states = {
        (key, time): (n_active, best) for key, _, time, n_active, best in sorted_states
    }
    assert len(final_states) > 100
    for (key, time), state in final_states.items():
        active_ids = get_active_interval_ids(intervals, key, time)
        assert state == (len(active_ids), max(active_ids, default=None))


def test_best_active_interval_tracks_long_intervals_across_many_steps(
    spark, either_way
):
    rng, intervals = random.Random(5), []
    for interval_id in range(600):
        start = rng.randrange(2000)
        length = rng.choice([1, 1, 2, 5, 30, 60, 130, 650 - interval_id])
        intervals.append(
            (
                0,
                interval_id,
                make_timestamp(hours=start),
                make_timestamp(hours=start + length) if interval_id > 20 else None,
            )
        )
    intervals_df = create_local_df(spark, intervals, INTERVAL_SCHEMA)
    states = track_best_active_interval(
        intervals_df,
        "key",
        start="since_at",
        end="until_at",
        identity="id",
        merit=F.col("id"),
    )
    for time, best in {
        time: best
        for _, time, best in collect_sorted_rows(states, "step", "since", "best")
    }.items():
        assert best == max(get_active_interval_ids(intervals, 0, time), default=None)


def test_best_active_interval_handles_duplicates_and_nulls(spark):
    edge_case_rows = [(0, 7, make_timestamp(0), make_timestamp(1))] * 70 + [
        (None, 1, make_timestamp(0), make_timestamp(1)),
        (1, 2, None, None),
        (1, None, make_timestamp(0), make_timestamp(1)),
    ]
    intervals_df = create_local_df(spark, edge_case_rows, INTERVAL_SCHEMA)
    states = track_best_active_interval(
        intervals_df,
        "key",
        start="since_at",
        end="until_at",
        identity="id",
        merit=F.col("id"),
    )
    expected_for_duplicates = [
        (0, step, min(step, 140 - step), 7 if step < 140 else None)
        for step in range(1, 141)
    ]
    expected = [
        (None, 1, 1, None),
        (None, 2, 0, None),
        *expected_for_duplicates,
        (1, 2, 2, 2),
        (1, 3, 1, 2),
    ]
    assert collect_sorted_rows(states, "key", "step", "running", "best") == expected


def test_best_active_interval_shuffle_scales_linearly_with_intervals_per_key(spark):
    def measure_shuffle_per_interval(n_intervals: int) -> float:
        intervals_df = spark.range(n_intervals).selectExpr(
            "id", "id div 1000000 key", "id since_at", "id + 100 until_at"
        )
        columns = {
            "start": "since_at",
            "end": "until_at",
            "identity": "id",
            "merit": F.col("id"),
        }
        return (
            count_records_shuffled(
                spark,
                lambda: track_best_active_interval(
                    intervals_df, "key", **columns
                ).toArrow(),
            )
            / n_intervals
        )

    with configured(spark, NO_BROADCAST):
        small_input_ratio = measure_shuffle_per_interval(500)
        large_input_ratio = measure_shuffle_per_interval(8000)
    assert large_input_ratio < 1.1 * small_input_ratio and large_input_ratio < 8
