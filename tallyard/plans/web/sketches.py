"""Approximate traffic metrics from mergeable sketches, whose size is bounded regardless of traffic volume."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import truncate_to_day, truncate_to_week
from tallyard.operators.calendars import fill_missing_periods
from tallyard.operators.ordering import add_row_index
from tallyard.plans.shop import extract_search_phrases
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

DAILY_VISITORS = "daily_visitors"

# Standard errors: 0.8% for HyperLogLog with 2^14 registers, 0.4% for a theta sketch of 2^16 entries.
HLL_BITS = 14
THETA_BITS = 16
# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
# A phrase's count error, as a fraction of all searches, is below 3.5 / counters. Allocating this many
# counters per potential heavy hitter keeps the error under a tenth of the reporting threshold.
COUNTERS_PER_PHRASE = 50
# Pre-merge the per-task sketches in this many groups, so that a single task does not merge them all.
MERGE_GROUPS = 128


def rolling_visitors_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day distinct visitors from stored daily sketches."""
    store = Store(spark, out_dir)
    add_daily_visitors(store, load(spark, data_dir, "web_hits"))
    store.publish()
    return estimate_rolling_visitors(store)


def add_daily_visitors(store: Store, hits: DataFrame) -> None:
    """Merge hits into the stored daily visitor sketches. The merge is idempotent."""
    new_sketches = (
        hits.where(F.col("visitor_id").isNotNull())
        .groupBy(truncate_to_day("received_at").alias("hit_date"))
        .agg(F.hll_sketch_agg(F.xxhash64("visitor_id"), HLL_BITS).alias("visitors"))
    )
    sketches = new_sketches.unionByName(store.read(DAILY_VISITORS, like=new_sketches))
    store.replace(
        DAILY_VISITORS,
        sketches.groupBy("hit_date").agg(F.hll_union_agg("visitors").alias("visitors")),
    )


def estimate_rolling_visitors(
    store: Store, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate `visitors_<n>d` over each trailing n-day window, for every day in the stored date range."""
    daily_sketches = store.read(DAILY_VISITORS)
    last_day = daily_sketches.agg(F.unix_date(F.max("hit_date"))).scalar()
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < window_size, F.col("visitors")), True)
        ).alias(f"visitors_{window_size}d")
        for window_size in window_sizes
    ]
    rolling_counts = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .withColumn("day", F.unix_date("hit_date") + F.col("age"))
        .where(F.col("day") <= last_day)
        .groupBy("day")
        .agg(*estimates)
    )
    return fill_missing_periods(rolling_counts, "day").select(
        F.date_from_unix_date("day").alias("hit_date"), *rolling_counts.columns[1:]
    )


def load_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 page load times per week and device."""
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "load_ms", [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    return (
        load(spark, data_dir, "web_hits")
        .where(F.col("load_ms") >= 0)
        .select(
            "hit_id",
            truncate_to_week("received_at").alias("week_start"),
            "device",
            "load_ms",
        )
        .distinct()
        .groupBy("week_start", "device")
        .agg(
            F.count("*").alias("hit_count"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_searches(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Return the phrases that account for at least `share` of all searches, with estimated counts.

    The frequent-items sketch never undercounts, so there are no false negatives. Phrases below
    the threshold by less than a tenth of `share` may appear as false positives.
    """
    max_heavy_hitters = math.ceil(1 / share)
    num_counters = F.lit(COUNTERS_PER_PHRASE * max_heavy_hitters)
    sketch = F.call_function("approx_top_k_accumulate", F.col("phrase"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_phrases = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(2 * max_heavy_hitters)
    )
    return (
        extract_search_phrases(load(spark, data_dir, "web_hits"))
        .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), F.count("*").alias("searches"))
        .groupBy(F.lit(True))
        .agg(top_phrases.alias("leaders"), F.sum("searches").alias("total_searches"))
        .select(
            F.inline("leaders").alias("phrase", "search_estimate"), "total_searches"
        )
        .where(F.col("search_estimate") / F.col("total_searches") >= share)
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitor reach (union) and overlap (intersection) for each pair of marketing channels.

    Joins per-channel theta sketches, one pair per output row, to avoid a visitor-level self-join.
    """
    audiences = materialize(
        load(spark, data_dir, "web_hits")
        .where(F.col("channel").isNotNull() & F.col("visitor_id").isNotNull())
        .groupBy("channel")
        .agg(F.theta_sketch_agg(F.xxhash64("visitor_id"), THETA_BITS).alias("audience"))
    )
    indexed = add_row_index(audiences, [], ["channel"], "place")
    left = indexed.select(
        "place", F.col("channel").alias("channel_a"), F.col("audience").alias("a")
    )
    right = indexed.where(F.col("place") > 0).select(
        F.explode(F.sequence(F.lit(0), F.col("place") - 1)).alias("place"),
        F.col("channel").alias("channel_b"),
        F.col("audience").alias("b"),
    )
    reach = F.theta_sketch_estimate(F.theta_union("a", "b", THETA_BITS))
    overlap = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return left.join(right, "place").select(
        "channel_a",
        "channel_b",
        reach.alias("reach_estimate"),
        F.least(overlap, reach).alias("overlap_estimate"),
    )
