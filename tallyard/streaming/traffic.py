"""Deduplication, hourly counts and product rankings for the hit stream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import truncate_to_day, timestamp_to_ntz, period_number
from tallyard.operators.ranking import deduplicate_by_key, get_top_n_per_group
from tallyard.plans.shop import is_hit_type
from tallyard.sources.batches import BACKFILL_BATCHES
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load
from tallyard.streaming.arrivals import (
    DISORDER_HOURS,
    filter_timely_hits,
    with_watermark,
)
from tallyard.streaming.runner import StreamingJob, stream_to_store, replay

DISTINCT_HITS = "hits"
HOURLY_HITS = "hourly_hits"
BOARD = "board"
MINUTE_COLUMN = "received_minute"


def deduplicate_hits(hits: DataFrame, out_dir: str) -> StreamingJob:
    """Append each hit to the `hits` table exactly once, despite at-least-once delivery.

    A duplicate has the same `received_at` as the original, so a batch is checked only against stored hits
    from the same minutes. This needs no state or watermark, so a first delivery can be arbitrarily late.
    """

    def merge(store: Store, batch: DataFrame) -> None:
        # Spark supports Parquet predicate pushdown for numbers, but not for `timestamp_ntz`.
        batch = batch.withColumn(
            MINUTE_COLUMN, period_number("received_at", timedelta(minutes=1))
        )
        stored = store.read_matching(
            DISTINCT_HITS, batch.select(MINUTE_COLUMN), like=batch
        )
        new_hits = deduplicate_by_key(batch, ["hit_id"]).join(stored, "hit_id", "anti")
        store.append(DISTINCT_HITS, new_hits, sort_by=[MINUTE_COLUMN, "hit_id"])

    return stream_to_store(hits, out_dir, merge)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived hits and return them deduplicated."""
    hits = load(spark, data_dir, "web_hits").select(
        "hit_id", "received_at", "ts", "visitor_id", "hit_type", "url"
    )
    return (
        Store(spark, replay(deduplicate_hits, hits, out_dir, batches))
        .read(DISTINCT_HITS)
        .drop(MINUTE_COLUMN)
    )


def count_hits_hourly(
    hits: DataFrame, out_dir: str, disorder_hours: float = DISORDER_HOURS
) -> StreamingJob:
    """Maintain the `hourly_hits` table of timely hit counts per hour and type.

    A count is written whenever it changes, so the current hour is visible too. A window's state is
    evicted once no more timely hits can fall into it.
    """
    counts = (
        filter_timely_hits(hits, disorder_hours)
        .groupBy(F.window("event_time", "1 hour"), "hit_type")
        .agg(F.count("*").alias("hit_count"))
        .select(
            timestamp_to_ntz("window.start").alias("window_start"),
            timestamp_to_ntz("window.end").alias("window_end"),
            "hit_type",
            "hit_count",
        )
    )

    def merge(store: Store, changed: DataFrame) -> None:
        store.upsert(HOURLY_HITS, changed, key=["window_start", "hit_type"])

    return stream_to_store(counts, out_dir, merge, mode="update")


def stream_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived hits and return timely hit counts per hour and type."""
    hits = load(spark, data_dir, "web_hits").select(
        "hit_id", "received_at", "ts", "hit_type"
    )
    return Store(spark, replay(count_hits_hourly, hits, out_dir, batches)).read(
        HOURLY_HITS
    )


def rank_trending_products(
    hits: DataFrame,
    out_dir: str,
    products: DataFrame,
    places: int = 3,
    disorder_hours: float = DISORDER_HOURS,
) -> StreamingJob:
    """Maintain the `board` table of the top `places` products by distinct viewers per day and category.

    Counts never decrease, so a product can enter a leaderboard only in a batch that changes its count.
    Each batch therefore ranks only its own changes against the stored top products.
    """
    views = hits.where(
        is_hit_type("view") & F.col("visitor_id").isNotNull() & F.col("sku").isNotNull()
    )
    counts = (
        with_watermark(
            views,
            "day",
            truncate_to_day("received_at").cast("timestamp_ntz"),
            timedelta(days=1),
            disorder_hours,
        )
        .dropDuplicates(["day", "sku", "visitor_id"])
        .groupBy("day", "sku")
        .agg(F.count("*").alias("visitors"))
        .select(
            truncate_to_day(timestamp_to_ntz("day")).alias("view_date"),
            "sku",
            "visitors",
        )
    )

    def merge(store: Store, changed: DataFrame) -> None:
        changed = materialize(changed)
        if BOARD in store.tables and changed.isEmpty():
            return
        updated_counts = changed.join(products.select("sku", "category_id"), "sku")
        stored_top_products = store.read_matching(
            BOARD, changed.select("view_date"), like=updated_counts
        )
        candidates = (
            updated_counts.unionByName(stored_top_products.drop("board_rank"))
            .groupBy("view_date", "category_id", "sku")
            .agg(F.max("visitors").alias("visitors"))
        )
        group_cols = ["view_date", "category_id"]
        top_products = get_top_n_per_group(
            candidates, group_cols, [F.desc("visitors"), "sku"], places, "board_rank"
        )
        store.upsert(
            BOARD,
            top_products.select(*group_cols, "board_rank", "sku", "visitors"),
            key=["view_date"],
        )

    return stream_to_store(counts, out_dir, merge, mode="update")


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived hits and return the top three products by distinct viewers per day and category."""
    hits = load(spark, data_dir, "web_hits").select(
        "received_at", "visitor_id", "hit_type", "sku"
    )
    job = partial(rank_trending_products, products=load(spark, data_dir, "products"))
    return Store(spark, replay(job, hits, out_dir, batches)).read(BOARD)
