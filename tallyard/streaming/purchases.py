"""Click-to-purchase matching and abandoned-cart alerts over a one-day conversion window."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import truncate_to_day
from tallyard.operators.joins import lookup_join
from tallyard.plans.shop import is_hit_type
from tallyard.session import get_shuffle_partitions
from tallyard.sources.batches import BACKFILL_BATCHES
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load
from tallyard.streaming.arrivals import (
    DISORDER_HOURS,
    is_within_clock_skew,
    filter_timely_hits,
)
from tallyard.streaming.runner import (
    StreamingJob,
    advance_stream_clock,
    get_stream_clock,
    stream_to_parquet,
    stream_to_store,
    replay,
    require_unchanged_option,
)

ALERTS = "alerts"
UNDECIDED_CARTS = "undecided_carts"
RECENT_PURCHASES = "recent_purchases"

DAY = timedelta(hours=24)
# The one-day conversion window, plus ample time for the purchase event to arrive.
CART_TIMEOUT = timedelta(hours=48)


def match_clicks_to_purchases(
    hits: DataFrame,
    out_dir: str,
    lanes: int | None = None,
    disorder_hours: float = DISORDER_HOURS,
) -> StreamingJob:
    """Join timely clicks to the visitor's timely purchases in the next 24 hours and append the pairs to Parquet.

    The join is salted to spread a hot visitor's state across tasks: clicks are hashed into `lanes`
    salt buckets and the far rarer purchases are replicated to each. State on either side is evicted
    once it can no longer match, and hits of any type advance the watermark. `lanes` defaults to the
    square root of the shuffle partition count, which suits a visitor with a third of all clicks.
    It cannot be changed for the life of a checkpoint.
    """
    lanes = lanes or math.isqrt(get_shuffle_partitions(hits.sparkSession))
    require_unchanged_option(hits.sparkSession, out_dir, "lanes", lanes)
    has_visitor = F.col("visitor_id").isNotNull()
    clicks = filter_timely_hits(
        hits, disorder_hours, "click_time", only=has_visitor & is_hit_type("click")
    ).select(
        "visitor_id",
        truncate_to_day("ts").alias("click_day"),
        F.pmod(F.hash("hit_id"), F.lit(lanes)).alias("lane"),
        "click_time",
        F.col("hit_id").alias("click_id"),
        F.col("ts").alias("click_ts"),
        "sku",
    )
    purchases = (
        filter_timely_hits(
            hits,
            disorder_hours,
            "purchase_time",
            only=has_visitor & is_hit_type("purchase"),
        )
        .withColumn(
            "click_day",
            F.explode(
                F.array(F.date_sub(truncate_to_day("ts"), 1), truncate_to_day("ts"))
            ),
        )
        .select(
            "visitor_id",
            "click_day",
            F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
            "purchase_time",
            F.col("hit_id").alias("purchase_id"),
            F.col("ts").alias("purchase_ts"),
            "order_id",
        )
    )
    # The event-time bounds tell Spark when to evict state. They include an extra hour, because
    # adding a day to a zoned timestamp can add only 23 hours across a DST change.
    within_time_bounds = F.col("purchase_time").between(
        F.col("click_time"), F.col("click_time") + (DAY + timedelta(hours=1))
    )
    within_conversion_window = (F.col("purchase_ts") > F.col("click_ts")) & (
        F.col("purchase_ts") <= F.col("click_ts") + DAY
    )
    pairs = clicks.join(purchases, ["visitor_id", "click_day", "lane"]).where(
        within_time_bounds & within_conversion_window
    )
    return stream_to_parquet(
        pairs.select(
            "click_id",
            "purchase_id",
            "visitor_id",
            "click_ts",
            "purchase_ts",
            "sku",
            "order_id",
        ),
        out_dir,
    )


def stream_interval_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    lanes: int | None = None,
) -> DataFrame:
    """Replay the archived hits and return clicks paired with the purchases that follow within a day."""
    columns = [
        "hit_id",
        "received_at",
        "ts",
        "visitor_id",
        "hit_type",
        "sku",
        "order_id",
    ]
    hits = load(spark, data_dir, "web_hits").select(*columns)
    return spark.read.parquet(
        replay(partial(match_clicks_to_purchases, lanes=lanes), hits, out_dir, batches)
    )


def alert_abandoned_carts(hits: DataFrame, out_dir: str) -> StreamingJob:
    """Append to the `alerts` table each timely cart hit whose visitor made no timely purchase in the next 24 hours.

    A cart is evaluated once the stream clock is two days past it, whether or not its visitor
    returns. Until then it is buffered in a small table, alongside the purchases that could match it.
    """
    return stream_to_store(hits, out_dir, _merge_carts)


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived hits and return the abandoned-cart alerts."""
    hits = load(spark, data_dir, "web_hits").select(
        "hit_id", "received_at", "ts", "visitor_id", "hit_type", "sku"
    )
    return Store(spark, replay(alert_abandoned_carts, hits, out_dir, batches)).read(
        ALERTS
    )


def _merge_carts(store: Store, hits: DataFrame) -> None:
    already_evaluated = F.coalesce(
        F.col("ts") < get_stream_clock(store) - CART_TIMEOUT, F.lit(False)
    )
    cutoff = advance_stream_clock(store, hits) - CART_TIMEOUT
    hits = hits.where(
        is_within_clock_skew()
        & F.col("visitor_id").isNotNull()
        & (is_hit_type("cart") | is_hit_type("purchase"))
    )
    hits = materialize(hits.select("hit_id", "visitor_id", "hit_type", "sku", "ts"))

    # A cart older than the previous cutoff can only be a duplicate.
    carts = hits.where(is_hit_type("cart") & ~already_evaluated)
    carts = carts.select("hit_id", "visitor_id", "sku", F.col("ts").alias("cart_ts"))
    carts = carts.unionByName(store.read(UNDECIDED_CARTS, like=carts)).distinct()

    # To detect a conversion, only the visitor's last purchase on the cart's date and first on the next are needed.
    ts = F.col("ts")
    null_ts = F.lit(None).cast("timestamp_ntz")
    day_entries = F.array(
        F.struct(
            truncate_to_day(ts).alias("day"),
            ts.alias("last_today"),
            null_ts.alias("first_tomorrow"),
        ),
        F.struct(
            F.date_sub(truncate_to_day(ts), 1).alias("day"),
            null_ts.alias("last_today"),
            ts.alias("first_tomorrow"),
        ),
    )
    purchases = hits.where(is_hit_type("purchase")).select(
        "visitor_id", F.inline(day_entries)
    )
    purchases = (
        purchases.unionByName(store.read(RECENT_PURCHASES, like=purchases))
        .groupBy("visitor_id", "day")
        .agg(
            F.max("last_today").alias("last_today"),
            F.min("first_tomorrow").alias("first_tomorrow"),
        )
    )

    cart_ts = F.col("cart_ts")
    expired_carts = lookup_join(
        carts.where(cart_ts < cutoff).withColumn("day", truncate_to_day(cart_ts)),
        purchases,
        ["visitor_id", "day"],
    )
    is_converted = (F.col("last_today") >= cart_ts) | (
        F.col("first_tomorrow") <= cart_ts + DAY
    )
    store.append(
        ALERTS,
        expired_carts.where(~is_converted.eqNullSafe(True)).select(*carts.columns),
    )
    store.replace(UNDECIDED_CARTS, carts.where(cart_ts >= cutoff))
    store.replace(
        RECENT_PURCHASES, purchases.where(F.col("day") >= truncate_to_day(cutoff))
    )
