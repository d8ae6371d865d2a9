"""Raw feed monitoring: late arrivals, duplicates, JSON schema drift and order status transitions."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.strict_json import json_type, get_json_fields, with_parsed_json
from tallyard.functions.times import truncate_to_day
from tallyard.operators.ordering import Ordering, previous
from tallyard.sources.tables import load

# Feeds that have an event time, mapped to their (ID column, event time column).
TIMESTAMPED_FEEDS = {
    "web_hits": ("hit_id", "ts"),
    "account_changes": ("change_id", "changed_at"),
    "parcel_scans": ("scan_id", "scanned_at"),
}
LATENESS_THRESHOLDS = {
    "over_an_hour_late": timedelta(hours=1),
    "over_a_day_late": timedelta(days=1),
    "over_30_days_late": timedelta(days=30),
}


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, undated, future-dated and late rows per feed and arrival date.

    This shows when a producer starts to lag, and how many rows a streaming watermark could drop.
    """
    feed_dfs = [
        load(spark, data_dir, feed)
        .select(F.lit(feed), *columns, "received_at")
        .toDF("feed", "id", "at", "received_at")
        for feed, columns in TIMESTAMPED_FEEDS.items()
    ]
    event_time = F.col("at")
    received_at = F.col("received_at")
    return (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("feed", "id", "at", "received_at")
        .count()
        .groupBy("feed", truncate_to_day(received_at).alias("received_date"))
        .agg(
            F.count("*").alias("distinct_rows"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if(event_time.isNull()).alias("undated"),
            F.count_if(event_time > received_at).alias("ahead"),
            *(
                F.count_if(received_at > event_time + delay).alias(name)
                for name, delay in LATENESS_THRESHOLDS.items()
            ),
        )
    )


def json_member_profile(
    spark: SparkSession, data_dir: str, feed: str = "web_hits", column: str = "props"
) -> DataFrame:
    """Return the row count and first and last seen times per top-level field and type in a feed's JSON column.

    A new field or a type change appears as a new row. Input rows are not deduplicated.
    """
    return (
        with_parsed_json(load(spark, data_dir, feed), "_document", column)
        # Use explode_outer: with explode, Spark infers a filter that parses the JSON again.
        .select(
            "received_at",
            F.explode_outer(get_json_fields("_document")).alias("member", "value"),
        )
        .where(F.col("member").isNotNull())
        .groupBy("member", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions, including how many skipped a revision or arrived out of order.

    An order's first known revision has a null `from_status`. `came_early` counts revisions that were
    received before their predecessor.
    """
    revisions = load(spark, data_dir, "shop_orders").select(
        "order_id", "revision", "order_status", "received_at"
    )
    ordering = Ordering.of(revisions, ["order_id"], ["revision"])
    previous_revision = previous(F.struct("revision", "order_status", "received_at"))
    return (
        ordering.scan(ordering.distinct(revisions), before=previous_revision)
        .groupBy(
            F.col("before.order_status").alias("from_status"),
            F.col("order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("steps"),
            F.count_if(
                F.col("revision") > F.coalesce("before.revision", F.lit(0)) + 1
            ).alias("skipped_revision"),
            F.count_if(F.col("received_at") < F.col("before.received_at")).alias(
                "came_early"
            ),
        )
    )
