"""User activity and event sequence analysis. The `events` table has no unique key, so duplicate rows all count."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import finite_or_null, total
from tallyard.functions.strict_json import as_integer, get_json_field, with_parsed_json
from tallyard.functions.times import period_number, period_start
from tallyard.operators.temporal import asof_join, band_join
from tallyard.sources.tables import load


def event_windows(
    spark: SparkSession, data_dir: str, size_minutes: int = 60, slide_minutes: int = 15
) -> DataFrame:
    """Compute event count, distinct users and total value per event type over tumbling and sliding windows.

    Events are pre-aggregated per slide interval and user, and each user is counted only at their first
    slide in a window. Rows exploded for overlapping windows are therefore combined map-side, before the
    shuffle. Tumbling windows are the sliding windows that start on a multiple of the window size.
    """
    if slide_minutes <= 0 or size_minutes <= 0 or size_minutes % slide_minutes:
        raise ValueError("the window size must be a positive multiple of the slide")
    slide = timedelta(minutes=slide_minutes)
    slides_per_window = size_minutes // slide_minutes
    window_kinds = F.when(
        F.col("first_slide") % slides_per_window == 0, F.lit(["sliding", "tumbling"])
    ).otherwise(F.lit(["sliding"]))
    is_first_in_window = F.col("last_seen").isNull() | (
        F.col("last_seen") < F.col("first_slide")
    )
    return (
        load(spark, data_dir, "events")
        .where(F.col("ts").isNotNull())
        .groupBy(period_number("ts", slide).alias("slide"), "event_type", "user_id")
        .agg(
            F.count("*").alias("events"), total(finite_or_null("value")).alias("value")
        )
        .withColumn(
            "last_seen",
            F.lag("slide").over(
                Window.partitionBy("event_type", "user_id").orderBy("slide")
            ),
        )
        .withColumn(
            "first_slide",
            F.explode(F.sequence(F.col("slide") - (slides_per_window - 1), "slide")),
        )
        .groupBy("first_slide", "event_type")
        .agg(
            F.sum("events").alias("event_count"),
            F.count(F.when(is_first_in_window, F.col("user_id"))).alias("user_count"),
            F.sum("value").alias("total_value"),
        )
        .select(
            F.explode(window_kinds).alias("window_kind"),
            period_start("first_slide", slide).alias("window_start"),
            "event_type",
            "event_count",
            "user_count",
            "total_value",
        )
    )


def purchase_asof_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the same user's latest view strictly before it, if any."""
    events = load(spark, data_dir, "events")
    purchases = _select_events_by_type(events, "purchase")
    views = _select_events_by_type(events, "view")
    joined = asof_join(
        purchases,
        views,
        "user_id",
        at="purchase_ts",
        since="view_ts",
        tiebreak="view_id",
        strict=True,
    )
    return joined.select("purchase_id", "user_id", "purchase_ts", "view_id", "view_ts")


def click_to_purchase(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Join each click to every purchase the same user made within `hours` after it."""
    events = load(spark, data_dir, "events")
    clicks = _select_events_by_type(events, "click")
    purchases = _select_events_by_type(events, "purchase")
    within = timedelta(hours=hours)
    return band_join(
        clicks,
        purchases,
        ["user_id"],
        first_at="click_ts",
        then_at="purchase_ts",
        within=within,
    )


def props_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the integer `k` from each event's JSON properties, with the reason for any failure in `reject`."""
    reject_reason = (
        F.when(F.col("props").isNull(), "missing")
        .when(F.col("document").isNull(), "bad_json")
        .when(F.col("raw_k").isNull() | F.is_variant_null("raw_k"), "no_k")
        .when(F.col("k").isNull(), "bad_k")
    )
    return (
        with_parsed_json(load(spark, data_dir, "events"), "document", "props")
        .withColumn("raw_k", get_json_field("document", "k"))
        .withColumn("k", as_integer("raw_k"))
        .select("event_id", "event_type", "k", reject_reason.alias("reject"))
    )


def _select_events_by_type(events: DataFrame, event_type: str) -> DataFrame:
    filtered = events.where(F.col("event_type") == event_type)
    return filtered.select(
        "user_id",
        F.col("event_id").alias(f"{event_type}_id"),
        F.col("ts").alias(f"{event_type}_ts"),
    )
