"""Daily marketplace price history per product."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.times import truncate_to_day, hours_between, timestamp_ntz_lit
from tallyard.loads.offers import parse_offers
from tallyard.operators.intervals import track_best_active_interval
from tallyard.operators.ordering import Ordering, following
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

LOWEST_PRICE_WINDOW_DAYS = 30
PRICE_METRICS = ("priced_hours", "low_cents", "high_cents", "mean_cents")


def offer_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics for each product's lowest in-stock price.

    The metrics are hours priced, low, high, time-weighted mean and 30-day low. An offer is valid until
    the seller's next message, so prices are forward-filled over days without messages, up to the
    end of the feed's last day. Days on which no seller had stock are omitted.
    """
    messages = load(spark, data_dir, "offer_messages")
    feed_end = timestamp_ntz_lit(
        messages.agg(F.date_add(truncate_to_day(F.max("received_at")), 1)).first()[0]
    )
    intervals = _build_lowest_price_intervals(messages).withColumn(
        "until", F.coalesce("until", feed_end)
    )
    by_day = Window.partitionBy("sku").orderBy("day_number")
    fill_window = by_day.rowsBetween(Window.unboundedPreceding, 0)
    rolling_window = by_day.rangeBetween(1 - LOWEST_PRICE_WINDOW_DAYS, 0)
    # Metrics are constant between change days, so the days in between are only exploded in the final step.
    fill_dates = F.sequence(
        "day", F.least(F.date_sub("next_day", 1), "last_priced_day")
    )
    return (
        _compute_change_day_metrics(intervals)
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "sku",
            "day",
            F.lead("day").over(by_day).alias("next_day"),
            F.min("low_cents").over(rolling_window).alias("recent_low"),
            *(
                F.last(name, ignorenulls=True).over(fill_window).alias(name)
                for name in (*PRICE_METRICS, "last_priced_day")
            ),
        )
        .where(F.col("day") <= F.col("last_priced_day"))
        .withColumn("low_30d_cents", F.least("recent_low", "low_cents"))
        .select(
            "sku",
            F.explode(fill_dates).alias("price_date"),
            *PRICE_METRICS,
            "low_30d_cents",
        )
    )


def _compute_change_day_metrics(intervals: DataFrame) -> DataFrame:
    """Compute `PRICE_METRICS` and `last_priced_day` for each `day` on which a product's series can change.

    These are the first, second and last day of an interval, and the days on which its first and last day
    leave the 30-day window. The latter have only nulls if they fall in a gap or inside a later interval.
    """
    since = F.col("since")
    until = F.col("until")
    day = F.col("day")
    first_day = truncate_to_day(since)
    last_day = truncate_to_day(until - timedelta(microseconds=1))
    change_days = F.array(
        first_day,
        F.least(first_day + 1, last_day),
        last_day,
        first_day + LOWEST_PRICE_WINDOW_DAYS,
        last_day + LOWEST_PRICE_WINDOW_DAYS,
    )
    midnight = day.cast("timestamp_ntz")
    is_priced = day <= last_day
    hours = F.when(
        is_priced,
        hours_between(
            F.greatest(since, midnight), F.least(until, midnight + timedelta(days=1))
        ),
    )
    cents = F.when(is_priced, F.col("cents"))
    return (
        intervals.where(since < until)
        .withColumn("day", F.explode(F.array_distinct(change_days)))
        .groupBy("sku", day)
        .agg(
            F.sum(hours).alias("priced_hours"),
            F.min(cents).alias("low_cents"),
            F.max(cents).alias("high_cents"),
            (F.sum(hours * cents) / F.sum(hours)).alias("mean_cents"),
            F.max(F.when(is_priced, last_day)).alias("last_priced_day"),
        )
    )


def _build_lowest_price_intervals(messages: DataFrame) -> DataFrame:
    """Return each SKU's lowest in-stock price in `cents`, with its validity interval [`since`, `until`)."""
    sort_columns = ["received_at", "message_id"]
    parsed = materialize(
        parse_offers(messages).select(
            "sku", "seller", *sort_columns, "price_cents", "stock", "reason"
        )
    )
    valid_offers = parsed.where(F.col("reason").isNull() & F.col("stock").isNotNull())
    by_seller = Ordering.of(valid_offers, ["sku", "seller"], sort_columns)
    offers = by_seller.scan(
        by_seller.distinct(valid_offers), ends_at=following("received_at")
    )
    in_stock = materialize(offers.where(F.col("stock") > 0))
    negated_price = -F.col("price_cents")
    states = track_best_active_interval(
        in_stock,
        "sku",
        start="received_at",
        end="ends_at",
        identity="message_id",
        merit=negated_price,
    )
    states = materialize(states)
    intervals = Ordering.of(states, ["sku"], ["step"]).scan(
        states, until=following("since")
    )
    return intervals.where(F.col("running") > 0).select(
        "sku", "since", "until", (-F.col("best")).alias("cents")
    )
