"""Attribution of orders to marketing channels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.operators.joins import lookup_join
from tallyard.operators.markov import compute_expected_visits
from tallyard.operators.ordering import (
    Ordering,
    first_after,
    following,
    last_before,
    max_before,
    previous,
    sum_before,
)
from tallyard.plans.shop import (
    HIT_ORDER,
    is_hit_type,
    get_non_cancelled_orders,
    filter_traceable_hits,
)
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

DEFAULT_CHANNEL = "direct"


def channel_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute order value to channels using first-touch, last-touch and linear models.

    An order converts at its first purchase hit. Its touches are that visitor's hits with a channel
    in the `lookback_days` up to the conversion. Orders with no touches are attributed to `direct`.
    """
    hits = filter_traceable_hits(load(spark, data_dir, "web_hits"))
    conversions = materialize(
        hits.where(is_hit_type("purchase"))
        .groupBy("order_id")
        .agg(F.min(F.struct(*HIT_ORDER, "visitor_id")).alias("hit"))
        .join(
            get_non_cancelled_orders(
                load(spark, data_dir, "shop_orders"), "total_cents"
            ),
            "order_id",
        )
        .select(
            "order_id",
            "hit.visitor_id",
            "hit.ts",
            F.coalesce("total_cents", F.lit(0)).alias("worth"),
        )
    )
    touches = hits.where(F.col("channel").isNotNull()).select(
        "visitor_id", "channel", *HIT_ORDER
    )
    touches = materialize(
        lookup_join(
            touches, conversions.select("visitor_id").distinct(), "visitor_id", "semi"
        ).distinct()
    )

    # Touches are pre-aggregated, so each window partition has only one row per channel.
    order_window = Window.partitionBy("order_id")
    return (
        conversions.select("order_id", "worth")
        .join(
            _count_touches_per_channel(
                conversions, touches, timedelta(days=lookback_days)
            ),
            "order_id",
            "left",
        )
        .fillna({"channel": DEFAULT_CHANNEL, "touches": 1})
        .select(
            "channel",
            "worth",
            F.col("first")
            .eqNullSafe(F.min("first").over(order_window))
            .alias("is_first"),
            F.col("last").eqNullSafe(F.max("last").over(order_window)).alias("is_last"),
            (F.col("touches") / F.sum("touches").over(order_window)).alias("share"),
        )
        .groupBy("channel")
        .agg(
            F.count("*").alias("conversions"),
            total("worth", where=F.col("is_first")).alias("first_cents"),
            total("worth", where=F.col("is_last")).alias("last_cents"),
            F.sum(F.col("worth") * F.col("share")).alias("linear_cents"),
        )
    )


def _count_touches_per_channel(
    conversions: DataFrame, touches: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count `touches` in the lookback window per order and channel, and find the `first` and `last` touch.

    Joining orders to touches would be quadratic for highly active visitors. Instead, each window's
    boundaries are unioned with the touches, and the running count at its start is subtracted from that at its end.
    """
    is_start, is_touch, is_end = (F.col("side") == side for side in (-1, 0, 1))
    boundaries = F.array(
        F.struct((F.col("ts") - lookback).alias("ts"), F.lit(-1).alias("side")),
        F.struct(F.col("ts"), F.lit(1).alias("side")),
    )
    timeline = (
        lookup_join(
            conversions,
            touches.select("visitor_id", "channel").distinct(),
            "visitor_id",
            "inner",
        )
        .select("visitor_id", "channel", "order_id", F.inline(boundaries))
        .unionByName(touches.withColumn("side", F.lit(0)), allowMissingColumns=True)
    )
    ordering = Ordering.of(
        timeline, ["visitor_id", "channel"], ["ts", "side", "hit_id", "order_id"]
    )
    touch_key = F.when(is_touch, F.struct(*HIT_ORDER))
    scanned = ordering.scan(
        timeline,
        seen=sum_before(is_touch.cast("int")),
        next=first_after(touch_key),
        last=last_before(touch_key),
    )
    return (
        scanned.where(~is_touch)
        .groupBy("order_id", "channel")
        .agg(
            F.sum(F.col("seen") * F.col("side")).alias("touches"),
            F.max(F.when(is_start, F.col("next"))).alias("first"),
            F.max(F.when(is_end, F.col("last"))).alias("last"),
        )
        .where(F.col("touches") > 0)
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: the share of conversions lost if no journey through it converted.

    Journeys, the channels of a visitor's hits up to the first purchase, are modelled as a Markov
    chain. Removing a channel loses the conversions of all paths through it, so a single table of
    expected visits (the fundamental matrix) gives the removal effect of every channel.
    """
    transitions = materialize(
        _count_channel_transitions(
            filter_traceable_hits(load(spark, data_dir, "web_hits"))
        )
    )
    channels = transitions.groupBy("channel").agg(
        F.sum("count").alias("touch_count"), F.sum("purchases").alias("purchases")
    )
    outgoing_counts = channels.select(
        F.col("channel").alias("src"), F.col("touch_count").alias("departures")
    )
    conversion_probs = channels.select(
        F.col("channel").alias("dst"),
        (F.col("purchases") / F.col("touch_count")).alias("buys"),
    )
    transition_probs = (
        transitions.select(
            F.col("origin").alias("src"), F.col("channel").alias("dst"), "count"
        )
        .join(outgoing_counts, "src")
        .select(
            "src", "dst", (F.col("count") / F.col("departures")).alias("probability")
        )
    )
    expected_visits = compute_expected_visits(
        channels.select(F.col("channel").alias("state")), transition_probs
    )
    state_metrics = (
        expected_visits.join(conversion_probs, "dst")
        .groupBy(F.col("src").alias("channel"))
        .agg(
            F.sum(F.col("visits") * F.col("buys")).alias("success"),
            total("visits", where=F.col("src") == F.col("dst")).alias(
                "visits_per_entry"
            ),
        )
    )
    # The fitted chain reproduces the observed counts: its expected visits per channel and its
    # expected purchases equal those of the input journeys.
    expected_journeys = F.col("touch_count") / F.col("visits_per_entry")
    losses = materialize(
        channels.join(state_metrics, "channel").withColumn(
            "lost", expected_journeys * F.col("success")
        )
    )
    return losses.select(
        "channel",
        "touch_count",
        F.try_divide("lost", losses.agg(F.sum("purchases")).scalar()).alias(
            "removal_effect"
        ),
        F.try_divide("lost", losses.agg(F.sum("lost")).scalar()).alias("credit_share"),
    )


def _count_channel_transitions(hits: DataFrame) -> DataFrame:
    """Count transitions from `origin` (null at journey start) to `channel`, and the `purchases` they end in."""
    journey_hits = hits.where(
        F.col("channel").isNotNull() | is_hit_type("purchase")
    ).select("visitor_id", *HIT_ORDER, "channel", is_hit_type("purchase").alias("buys"))
    by_visitor = Ordering.of(journey_hits, ["visitor_id"], HIT_ORDER)
    # All of these hits before the first purchase have a channel, so the previous row is the previous touch.
    scanned = by_visitor.scan(
        by_visitor.distinct(journey_hits),
        origin=previous("channel"),
        bought=max_before("buys"),
        buys_next=following(F.col("channel").isNull()),
    )
    return (
        scanned.where(F.col("channel").isNotNull() & ~F.col("bought").eqNullSafe(True))
        .groupBy("origin", "channel")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("buys") | F.col("buys_next")).alias("purchases"),
        )
    )
