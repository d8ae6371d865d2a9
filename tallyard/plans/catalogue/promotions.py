"""Promotion periods, promotions active per order line, and sales uplift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import hours_between, timestamp_ntz_lit
from tallyard.operators.intervals import (
    track_best_active_interval,
    label_overlapping_intervals,
)
from tallyard.operators.temporal import asof_join
from tallyard.plans.shop import (
    PERIOD_START,
    REPORT_DATE,
    explode_basket_lines,
    invalid_line_reason,
    get_non_cancelled_orders,
)
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def promotion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each product's overlapping or adjacent promotions into periods. Open-ended periods have a null end."""
    promotions = load(spark, data_dir, "promotions")
    return (
        label_overlapping_intervals(
            promotions,
            ["sku"],
            start="starts_at",
            end="ends_at",
            identity="promo_id",
            label="period_start",
        )
        .groupBy("sku", "period_start")
        .agg(
            F.when(F.count("ends_at") == F.count("*"), F.max("ends_at")).alias(
                "period_end"
            ),
            F.count("*").alias("promo_count"),
            F.max("percent_off").alias("max_percent_off"),
        )
    )


def order_line_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each order line, the number of discounts active at order time and the largest of them.

    Promotions are reduced to one timeline per product before an as-of join with the order lines.
    This avoids a fan-out of a best seller's lines across its promotions.
    """
    discounts = load(spark, data_dir, "promotions").where(
        F.col("percent_off").isNotNull()
    )
    priority = F.struct(
        "percent_off", F.bitwise_not("promo_id").alias("lowest_id_wins"), "promo_id"
    )
    timeline = track_best_active_interval(
        discounts,
        "sku",
        start="starts_at",
        end="ends_at",
        identity="promo_id",
        merit=priority,
    )
    lines = materialize(
        explode_basket_lines(
            get_non_cancelled_orders(
                load(spark, data_dir, "shop_orders"), "placed_at", "basket"
            )
        )
        .where(F.col("sku").isNotNull())
        .select("order_id", "line_no", "sku", "placed_at")
    )
    matched = asof_join(
        lines,
        materialize(timeline),
        "sku",
        at="placed_at",
        since="since",
        tiebreak="step",
    )
    promo_count = F.coalesce("running", F.lit(0)).alias("promo_count")
    return matched.select(
        "order_id", "line_no", "sku", promo_count, "best.promo_id", "best.percent_off"
    )


def promotion_uplift(
    spark: SparkSession,
    data_dir: str,
    since: date = PERIOD_START,
    until: date = REPORT_DATE,
) -> DataFrame:
    """Compute the ratio of units sold per day on and off promotion for each product promoted in [`since`, `until`).

    `uplift` is null if nothing was sold off promotion.
    """
    periods = materialize(
        promotion_periods(spark, data_dir)
        .withColumn("opens", F.greatest("period_start", timestamp_ntz_lit(since)))
        .withColumn("closes", F.least("period_end", timestamp_ntz_lit(until)))
        .where(F.col("opens") < F.col("closes"))
        .select("sku", "opens", "closes")
    )
    placed_at = F.col("placed_at")
    orders = get_non_cancelled_orders(
        load(spark, data_dir, "shop_orders"), "placed_at", "basket"
    )
    sales = explode_basket_lines(
        orders.where(
            (placed_at >= timestamp_ntz_lit(since))
            & (placed_at < timestamp_ntz_lit(until))
        )
    )
    sales = materialize(
        sales.where(invalid_line_reason().isNull()).select("sku", "placed_at", "qty")
    )
    is_promoted = F.coalesce(placed_at < F.col("closes"), F.lit(False))
    units = (
        asof_join(sales, periods, "sku", at="placed_at", since="opens")
        .groupBy("sku")
        .agg(
            total("qty", is_promoted).alias("promoted_units"),
            total("qty", ~is_promoted).alias("other_units"),
        )
    )
    uplift = F.try_divide(
        F.col("promoted_units") * F.col("other_days"),
        F.col("other_units") * F.col("promoted_days"),
    )
    return (
        periods.groupBy("sku")
        .agg((F.sum(hours_between("opens", "closes")) / 24).alias("promoted_days"))
        .withColumn("other_days", (until - since).days - F.col("promoted_days"))
        .join(units, "sku", "left")
        .fillna(0)
        .select(
            "sku",
            "promoted_days",
            "promoted_units",
            "other_days",
            "other_units",
            uplift.alias("uplift"),
        )
    )
