"""Reorder points and order quantities per depot and product."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import timestamp_ntz_lit
from tallyard.plans.inventory.ledger import STOCK_KEY, compute_daily_balances
from tallyard.plans.shop import REPORT_DATE
from tallyard.sources.tables import load


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    plan_date: date = REPORT_DATE,
    history_days: int = 91,
    lead_days: int = 7,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute the reorder point and order quantity per depot and product from recent demand.

    The reorder point is the mean lead-time demand plus a safety stock of `safety_factor` standard
    deviations of that demand. Days without stock issues count as zero demand.
    """
    if history_days < 2:
        raise ValueError("the spread of demand needs at least two days of history")
    moves = load(spark, data_dir, "stock_moves").where(
        F.col("moved_at") < timestamp_ntz_lit(plan_date)
    )
    issued = F.when(
        F.col("stock_date") >= plan_date - timedelta(history_days),
        F.col("issued").cast("decimal(18,0)"),
    )
    # Use exact integer arithmetic so that constant demand has a variance of exactly 0.
    variance_numerator = (
        history_days * total(issued * issued) - total(issued) * total(issued)
    ).cast("double")
    reorder_point = lead_days * F.col("daily_mean") + safety_factor * F.col(
        "daily_sd"
    ) * math.sqrt(lead_days)
    return (
        compute_daily_balances(moves)
        .groupBy(*STOCK_KEY)
        .agg(
            F.max_by("closing_units", "stock_date").alias("on_hand"),
            (total(issued).cast("double") / history_days).alias("daily_mean"),
            F.sqrt(variance_numerator / (history_days * (history_days - 1))).alias(
                "daily_sd"
            ),
        )
        .withColumn("reorder_point", F.ceil(F.round(reorder_point, 6)))
        .withColumn(
            "order_units",
            F.greatest(F.col("reorder_point") - F.col("on_hand"), F.lit(0)),
        )
    )
