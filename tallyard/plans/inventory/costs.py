"""Inventory valuation in euros."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import (
    truncate_to_day,
    timestamp_ntz_lit,
    truncate_to_month,
)
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import get_latest_per_key
from tallyard.plans.inventory.ledger import allocate_fifo
from tallyard.plans.shop import REPORT_DATE
from tallyard.sources.tables import load

MAX_RATE_AGE_DAYS = 7


def with_euro_rate(
    moves: DataFrame, rates: DataFrame, rate_life_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Add `eur_per_unit` and `rate_date` for each move's currency as of its date, or nulls if no rate applies.

    Rates are missing on weekends and during outages, so each is forward-filled for up to `rate_life_days`.
    Expanding the small rate table to one row per currency and day turns the as-of join into an equi-join.
    """
    valid_day = F.explode(
        F.sequence("rate_date", F.date_add("rate_date", rate_life_days))
    )
    expanded_rates = rates.where(F.col("eur_per_unit").isNotNull()).withColumn(
        "_day", valid_day
    )
    daily_rates = get_latest_per_key(
        expanded_rates, ["currency", "_day"], ["rate_date"]
    )
    is_eur = F.col("currency") == "EUR"
    return lookup_join(
        moves.withColumn("_day", truncate_to_day("moved_at")),
        daily_rates,
        ["currency", "_day"],
    ).select(
        *moves.columns,
        F.when(is_eur, F.col("_day")).otherwise(F.col("rate_date")).alias("rate_date"),
        F.when(is_eur, F.lit(1).cast("decimal(12,6)"))
        .otherwise(F.col("eur_per_unit"))
        .alias("eur_per_unit"),
    )


def receipt_costs_eur(
    spark: SparkSession, data_dir: str, rate_life_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Value each goods receipt in euro cents at the rate as of its date, using decimals and rounding only once."""
    receipts = (
        load(spark, data_dir, "stock_moves")
        .where(F.col("move_type") == "receipt")
        .select("move_id", "moved_at", "units", "unit_cost", "currency")
        .distinct()
    )
    return with_euro_rate(
        receipts, load(spark, data_dir, "fx_rates"), rate_life_days
    ).select(
        "move_id", "currency", "rate_date", "eur_per_unit", _cost_cents(_cost_euros())
    )


def cost_of_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO cost of issued units per depot and month, converted to euros as of the receipt date."""
    issued = allocate_fifo(load(spark, data_dir, "stock_moves")).where(
        F.col("issue").isNotNull()
    )
    issued = issued.withColumn("issue_month", truncate_to_month("issue.moved_at"))
    return _aggregate_costs(issued, load(spark, data_dir, "fx_rates"), "issue_month")


def stock_ageing(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, band_days: int = 30
) -> DataFrame:
    """Return the units received but not issued before `as_of`, and their euro cost, per depot and age band.

    Units are issued in FIFO order. Stocktakes are ignored because they cannot be attributed to a receipt.
    """
    ledger = load(spark, data_dir, "stock_moves").where(
        F.col("moved_at") < timestamp_ntz_lit(as_of)
    )
    age = F.datediff(F.lit(as_of), truncate_to_day("receipt.moved_at"))
    remaining = (
        allocate_fifo(ledger)
        .where(F.col("issue").isNull())
        .withColumn("min_age_days", age - age % band_days)
    )
    return _aggregate_costs(
        remaining, load(spark, data_dir, "fx_rates"), "min_age_days"
    )


def _aggregate_costs(
    allocations: DataFrame, rates: DataFrame, group_col: str
) -> DataFrame:
    """Sum units and cost per depot and `group_col`. Units missing a receipt, cost or rate count as unpriced."""
    lots = allocations.select(
        "depot", group_col, F.col("units").cast("int"), "receipt.*"
    )
    return (
        with_euro_rate(lots, rates)
        .groupBy("depot", group_col)
        .agg(
            F.sum("units").alias("units"),
            total("units", where=_cost_euros().isNull()).alias("unpriced_units"),
            _cost_cents(total(_cost_euros())),
        )
    )


def _cost_euros() -> Column:
    return F.col("units") * F.col("unit_cost") * F.col("eur_per_unit")


def _cost_cents(euros: Column) -> Column:
    return (F.round(euros, 2) * 100).cast("long").alias("cost_cents")
