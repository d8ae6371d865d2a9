"""Stock balances and movements per depot and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import truncate_to_day
from tallyard.operators.ordering import (
    Ordering,
    first_after,
    last_before,
    previous,
    sum_before,
)
from tallyard.sources.tables import load

STOCK_KEY = ("depot", "sku")
MOVE_ORDER = ("moved_at", "move_id")


def stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units received, units issued, stocktake adjustments and the closing balance for each day with moves."""
    return compute_daily_balances(load(spark, data_dir, "stock_moves"))


def compute_daily_balances(ledger: DataFrame) -> DataFrame:
    """Aggregate the given ledger rows into the daily balances described in `stock_balances`."""
    moves, _ = _compute_running_balances(ledger)
    return moves.groupBy(
        *STOCK_KEY, truncate_to_day("moved_at").alias("stock_date")
    ).agg(
        total("units", where=_is_move_type("receipt")).alias("received"),
        total("units", where=_is_move_type("issue")).alias("issued"),
        total(F.col("after") - F.col("before"), where=_is_move_type("stocktake")).alias(
            "adjusted"
        ),
        F.max_by("after", F.struct(*MOVE_ORDER)).alias("closing_units"),
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stockout and its unmet demand, from when a positive balance is depleted until it is restored."""
    moves, ordering = _compute_running_balances(load(spark, data_dir, "stock_moves"))
    was_out_of_stock = F.col("before") <= 0
    is_out_of_stock = F.col("after") <= 0
    start_move_id = F.when(is_out_of_stock & ~was_out_of_stock, F.col("move_id"))
    return (
        ordering.scan(moves, opened_by=last_before(start_move_id))
        .withColumn(
            "stockout",
            F.when(was_out_of_stock, F.col("opened_by")).otherwise(start_move_id),
        )
        .where(F.col("stockout").isNotNull())
        .groupBy(F.col("stockout").alias("move_id"), *STOCK_KEY)
        .agg(
            F.min("moved_at").alias("started_at"),
            F.max(F.when(~is_out_of_stock, F.col("moved_at"))).alias("ended_at"),
            F.min("after").alias("lowest_units"),
            total("units", where=_is_move_type("issue") & was_out_of_stock).alias(
                "issued_units"
            ),
        )
    )


def fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units each issue draws from each receipt under FIFO. Unmatched units have a null receipt."""
    issued = allocate_fifo(load(spark, data_dir, "stock_moves")).where(
        F.col("issue").isNotNull()
    )
    return issued.select(
        F.col("issue.move_id").alias("issue_id"),
        F.col("receipt.move_id").alias("receipt_id"),
        *STOCK_KEY,
        "units",
        "receipt.unit_cost",
        "receipt.currency",
    )


def allocate_fifo(ledger: DataFrame) -> DataFrame:
    """Allocate `units` to `issue` and `receipt` pairs in FIFO order. Unmatched units are null on the other side.

    Cumulative received and issued quantities are sorted together, so each move ends an interval of
    units. Each interval belongs to the next issue and the next receipt to end, which avoids a range join.
    """
    valid_moves = ledger.where(
        (_is_move_type("receipt") | _is_move_type("issue")) & (F.col("units") > 0)
    )
    ordering = Ordering.of(valid_moves, STOCK_KEY, MOVE_ORDER)
    running_totals = ordering.scan(
        ordering.distinct(valid_moves),
        received=sum_before(F.when(_is_move_type("receipt"), F.col("units"))),
        issued=sum_before(F.when(_is_move_type("issue"), F.col("units"))),
    )
    endpoints = running_totals.select(
        *STOCK_KEY,
        "move_id",
        (
            F.when(_is_move_type("issue"), F.col("issued")).otherwise(F.col("received"))
            + F.col("units")
        ).alias("last_unit"),
        F.when(_is_move_type("issue"), F.struct(*MOVE_ORDER)).alias("issue"),
        F.when(
            _is_move_type("receipt"), F.struct(*MOVE_ORDER, "unit_cost", "currency")
        ).alias("receipt"),
    )
    intervals = ordering.reordered(["last_unit", "move_id"]).scan(
        endpoints,
        covered=previous("last_unit"),
        next_issue=first_after("issue"),
        next_receipt=first_after("receipt"),
    )
    return intervals.select(
        *STOCK_KEY,
        F.coalesce("issue", "next_issue").alias("issue"),
        F.coalesce("receipt", "next_receipt").alias("receipt"),
        (F.col("last_unit") - F.coalesce("covered", F.lit(0))).alias("units"),
    ).where(F.col("units") > 0)


def _is_move_type(move_type: str) -> Column:
    return F.col("move_type") == move_type


def _compute_running_balances(ledger: DataFrame) -> tuple[DataFrame, Ordering]:
    """Return the moves that affect stock, with `before` and `after` balances, and their ordering for reuse.

    A stocktake resets the balance, which a running sum cannot express. The balance is therefore the
    running sum of receipts minus issues, plus the correction from the latest stocktake.
    """
    units = F.col("units")
    valid_moves = ledger.where(
        (_is_move_type("receipt") | _is_move_type("issue") | _is_move_type("stocktake"))
        & (units >= 0)
    )
    valid_moves = valid_moves.select(*STOCK_KEY, *MOVE_ORDER, "move_type", "units")
    ordering = Ordering.of(valid_moves, STOCK_KEY, MOVE_ORDER)
    delta = F.when(_is_move_type("receipt"), units).when(_is_move_type("issue"), -units)
    moves = ordering.scan(ordering.distinct(valid_moves), booked=sum_before(delta))
    moves = ordering.scan(
        moves,
        correction=last_before(
            F.when(_is_move_type("stocktake"), units - F.col("booked"))
        ),
    )
    moves = moves.withColumn(
        "before", F.col("booked") + F.coalesce("correction", F.lit(0))
    )
    return (
        moves.withColumn(
            "after",
            F.when(_is_move_type("stocktake"), units).otherwise(
                F.col("before") + delta
            ),
        ),
        ordering,
    )
