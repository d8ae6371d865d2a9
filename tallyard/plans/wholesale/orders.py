"""Order reports by time period and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import finite_or_null, total
from tallyard.functions.times import month_number, truncate_to_month, month_start
from tallyard.operators.calendars import fill_missing_periods
from tallyard.sources.tables import load

STATUSES = ("F", "O", "P")


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no line items."""
    line_order_keys = load(spark, data_dir, "lineitem").select("l_orderkey").distinct()
    return (
        load(spark, data_dir, "orders")
        .join(line_order_keys, F.col("o_orderkey") == F.col("l_orderkey"), "left_anti")
        .select(
            "o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate", "o_totalprice"
        )
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly revenue with running total, three-month moving average and month-over-month change."""
    monthly_totals = (
        load(spark, data_dir, "orders")
        .where(F.col("o_orderdate").isNotNull())
        .groupBy(month_number("o_orderdate").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            total(finite_or_null("o_totalprice")).alias("revenue"),
        )
    )
    month_window = Window.orderBy("month")
    return fill_missing_periods(monthly_totals, "month").select(
        month_start("month").alias("order_month"),
        "order_count",
        "revenue",
        F.sum("revenue").over(month_window).alias("running_revenue"),
        F.avg("revenue").over(month_window.rowsBetween(-2, 0)).alias("trailing_mean"),
        (F.col("revenue") - F.lag("revenue").over(month_window)).alias(
            "revenue_change"
        ),
    )


def status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly order counts by status. Every order is counted exactly once."""
    status = F.col("o_orderstatus")
    return (
        load(spark, data_dir, "orders")
        .groupBy(truncate_to_month("o_orderdate").alias("order_month"))
        .agg(
            *(
                F.count_if(status == code).alias(f"status_{code.lower()}")
                for code in STATUSES
            ),
            F.count_if(status.isNull() | ~status.isin(*STATUSES)).alias("status_other"),
        )
    )


def customer_churn(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Flag customers with no orders in the following year as churned, for one `year` or all but the latest."""
    orders = (
        load(spark, data_dir, "orders")
        .where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .select(F.year("o_orderdate").alias("order_year"), "o_custkey")
    )
    if year is None:
        is_report_year = F.col("order_year") < orders.agg(F.max("order_year")).scalar()
    else:
        orders = orders.where(F.col("order_year").between(year, year + 1))
        is_report_year = F.col("order_year") == year
    next_year_window = (
        Window.partitionBy("o_custkey").orderBy("order_year").rangeBetween(1, 1)
    )
    return (
        orders.groupBy("order_year", "o_custkey")
        .agg(F.count("*").alias("order_count"))
        .withColumn(
            "next_year_orders",
            F.coalesce(F.sum("order_count").over(next_year_window), F.lit(0)),
        )
        .withColumn("churned", F.col("next_year_orders") == 0)
        .where(is_report_year)
    )
