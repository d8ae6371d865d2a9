"""Revenue reports based on line items.

Where possible, line items are pre-aggregated by join key. The join reuses that shuffle, and a skewed
order or part key is reduced to a single row. Where pre-aggregation would barely reduce the row
count, line items are joined directly and adaptive query execution splits the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import finite_or_null, total
from tallyard.functions.times import truncate_to_month
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import get_top_n, get_top_n_per_group
from tallyard.sources.tables import load


def _line_revenue() -> Column:
    return finite_or_null(F.col("l_extendedprice") * (1 - F.col("l_discount")))


def _with_valid_revenue(lines: DataFrame) -> DataFrame:
    """Add a `revenue` column and keep only the line items where it is finite."""
    return lines.withColumn("revenue", _line_revenue()).where(
        F.col("revenue").isNotNull()
    )


def _aggregate_revenue_by(lines: DataFrame, key: str) -> DataFrame:
    return (
        _with_valid_revenue(lines)
        .groupBy(key)
        .agg(F.count("*").alias("line_count"), F.sum("revenue").alias("revenue"))
    )


def _revenue_desc() -> Column:
    """Sort by descending revenue, rounded so that floating-point summation order does not affect ranks."""
    return F.round("revenue", 4).desc()


def _load_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = load(spark, data_dir, "region")
    return load(spark, data_dir, "nation").join(
        regions, F.col("n_regionkey") == F.col("r_regionkey")
    )


def segment_top_orders(
    spark: SparkSession, data_dir: str, segment: str = "BUILDING", k: int = 10
) -> DataFrame:
    """Return the top `k` orders by revenue for customers in the given market segment."""
    customers = load(spark, data_dir, "customer").where(
        F.col("c_mktsegment") == segment
    )
    orders = load(spark, data_dir, "orders").join(
        customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi"
    )
    revenue = _aggregate_revenue_by(load(spark, data_dir, "lineitem"), "l_orderkey")
    candidates = revenue.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    top_orders = get_top_n(
        candidates, [_revenue_desc(), "o_orderkey"], k, "revenue_rank"
    )
    return top_orders.select(
        "revenue_rank",
        "o_orderkey",
        "o_custkey",
        "o_orderdate",
        "o_orderpriority",
        "revenue",
    )


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item quantities, prices, discounts and charges by return flag and line status.

    A NaN or infinite value is excluded only from the metrics that depend on it.
    """
    quantity = finite_or_null("l_quantity")
    price = finite_or_null("l_extendedprice")
    discount = finite_or_null("l_discount")
    discounted_price = price * (1 - discount)
    return (
        load(spark, data_dir, "lineitem")
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(quantity).alias("sum_qty"),
            F.sum(price).alias("sum_base_price"),
            F.sum(discounted_price).alias("sum_disc_price"),
            F.sum(discounted_price * (1 + finite_or_null("l_tax"))).alias("sum_charge"),
            F.avg(quantity).alias("avg_qty"),
            F.avg(price).alias("avg_price"),
            F.avg(discount).alias("avg_discount"),
        )
    )


def region_supplier_revenue(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Compute domestic revenue (customer and supplier in the same nation) per nation, optionally for one region."""
    nations = _load_nations(spark, data_dir)
    if region is not None:
        nations = nations.where(F.col("r_name") == region)
    in_region = F.col("c_nationkey") == F.col("n_nationkey")
    customers = load(spark, data_dir, "customer").join(nations, in_region, "left_semi")
    orders = load(spark, data_dir, "orders").join(
        customers, F.col("o_custkey") == F.col("c_custkey")
    )
    is_domestic = (F.col("l_suppkey") == F.col("s_suppkey")) & (
        F.col("c_nationkey") == F.col("s_nationkey")
    )
    return (
        _with_valid_revenue(load(spark, data_dir, "lineitem"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(load(spark, data_dir, "supplier"), is_domestic, "left_semi")
        .groupBy(F.col("c_nationkey").alias("n_nationkey"))
        .agg(F.count("*").alias("line_count"), F.sum("revenue").alias("revenue"))
        .join(nations, "n_nationkey")
        .select("n_nationkey", "n_name", "r_name", "line_count", "revenue")
    )


def promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of revenue from PROMO parts per shipping month."""
    shipped_lines = load(spark, data_dir, "lineitem").where(
        F.col("l_shipdate").isNotNull()
    )
    promo_parts = load(spark, data_dir, "part").where(F.col("p_type") == "PROMO")
    return (
        _with_valid_revenue(shipped_lines)
        .join(promo_parts, F.col("l_partkey") == F.col("p_partkey"), "left")
        .groupBy(truncate_to_month("l_shipdate").alias("ship_month"))
        .agg(
            F.sum("revenue").alias("total_revenue"),
            total("revenue", where=F.col("p_partkey").isNotNull()).alias(
                "promo_revenue"
            ),
        )
        .withColumn("promo_share", F.try_divide("promo_revenue", "total_revenue"))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by customer region, nation and market segment, with subtotals and a grand total.

    `rollup_level` is the number of rolled-up dimensions. It distinguishes a subtotal from a null segment.
    """
    measures = [
        F.sum(name).alias(name) for name in ("line_count", "order_count", "revenue")
    ]
    hierarchy = ["r_name", "n_name", "c_mktsegment"]
    # Each order has one customer, so order counts are additive and no level needs a distinct count.
    return (
        _aggregate_revenue_by(load(spark, data_dir, "lineitem"), "l_orderkey")
        .withColumn("order_count", F.lit(1))
        .join(
            load(spark, data_dir, "orders"), F.col("l_orderkey") == F.col("o_orderkey")
        )
        .join(
            load(spark, data_dir, "customer"), F.col("o_custkey") == F.col("c_custkey")
        )
        .groupBy("c_nationkey", "c_mktsegment")
        .agg(*measures)
        .join(
            _load_nations(spark, data_dir), F.col("c_nationkey") == F.col("n_nationkey")
        )
        .rollup(*hierarchy)
        .agg(F.bit_count(F.grouping_id()).alias("rollup_level"), *measures)
        .select("rollup_level", *hierarchy, "line_count", "order_count", "revenue")
    )


def top_parts_per_brand(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top `n` parts by revenue for each brand."""
    revenue = _aggregate_revenue_by(load(spark, data_dir, "lineitem"), "l_partkey")
    parts = revenue.join(
        load(spark, data_dir, "part"), F.col("l_partkey") == F.col("p_partkey")
    )
    top_parts = get_top_n_per_group(
        parts, ["p_brand"], [_revenue_desc(), "p_partkey"], n, "brand_rank"
    )
    return top_parts.select("p_brand", "brand_rank", "p_partkey", "p_name", "revenue")


def small_quantity_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per brand from line items with a quantity below 20% of their part's average."""
    lines = load(spark, data_dir, "lineitem").where(
        finite_or_null("l_quantity").isNotNull()
    )
    parts = (
        lines.groupBy("l_partkey")
        .agg(
            F.count("*").alias("part_lines"), F.sum("l_quantity").alias("part_quantity")
        )
        .join(load(spark, data_dir, "part"), F.col("l_partkey") == F.col("p_partkey"))
    )
    # Avoid division, so that rounding error cannot push a quantity of exactly 20% below the threshold.
    is_small = F.col("l_quantity") * 5 * F.col("part_lines") < F.col("part_quantity")
    # The maximum quantity is an upper bound on every average, so use it to filter out most rows before the join.
    candidates = lines.where(
        F.col("l_quantity") * 5 < lines.agg(F.max("l_quantity")).scalar()
    )
    return (
        lookup_join(candidates, parts, "l_partkey", "inner")
        .where(is_small)
        .groupBy("p_brand")
        .agg(
            F.count("*").alias("small_lines"),
            F.count_distinct("l_partkey").alias("part_count"),
            total(_line_revenue()).alias("revenue"),
        )
    )
