"""Checks for key uniqueness, referential integrity and change log completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.plans.quality.rules import (
    check_referential_integrity,
    violation_aggregates,
    build_quality_report,
    evaluate_rules,
)
from tallyard.sources.tables import load


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows checked and violations for the wholesale star schema's unique keys, foreign keys and date order."""
    lines = load(spark, data_dir, "lineitem")
    orders = load(spark, data_dir, "orders")

    def load_keys(table: str, key: str) -> DataFrame:
        return load(spark, data_dir, table).select(key)

    order_count = F.lit(orders.count()).cast("long")
    return build_quality_report(
        evaluate_rules(
            lines.groupBy("l_orderkey", "l_linenumber").count(),
            line_key_repeated=(total("count"), total(F.col("count") - 1)),
        ),
        evaluate_rules(
            lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left"),
            line_without_order=violation_aggregates(F.col("o_orderkey").isNull()),
            shipped_before_ordered=violation_aggregates(
                F.col("l_shipdate") < F.col("o_orderdate")
            ),
            order_without_line=(
                order_count,
                order_count - F.count_distinct("o_orderkey"),
            ),
        ),
        check_referential_integrity(
            "line_without_part",
            lines.select("l_partkey"),
            load_keys("part", "p_partkey"),
        ),
        check_referential_integrity(
            "line_without_supplier",
            lines.select("l_suppkey"),
            load_keys("supplier", "s_suppkey"),
        ),
        check_referential_integrity(
            "order_without_customer",
            orders.select("o_custkey"),
            load_keys("customer", "c_custkey"),
        ),
    )


def feed_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows checked and violations for the shop feeds' referential integrity and completeness rules.

    Referential integrity rules check every row with a non-null foreign key, including duplicates.
    Completeness rules are evaluated per order and per account.
    """

    def load_non_null(table: str, column: str) -> DataFrame:
        return load(spark, data_dir, table).select(column).dropna()

    revisions = load(spark, data_dir, "shop_orders")
    changes = load(spark, data_dir, "account_changes")
    products = load_non_null("products", "sku")
    categories = load_non_null("categories", "category_id")
    orders = revisions.select("order_id").distinct()
    accounts = changes.select("account_id").distinct()
    has_gap = F.count_distinct("revision") < F.max("revision")
    has_insert = F.bool_or(F.col("change_type") == "insert")
    return build_quality_report(
        check_referential_integrity(
            "hit_of_unknown_product", load_non_null("web_hits", "sku"), products
        ),
        check_referential_integrity(
            "hit_of_unknown_order", load_non_null("web_hits", "order_id"), orders
        ),
        check_referential_integrity(
            "line_of_unknown_product",
            revisions.select(F.explode("basket.sku")).dropna(),
            products,
        ),
        check_referential_integrity(
            "order_of_unknown_account",
            load_non_null("shop_orders", "account_id"),
            accounts,
        ),
        check_referential_integrity(
            "referral_by_unknown_account",
            load_non_null("account_changes", "referred_by"),
            accounts,
        ),
        check_referential_integrity(
            "scan_of_unknown_order", load_non_null("parcel_scans", "order_id"), orders
        ),
        check_referential_integrity(
            "move_of_unknown_product", load_non_null("stock_moves", "sku"), products
        ),
        check_referential_integrity(
            "product_of_unknown_category",
            load_non_null("products", "category_id"),
            categories,
        ),
        evaluate_rules(
            revisions.groupBy("order_id").agg(has_gap.alias("gap")),
            order_lost_revision=violation_aggregates(F.col("gap")),
        ),
        evaluate_rules(
            changes.groupBy("account_id").agg(has_insert.alias("inserted")),
            account_lost_insert=violation_aggregates(~F.col("inserted")),
        ),
    )
