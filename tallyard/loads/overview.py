"""Account overview table: one row per account, with metrics aggregated from every feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import truncate_to_day
from tallyard.loads.intake import CheckFailed
from tallyard.operators.joins import lookup_join
from tallyard.plans.shop import (
    explode_basket_lines,
    is_delete,
    get_latest_account_changes,
    get_non_cancelled_orders,
)
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

OVERVIEW_TABLE = "account_overview"
COUNT_COLUMNS = [
    "order_count",
    "spend_cents",
    "failed_parcels",
    "active_days",
    "review_count",
]


def account_overview_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the overview of each account's profile, orders, top brand, failed parcels, web activity and reviews.

    Each feed is aggregated per account before the join to avoid fan-out. The new version of the
    table is published only if it has exactly one row per non-deleted account.
    """
    store = Store(spark, out_dir)
    latest_changes_df = get_latest_account_changes(
        load(spark, data_dir, "account_changes"), "country", "tier"
    )
    accounts_df = materialize(
        latest_changes_df.where(~is_delete()).select("account_id", "country", "tier")
    )
    orders_df = get_non_cancelled_orders(
        load(spark, data_dir, "shop_orders"),
        "account_id",
        "placed_at",
        "total_cents",
        "basket",
    )
    orders_df = materialize(orders_df.dropna(subset="account_id"))
    metric_dfs = [
        _aggregate_spending(orders_df),
        _get_top_brands(orders_df, load(spark, data_dir, "products")),
        _count_failed_parcels(orders_df, load(spark, data_dir, "parcel_scans")),
        _aggregate_web_activity(load(spark, data_dir, "web_hits")),
        _aggregate_ratings(load(spark, data_dir, "reviews")),
    ]
    overview_df = reduce(
        lambda acc, df: acc.join(df, "account_id", "left"), metric_dfs, accounts_df
    )
    store.replace(OVERVIEW_TABLE, overview_df.fillna(0, COUNT_COLUMNS))

    row_counts_df = store.read(OVERVIEW_TABLE).groupBy("account_id").count()
    comparison_df = accounts_df.select("account_id", F.lit(1).alias("expected")).join(
        row_counts_df, "account_id", "full"
    )
    if not comparison_df.where(~F.col("count").eqNullSafe(F.col("expected"))).isEmpty():
        raise CheckFailed(
            "the overview does not have exactly one row for each live account"
        )
    store.publish()
    store.retire()
    return store.read(OVERVIEW_TABLE)


def _aggregate_spending(orders_df: DataFrame) -> DataFrame:
    return orders_df.groupBy("account_id").agg(
        F.count("*").alias("order_count"),
        total("total_cents").alias("spend_cents"),
        F.max("placed_at").alias("last_order_at"),
    )


def _get_top_brands(orders_df: DataFrame, products: DataFrame) -> DataFrame:
    lines_df = explode_basket_lines(orders_df.select("account_id", "basket")).where(
        F.col("qty") > 0
    )
    return (
        lookup_join(lines_df, products.select("sku", "brand").dropna(), "sku", "inner")
        .groupBy("account_id", "brand")
        .agg(F.sum("qty").alias("units"))
        .groupBy("account_id")
        .agg(F.min(F.struct(-F.col("units"), "brand"))["brand"].alias("top_brand"))
    )


def _count_failed_parcels(orders_df: DataFrame, scans_df: DataFrame) -> DataFrame:
    failed_scans_df = scans_df.where(F.col("scan_type") == "failed").select(
        "order_id", "parcel_no"
    )
    account_failures_df = lookup_join(
        failed_scans_df, orders_df.select("order_id", "account_id"), "order_id", "inner"
    )
    return account_failures_df.groupBy("account_id").agg(
        F.count_distinct("parcel_no").alias("failed_parcels")
    )


def _aggregate_web_activity(hits_df: DataFrame) -> DataFrame:
    signed_in_df = hits_df.where(F.col("account_id").isNotNull())
    return signed_in_df.groupBy("account_id").agg(
        F.count_distinct(truncate_to_day("received_at")).alias("active_days"),
        F.max("received_at").alias("last_seen"),
    )


def _aggregate_ratings(reviews_df: DataFrame) -> DataFrame:
    valid_reviews_df = reviews_df.where(F.col("stars").between(1, 5))
    return valid_reviews_df.groupBy("account_id").agg(
        F.count("*").alias("review_count"), F.avg("stars").alias("mean_stars")
    )
