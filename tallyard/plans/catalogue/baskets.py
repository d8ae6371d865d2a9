"""Market basket analysis of products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.operators.communities import modularity_communities
from tallyard.operators.edges import symmetrize_edges
from tallyard.operators.itemsets import (
    deduplicate_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    count_items,
)
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import get_top_n_per_group
from tallyard.plans.shop import basket_skus, get_non_cancelled_orders
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def bought_together(
    spark: SparkSession, data_dir: str, partners: int = 5, min_orders: int = 2
) -> DataFrame:
    """Return each product's top `partners` co-purchased products by order count, with confidence and lift."""
    baskets = _load_baskets(spark, data_dir)
    pairs = symmetrize_edges(find_frequent_pairs(baskets, min_orders), "item", "other")
    top_pairs = get_top_n_per_group(
        pairs, ["item"], [F.desc("count"), "other"], partners, "pair_rank"
    )
    for side in ("item", "other"):
        top_pairs = lookup_join(
            top_pairs, count_items(baskets).toDF(side, f"{side}_orders"), side
        )
    confidence = F.col("count") / F.col("item_orders")
    return top_pairs.select(
        F.col("item").alias("sku"),
        F.col("other").alias("other_sku"),
        "pair_rank",
        F.col("count").alias("pair_orders"),
        confidence.alias("confidence"),
        (
            confidence * baskets.agg(total("copies")).scalar() / F.col("other_orders")
        ).alias("lift"),
    )


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    max_size: int = 4,
    one_order_in: int = 10_000,
    min_orders: int = 3,
) -> DataFrame:
    """Return itemsets of up to `max_size` products with support >= 1 / `one_order_in` and at least `min_orders` orders."""
    baskets = _load_baskets(spark, data_dir)
    total_orders = baskets.agg(total("copies")).first()[0]
    min_support_count = max(min_orders, -(-total_orders // one_order_in))
    return find_frequent_itemsets(baskets, min_support_count, max_size).select(
        F.array_join("items", ",").alias("itemset"),
        F.size("items").alias("set_size"),
        F.col("count").alias("order_count"),
        (F.col("count") / total_orders).alias("support"),
    )


def product_communities(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Detect communities in the product co-purchase graph and label each with its lowest SKU.

    An edge links two products that share at least `min_orders` orders and is weighted by their shared order count.
    """
    edges = find_frequent_pairs(_load_baskets(spark, data_dir), min_orders).toDF(
        "src", "dst", "weight"
    )
    return modularity_communities(edges).toDF("sku", "edge_weight", "community")


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated, non-empty baskets of non-cancelled orders."""
    orders = get_non_cancelled_orders(
        load(spark, data_dir, "shop_orders"), basket_skus().alias("items")
    )
    return materialize(
        deduplicate_baskets(
            orders.where(F.size("items") > 0).withColumnRenamed("order_id", "basket")
        )
    )
