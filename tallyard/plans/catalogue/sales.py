"""Revenue by product and by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.operators.forests import find_ancestors
from tallyard.operators.ordering import Ordering, sum_before
from tallyard.plans.shop import compute_product_revenue
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def abc_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of all higher-ranked products."""
    revenue = F.col("revenue_cents")
    products = materialize(
        compute_product_revenue(load(spark, data_dir, "shop_orders")).where(revenue > 0)
    )
    products = products.withColumn("highest_first", -revenue)
    revenue_above = F.col("revenue_above")
    total_revenue = F.col("overall")
    return (
        Ordering.of(products, [], ["highest_first", "sku"])
        .scan(
            products,
            products_above=sum_before(F.lit(1)),
            revenue_above=sum_before(revenue),
        )
        .withColumn("overall", products.agg(F.sum(revenue)).scalar())
        .select(
            "sku",
            "revenue_cents",
            (F.col("products_above") + 1).alias("revenue_rank"),
            ((revenue_above + revenue) / total_revenue).alias("cumulative_share"),
            F.when(revenue_above * 100 < total_revenue * a_percent, "A")
            .when(revenue_above * 100 < total_revenue * b_percent, "B")
            .otherwise("C")
            .alias("abc_class"),
        )
    )


def find_category_ancestors(categories: DataFrame) -> DataFrame:
    """Return one row per `category_id` and `ancestor` (including itself), with the distance in `steps` and `is_root`."""
    tree = categories.select(
        F.col("category_id").alias("node"), F.col("parent_id").alias("parent")
    )
    return find_ancestors(tree).withColumnRenamed("node", "category_id")


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root and depth, with product count and revenue rolled up over its subtree.

    Root and depth are null if the ancestor path contains an unknown parent or a cycle. Sales are
    pre-aggregated per category, so product rows do not fan out with the depth of the tree.
    """
    paths = find_category_ancestors(load(spark, data_dir, "categories"))
    category_totals = (
        load(spark, data_dir, "products")
        .join(
            compute_product_revenue(load(spark, data_dir, "shop_orders")), "sku", "left"
        )
        .groupBy("category_id")
        .agg(F.count("*").alias("products"), F.sum("revenue_cents").alias("revenue"))
    )
    roots = (
        paths.where("is_root")
        .select("category_id", "ancestor", "steps")
        .toDF("category_id", "root_id", "depth")
    )
    return (
        paths.join(category_totals, "category_id", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            total("products").alias("product_count"),
            total("revenue").alias("revenue_cents"),
        )
        .join(roots, "category_id", "left")
        .select("category_id", "root_id", "depth", "product_count", "revenue_cents")
    )
