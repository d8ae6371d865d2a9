"""Graph analytics on web hits: cookie-to-account identity resolution and product PageRank."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.components import label_components
from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import Ordering, previous
from tallyard.operators.pagerank import pagerank
from tallyard.plans.shop import HIT_ORDER, is_hit_type, filter_traceable_hits
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve co-occurring cookies and accounts into identities using connected components.

    Returns one row per visitor who has signed in. `identity_id` is the component's lowest account ID.
    """
    hits = load(spark, data_dir, "web_hits").where(
        F.col("visitor_id").isNotNull() & F.col("account_id").isNotNull()
    )
    links = materialize(hits.select("visitor_id", "account_id").distinct())
    # Represent each visitor by their lowest account ID, so only shared cookies connect different nodes.
    min_accounts = links.groupBy("visitor_id").agg(F.min("account_id").alias("anchor"))
    edges = lookup_join(links, min_accounts, "visitor_id").select(
        F.col("anchor").alias("src"), F.col("account_id").alias("dst")
    )
    members = min_accounts.withColumnRenamed("anchor", "account_id").unionByName(
        links.select("account_id").distinct(), allowMissingColumns=True
    )
    members = materialize(label_components(members, "account_id", edges, "identity_id"))
    is_visitor = F.col("visitor_id").isNotNull()
    cluster_sizes = members.groupBy("identity_id").agg(
        F.count_if(is_visitor).alias("visitor_count"),
        F.count_if(~is_visitor).alias("account_count"),
    )
    visitors = lookup_join(members.where(is_visitor), cluster_sizes, "identity_id")
    return visitors.select(
        "visitor_id", "identity_id", "visitor_count", "account_count"
    )


def product_pagerank(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank over transitions between each visitor's consecutive product page views."""
    views = (
        filter_traceable_hits(load(spark, data_dir, "web_hits"))
        .where(is_hit_type("view") & F.col("sku").isNotNull())
        .select("visitor_id", *HIT_ORDER, "sku")
    )
    is_transition = (F.col("src") != F.col("sku")) & (
        F.col("ts") <= F.col("left_at") + timedelta(minutes=gap_minutes)
    )
    by_visitor = Ordering.of(views, ["visitor_id"], HIT_ORDER)
    edges = (
        by_visitor.scan(
            by_visitor.distinct(views), src=previous("sku"), left_at=previous("ts")
        )
        .where(is_transition)
        .groupBy("src", F.col("sku").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(edges, damping=damping).withColumnRenamed("node", "sku")
