"""Item-to-item product recommendations based on co-purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import timestamp_ntz_lit
from tallyard.models import lifecycle
from tallyard.operators.edges import symmetrize_edges
from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import add_row_index
from tallyard.operators.ranking import get_top_n_per_group
from tallyard.plans.shop import get_first_purchases
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

# Two products are linked if they are at most this many positions apart in an account's sequence of first purchases.
CONTEXT_WINDOW = 4
# Smooth link scores with a prior of this many average buyers, so a single buyer cannot create a strong link.
PRIOR_BUYERS = 5
# A product's links are bucketed into tiers by rank: the first holds twice this many, and each later boundary doubles.
LINKS_PER_TIER = 8


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = lifecycle.CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend to each pre-cutoff buyer `count` products that other accounts bought and they did not.

    A candidate is scored by its strongest link from any product the account bought: the share of
    that product's buyers who bought both within the context window. The score is floored at the
    candidate's share of all buyers, so best sellers are the fallback when data is sparse. The number of
    accounts that later bought a recommended product is reported against a best-sellers-only baseline.
    """
    store = Store(spark, out_dir)
    purchases_df = materialize(
        get_first_purchases(load(spark, data_dir, "shop_orders"))
    )
    is_before_cutoff = F.col("first_at") < timestamp_ntz_lit(cutoff)
    history_df = _rank_first_purchases(purchases_df.where(is_before_cutoff))
    holdout_df = purchases_df.where(~is_before_cutoff)
    popularity_df = _rank_products_by_buyers(history_df)
    best_sellers_df = materialize(
        _get_unowned_best_sellers(history_df, popularity_df, count)
    )

    scores_df = (
        _get_candidate_products(
            history_df, _score_product_links(history_df, popularity_df), count
        )
        .unionByName(best_sellers_df)
        .groupBy("account_id", "sku")
        .agg(F.max("score").alias("score"))
        .join(history_df, ["account_id", "sku"], "anti")
    )
    top_n_df = get_top_n_per_group(
        scores_df, ["account_id"], [F.desc("score"), "sku"], count, "rec_rank"
    )
    recommendations_df = lifecycle.save_predictions(
        store, top_n_df.select("account_id", "rec_rank", "sku", "score")
    )

    def count_converted_accounts(recommended_df: DataFrame) -> int:
        return (
            recommended_df.join(holdout_df, ["account_id", "sku"], "semi")
            .select("account_id")
            .distinct()
            .count()
        )

    lifecycle.publish(
        store,
        "recommendations",
        successes=count_converted_accounts(recommendations_df),
        baseline_successes=count_converted_accounts(best_sellers_df),
    )
    return recommendations_df


def _rank_first_purchases(purchases_df: DataFrame) -> DataFrame:
    """Return each account's products with `turn`, their zero-based position in first-purchase order."""
    # Break ties within an order by hash, so the product sequence differs between accounts.
    hashed_df = purchases_df.withColumn("draw", F.xxhash64("account_id", "sku"))
    ranked_df = add_row_index(
        hashed_df, ["account_id"], ["first_at", "draw", "sku"], "turn"
    )
    return materialize(ranked_df.select("account_id", "sku", "turn"))


def _rank_products_by_buyers(history_df: DataFrame) -> DataFrame:
    """Return each product's number of `buyers`, `share` of all buyers, and zero-based popularity rank (`place`)."""
    buyer_counts_df = materialize(
        history_df.groupBy("sku").agg(F.count("*").alias("buyers"))
    )
    ranked_df = add_row_index(
        buyer_counts_df.withColumn("most_first", -F.col("buyers")),
        [],
        ["most_first", "sku"],
        "place",
    )
    buyer_share = (
        F.col("buyers") / history_df.agg(F.count_if(F.col("turn") == 0)).scalar()
    )
    return materialize(
        ranked_df.select("sku", "buyers", buyer_share.alias("share"), "place")
    )


def _get_unowned_best_sellers(
    history_df: DataFrame, popularity_df: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` best sellers that each account has not bought.

    For an account with n products, only the top n + `count` ranks need to be considered.
    """
    purchase_index = F.col("turn")
    candidate_ranks = F.sequence(
        F.when(purchase_index == 0, purchase_index).otherwise(purchase_index + count),
        purchase_index + count,
    )
    candidates_df = lookup_join(
        history_df.select("account_id", F.explode(candidate_ranks).alias("place")),
        popularity_df,
        "place",
        "inner",
    )
    top_n_df = get_top_n_per_group(
        candidates_df.join(history_df, ["account_id", "sku"], "anti"),
        ["account_id"],
        ["place"],
        count,
        "rank",
    )
    return top_n_df.select("account_id", "sku", F.col("share").alias("score"))


def _score_product_links(history_df: DataFrame, popularity_df: DataFrame) -> DataFrame:
    """Return each co-purchase link (`sku`, `other`) with its `score` and its rank (`place`) within the `sku`.

    Only products within the context window of an account's history are paired, so an account that
    buys everything does not link every pair, and the cost stays linear.
    """
    context_df = history_df.withColumn(
        "turn", F.explode(F.sequence(F.col("turn") + 1, F.col("turn") + CONTEXT_WINDOW))
    )
    pairs_df = context_df.join(
        history_df.withColumnRenamed("sku", "other"), ["account_id", "turn"]
    ).select("sku", "other")
    cooccurrence_df = (
        symmetrize_edges(pairs_df, "sku", "other").groupBy("sku", "other").count()
    )
    cooccurrence_df = lookup_join(
        cooccurrence_df, popularity_df.select("sku", "buyers"), "sku"
    )
    cooccurrence_df = lookup_join(
        cooccurrence_df,
        popularity_df.select(F.col("sku").alias("other"), "share"),
        "other",
    )
    score = (F.col("count") + PRIOR_BUYERS * F.col("share")) / (
        F.col("buyers") + PRIOR_BUYERS
    )
    links_df = materialize(cooccurrence_df.select("sku", "other", score.alias("score")))
    return add_row_index(
        links_df.withColumn("best_first", -F.col("score")),
        ["sku"],
        ["best_first", "other"],
        "place",
    )


def _get_candidate_products(
    history_df: DataFrame, links_df: DataFrame, count: int
) -> DataFrame:
    """Return the linked products that could make each account's top `count`, as `account_id`, `sku` and `score`.

    An account with n products already owns at most n of any product's neighbours. Links ranked
    beyond n + count can therefore be pruned, and tiers beyond that rank are never joined.
    """

    def get_tier(rank: Column) -> Column:
        return F.length(F.bin(F.floor(rank / LINKS_PER_TIER)))

    rank_limits_df = history_df.groupBy("account_id").agg(
        (F.count("*") + count).alias("reach")
    )
    tiers = F.sequence(F.lit(1), get_tier(F.col("reach")))
    required_tiers_df = lookup_join(
        history_df, rank_limits_df, "account_id"
    ).withColumn("tier", F.explode(tiers))
    candidates_df = lookup_join(
        required_tiers_df,
        links_df.withColumn("tier", get_tier(F.col("place"))),
        ["sku", "tier"],
        "inner",
    )
    return candidates_df.where(F.col("place") < F.col("reach")).select(
        "account_id", F.col("other").alias("sku"), "score"
    )
