"""Product rating aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import get_latest_per_key
from tallyard.plans.shop import get_first_purchases
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def product_ratings(
    spark: SparkSession, data_dir: str, prior_ratings: int = 5
) -> DataFrame:
    """Return each reviewed product's mean star rating, ranking score and number of verified-purchase ratings.

    Only an account's latest rating of a product counts; all anonymous ratings count. The score is a
    Bayesian average that adds `prior_ratings` ratings at the global mean, so that a single
    five-star review does not put a product first.
    """
    reviews = (
        load(spark, data_dir, "reviews")
        .where(F.col("stars").between(1, 5))
        .drop("review_text")
    )
    reviews = reviews.withColumn(
        "anonymous", F.when(F.col("account_id").isNull(), F.col("review_id"))
    )
    ratings = get_latest_per_key(
        reviews, ["sku", "account_id", "anonymous"], ["posted_at", "review_id"]
    )
    purchases = get_first_purchases(load(spark, data_dir, "shop_orders"))
    products = materialize(
        lookup_join(ratings, purchases, ["account_id", "sku"])
        .groupBy("sku")
        .agg(
            F.count("*").alias("ratings"),
            F.count_if(F.col("first_at") <= F.col("posted_at")).alias("buyer_ratings"),
            F.sum("stars").alias("stars"),
        )
    )
    total_stars = F.col("stars")
    rating_count = F.col("ratings")
    global_mean = products.agg(
        F.try_divide(F.sum(total_stars), F.sum(rating_count))
    ).scalar()
    score = (total_stars + prior_ratings * global_mean) / (rating_count + prior_ratings)
    return products.withColumns(
        {"mean_stars": total_stars / rating_count, "score": score}
    ).drop("stars")
