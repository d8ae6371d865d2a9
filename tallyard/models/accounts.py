"""Account models: repeat purchase prediction and customer segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import truncate_to_day
from tallyard.models import lifecycle
from tallyard.plans.customers.value import get_account_orders, compute_rfm_metrics
from tallyard.plans.shop import REPORT_DATE
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

SEGMENTS_TABLE = "segments"

# Count orders over fixed lookback windows so the features are consistent between training and scoring.
LOOKBACK_WINDOW_DAYS = (30, 60, 120)
RFM_COLUMNS = ("recency_days", "order_count", "spend_cents")
# k-means can converge to a poor local optimum. Retry with a new seed while the unexplained variance ratio exceeds this.
MAX_UNEXPLAINED_VARIANCE = 1 / 3
MAX_CLUSTERING_ATTEMPTS = 5


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = lifecycle.CUTOFF,
    days: int = 30,
) -> DataFrame:
    """Predict the probability that each past buyer orders again in the `days` days starting at the cutoff.

    A logistic regression is trained at a cutoff `days` earlier, so all labels are observed before
    `cutoff`. If the history is too short for that, it is split at its midpoint. With no history to
    split, every account gets a probability of 0.5. `ordered_again` is the actual outcome.
    """
    store = Store(spark, out_dir)
    orders_df = get_account_orders(load(spark, data_dir, "shop_orders"))
    orders_df = materialize(
        orders_df.select("account_id", truncate_to_day("placed_at").alias("day"))
    )
    train_df = materialize(_build_training_examples(orders_df, cutoff, days))
    model = lifecycle.fit_and_save_model(
        store, train_df, LogisticRegression(family="binomial", regParam=0.001)
    )
    scored_df = model.transform(_build_buyer_features(orders_df, cutoff, days))
    predictions_df = lifecycle.save_predictions(
        store,
        scored_df.select(
            "account_id",
            "past_orders",
            "ordered_again",
            lifecycle.positive_probability(),
        ),
    )
    lifecycle.publish(
        store,
        "repeat purchases",
        auc=lifecycle.compute_roc_auc(predictions_df, "ordered_again"),
    )
    return predictions_df


def _build_training_examples(
    orders_df: DataFrame, cutoff: date, days: int
) -> DataFrame:
    """Build each buyer's `features` and `label` as of an earlier training cutoff."""
    history_days = (cutoff - (orders_df.agg(F.min("day")).first()[0] or cutoff)).days
    horizon_days = days if history_days > days else history_days // 2
    if horizon_days > 0:
        buyers_df = _build_buyer_features(
            orders_df, cutoff - timedelta(days=horizon_days), horizon_days
        )
        return buyers_df.select(
            "features", F.col("ordered_again").cast("double").alias("label")
        )
    lifecycle.log.warning(
        "repeat purchases: under two days of orders before %s, so the model is constant",
        cutoff,
    )
    zero_vector = array_to_vector(
        F.array_repeat(F.lit(0.0), 1 + len(LOOKBACK_WINDOW_DAYS))
    )
    return orders_df.sparkSession.range(2).select(
        zero_vector.alias("features"), F.col("id").cast("double").alias("label")
    )


def _build_buyer_features(orders_df: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Build each past buyer's `features` as of the cutoff and flag whether they `ordered_again` within `days` days."""
    age_days = F.datediff(F.lit(cutoff), "day")
    feature_exprs = [
        F.min(F.when(age_days > 0, age_days)),
        *(
            F.count_if(age_days.between(1, lookback))
            for lookback in LOOKBACK_WINDOW_DAYS
        ),
    ]
    return (
        orders_df.groupBy("account_id")
        .agg(
            F.count_if(age_days > 0).alias("past_orders"),
            F.bool_or(age_days.between(1 - days, 0)).alias("ordered_again"),
            F.array(*map(F.log1p, feature_exprs)).alias("features"),
        )
        .where(F.col("past_orders") > 0)
        .withColumn("features", array_to_vector("features"))
    )


def account_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised recency, frequency and spend (RFM).

    Writes each segment's size and centroid to the `segments` table, with the centroid also in days, orders and cents.
    """
    store = Store(spark, out_dir)
    rfm_df = materialize(
        compute_rfm_metrics(load(spark, data_dir, "shop_orders"), as_of)
    )
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    account_count, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_cols)),
        F.array(*map(F.stddev_pop, log_cols)),
    ).first()
    scaled_cols = [
        (log_col - mean) / stddev if stddev else F.lit(0.0)
        for log_col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    clustered_df, unexplained_variance = _cluster_points(
        features_df, segments, variance=account_count * sum(map(bool, stddevs))
    )

    assignments_df = lifecycle.save_predictions(store, clustered_df.drop("features"))
    centroids_df = assignments_df.groupBy("segment").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, scaled_cols)).alias("centre"),
        *(
            F.expm1(F.avg(log_col)).alias(name)
            for name, log_col in zip(RFM_COLUMNS, log_cols)
        ),
    )
    store.replace(SEGMENTS_TABLE, centroids_df)
    lifecycle.publish(
        store, "account segments", unexplained_variance=unexplained_variance
    )
    return assignments_df


def _cluster_points(
    features_df: DataFrame, segments: int, variance: float
) -> tuple[DataFrame, float]:
    """Return the rows with their assigned `segment`, and the fraction of the total `variance` left unexplained."""
    if variance == 0:
        return features_df.withColumn("segment", F.lit(0)), 0.0
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, maxIter=50, tol=0.01, solver="row", predictionCol="segment"
    )
    models = []
    for seed in range(MAX_CLUSTERING_ATTEMPTS):
        models.append(kmeans.setSeed(seed).fit(features_df))
        if models[-1].summary.trainingCost <= MAX_UNEXPLAINED_VARIANCE * variance:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df), best_model.summary.trainingCost / variance
