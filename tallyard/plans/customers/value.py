"""Customer value metrics: RFM scores, cohort lifetime value and repurchase rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import truncate_to_day, month_number, month_start
from tallyard.operators.calendars import build_cohort_table
from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import Ordering, sum_before
from tallyard.plans.shop import REPORT_DATE, get_non_cancelled_orders
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

MAX_SCORE = 5


def get_account_orders(revisions: DataFrame) -> DataFrame:
    """Return the non-cancelled orders that have an account, with `placed_at` and `total_cents`."""
    orders = get_non_cancelled_orders(
        revisions, "account_id", "placed_at", "total_cents"
    )
    return orders.where(F.col("account_id").isNotNull())


def compute_rfm_metrics(revisions: DataFrame, as_of: date) -> DataFrame:
    """Compute `recency_days`, `order_count` and `spend_cents` for each account with orders."""
    return (
        get_account_orders(revisions)
        .groupBy("account_id")
        .agg(
            F.datediff(F.lit(as_of), truncate_to_day(F.max("placed_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            total("total_cents").alias("spend_cents"),
        )
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each account with orders from 1 to 5 on recency, frequency and spend, by the share of accounts ranked below it.

    Ties get equal scores. Only a histogram of distinct values is sorted, rather than all accounts.
    """
    accounts = materialize(
        compute_rfm_metrics(load(spark, data_dir, "shop_orders"), as_of)
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("spend_cents"),
    }
    histogram = materialize(
        accounts.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    account_count = accounts.agg(F.count("*")).scalar()
    scores = (
        Ordering.of(histogram, ["measure"], ["merit"])
        .scan(histogram, beaten=sum_before("count"))
        .withColumn(
            "score",
            (1 + F.floor(MAX_SCORE * F.col("beaten") / account_count)).cast("int"),
        )
    )
    scored = accounts
    for name, metric in metrics.items():
        score_lookup = scores.where(F.col("measure") == name).select(
            "merit", F.col("score").alias(name)
        )
        scored = lookup_join(
            scored.withColumn("merit", metric.cast("long")), score_lookup, "merit"
        )
    return scored.select(*accounts.columns, *metrics)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend and cumulative spend per account for each monthly cohort of first-time buyers.

    Cancelled and returned orders are excluded from both spend and cohort assignment.
    """
    spending = (
        get_account_orders(load(spark, data_dir, "shop_orders"))
        .where(F.col("order_status") != "returned")
        .select(
            "account_id",
            month_number("placed_at").alias("month"),
            F.coalesce("total_cents", F.lit(0)).alias("spend_cents"),
        )
    )
    cumulative_spend = F.sum("spend_cents").over(
        Window.partitionBy("cohort").orderBy("age")
    )
    return build_cohort_table(spending, "account_id", "month", ["spend_cents"]).select(
        month_start("cohort").alias("cohort_month"),
        F.col("age").alias("month_no"),
        "cohort_size",
        F.col("active").alias("buyers"),
        "spend_cents",
        (cumulative_spend / F.col("cohort_size")).alias("value_per_account"),
    )


def repurchase_curve(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the cumulative share of buyers who order again on a later day, by days since their first order.

    Uses the Kaplan-Meier estimator: buyers who have not reordered are right-censored and count as at risk
    (`waiting`) only for the days before `as_of`. Returns one row per duration with at least one repurchase.
    """
    order_days = (
        get_account_orders(load(spark, data_dir, "shop_orders"))
        .select("account_id", truncate_to_day("placed_at").alias("day"))
        .where(F.col("day") < as_of)
        # Deduplicate so that even high-volume accounts have at most one row per day.
        .distinct()
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    at_risk_window = Window.orderBy(F.desc("days_since_first"))
    duration_days = F.datediff(
        F.coalesce("next_day", F.date_sub(F.lit(as_of), 1)), "day"
    )
    survival_prob = F.product(1 - F.col("returned") / F.col("waiting")).over(
        Window.orderBy("days_since_first")
    )
    return (
        order_days.withColumns(
            {
                "next_day": F.lead("day").over(account_window),
                "place": F.row_number().over(account_window),
            }
        )
        .where(F.col("place") == 1)
        .groupBy(duration_days.alias("days_since_first"))
        .agg(F.count("*").alias("accounts"), F.count("next_day").alias("returned"))
        .withColumn("waiting", F.sum("accounts").over(at_risk_window))
        .where(F.col("returned") > 0)
        .select(
            "days_since_first",
            "waiting",
            "returned",
            (1 - survival_prob).alias("returned_share"),
        )
    )
