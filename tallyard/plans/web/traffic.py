"""Traffic metrics per page and per hour, and crawler detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.text import canonicalize_url
from tallyard.functions.times import period_number, period_start
from tallyard.operators.calendars import fill_missing_periods
from tallyard.plans.shop import is_hit_type
from tallyard.sources.tables import load

HOUR = timedelta(hours=1)


def canonical_url_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and visitors per canonical URL. Unparseable URLs are grouped under null."""
    return (
        load(spark, data_dir, "web_hits")
        .where(is_hit_type("view"))
        .select("hit_id", "url", "visitor_id")
        .distinct()
        .groupBy(canonicalize_url("url").alias("canonical_url"))
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.count_distinct("url").alias("spellings"),
        )
    )


def error_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_hours: int = 168,
    deviations: float = 4.0,
    min_errors: int = 3,
) -> DataFrame:
    """Count hits and errors per hour, and flag error spikes relative to the preceding `baseline_hours`."""
    hourly_counts = (
        load(spark, data_dir, "web_hits")
        .select(
            "hit_id",
            period_number("received_at", HOUR).alias("hour"),
            is_hit_type("error").alias("is_error"),
        )
        .distinct()
        .groupBy("hour")
        .agg(
            F.count("*").alias("hit_count"), F.count_if("is_error").alias("error_count")
        )
    )
    errors = F.col("error_count")
    baseline_window = Window.orderBy("hour").rowsBetween(-baseline_hours, -1)
    has_baseline = F.row_number().over(Window.orderBy("hour")) > baseline_hours
    is_spike = (errors >= min_errors) & (
        errors > F.col("baseline_mean") + deviations * F.col("baseline_sd")
    )
    return (
        fill_missing_periods(hourly_counts, "hour")
        .select(
            period_start("hour", HOUR).alias("hour_start"),
            "hit_count",
            "error_count",
            F.when(has_baseline, F.avg(errors).over(baseline_window)).alias(
                "baseline_mean"
            ),
            F.when(has_baseline, F.stddev_samp(errors).over(baseline_window)).alias(
                "baseline_sd"
            ),
        )
        .withColumn("is_spike", F.coalesce(is_spike, F.lit(False)))
    )


def suspected_crawlers(
    spark: SparkSession, data_dir: str, hours_of_day: int = 20, days: int = 28
) -> DataFrame:
    """Find visitors who never sign in or purchase and are active during most hours of the day.

    A visitor must be active in at least `hours_of_day` of the 24 clock hours within one tumbling window
    of `days` days. Over the full history, any regular visitor would eventually reach the threshold.
    """
    is_human = F.col("account_id").isNotNull() | is_hit_type("purchase")
    return (
        load(spark, data_dir, "web_hits")
        .where(F.col("visitor_id").isNotNull())
        .select("hit_id", "visitor_id", "received_at", is_human.alias("is_human"))
        .distinct()
        .withColumn("hour", period_number("received_at", HOUR))
        .groupBy("visitor_id", period_number("received_at", timedelta(days)))
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("hour").alias("active_hours"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, int(pmod(hour, 24)))")))
            .cast("long")
            .alias("hours"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.bool_or("is_human").alias("is_human"),
        )
        .groupBy("visitor_id")
        .agg(
            F.sum("hits").alias("hit_count"),
            F.sum("active_hours").alias("active_hours"),
            F.max("hours").alias("hours_of_day"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.bool_or("is_human").alias("is_human"),
        )
        .where((F.col("hours_of_day") >= hours_of_day) & ~F.col("is_human"))
        .drop("is_human")
    )
