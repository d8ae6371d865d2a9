"""Parcel transit and route metrics. Scans are always ordered by event time (scanner clock), not arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import truncate_to_day, hours_between, minutes_between
from tallyard.operators.intervals import count_concurrent_intervals
from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import Ordering
from tallyard.operators.quantiles import compute_exact_percentiles
from tallyard.plans.shop import SCAN_ORDER, get_current_orders, build_parcel_trips
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def carrier_transit_times(
    spark: SparkSession, data_dir: str, on_time_minutes: int = 4320
) -> DataFrame:
    """Compute the exact p50 and p95 transit time and the on-time rate per carrier and destination.

    Parcels with a negative transit time, caused by clock skew, are excluded.
    """
    trips = build_parcel_trips(load(spark, data_dir, "parcel_scans"), "order_id")
    destinations = get_current_orders(
        load(spark, data_dir, "shop_orders"), "ship_to.country"
    )
    minutes = F.col("minutes")
    histogram = materialize(
        lookup_join(trips, destinations, "order_id")
        .withColumn("minutes", minutes_between("started_at", "ended_at"))
        .where(minutes.isNull() | (minutes >= 0))
        .groupBy(F.struct("carrier", "country").alias("lane"), "minutes")
        .count()
    )
    percentiles = {"p50_minutes": 50, "p95_minutes": 95}
    return (
        histogram.groupBy("lane")
        .agg(
            F.sum("count").alias("parcel_count"),
            total("count", where=minutes.isNotNull()).alias("delivered_count"),
            total("count", where=minutes <= on_time_minutes).alias("on_time"),
        )
        .join(
            compute_exact_percentiles(
                histogram, "lane", value="minutes", count="count", percents=percentiles
            ),
            "lane",
            "left",
        )
        .withColumn("on_time_share", F.try_divide("on_time", "delivered_count"))
        .select(
            "lane.*", "parcel_count", "delivered_count", *percentiles, "on_time_share"
        )
    )


def parcel_route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean duration of each distinct sequence of scan types per carrier.

    To handle skew, routes are concatenated per slice and then per parcel. For a parcel with many
    scans, a single task receives only the partial route strings rather than every row.
    """
    scans = load(spark, data_dir, "parcel_scans").select(
        "parcel_no", *SCAN_ORDER, "carrier", "scan_type"
    )
    ordering = Ordering.of(scans, ["parcel_no"], SCAN_ORDER)
    route_steps = ordering.with_slice(ordering.distinct(scans), "slice").select(
        "parcel_no",
        "slice",
        F.struct(*SCAN_ORDER, "carrier").alias("first"),
        F.col("scanned_at").alias("last_at"),
        F.col("scan_type").alias("variant"),
    )
    partial_routes = route_steps.groupBy("parcel_no", "slice").agg(
        *_route_merge_aggregates()
    )
    routes = partial_routes.groupBy("parcel_no").agg(*_route_merge_aggregates())
    variants = materialize(
        routes.groupBy(F.col("first.carrier").alias("carrier"), "variant").agg(
            F.count("*").alias("parcel_count"),
            F.avg(hours_between("first.scanned_at", "last_at")).alias("mean_hours"),
        )
    )
    carrier_totals = variants.groupBy("carrier").agg(
        F.sum("parcel_count").alias("carrier_parcels")
    )
    share = (F.col("parcel_count") / F.col("carrier_parcels")).alias("carrier_share")
    return lookup_join(variants, carrier_totals, "carrier").select(
        "carrier", "variant", "parcel_count", share, "mean_hours"
    )


def _route_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge consecutive route segments in scan order."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("first", "variant")))
    return [
        F.min("first").alias("first"),
        F.max("last_at").alias("last_at"),
        F.array_join(sorted_segments["variant"], ">").alias("variant"),
    ]


def parcels_in_transit(
    spark: SparkSession, data_dir: str, lost_after_days: int = 30
) -> DataFrame:
    """Return the opening (midnight) and peak number of parcels in transit per carrier and day.

    A parcel is in transit from pickup until delivery, or until it is presumed lost `lost_after_days` after pickup.
    """
    trips = build_parcel_trips(load(spark, data_dir, "parcel_scans"))
    trips = trips.withColumn(
        "ended_at",
        F.least("ended_at", F.col("started_at") + timedelta(days=lost_after_days)),
    )
    days = F.sequence(
        truncate_to_day("since"),
        truncate_to_day(F.col("until") - timedelta(microseconds=1)),
    )
    covers_midnight = F.col("since") <= F.col("transit_date").cast("timestamp_ntz")
    return (
        count_concurrent_intervals(
            trips, ["carrier"], start="started_at", end="ended_at"
        )
        .withColumn("transit_date", F.explode(days))
        .groupBy("carrier", "transit_date")
        .agg(
            total("running", where=covers_midnight).alias("opening_parcels"),
            F.max("running").alias("peak_parcels"),
        )
    )
