"""Order fulfilment milestones and hub dwell times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import hours_between, minutes_between
from tallyard.operators.ordering import Ordering, following
from tallyard.operators.quantiles import compute_exact_percentiles
from tallyard.plans.shop import SCAN_ORDER, get_non_cancelled_orders
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first pickup time and final delivery time of each non-cancelled order.

    An order is delivered only once all of its parcels are. Each parcel takes the first non-null
    `order_id` in its scans, so it is included even if its pickup scan is missing.
    `clock_fault` flags orders with inconsistent timestamps, such as a pickup before the order was placed.
    """

    def first_scan_time(scan_type: str) -> Column:
        return F.min(F.when(F.col("scan_type") == scan_type, F.col("scanned_at")))

    first_order_id = F.min_by(
        "order_id", F.when(F.col("order_id").isNotNull(), F.struct(*SCAN_ORDER))
    )
    placed_at = F.col("placed_at")
    picked_up_at = F.col("picked_up_at")
    is_out_of_order = (picked_up_at < placed_at) | (
        F.col("delivered_at") < F.greatest(placed_at, picked_up_at)
    )
    shipments = (
        load(spark, data_dir, "parcel_scans")
        .groupBy("parcel_no")
        .agg(
            first_order_id.alias("order_id"),
            first_scan_time("pickup").alias("started_at"),
            first_scan_time("delivered").alias("ended_at"),
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("parcel_count"),
            F.min("started_at").alias("picked_up_at"),
            F.when(F.count("ended_at") == F.count("*"), F.max("ended_at")).alias(
                "delivered_at"
            ),
        )
    )
    return (
        get_non_cancelled_orders(load(spark, data_dir, "shop_orders"), "placed_at")
        .join(shipments, "order_id", "left")
        .fillna(0, "parcel_count")
        .withColumn("hours_to_pickup", hours_between("placed_at", "picked_up_at"))
        .withColumn("hours_to_delivery", hours_between("placed_at", "delivered_at"))
        .withColumn("clock_fault", is_out_of_order.eqNullSafe(True))
    )


def hub_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50 and p95 dwell time (minutes until a parcel's next scan) per carrier and hub."""
    scans = load(spark, data_dir, "parcel_scans").select(
        "parcel_no", *SCAN_ORDER, "carrier", "site", "scan_type"
    )
    ordering = Ordering.of(scans, ["parcel_no"], SCAN_ORDER)
    histogram = materialize(
        ordering.scan(ordering.distinct(scans), next_at=following("scanned_at"))
        .where((F.col("scan_type") == "hub") & F.col("next_at").isNotNull())
        .groupBy(
            F.struct("carrier", "site").alias("hub"),
            minutes_between("scanned_at", "next_at").alias("minutes"),
        )
        .count()
    )
    percentiles = {"p50_minutes": 50, "p95_minutes": 95}
    return (
        histogram.groupBy("hub")
        .agg(F.sum("count").alias("stays"))
        .join(
            compute_exact_percentiles(
                histogram, "hub", value="minutes", count="count", percents=percentiles
            ),
            "hub",
        )
        .select("hub.*", "stays", *percentiles)
    )
