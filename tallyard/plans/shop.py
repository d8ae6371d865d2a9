"""Shared business logic for deriving facts from the shop's raw feeds.

The feeds can contain duplicate rows, which are always exact copies. Selecting a feed's ID with the
required columns and calling `distinct()` is therefore enough to deduplicate them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import normalize_text
from tallyard.operators.ranking import get_latest_per_key

ACCOUNT_COLUMNS = ("full_name", "email", "country", "tier", "referred_by")
CHANGE_ORDER = ("changed_at", "change_id")
HIT_ORDER = ("ts", "hit_id")
SCAN_ORDER = ("scanned_at", "scan_id")

# Default reporting period: PERIOD_START is inclusive, REPORT_DATE is exclusive.
PERIOD_START = date(2024, 1, 1)
REPORT_DATE = date(2024, 7, 1)


def get_current_orders(revisions: DataFrame, *columns: str | Column) -> DataFrame:
    """Return `order_id`, `order_status` and the given columns from each order's latest revision."""
    projected = revisions.select("order_id", "revision", "order_status", *columns)
    return get_latest_per_key(projected, ["order_id"], ["revision"]).drop("revision")


def get_non_cancelled_orders(revisions: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the result of `get_current_orders`, excluding cancelled orders."""
    return get_current_orders(revisions, *columns).where(
        F.col("order_status") != "cancelled"
    )


def explode_basket_lines(orders: DataFrame) -> DataFrame:
    """Explode baskets into lines with the other order columns, a 1-based `line_no`, `sku`, `qty` and `unit_cents`."""
    header_cols = [name for name in orders.columns if name != "basket"]
    exploded = orders.select(
        *header_cols, F.posexplode("basket").alias("place", "line")
    )
    return exploded.select(
        *header_cols, (F.col("place") + 1).alias("line_no"), "line.*"
    )


def invalid_line_reason() -> Column:
    """Return the reason a basket line fails validation, or null if it is valid."""
    return (
        F.when(F.col("sku").isNull(), "no_sku")
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), "bad_qty")
        .when(F.col("unit_cents").isNull() | (F.col("unit_cents") < 0), "bad_price")
    )


def compute_product_revenue(revisions: DataFrame) -> DataFrame:
    """Compute `revenue_cents` per `sku` from the valid lines of non-cancelled orders."""
    sales = explode_basket_lines(get_non_cancelled_orders(revisions, "basket")).where(
        invalid_line_reason().isNull()
    )
    return sales.groupBy("sku").agg(
        F.sum(F.col("qty") * F.col("unit_cents")).alias("revenue_cents")
    )


def basket_skus() -> Column:
    """Return the distinct non-null SKUs in an order's basket, regardless of quantity."""
    return F.array_distinct(F.array_compact(F.col("basket.sku")))


def get_first_purchases(revisions: DataFrame) -> DataFrame:
    """Return the earliest non-cancelled order time (`first_at`) per `account_id` and `sku`."""
    return (
        get_non_cancelled_orders(
            revisions, "account_id", "placed_at", basket_skus().alias("skus")
        )
        .where(F.col("account_id").isNotNull())
        .withColumn("sku", F.explode("skus"))
        .groupBy("account_id", "sku")
        .agg(F.min("placed_at").alias("first_at"))
    )


def get_latest_account_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return each account's latest change in source database order, with `change_type` and the given columns."""
    projected = changes.select("account_id", "change_type", *CHANGE_ORDER, *columns)
    return get_latest_per_key(projected, ["account_id"], CHANGE_ORDER)


def is_delete() -> Column:
    """Check whether an account change is a delete. All other change types are full-row upserts."""
    return F.col("change_type") == "delete"


def is_hit_type(hit_type: str) -> Column:
    """Check whether a web hit has exactly the given type, using null-safe equality."""
    return F.col("hit_type").eqNullSafe(hit_type)


def filter_traceable_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with a non-null `visitor_id` and `ts`."""
    return hits.where(F.col("visitor_id").isNotNull() & F.col("ts").isNotNull())


def extract_search_phrases(hits: DataFrame) -> DataFrame:
    """Return the normalized `phrase` of each deduplicated search hit, excluding empty phrases."""
    searches = hits.where(is_hit_type("search")).select(
        "hit_id", normalize_text("search_text").alias("phrase")
    )
    return searches.where(F.col("phrase") != "").distinct().drop("hit_id")


def build_parcel_trips(scans: DataFrame, *columns: str) -> DataFrame:
    """Return one row per parcel that has a pickup scan.

    `started_at`, `carrier` and the given columns come from its first pickup scan. `ended_at` is
    the time of its first delivery scan, or null.
    """
    is_pickup = F.col("scan_type") == "pickup"
    is_delivery = F.col("scan_type") == "delivered"
    scan_struct = F.struct(*SCAN_ORDER, "carrier", *columns)
    return (
        scans.where(is_pickup | is_delivery)
        .groupBy("parcel_no")
        .agg(
            F.min(F.when(is_pickup, scan_struct)).alias("start"),
            F.min(F.when(is_delivery, F.col("scanned_at"))).alias("ended_at"),
        )
        .where(F.col("start").isNotNull())
        .select("parcel_no", "start.*", "ended_at")
        .select(
            "parcel_no",
            "carrier",
            *columns,
            F.col("scanned_at").alias("started_at"),
            "ended_at",
        )
    )
