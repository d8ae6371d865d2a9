"""Tables built from the order revision feed, where records can be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import truncate_to_day, truncate_to_month
from tallyard.loads.intake import QUARANTINE, CheckFailed
from tallyard.loads.suppression import mask_suppressed_accounts
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import get_latest_per_key
from tallyard.operators.temporal import asof_join
from tallyard.plans.shop import (
    CHANGE_ORDER,
    explode_basket_lines,
    is_delete,
    invalid_line_reason,
    get_non_cancelled_orders,
)
from tallyard.sources.batches import BACKFILL_BATCHES, backfill
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store, apply_batch_once
from tallyard.sources.tables import load

CURRENT_ORDERS = "orders"
DAILY_REVENUE = "daily_revenue"
COUNTED_ORDERS = "counted_orders"
ORDER_LINES = "order_lines"
DAILY_BUYERS_TABLE = "daily_buyers"

BUYER_KEY = ("account_id", "order_date", "country")
SUMMARY_METRICS = ("order_count", "buyers", "gross_cents", "returned_cents")


def merge_orders(store: Store, revisions: DataFrame) -> None:
    """Merge a batch of revisions into the `orders` table, keeping the highest revision of each order.

    Only orders in the batch are rewritten. The result does not depend on batch boundaries or batch order.
    """
    incoming_df = revisions.select(
        "order_id",
        "revision",
        "placed_at",
        "account_id",
        "order_status",
        "total_cents",
        "ship_to.country",
        F.coalesce(F.array_size("basket"), F.lit(0)).alias("line_count"),
        F.col("received_at").alias("first_received_at"),
    )
    existing_df = store.read_matching(
        CURRENT_ORDERS, incoming_df.select("order_id"), like=incoming_df
    )
    latest_revision = F.max_by(
        F.struct(*incoming_df.drop("order_id", "first_received_at").columns), "revision"
    )
    merged_df = (
        incoming_df.unionByName(existing_df)
        .groupBy("order_id")
        .agg(
            latest_revision.alias("highest"),
            F.min("first_received_at").alias("first_received_at"),
        )
    )
    store.upsert(
        CURRENT_ORDERS,
        merged_df.select("order_id", "highest.*", "first_received_at"),
        key=["order_id"],
    )


def upsert_orders(revisions: DataFrame, out_dir: str, batch_id: str) -> bool:
    """Upsert a batch into the `orders` table in `out_dir`. Return False if `batch_id` was already applied."""
    return apply_batch_once(merge_orders, revisions, out_dir, batch_id)


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill all archived revisions in batches and return the current orders table."""
    return backfill(
        merge_orders, load(spark, data_dir, "shop_orders"), out_dir, batches
    ).read(CURRENT_ORDERS)


def merge_daily_revenue(store: Store, revisions: DataFrame) -> None:
    """Incrementally update the `daily_revenue` summary from a batch of revisions.

    Each newer revision adds its values and retracts the order's previous contribution, as recorded
    in `counted_orders`. `daily_buyers` tracks each account's order count per summary row, which keeps
    the distinct buyer count exact. Only the orders, accounts and days in the batch are read and written.
    """
    revisions = revisions.select(
        "order_id",
        "revision",
        truncate_to_day("placed_at").alias("order_date"),
        "ship_to.country",
        "account_id",
        "order_status",
        "total_cents",
    )
    counted_df = store.read_matching(
        COUNTED_ORDERS, revisions.select("order_id"), like=revisions
    )
    changed_orders_df = materialize(
        get_latest_per_key(revisions, ["order_id"], ["revision"])
        .select("order_id", F.struct("*").alias("new"))
        .join(
            counted_df.select("order_id", F.struct("*").alias("old")),
            "order_id",
            "left",
        )
        .where(F.col("old").isNull() | (F.col("new.revision") > F.col("old.revision")))
    )
    store.upsert(COUNTED_ORDERS, changed_orders_df.select("new.*"), key=["order_id"])

    sign = F.col("sign")
    signed_cents = F.col("sign") * F.col("total_cents")
    changelog_df = changed_orders_df.select(
        F.explode(F.create_map(F.lit(1), "new", F.lit(-1), "old")).alias(
            "sign", "order"
        )
    )
    deltas_df = materialize(
        changelog_df.select(sign, "order.*")
        .where(F.col("order_status") != "cancelled")
        .groupBy(*BUYER_KEY)
        .agg(
            F.sum(sign).alias("order_count"),
            total(signed_cents).alias("gross_cents"),
            total(signed_cents, where=F.col("order_status") == "returned").alias(
                "returned_cents"
            ),
        )
    )
    affected_dates_df = deltas_df.select("order_date").distinct()
    deltas_df = _apply_buyer_changes(store, deltas_df).select(
        "order_date", "country", *SUMMARY_METRICS
    )
    summary_df = (
        deltas_df.unionByName(
            store.read_matching(DAILY_REVENUE, affected_dates_df, like=deltas_df)
        )
        .groupBy("order_date", "country")
        .agg(*(total(metric).alias(metric) for metric in SUMMARY_METRICS))
    )
    store.upsert(
        DAILY_REVENUE,
        summary_df.where(F.col("order_count") > 0),
        key=["order_date"],
        clearing=affected_dates_df,
    )


def _apply_buyer_changes(store: Store, deltas_df: DataFrame) -> DataFrame:
    """Update `daily_buyers` and add a `buyers` delta: 1 when an account enters a summary row, -1 when it leaves."""
    order_deltas_df = deltas_df.select(*BUYER_KEY, F.col("order_count").alias("orders"))
    existing_df = store.read_matching(
        DAILY_BUYERS_TABLE, deltas_df.select("account_id"), like=order_deltas_df
    )
    join_key = F.struct(*BUYER_KEY).alias("buyer")
    old_count = F.zeroifnull("orders")
    new_count = old_count + F.when(
        F.col("account_id").isNotNull(), F.col("order_count")
    ).otherwise(0)
    joined_df = deltas_df.select("*", join_key).join(
        existing_df.select(join_key, "orders"), "buyer", "left"
    )
    store.upsert(
        DAILY_BUYERS_TABLE,
        joined_df.where(new_count != old_count).select(
            *BUYER_KEY, new_count.alias("orders")
        ),
        key=BUYER_KEY,
    )
    return joined_df.withColumn(
        "buyers", (new_count > 0).cast("long") - (old_count > 0).cast("long")
    )


def daily_revenue_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill all archived revisions in batches and return orders, buyers and revenue per day and country."""
    return backfill(
        merge_daily_revenue, load(spark, data_dir, "shop_orders"), out_dir, batches
    ).read(DAILY_REVENUE)


def order_facts_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the `order_lines` fact table with brand, category and the account's tier as of order time.

    The table is partitioned by order month. Invalid basket lines go to `quarantine`. Both tables are
    published only if their combined row count matches the line count of all non-cancelled orders,
    and the previous version is then retired. Accounts erased from the output directory are masked.
    """
    store = Store(spark, out_dir)
    orders_df = materialize(
        get_non_cancelled_orders(
            load(spark, data_dir, "shop_orders"), "placed_at", "account_id", "basket"
        )
    )
    tier_history_df = load(spark, data_dir, "account_changes").select(
        "account_id", *CHANGE_ORDER, F.when(~is_delete(), F.col("tier")).alias("tier")
    )
    orders_with_tier_df = asof_join(
        orders_df,
        tier_history_df,
        "account_id",
        at="placed_at",
        since="changed_at",
        tiebreak="change_id",
    )
    catalogue_df = lookup_join(
        load(spark, data_dir, "products"),
        load(spark, data_dir, "categories"),
        "category_id",
    )
    facts_df = lookup_join(
        explode_basket_lines(orders_with_tier_df).where(invalid_line_reason().isNull()),
        catalogue_df,
        "sku",
    ).select(
        "order_id",
        "line_no",
        truncate_to_day("placed_at").alias("order_date"),
        "account_id",
        "tier",
        "sku",
        "brand",
        "category_name",
        "qty",
        (F.col("qty") * F.col("unit_cents")).alias("line_cents"),
        truncate_to_month("placed_at").alias("order_month"),
    )
    store.replace(
        ORDER_LINES,
        mask_suppressed_accounts(store, facts_df, "tier"),
        partition_by="order_month",
    )
    store.replace(
        QUARANTINE,
        explode_basket_lines(orders_df)
        .withColumn("reason", invalid_line_reason())
        .dropna(subset=["reason"]),
    )

    expected_count = orders_df.agg(total(F.array_size("basket"))).first()[0]
    valid_count = store.read(ORDER_LINES).count()
    rejected_count = store.read(QUARANTINE).count()
    if valid_count + rejected_count != expected_count:
        raise CheckFailed(
            f"{valid_count} kept and {rejected_count} rejected lines do not add up to {expected_count}"
        )
    store.publish()
    store.retire()
    return store.read(ORDER_LINES).drop("order_month")
