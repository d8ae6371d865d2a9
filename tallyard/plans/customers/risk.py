"""Point-in-time account features per order, for backtesting risk rules without data leakage."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.ordering import (
    Ordering,
    following,
    max_before,
    previous,
    sum_before,
)
from tallyard.plans.shop import CHANGE_ORDER, is_delete
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

ORDER_FEATURES = ("prior_orders", "prior_cancelled", "prior_returned", "prior_cents")
COUNTER_COLUMNS = (*ORDER_FEATURES, "visitors_7d")
VISITOR_WINDOW = timedelta(hours=168)


def order_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, compute the account's prior orders, tier and recent cookie count from data received before it.

    Every update is an entry on the account's timeline: a revision adds its order and retracts the
    previous revision, and a cookie adds 1 when it becomes active and -1 when it expires. One running
    sum then covers all orders, which avoids quadratic work for high-volume accounts.
    """
    revisions = load(spark, data_dir, "shop_orders").select(
        "order_id",
        "received_at",
        "revision",
        "account_id",
        "order_status",
        "total_cents",
    )
    by_order = Ordering.of(revisions, ["order_id"], ["received_at", "revision"])
    with_prior_max = by_order.scan(
        by_order.distinct(revisions), highest=max_before("revision")
    )
    effective_revisions = with_prior_max.where(
        F.col("highest").isNull() | (F.col("revision") > F.col("highest"))
    )
    effective_revisions = materialize(
        by_order.scan(effective_revisions, replaced_at=following("received_at"))
    )

    tier_change = F.struct(
        *CHANGE_ORDER, F.when(~is_delete(), F.col("tier")).alias("tier")
    ).alias("change")
    # Add a placeholder entry at each order's arrival time so the running sums can be looked up there.
    orders = effective_revisions.where(F.col("highest").isNull()).select(
        "order_id", F.col("received_at").alias("at"), "account_id"
    )
    entries = [
        orders.drop("order_id"),
        _build_order_deltas(effective_revisions),
        _build_cookie_deltas(load(spark, data_dir, "web_hits")),
        load(spark, data_dir, "account_changes").select(
            "account_id", F.col("received_at").alias("at"), tier_change
        ),
    ]
    timeline = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), entries)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id", "at")
        .agg(
            F.max("change").alias("change"),
            *(F.sum(name).alias(f"{name}_step") for name in COUNTER_COLUMNS),
        )
    )
    features = Ordering.of(timeline, ["account_id"], ["at"]).scan(
        timeline,
        last_change=max_before("change"),
        **{name: sum_before(f"{name}_step") for name in COUNTER_COLUMNS},
    )
    guest_orders, account_orders = (
        orders.where(F.isnull("account_id") == is_guest) for is_guest in (True, False)
    )
    return (
        account_orders.join(features, ["account_id", "at"])
        .unionByName(guest_orders, allowMissingColumns=True)
        .fillna(0, list(COUNTER_COLUMNS))
        .withColumnRenamed("at", "arrived_at")
        .select(
            "order_id",
            "arrived_at",
            "account_id",
            *ORDER_FEATURES,
            "last_change.tier",
            "visitors_7d",
        )
    )


def _build_order_deltas(effective_revisions: DataFrame) -> DataFrame:
    """Emit deltas that add each revision when it is received and retract it when a higher revision arrives."""
    sign = F.col("sign")
    status = F.col("order_status")
    boundaries = F.create_map(F.lit(1), "received_at", F.lit(-1), "replaced_at")
    return (
        effective_revisions.select("*", F.explode(boundaries).alias("sign", "at"))
        .where(F.col("at").isNotNull())
        .select(
            "account_id",
            "at",
            sign.alias("prior_orders"),
            F.when(status == "cancelled", sign).alias("prior_cancelled"),
            F.when(status == "returned", sign).alias("prior_returned"),
            F.when(
                ~status.isin("cancelled", "returned"), sign * F.col("total_cents")
            ).alias("prior_cents"),
        )
    )


def _build_cookie_deltas(hits: DataFrame) -> DataFrame:
    """Emit +1 when a cookie becomes active and -1 when it expires, `VISITOR_WINDOW` after its last hit."""
    received_at = F.col("received_at")
    account_hits = hits.select("account_id", "visitor_id", "received_at").dropna()
    by_cookie = Ordering.of(account_hits, ["account_id", "visitor_id"], ["received_at"])
    scanned = by_cookie.scan(
        by_cookie.distinct(account_hits),
        before=previous(received_at),
        after=following(received_at),
    )
    starts_at = F.when(
        F.col("before").isNull() | (F.col("before") + VISITOR_WINDOW < received_at),
        received_at,
    )
    expires_at = F.when(
        F.col("after").isNull() | (received_at + VISITOR_WINDOW < F.col("after")),
        received_at + VISITOR_WINDOW,
    )
    deltas = F.explode(F.create_map(F.lit(1), starts_at, F.lit(-1), expires_at)).alias(
        "visitors_7d", "at"
    )
    return scanned.select("account_id", deltas).where(F.col("at").isNotNull())
