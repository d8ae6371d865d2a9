"""Detect stalled parcels from the stream of carrier scans."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import Ordering, following, max_before
from tallyard.operators.ranking import get_latest_per_key
from tallyard.plans.shop import SCAN_ORDER
from tallyard.sources.batches import BACKFILL_BATCHES
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load
from tallyard.streaming.runner import (
    StreamingJob,
    advance_stream_clock,
    get_stream_clock,
    schedule_timeouts,
    stream_to_store,
    replay,
)

SCANS = "scans"
SILENCES = "silences"
TIMEOUTS = "timeouts"

STALL_TIMEOUT = timedelta(hours=72)


def watch_parcels(scans: DataFrame, out_dir: str) -> StreamingJob:
    """Maintain a table of stalls: gaps of over three days in a parcel's scans before its delivery.

    An arbitrarily late scan can shorten or retract a stall. A watermark would drop such scans, so
    all scans are stored, and each batch recomputes its parcels starting from each parcel's earliest
    scan in that batch.
    """
    return stream_to_store(scans, out_dir, _merge_scans)


def read_stalls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the stalls detected so far, each with its starting scan. `resumed_at` is null for ongoing stalls."""
    return Store(spark, out_dir).read(SILENCES).where("is_stall").drop("is_stall")


def stream_stalled_parcels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived scans and return the final set of stalls."""
    return read_stalls(
        spark,
        replay(watch_parcels, load(spark, data_dir, "parcel_scans"), out_dir, batches),
    )


def _merge_scans(store: Store, scans: DataFrame) -> None:
    """Update `silences` with stalls and with the latest scans of in-transit parcels, which may become stalls.

    The latter also go into `timeouts`, so a batch reads gaps only for its own parcels and those that time out.
    """
    deadline = F.col("stalled_since") + STALL_TIMEOUT
    was_pending = deadline >= get_stream_clock(store)
    is_stall = F.coalesce("resumed_at", advance_stream_clock(store, scans)) > deadline
    is_delivery = (F.col("scan_type") == "delivered").alias("is_delivery")
    scans = scans.select("parcel_no", *SCAN_ORDER, "carrier", "site", is_delivery)
    store.append(SCANS, scans.distinct(), sort_by=["parcel_no", *SCAN_ORDER])
    affected = materialize(_get_affected_scans(store, scans))
    gaps = (
        _compute_scan_gaps(affected)
        .withColumn("is_stall", is_stall)
        .where(is_stall | F.col("resumed_at").isNull())
    )
    gaps = materialize(gaps)

    pending = gaps.where(~F.col("is_stall")).select("parcel_no", "stalled_since")
    expired_timeouts = store.read(TIMEOUTS, like=pending).where(
        was_pending & (deadline < get_stream_clock(store))
    )
    parcels = affected.select("parcel_no").union(expired_timeouts.select("parcel_no"))
    stored = materialize(store.read_matching(SILENCES, parcels, like=gaps))
    timed_out = stored.where(~F.col("is_stall") & is_stall).join(
        affected, "scan_id", "anti"
    )
    changed = gaps.unionByName(timed_out.withColumn("is_stall", F.lit(True)))
    store.upsert(
        SILENCES,
        changed,
        key=["parcel_no", "scan_id"],
        clearing=stored.join(affected, "scan_id", "semi"),
    )
    schedule_timeouts(store, TIMEOUTS, pending, deadline)


def _get_affected_scans(store: Store, batch: DataFrame) -> DataFrame:
    """Return each parcel's scans from its earliest in the batch onward, plus one prior scan (a delivery, else the latest)."""
    start_times = materialize(
        batch.groupBy("parcel_no").agg(F.min("scanned_at").alias("since"))
    )
    history = lookup_join(
        store.read_matching(SCANS, start_times.select("parcel_no")),
        start_times,
        "parcel_no",
        "inner",
    )
    is_earlier = F.col("scanned_at") < F.col("since")
    prior_scans = get_latest_per_key(
        history.where(is_earlier), ["parcel_no"], ["is_delivery", *SCAN_ORDER]
    )
    return history.where(~is_earlier).distinct().unionByName(prior_scans).drop("since")


def _compute_scan_gaps(scans: DataFrame) -> DataFrame:
    """Return each scan before its parcel's first delivery, with the timestamp of the next scan."""
    return (
        Ordering.of(scans, ["parcel_no"], SCAN_ORDER)
        .scan(
            scans,
            resumed_at=following("scanned_at"),
            was_delivered=max_before("is_delivery"),
        )
        .where(~F.greatest("was_delivered", "is_delivery"))
        .select(
            "scan_id",
            "parcel_no",
            "carrier",
            "site",
            F.col("scanned_at").alias("stalled_since"),
            "resumed_at",
        )
    )
