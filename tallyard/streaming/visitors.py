"""Per-visitor running totals and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import timestamp_to_ntz
from tallyard.operators.ranking import get_latest_per_key
from tallyard.plans.shop import HIT_ORDER, is_hit_type
from tallyard.sources.batches import BACKFILL_BATCHES
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load
from tallyard.streaming.arrivals import (
    DISORDER_HOURS,
    deduplicate_hits,
    filter_timely_hits,
)
from tallyard.streaming.runner import (
    StreamingJob,
    advance_stream_clock,
    get_checkpoint_path,
    get_stream_clock,
    schedule_timeouts,
    stream_to_parquet,
    stream_to_store,
    replay,
)

VISITORS = "visitors"
RECENT_VISITORS = "recent_visitors"

DORMANCY_TIMEOUT = timedelta(days=7)
SESSION_GAP = timedelta(minutes=30)


def track_visitors(
    hits: DataFrame, out_dir: str, disorder_hours: float = 48.0
) -> StreamingJob:
    """Maintain the `visitors` table of running totals, and mark visitors as dormant after a week of inactivity.

    Totals are held in Spark's state store, and a batch writes only the visitors it changes. It never
    reads that table: inactivity is detected from `recent_visitors`, which holds the last week's writes.
    The watermark does not delay output, so the default can allow two days for out-of-order hits.
    """
    has_ts_and_sku = F.col("ts").isNotNull() & F.col("sku").isNotNull()
    totals = (
        deduplicate_hits(hits, disorder_hours)
        .groupBy("visitor_id")
        .agg(
            F.count("*").alias("hit_count"),
            F.count_if(is_hit_type("purchase")).alias("purchase_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.max_by("sku", F.when(has_ts_and_sku, F.struct(*HIT_ORDER))).alias(
                "last_sku"
            ),
        )
    )
    return stream_to_store(totals, out_dir, _merge_visitors, mode="update")


def stream_user_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived hits and return each visitor's final totals and dormancy status."""
    hits = load(spark, data_dir, "web_hits").select(
        "hit_id", "received_at", "ts", "visitor_id", "hit_type", "sku"
    )
    return Store(spark, replay(track_visitors, hits, out_dir, batches)).read(VISITORS)


def _merge_visitors(store: Store, changed: DataFrame) -> None:
    changed = materialize(changed)
    last_seen = F.col("last_seen")
    if VISITORS in store.tables and changed.isEmpty():
        return
    was_active = last_seen >= get_stream_clock(store) - DORMANCY_TIMEOUT
    # Hits with a null visitor ID produce no output row, but still advance the stream clock.
    is_dormant = (
        last_seen < advance_stream_clock(store, changed, "last_seen") - DORMANCY_TIMEOUT
    )
    changed = changed.where(F.col("visitor_id").isNotNull())
    recent = (
        store.read(RECENT_VISITORS, like=changed)
        .select(*changed.columns)
        .where(was_active)
    )
    newly_dormant = get_latest_per_key(
        recent.where(is_dormant), ["visitor_id"], ["hit_count"]
    ).join(
        recent.where(~is_dormant).union(changed).select("visitor_id"),
        "visitor_id",
        "anti",
    )
    store.upsert(
        VISITORS,
        changed.union(newly_dormant).withColumn("is_dormant", is_dormant),
        key=["visitor_id"],
    )
    schedule_timeouts(store, RECENT_VISITORS, changed, last_seen + DORMANCY_TIMEOUT)


def build_sessions(
    hits: DataFrame, out_dir: str, disorder_hours: float = DISORDER_HOURS
) -> StreamingJob:
    """Sessionize timely hits and append each session to Parquet once it can no longer be extended or merged.

    A session's state is one row of totals regardless of its hit count, and is evicted when it is written.
    """
    session = F.session_window(
        "event_time", f"{int(SESSION_GAP.total_seconds())} seconds"
    )
    totals = (
        filter_timely_hits(hits, disorder_hours, only=F.col("visitor_id").isNotNull())
        .groupBy("visitor_id", session)
        .agg(F.count("*").alias("count"), F.max(is_hit_type("purchase")).alias("max"))
    )
    return stream_to_parquet(_rename_session_aggregates(totals), out_dir)


def read_open_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the sessions that `build_sessions` has not yet emitted from its checkpoint."""
    state = (
        spark.read.format("statestore")
        .option("operatorId", 0)
        .load(get_checkpoint_path(out_dir))
    )
    return _rename_session_aggregates(state.select("value.*"))


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived hits and return all sessions, both closed and open."""
    hits = load(spark, data_dir, "web_hits").select(
        "hit_id", "received_at", "ts", "visitor_id", "hit_type"
    )
    out_dir = replay(build_sessions, hits, out_dir, batches)
    open_sessions = read_open_sessions(spark, out_dir)
    return (
        spark.read.schema(open_sessions.schema)
        .parquet(out_dir)
        .unionByName(open_sessions)
    )


def _rename_session_aggregates(totals: DataFrame) -> DataFrame:
    """Map session totals to the output schema. Inputs are named after their aggregate functions, as in Spark's state."""
    return totals.select(
        "visitor_id",
        timestamp_to_ntz("session_window.start").alias("session_start"),
        (timestamp_to_ntz("session_window.end") - SESSION_GAP).alias("session_end"),
        F.col("count").alias("hit_count"),
        F.col("max").alias("purchased"),
    )
