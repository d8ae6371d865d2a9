"""Watermarking and deduplication for the hit stream, based on the collector's delivery guarantees.

The collector delivers hits in `received_at` order, to within a job's `disorder_hours`. It may
redeliver a hit at any later time with the original `received_at`. A duplicate that arrives after the
original's state has been evicted is therefore behind the watermark and is dropped as late data. A first
delivery that exceeds the out-of-order bound would be dropped too, so every such drop is logged.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName
from tallyard.functions.times import ntz_to_timestamp

DISORDER_HOURS = 1.0
CLOCK_SKEW_TOLERANCE = timedelta(hours=2)


def with_watermark(
    stream_df: DataFrame,
    event_time_col: str,
    source_col: ColumnOrName,
    delay: timedelta,
    disorder_hours: float,
) -> DataFrame:
    """Add `event_time_col` from `source_col`, with a watermark delay of `delay` plus `disorder_hours`."""
    delay_seconds = int((delay + timedelta(hours=disorder_hours)).total_seconds())
    return stream_df.withColumn(
        event_time_col, ntz_to_timestamp(source_col)
    ).withWatermark(event_time_col, f"{delay_seconds} seconds")


def deduplicate_hits(hits_df: DataFrame, disorder_hours: float) -> DataFrame:
    """Deduplicate hits regardless of device clock skew. State is retained only for the last `disorder_hours`."""
    watermarked_df = with_watermark(
        hits_df, "arrival", "received_at", timedelta(0), disorder_hours
    )
    return watermarked_df.dropDuplicates(["hit_id", "arrival"]).drop("arrival")


def is_within_clock_skew() -> Column:
    """Return whether a hit's `ts` is within `CLOCK_SKEW_TOLERANCE` of its `received_at` and can be trusted."""
    return F.col("ts").between(
        F.col("received_at") - CLOCK_SKEW_TOLERANCE,
        F.col("received_at") + CLOCK_SKEW_TOLERANCE,
    )


def filter_timely_hits(
    hits_df: DataFrame,
    disorder_hours: float,
    event_time_col: str = "event_time",
    only: Column | None = None,
) -> DataFrame:
    """Return deduplicated hits within the clock skew tolerance, watermarked on `ts` and optionally filtered by `only`.

    Hits outside the tolerance are dropped first, so a clock running far ahead cannot advance the watermark.
    One hit may lead by the tolerance and the next lag by it, so the watermark delay allows for twice that.
    All hits within the tolerance advance the watermark, including those that `only` excludes.
    """
    timely_df = with_watermark(
        hits_df.where(is_within_clock_skew()),
        event_time_col,
        "ts",
        2 * CLOCK_SKEW_TOLERANCE,
        disorder_hours,
    )
    if only is not None:
        # Reference the event-time column so Spark does not push this filter below the watermark.
        timely_df = timely_df.where(
            F.when(only, F.col(event_time_col)) == F.col(event_time_col)
        )
    return timely_df.dropDuplicates(["hit_id", event_time_col])
