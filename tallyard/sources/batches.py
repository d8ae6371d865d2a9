"""Backfill an incremental job by replaying an archived feed in its original arrival order."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.times import truncate_to_day, timestamp_ntz_lit
from tallyard.sources.store import MergeFunction, Store, apply_batch_once

BACKFILL_BATCHES = 3


def split_into_batches(
    df: DataFrame, min_batches: int = BACKFILL_BATCHES, time_col: str = "received_at"
) -> dict[str, DataFrame]:
    """Split `df` by a non-null timestamp into the longest periods (1, 2, 4, ... days) giving `min_batches` or more.

    Batch names include the period and row count. After an append to the archive, a resumed
    backfill therefore reprocesses only the periods that grew, unless the time span has doubled.
    """
    if min_batches < 1:
        raise ValueError("there must be at least one batch")
    daily_counts = dict(df.groupBy(truncate_to_day(time_col)).count().collect())
    if not daily_counts:
        return {"no rows": df}
    period_days = 2 ** (max(daily_counts) - min(daily_counts)).days.bit_length()
    while (
        period_days > 1
        and len(_count_rows_per_period(daily_counts, period_days)) < min_batches
    ):
        period_days //= 2
    return {
        f"{row_count} rows with {time_col} in {period_days} days from {start}": df.where(
            (F.col(time_col) >= timestamp_ntz_lit(start))
            & (F.col(time_col) < timestamp_ntz_lit(start + timedelta(period_days)))
        )
        for start, row_count in sorted(
            _count_rows_per_period(daily_counts, period_days).items()
        )
    }


def backfill(
    merge_fn: MergeFunction,
    df: DataFrame,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> Store:
    """Merge an archived feed into the tables in `out_dir` batch by batch, and return the table store."""
    store_dir = Store(df.sparkSession, out_dir).folder
    for batch_name, batch_df in split_into_batches(df, batches).items():
        apply_batch_once(merge_fn, batch_df, store_dir, batch_name)
    return Store(df.sparkSession, store_dir)


def _count_rows_per_period(
    daily_counts: dict[date, int], period_days: int
) -> Counter[date]:
    first_day = min(daily_counts)
    period_counts = Counter()
    for day, row_count in daily_counts.items():
        period_counts[
            day - timedelta((day - first_day).days % period_days)
        ] += row_count
    return period_counts
