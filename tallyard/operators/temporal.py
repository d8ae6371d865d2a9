"""As-of and band joins on timestamps. Both avoid a Cartesian product within each join key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.times import period_number
from tallyard.operators.joins import salted_join
from tallyard.operators.ordering import Ordering, last_before


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    at: str,
    since: str,
    tiebreak: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same key and `since` <= `at`.

    With `strict`, the condition is `since` < `at`. Ties go to the highest value of the integer column
    `tiebreak`. Every left row appears exactly once, with nulls if unmatched. The two sides are
    unioned into one timeline, along which the latest right row is forward-filled.
    """
    left_columns = [name for name in left.columns if name != key]
    right_columns = [name for name in right.columns if name != key]
    can_match = F.col(key).isNotNull() & F.col(at).isNotNull()
    left_entries = left.where(can_match).select(
        key,
        F.col(at).alias("_time"),
        F.lit(-1 if strict else 1).alias("_side"),
        # Left rows are independent, so any order works. The partition ID can split up even exact duplicates.
        F.spark_partition_id().cast("long").alias("_tie"),
        F.struct(*left_columns).alias("_row"),
    )
    right_entries = right.dropna(subset=[key, since]).select(
        key,
        F.col(since).alias("_time"),
        F.lit(0).alias("_side"),
        (F.col(tiebreak) if tiebreak else F.lit(0)).cast("long").alias("_tie"),
        F.struct(*right_columns).alias("_answer"),
    )
    timeline = left_entries.unionByName(right_entries, allowMissingColumns=True)
    ordering = Ordering.of(timeline, [key], ["_time", "_side", "_tie"])
    joined = ordering.scan(timeline, _found=last_before("_answer")).where(
        F.col("_side") != 0
    )
    joined = joined.select(key, "_row.*", "_found.*").select(
        *left.columns, *right_columns
    )
    return joined.unionByName(left.where(~can_match), allowMissingColumns=True)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    first_at: str,
    then_at: str,
    within: timedelta,
) -> DataFrame:
    """Join `left` to `right` on `keys` where `first_at` < `then_at` <= `first_at` + `within`.

    Timestamps are bucketed into periods of length `within`, so each row is compared with only two buckets.
    """
    if within < timedelta(seconds=1) or within.microseconds:
        raise ValueError("the band must be a positive whole number of seconds")
    period = period_number(then_at, within)
    left_bucketed = left.dropna(subset=[*keys, first_at]).withColumn(
        "_period", period_number(first_at, within)
    )
    right_bucketed = right.dropna(subset=[*keys, then_at]).withColumn(
        "_period", F.explode(F.array(period - 1, period))
    )
    in_band = (F.col(then_at) > F.col(first_at)) & (
        F.col(then_at) <= F.col(first_at) + within
    )
    return (
        salted_join(left_bucketed, right_bucketed, [*keys, "_period"])
        .where(in_band)
        .drop("_period")
    )
