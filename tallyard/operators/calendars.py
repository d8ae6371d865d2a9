"""Tables with one row per period. Their size depends on the date range rather than the data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_periods(
    totals: DataFrame,
    period_col: str,
    keys: Sequence[str] = (),
    *,
    last: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for every missing integer period after a key's first period.

    `totals` must have one row per key and period, and all other columns must be numeric. Each key
    is filled up to its own last period, or up to `last` if provided.
    """
    current_period = F.col(period_col)
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    fill_until = F.coalesce(next_period - 1, current_period if last is None else last)
    measure_cols = [
        name for name in totals.columns if name != period_col and name not in keys
    ]
    return (
        totals.withColumn("_until", fill_until)
        .withColumn("_period", F.explode(F.sequence(current_period, "_until")))
        .select(
            *keys,
            F.col("_period").alias(period_col),
            *(
                F.when(F.col("_period") == current_period, F.col(name))
                .otherwise(0)
                .alias(name)
                for name in measure_cols
            ),
        )
    )


def build_cohort_table(
    activity: DataFrame,
    member_col: str,
    period_col: str,
    amount_cols: Sequence[str] = (),
) -> DataFrame:
    """Group members into cohorts by their first integer period, tracked through the latest period in the data.

    Returns one row per `cohort` and `age` (in periods), with the `cohort_size`, the number of
    `active` members and the sums of `amount_cols`.
    """
    sums = [F.sum(name).alias(name) for name in amount_cols]
    # Pre-aggregate to one row per member and period so that very active members do not cause skew.
    member_periods = activity.groupBy(member_col, period_col).agg(
        F.lit(1).alias("present"), *sums
    )
    cohort_totals = (
        member_periods.withColumn(
            "cohort", F.min(period_col).over(Window.partitionBy(member_col))
        )
        .groupBy("cohort", period_col)
        .agg(F.sum("present").alias("active"), *sums)
    )
    filled = fill_missing_periods(
        cohort_totals,
        period_col,
        ["cohort"],
        last=F.max(period_col).over(Window.partitionBy()),
    )
    return filled.select(
        "cohort",
        (F.col(period_col) - F.col("cohort")).cast("int").alias("age"),
        F.first("active")
        .over(Window.partitionBy("cohort").orderBy(period_col))
        .alias("cohort_size"),
        "active",
        *amount_cols,
    )
