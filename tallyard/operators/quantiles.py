"""Exact quantiles. Spark's `percentile` would hold all distinct values of a group in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.ordering import Ordering
from tallyard.sources.scratch import materialize


def compute_exact_percentiles(
    histogram: DataFrame,
    key: str,
    *,
    value: str,
    count: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles for each non-null `key`.

    A percentile is the value at rank ceil(percent / 100 * n) among the key's n non-null values.

    `histogram` holds the `count` of each key and `value`, and is read more than once. The result has
    one column for each name in `percents`. Hot keys are range-partitioned into slices, whose row
    counts determine which of them contain a target rank. Only those slices are sorted.
    """
    if not all(0 < percent <= 100 for percent in percents.values()):
        raise ValueError("a percent must be above 0 and at most 100")
    bins = histogram.where(F.col(value).isNotNull()).select(key, value, count)
    bins = Ordering.of(bins, [key], [value]).with_slice(bins, "_slice")
    offset = F.col("_below")
    num_rows = F.col("_rows")
    window = Window.partitionBy(key)

    def reaches_percentile(rank: Column, percent: int) -> Column:
        return rank * 100 >= F.col("_size") * percent

    in_slice = F.array(
        *(
            reaches_percentile(offset + num_rows, percent)
            & ~reaches_percentile(offset, percent)
            for percent in percents.values()
        )
    )
    target_slices = materialize(
        bins.groupBy(key, "_slice")
        .agg(F.sum(count).alias("_rows"))
        .withColumns(
            {
                "_size": F.sum(num_rows).over(window),
                "_below": F.sum(num_rows).over(window.orderBy("_slice")) - num_rows,
            }
        )
        .where(F.array_contains(in_slice, True))
    )
    percentile_cols = [
        F.min(F.when(reaches_percentile(F.col("_place"), percent), F.col(value))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return (
        bins.join(target_slices, [key, "_slice"])
        .withColumn(
            "_place",
            offset
            + F.sum(count).over(Window.partitionBy(key, "_slice").orderBy(value)),
        )
        .groupBy(key)
        .agg(*percentile_cols)
    )
