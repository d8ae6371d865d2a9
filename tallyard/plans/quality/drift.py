"""Distribution drift detection for the web hits feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import timestamp_ntz_lit, truncate_to_week
from tallyard.operators.quantiles import compute_exact_percentiles
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

TEXT_COLUMNS = ("hit_type", "device", "channel")
DECILES = {f"cut_{decile}": 10 * decile for decile in range(1, 10)}
# Additive smoothing for bin counts, which keeps the PSI finite when a bin is empty.
SMOOTHING = 0.5


def hits_drift_report(
    spark: SparkSession, data_dir: str, baseline_until: date = date(2024, 1, 29)
) -> DataFrame:
    """Compute each column's weekly population stability index (PSI) against hits received before `baseline_until`.

    String columns get one bin per value, and `load_ms` is binned by the baseline's deciles. Nulls
    get a separate bin. `new_bins` counts the week's bins that are absent from the baseline.
    """
    received_at = F.col("received_at")
    week = F.when(
        received_at >= timestamp_ntz_lit(baseline_until), truncate_to_week(received_at)
    ).alias("week_start")
    value_cols = [F.col(name).cast("string") for name in (*TEXT_COLUMNS, "load_ms")]
    hits = (
        load(spark, data_dir, "web_hits")
        .select("hit_id", week, *value_cols)
        .distinct()
        .drop("hit_id")
    )
    grouped = hits.unpivot("week_start", None, "column_name", "value").groupBy(
        "column_name", "week_start", "value"
    )
    bins = materialize(_bin_counts(materialize(grouped.count())))

    is_baseline = F.col("week_start").isNull()
    # Safe to collect: the number of weeks is bounded by the date range, not the data volume.
    weeks = bins.agg(F.collect_set("week_start")).scalar()
    baseline = bins.where(is_baseline).withColumn("weeks", weeks)
    paired_counts = materialize(
        baseline.select(
            "column_name",
            F.explode("weeks").alias("week_start"),
            "bin",
            F.col("hits").alias("base"),
        )
        .unionByName(bins.where(~is_baseline), allowMissingColumns=True)
        .groupBy("column_name", "week_start", "bin")
        .agg(
            *(
                F.zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in ("hits", "base")
            )
        )
    )
    group_keys = ["column_name", "week_start"]
    totals = paired_counts.groupBy(*group_keys).agg(
        F.sum("hits").alias("hit_count"),
        F.sum("base").alias("base_count"),
        F.count("*").alias("bins"),
    )
    actual = _smoothed_proportion("hits", "hit_count")
    expected = _smoothed_proportion("base", "base_count")
    return (
        paired_counts.join(
            F.broadcast(totals.where(F.col("base_count") > 0)), group_keys
        )
        .groupBy(*group_keys, "hit_count")
        .agg(
            F.count_if(F.col("base") == 0).alias("new_bins"),
            F.sum((actual - expected) * F.log(actual / expected)).alias("psi"),
        )
    )


def _bin_counts(value_counts: DataFrame) -> DataFrame:
    """Aggregate value counts into `hits` per column, week and `bin`. Baseline rows have a null `week_start`."""
    is_load_ms = F.col("column_name") == "load_ms"
    load_ms = F.col("value").try_cast("int")
    baseline = value_counts.where(is_load_ms & F.col("week_start").isNull()).withColumn(
        "value", load_ms
    )
    deciles = compute_exact_percentiles(
        baseline, "column_name", value="value", count="count", percents=DECILES
    ).first()
    bin_edges = F.lit([deciles[name] for name in DECILES] if deciles else []).cast(
        "array<int>"
    )
    load_ms_bin = F.when(
        load_ms.isNotNull(),
        F.size(F.filter(bin_edges, lambda edge: edge < load_ms)).cast("string"),
    )
    bin_col = F.when(is_load_ms, load_ms_bin).otherwise(F.col("value")).alias("bin")
    binned = value_counts.select("column_name", "week_start", bin_col, "count")
    return binned.groupBy("column_name", "week_start", "bin").agg(
        F.sum("count").alias("hits")
    )


def _smoothed_proportion(count_col: str, total_col: str) -> Column:
    return (F.col(count_col) + SMOOTHING) / (
        F.col(total_col) + SMOOTHING * F.col("bins")
    )
