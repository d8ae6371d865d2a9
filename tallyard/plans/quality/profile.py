"""Column profiling for any table. Each profile scans the table once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tallyard.functions.numbers import finite_or_null, total
from tallyard.functions.times import timestamp_to_ntz
from tallyard.operators.quantiles import compute_exact_percentiles
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import create_local_df, load

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}
TIMESTAMP_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")
MAX_EXACT_DOUBLE_INT = 2**53

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# Pre-merge the per-partition sketches in this many groups so that one task does not merge them all.
MERGE_GROUPS = 256


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Compute exact null counts, distinct counts, min/max and quartiles for every column of a table."""
    return profile_columns(load(spark, data_dir, table))


def column_profile_approx(
    spark: SparkSession, data_dir: str, table: str = "web_hits"
) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column without shuffling the table's rows."""
    return profile_columns_approx(load(spark, data_dir, table))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column, with min/max and quartiles for numeric types and string min/max for others.

    NaN and infinite values count as null. All statistics come from a single histogram of all columns.
    """
    fields = df.schema.fields
    entries = [_to_histogram_entry(index, field) for index, field in enumerate(fields)]
    histogram = materialize(
        df.select(F.inline(F.array(*entries)))
        .groupBy("place", "number", "text", "time")
        .count()
    )
    is_number = F.col("number").isNotNull()
    has_value = is_number | F.col("text").isNotNull() | F.col("time").isNotNull()

    def aggregate_as_string(agg_func: Callable[[str], Column]) -> Column:
        return F.coalesce(
            agg_func("text"),
            F.left(agg_func("time").cast("string"), F.lit(TIMESTAMP_SECONDS_LENGTH)),
        )

    stats = histogram.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        total("count", where=~has_value).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    text_stats = (
        histogram.where(~is_number)
        .groupBy("place")
        .agg(
            aggregate_as_string(F.min).alias("min_text"),
            aggregate_as_string(F.max).alias("max_text"),
        )
    )
    quartiles = compute_exact_percentiles(
        histogram, "place", value="number", count="count", percents=QUARTILES
    )
    column_names = create_local_df(
        df.sparkSession, enumerate(df.columns), "place int, column_name string"
    )
    return (
        column_names.join(stats, "place", "left")
        .join(quartiles, "place", "left")
        .join(text_stats, "place", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("place")
    )


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Return one row per column, with the distinct count estimated from a HyperLogLog sketch."""
    partial_aggs = [F.count("*").alias("rows")]
    final_aggs = []
    for index, field in enumerate(df.schema.fields):
        value = _to_comparable(field)
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        partial_aggs += [
            F.count(value).alias(f"filled_{index}"),
            F.hll_sketch_agg(hashed, SKETCH_BITS).alias(f"sketch_{index}"),
        ]
        estimate = F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{index}"))
        final_aggs.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                total("rows").alias("row_count"),
                (total("rows") - total(f"filled_{index}")).alias("null_count"),
                F.least(estimate, total(f"filled_{index}")).alias("distinct_estimate"),
            )
        )
    partial_stats = df.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(*partial_aggs)
    return partial_stats.agg(F.array(*final_aggs).alias("columns")).select(
        F.inline("columns")
    )


def _to_comparable(field: StructField) -> Column:
    """Return the field's column, serializing nested types to JSON."""
    value = F.col("`" + field.name.replace("`", "``") + "`")
    is_nested = isinstance(
        field.dataType, (ArrayType, MapType, StructType, VariantType)
    )
    return F.to_json(value) if is_nested else value


def _to_histogram_entry(index: int, field: StructField) -> Column:
    """Wrap a value in a struct with `number`, `text` and `time` fields so that all columns share one schema."""
    value = _to_comparable(field)
    data_type = field.dataType
    number = text = time = F.lit(None)
    if isinstance(data_type, NumericType):
        number = finite_or_null(value.cast("double"))
        # Also keep the string form so that values that lose precision as doubles stay distinct.
        if isinstance(data_type, DecimalType):
            text = value
        elif isinstance(data_type, LongType):
            text = F.when(F.abs(number) >= MAX_EXACT_DOUBLE_INT, value)
    elif isinstance(data_type, TimestampNTZType):
        time = value
    elif isinstance(data_type, TimestampType):
        time = timestamp_to_ntz(value)
    else:
        text = value
    return F.struct(
        F.lit(index).alias("place"),
        number.cast("double").alias("number"),
        text.cast("string").alias("text"),
        time.cast("timestamp_ntz").alias("time"),
    )
