"""Data-skipping filters for lookups on Parquet tables sorted by the lookup key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

MAX_RANGES = 128
# Sorted tables use small Parquet pages because a lookup reads a whole page for each range.
PAGE_ROWS = 500
PREFIX_LENGTHS = (*range(21), 26, 64)


def build_key_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a filter of at most `MAX_RANGES` ranges covering every non-null value of `key_col` in `keys_df`.

    Values are grouped into ranges by string prefix, using the longest prefix that stays within the limit.
    Small key sets thus become point lookups, and an outlier does not widen a dense range of recent IDs.
    """
    key_type = keys_df.schema[key_col].dataType
    key_str = F.col(key_col).cast("string")
    key_str = (
        F.lpad(key_str, 20, "0") if isinstance(key_type, IntegralType) else key_str
    )
    distinct_keys_df = keys_df.select(key_col).dropna().distinct()
    ranges_df = (
        distinct_keys_df.withColumn("length", F.explode(F.lit(list(PREFIX_LENGTHS))))
        .groupBy("length", F.left(key_str, F.col("length")))
        .agg(F.min(key_col).alias("low"), F.max(key_col).alias("high"))
    )
    # Shorter prefixes sort first and have the fewest ranges, so the limit retains the longest prefix that fits.
    candidates_df = ranges_df.orderBy("length", "low").limit(
        len(PREFIX_LENGTHS) * (MAX_RANGES + 1)
    )
    # Collect the bounds as hex-encoded strings to avoid SQL escaping and time zone conversion in Python.
    ranges_by_length = {}
    hex_bounds = [F.hex(F.col(bound).cast("string")) for bound in ("low", "high")]
    for length, *bounds in candidates_df.select("length", *hex_bounds).collect():
        ranges_by_length.setdefault(length, []).append(
            [
                f"CAST(STRING(X'{bound}') AS {key_type.simpleString()})"
                for bound in bounds
            ]
        )
    within_limit = list(
        takewhile(lambda ranges: len(ranges) <= MAX_RANGES, ranges_by_length.values())
    )
    return (
        F.expr(_build_range_predicate(f"`{key_col}`", within_limit[-1]))
        if within_limit
        else F.lit(False)
    )


def _build_range_predicate(key_col: str, ranges: Sequence[Sequence[str]]) -> str:
    """Build a SQL predicate from ascending ranges. A balanced tree keeps it shallow and skips most comparisons."""
    if len(ranges) == 1:
        return f"({key_col} >= {ranges[0][0]} AND {key_col} <= {ranges[0][1]})"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return f"(({key_col} >= {upper[0][0]} AND {_build_range_predicate(key_col, upper)}) OR {_build_range_predicate(key_col, lower)})"
