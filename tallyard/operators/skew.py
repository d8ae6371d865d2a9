"""Data skew detection: find hot keys whose load is too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.session import get_hot_key_threshold, get_shuffle_partitions

# Splits are hash-partitioned, so several small splits per partition balance better than one large split.
SPLITS_PER_PARTITION = 4
MIN_SPLITS = 128


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits needed to spread work across all shuffle partitions."""
    return max(MIN_SPLITS, SPLITS_PER_PARTITION * get_shuffle_partitions(spark))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of key columns of any type, or a constant if there are no key columns."""
    return F.xxhash64(F.lit(0), *keys)


def find_hot_keys(key_loads: DataFrame) -> dict[Hashable, int]:
    """Map each hot `key`, whose `load` exceeds the average per shuffle partition, to its number of splits.

    There are always fewer hot keys than partitions, so the result size is bounded by the partition
    count rather than the data. It only affects how work is distributed, never the computed results.
    """
    return _find_hot_keys_and_total_load(key_loads)[0]


def measure_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[list[int], int]:
    """Return the `key_hash` of each key that is hot by row count, and the total row count."""
    hot_keys, total = _find_hot_keys_and_total_load(
        df.groupBy(key_hash(keys).alias("key")).agg(F.count("*").alias("load"))
    )
    return list(hot_keys), total


def _find_hot_keys_and_total_load(
    key_loads: DataFrame,
) -> tuple[dict[Hashable, int], int]:
    """Return the split count for each hot key (see `find_hot_keys`) and the total load."""
    spark = key_loads.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    top_loads = (
        key_loads.select(
            F.when(F.col("load") > get_hot_key_threshold(spark), F.col("key")).alias(
                "key"
            ),
            "load",
        )
        .rollup("key")
        .agg(F.sum("load").alias("load"))
        .orderBy(F.desc("load"))
        .take(num_partitions + 2)
    )
    # The two null-key rows are the grand total, which sorts first, and the subtotal of keys within the threshold.
    total = top_loads[0].load if top_loads else 0
    avg_load = total / num_partitions
    hot_keys = {
        key: math.ceil(SPLITS_PER_PARTITION * load / avg_load)
        for key, load in top_loads
        if key is not None and load > avg_load
    }
    return hot_keys, total
