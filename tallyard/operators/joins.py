"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import find_hot_keys, key_hash
from tallyard.session import get_shuffle_partitions
from tallyard.sources.tables import create_local_df


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_table` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits the
    skewed partitions of `df`. Splitting requires that both sides come directly from a shuffle and that
    no downstream step relies on the join's partitioning. `greatest(key, key)` ensures both: it equals
    the key but is opaque to the optimizer. A session with over 2,000 shuffle partitions also needs
    `spark.shuffle.accurateBlockSkewedFactor`, as in `session.DEFAULT_SETTINGS`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: F.greatest(key, key) for key in keys}
    return df.join(lookup_table.withColumns(opaque_keys), keys, how).withColumns(
        opaque_keys
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting any hot keys.

    The cost of a key is the product of its two row counts, which Spark's size-based skew
    handling cannot detect. For hot keys, the larger side is split across salt buckets and the
    smaller side is replicated to each. Both inputs are read twice, so they should be cheap to compute.
    """
    spark = left.sparkSession
    key_hashes = left.select(
        key_hash(keys).alias("hash"), F.lit(True).alias("is_left")
    ).unionByName(
        right.select(key_hash(keys).alias("hash"), F.lit(False).alias("is_left"))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    hot_keys = find_hot_keys(
        key_hashes.groupBy("hash").agg(
            F.struct("hash", (left_count >= right_count).alias("split_left")).alias(
                "key"
            ),
            (left_count.cast("double") * right_count).alias("load"),
        )
    )
    if not hot_keys:
        return left.join(right, list(keys))
    salt_counts = create_local_df(
        spark,
        [
            (key.hash, *((num_salts, 1) if key.split_left else (1, num_salts)))
            for key, num_salts in hot_keys.items()
        ],
        "_hash long, _left_lanes int, _right_lanes int",
    )
    salted_keys = [*keys, "_left_lane", "_right_lane"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(F.broadcast(salt_counts), key_hash(keys) == F.col("_hash"), "left")
            .fillna(1, ["_left_lanes", "_right_lanes"])
            .select(
                *df.columns,
                F.pmod(F.hash(*df.columns), f"_{side}_lanes").alias(f"_{side}_lane"),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"_{other_side}_lanes") - 1)
                ).alias(f"_{other_side}_lane"),
            )
            .repartition(get_shuffle_partitions(spark), *salted_keys)
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), salted_keys
    )
    return joined.drop("_left_lane", "_right_lane")
