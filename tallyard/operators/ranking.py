"""Top-N selection and deduplication by key. Each task prunes its rows before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, preserving its null values."""
    return get_top_n_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. For wide rows this takes about half the time of `dropDuplicates`."""
    return get_top_n_per_group(df, keys, keys, 1, "_rank").drop("_rank")


def get_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based rank in `rank_col`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows for each key by `order_by`, with a 1-based rank in `rank_col`."""

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)

    # Up to this threshold, Spark already applies the limit within each task before the shuffle.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return rank_and_limit(df, *keys)


def prune_top_n_candidates(
    df: DataFrame,
    key: str,
    score_col: str,
    n: int,
    margin: float,
    *,
    exact: str | None = None,
    tiebreak: str | None = None,
) -> DataFrame:
    """Drop rows whose finite score is more than `margin` below the `n`-th best for their key in the same batch.

    `get_top_n_per_group` sorts all rows of a task before discarding any, and spills on large inputs.
    This pre-filter processes one Arrow batch at a time, so it helps when rows are clustered by key.

    Where the `exact` column is false, the score is only an upper bound. Such a row is dropped if
    its bound is too low, but it never displaces another row. Of the rows tied at the cutoff, only
    the first `n` by the non-null `tiebreak` column are kept.
    """
    limit = max(n, 1)

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            scores = np.asarray(batch[score_col])
            group_sizes = np.bincount(group_ids)
            lower_bounds = np.where(batch[exact], scores, -np.inf) if exact else scores
            sorted_bounds = lower_bounds[np.lexsort((-lower_bounds, group_ids))]
            cutoff = sorted_bounds[
                group_sizes.cumsum() - group_sizes + np.minimum(group_sizes, limit) - 1
            ][group_ids]
            drop_mask = scores < cutoff - margin
            if tiebreak:
                tied = np.flatnonzero(
                    np.isfinite(lower_bounds) & (lower_bounds == cutoff)
                )
                tied = tied[
                    np.lexsort(
                        (
                            pc.rank(batch[tiebreak].take(tied)).to_numpy(),
                            group_ids[tied],
                        )
                    )
                ]
                # In this order, a row is over the limit if the row `limit` positions earlier has the same key.
                drop_mask[tied[limit:]] = (
                    group_ids[tied[limit:]] == group_ids[tied[:-limit]]
                )
            yield batch.filter(pa.array(~drop_mask))

    return df.mapInArrow(prune_batches, df.schema)
