"""Skew-tolerant ordered window functions.

A standard window sorts all rows of a key in one task. `Ordering` first counts the rows per key and
uses a standard window for keys that are not hot. Rows with hot keys are range-partitioned into
slices by sort order. The window function runs within each slice, and its result is combined with
the carry-over from the other slices:

    by_visitor = Ordering.of(hits, ["visitor_id"], ["ts", "hit_id"])
    hits = by_visitor.scan(hits, previous_ts=previous("ts"), earlier_hits=sum_before(F.lit(1)))

The sliced rows are materialized to shared storage, so task retries see consistent data. The number
of slices depends on the shuffle partition count rather than the data, which bounds the broadcast size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, column
from tallyard.operators.skew import measure_key_skew, key_hash, get_split_count
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import materialize

ValueSelector = Callable[[Column, Column], Column]

# Approximate row limit per task. A task that deduplicates and then applies a window holds
# several copies of its rows, in hash tables and sort buffers.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function over the preceding or following rows, excluding the current row."""

    value: Column
    # (value, window): the window expression. Applied to the rows of a slice and to the slices of a key.
    over: Callable[[Column, WindowSpec], Column]
    # (value, sort key): the aggregate that reduces a slice to the single value that other slices need.
    summary: ValueSelector
    # (result within the slice, carry-over from the other slices): the row's final result.
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnOrName) -> WindowFunction:
    """Build a window function for the sum of the preceding rows, or 0 if there are none."""
    return WindowFunction(
        column(value),
        lambda value, window: F.sum(value).over(_preceding_frame(window)),
        lambda value, sort_key: F.sum(value),
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


def max_before(value: ColumnOrName) -> WindowFunction:
    """Build a window function for the maximum value in the preceding rows."""
    return WindowFunction(
        column(value),
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        lambda value, sort_key: F.max(value),
        F.greatest,
    )


def _nearest_non_null(
    value: ColumnOrName, selector: ValueSelector, backward: bool
) -> WindowFunction:
    return WindowFunction(
        column(value),
        lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda value, sort_key: selector(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
        backward,
    )


def last_before(value: ColumnOrName) -> WindowFunction:
    """Build a window function for the last non-null value in the preceding rows."""
    return _nearest_non_null(value, F.max_by, backward=False)


def first_after(value: ColumnOrName) -> WindowFunction:
    """Build a window function for the first non-null value in the following rows."""
    return _nearest_non_null(value, F.min_by, backward=True)


def _adjacent_value(
    value: ColumnOrName, shift: Callable[[Column], Column], selector: ValueSelector
) -> WindowFunction:
    # The struct distinguishes an adjacent row with a null value from a missing row.
    return WindowFunction(
        F.struct(column(value).alias("value")),
        lambda value, window: shift(value).over(window),
        selector,
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def previous(value: ColumnOrName) -> WindowFunction:
    """Build a window function for the value in the previous row (`lag`)."""
    return _adjacent_value(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> WindowFunction:
    """Build a window function for the value in the next row (`lead`)."""
    return _adjacent_value(value, F.lead, F.min_by)


class Ordering:
    """A window partitioned by `keys` and sorted by `order_by`, ascending with nulls first.

    Only exact duplicate rows may tie in the sort order.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        is_hot: Column | None,
        size: int = 0,
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self._is_hot = is_hot
        self._size = size
        self._slice = "_".join(["_slice", *keys, *order_by])

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Ordering:
        """Create an ordering, counting rows to detect hot keys. Without `keys`, all rows form one hot group.

        Hot key detection never affects results, so `df` may be a cheaper proxy for the DataFrame
        that will be scanned, such as the same table before deduplication.
        """
        if not keys:
            return cls(keys, order_by, F.lit(True))
        hot_hashes, size = measure_key_skew(df, keys)
        return cls(
            keys,
            order_by,
            key_hash(keys).isin(hot_hashes) if hot_hashes else None,
            size,
        )

    def reordered(self, order_by: Sequence[str]) -> Ordering:
        """Return an ordering with the same keys and a different sort order, without recounting the rows."""
        return Ordering(self.keys, order_by, self._is_hot, self._size)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Remove exact duplicate rows in preparation for `scan`.

        For regular keys this shares its shuffle with the scan. A hot key may consist of many
        duplicates of one row, which slicing cannot split, so they are dropped before the slices
        are materialized.
        """
        if self._is_hot is None:
            return self._by_key(df).distinct()
        regular_df = self._by_key(df.where(~self._is_hot)).distinct()
        return self._together(
            regular_df, materialize(self._sliced(df.where(self._is_hot)).distinct())
        )

    def scan(self, df: DataFrame, **funcs: WindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword.

        An underscore-prefixed helper column may also be added. Keeping it lets a subsequent
        scan reuse the slices and the shuffle of this one.
        """
        if self._is_hot is None:
            return self._scan_whole(df, funcs)
        regular_df, hot_df = self._apart(df)
        return self._together(
            self._scan_whole(regular_df, funcs), self._scan_slices(hot_df, funcs)
        )

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's slice number, which increases with the sort order and is always 0 for regular keys."""
        if self._is_hot is None:
            return df.withColumn(name, F.lit(0))
        regular_df, hot_df = self._apart(df)
        return regular_df.withColumn(name, F.lit(0)).unionByName(
            hot_df.withColumnRenamed(self._slice, name)
        )

    def _by_key(self, df: DataFrame) -> DataFrame:
        """Repartition by key, scaling the partition count with the row count to limit task size."""
        if self._size <= ROWS_PER_TASK:
            return df.repartition(*self.keys)
        # Set the count explicitly, or adaptive query execution would coalesce partitions by compressed size.
        num_partitions = max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(self._size / ROWS_PER_TASK),
        )
        return df.repartition(num_partitions, *self.keys)

    def _apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into regular-key rows and hot-key rows, the latter with their slice numbers."""
        if self._slice in df.columns:
            is_regular = F.col(self._slice).isNull()
            return df.where(is_regular).drop(self._slice), df.where(~is_regular)
        return df.where(~self._is_hot), materialize(
            self._sliced(df.where(self._is_hot))
        )

    def _together(self, regular_df: DataFrame, hot_df: DataFrame) -> DataFrame:
        # The optimizer infers that the slice is always null on one side and never on the other, so `_apart` is free.
        hot_df = hot_df.withColumn(self._slice, F.coalesce(self._slice, F.lit(0)))
        return regular_df.unionByName(hot_df, allowMissingColumns=True)

    def _sliced(self, hot_df: DataFrame) -> DataFrame:
        """Assign slice numbers, using pseudo-randomly sampled rows as range boundaries.

        A row's slice is the number of boundaries at or before it, found by an unrolled binary search.
        """
        num_boundaries = get_split_count(hot_df.sparkSession) - 1
        sort_key = [key_hash(self.keys), *map(F.col, self.order)]
        row_hash = F.xxhash64(*sort_key)
        samples = hot_df.groupBy(F.pmod(row_hash, F.lit(num_boundaries))).agg(
            _to_struct([F.min_by(field, row_hash) for field in sort_key]).alias("cut")
        )
        boundaries = samples.agg(F.sort_array(F.collect_list("cut"))).scalar()
        hot_df = hot_df.withColumns(
            {
                "_cuts": boundaries,
                "_position": _to_struct(sort_key),
                self._slice: F.lit(0),
            }
        )
        slice_idx = F.col(self._slice)
        for power in reversed(range(num_boundaries.bit_length())):
            reached_boundary = F.get("_cuts", slice_idx + (2**power - 1)) <= F.col(
                "_position"
            )
            hot_df = hot_df.withColumn(
                self._slice, slice_idx + F.when(reached_boundary, 2**power).otherwise(0)
            )
        return hot_df.drop("_cuts", "_position")

    def _scan_whole(self, df: DataFrame, funcs: dict[str, WindowFunction]) -> DataFrame:
        return df.withColumns(
            {
                name: func.combine(
                    func.over(func.value, _build_window(self.keys, self.order, func)),
                    F.lit(None),
                )
                for name, func in funcs.items()
            }
        )

    def _scan_slices(
        self, hot_df: DataFrame, funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        slice_keys = [*self.keys, self._slice]
        carry_df = self._carried(hot_df, funcs)
        local_cols = {
            f"_near_{name}": func.over(
                func.value, _build_window(slice_keys, self.order, func)
            )
            for name, func in funcs.items()
        }
        results = {
            name: func.combine(F.col(f"_near_{name}"), F.col(f"_far_{name}"))
            for name, func in funcs.items()
        }
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in slice_keys
        ]
        joined = hot_df.withColumns(local_cols).join(
            F.broadcast(carry_df), join_condition, "left"
        )
        return joined.withColumns(results).drop(*local_cols, *carry_df.columns)

    def _carried(
        self, hot_df: DataFrame, funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        """Return one row per slice of a hot key, with each function's carry-over from the key's other slices."""
        slice_keys = [*self.keys, self._slice]
        sort_key = F.struct(*self.order)
        summaries = hot_df.groupBy(*slice_keys).agg(
            *(
                func.summary(func.value, sort_key).alias(f"_own_{name}")
                for name, func in funcs.items()
            )
        )
        carry_cols = [
            func.over(
                F.col(f"_own_{name}"), _build_window(self.keys, [self._slice], func)
            ).alias(f"_far_{name}")
            for name, func in funcs.items()
        ]
        return materialize(
            summaries.select(
                *(F.col(name).alias(f"_of_{name}") for name in slice_keys), *carry_cols
            )
        )


def add_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add each row's 0-based index within its key as column `name`. `df` is read more than once."""
    return (
        Ordering.of(df, keys, order_by)
        .scan(df, **{name: sum_before(F.lit(1))})
        .select(*df.columns, name)
    )


def _to_struct(fields: Sequence[Column]) -> Column:
    return F.struct(*(field.alias(f"part_{i}") for i, field in enumerate(fields)))


def _build_window(
    keys: Sequence[str], order_by: Sequence[str], func: WindowFunction
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(map(F.desc, order_by) if func.backward else order_by)
    )
