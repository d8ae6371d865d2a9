"""Sharding by minimax contiguous partitioning, using only DataFrame functions.

Identical texts form an atomic group, and groups are sorted by digest. A binary search finds the
minimum capacity at which a greedy pass fits them into the shards, which determines the shard boundaries.

The search runs on a histogram of total size per key range instead of on individual groups. It
initially assumes that a range can be split anywhere, which can only underestimate the capacity. Spark
then refines only the ranges that contain a boundary, and the search repeats. Once all boundaries fall
between groups, the capacity is both feasible and a lower bound. The histogram grows with the number
of shards and the logarithm of the number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.columns import unique_column_name, sanitized_text
from tallyard.operators.skew import get_split_count
from tallyard.sources.scratch import materialize

KEY_DIGITS = 32
# A key range is refined by SPLIT_DIGITS more hex digits, or into individual groups if it has at most LISTED_GROUPS.
SPLIT_DIGITS, LISTED_GROUPS = 2, 1024


class _KeyRange(NamedTuple):
    """The total size and count of the groups whose keys start with `prefix`."""

    prefix: str
    size: int
    groups: int


@dataclass(frozen=True)
class ShardPlan:
    """The size of the largest shard, and the inclusive lower key bound of each shard after the first."""

    capacity: int
    first_keys: list[str]

    def shard_of(self, key: Column) -> Column:
        bounds = F.lit(self.first_keys).cast("array<string>")
        return F.size(F.filter(bounds, lambda bound: bound <= key))


def text_size() -> Column:
    """Return a row's contribution to its shard size: the UTF-8 bytes of its text plus one for the separator."""
    return F.octet_length(sanitized_text()).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add zero-based `shard` and `slot` (position in the shard) columns, minimizing the size of the largest shard.

    Identical texts share a shard; null text is treated as empty. Slots are consecutive and follow a
    deterministic pseudo-random order, which spreads out duplicates and lets multiple tasks number one
    shard, even if a single group fills it. Rows with the same id and text get adjacent slots. If there
    are too few groups, trailing shards are empty. All rows and columns are preserved, but an existing
    `shard` or `slot` is overwritten. Texts are never truncated, and empty input produces an empty result.
    """
    key_col, hash_col, bucket_col, offset_col = (
        unique_column_name(docs, name) for name in ("_key", "_draw", "_lane", "_before")
    )
    bucket_bits = max(
        get_split_count(docs.sparkSession) // max(shards, 1), 1
    ).bit_length()
    keyed_docs = (
        docs.withColumn(
            key_col, F.substring(F.sha2(sanitized_text(), 256), 1, KEY_DIGITS)
        )
        .withColumn(hash_col, F.xxhash64("doc_id", key_col))
        .withColumn(bucket_col, F.shiftright(hash_col, 64 - bucket_bits))
    )
    sizes = materialize(
        keyed_docs.select(
            F.col(key_col).alias("key"), bucket_col, text_size().alias("size")
        )
    )
    plan = plan_shards(
        materialize(sizes.groupBy("key").agg(F.sum("size").alias("size"))), shards
    )

    # One row per shard and bucket, so this table's size is bounded by the session's partition count.
    preceding_buckets = (
        Window.partitionBy("shard")
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sizes.groupBy(plan.shard_of(F.col("key")).alias("shard"), bucket_col)
        .count()
        .select(
            "shard",
            bucket_col,
            F.zeroifnull(F.sum("count").over(preceding_buckets)).alias(offset_col),
        )
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("shard", bucket_col).orderBy(hash_col, "doc_id", key_col)
        )
        - 1
    )
    return (
        keyed_docs.withColumn("shard", plan.shard_of(F.col(key_col)))
        .withColumn("slot", index_in_bucket)
        .join(F.broadcast(offsets), ["shard", bucket_col], "left")
        .withColumn("slot", F.col(offset_col) + F.col("slot"))
        .drop(key_col, hash_col, bucket_col, offset_col)
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int) -> None:
    """Write the rows to a new directory as Parquet, partitioned by `shard`, with consecutive sorted slots per file."""
    sorted_docs = materialize(assign_shards(docs, shards)).orderBy("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def plan_shards(groups: DataFrame, shards: int) -> ShardPlan:
    """Compute optimal shard boundaries in key order for groups with a unique hex `key` and a positive `size`."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key_ranges = _aggregate_by_prefix(groups, F.substring("key", 1, SPLIT_DIGITS))
    while True:
        histogram = _KeyHistogram(key_ranges)
        capacity = histogram.smallest_capacity(shards)
        ends = histogram.cuts(capacity, shards)
        if not histogram.guessed:
            return ShardPlan(
                capacity,
                [
                    histogram.key_at(end)
                    for end in sorted(set(ends) - {0, histogram.total})
                ],
            )
        key_ranges = key_ranges - histogram.guessed | _aggregate_by_prefix(
            groups, _refine_prefix(histogram.guessed)
        )


class _KeyHistogram:
    """A histogram of group sizes over sorted key ranges. Offsets are cumulative sizes."""

    def __init__(self, key_ranges: Iterable[_KeyRange]):
        self._stretches = sorted(key_ranges)
        self._starts = [0, *accumulate(key_range.size for key_range in self._stretches)]
        self.total = self._starts[-1]
        self.guessed: set[_KeyRange] = set()

    def smallest_capacity(self, shards: int) -> int:
        return bisect_left(
            range(self.total),
            True,
            key=lambda size: self._greedy_ends(size, shards)[-1] == self.total,
        )

    def cuts(self, capacity: int, shards: int) -> list[int]:
        """Return each shard's end offset, and record in `guessed` the key ranges that still need refining.

        Greedy packing leaves all spare capacity in the last shards, which stay empty if one group is very large.
        Each boundary is therefore moved back towards an even split, as far as the capacity allows.
        """
        self.guessed = set()
        ends = self._greedy_ends(capacity, shards)
        for shard in range(shards - 1, 0, -1):
            start = self._boundary(
                ends[shard] - ends[shard] // (shard + 1), upwards=True
            )
            if start == ends[shard]:
                start = self._boundary(max(start - 1, 0))
            ends[shard - 1] = min(ends[shard - 1], start)
        return ends

    def key_at(self, offset: int) -> str:
        return self._stretches[bisect_left(self._starts, offset)].prefix

    def _greedy_ends(self, capacity: int, shards: int) -> list[int]:
        ends = [0]
        for _ in range(shards):
            ends.append(self._boundary(min(ends[-1] + capacity, self.total)))
        return ends[1:]

    def _boundary(self, offset: int, upwards: bool = False) -> int:
        """Round `offset` down or up to a group boundary. Inside a multi-group range, keep it and flag the range."""
        index = bisect_right(self._starts, offset) - 1
        if self._starts[index] == offset:
            return offset
        if self._stretches[index].groups > 1:
            self.guessed.add(self._stretches[index])
            return offset
        return self._starts[index + upwards]


def _refine_prefix(key_ranges: Iterable[_KeyRange]) -> Column:
    """Return the longer sub-range prefix for keys within `key_ranges`, and null for all other keys."""
    prefixes_by_length = defaultdict(list)
    for prefix, _, n_groups in key_ranges:
        prefixes_by_length[
            len(prefix),
            KEY_DIGITS if n_groups <= LISTED_GROUPS else len(prefix) + SPLIT_DIGITS,
        ].append(prefix)
    return F.coalesce(
        *(
            F.when(
                F.substring("key", 1, length).isin(prefixes),
                F.substring("key", 1, refined_length),
            )
            for (length, refined_length), prefixes in prefixes_by_length.items()
        )
    )


def _aggregate_by_prefix(groups: DataFrame, prefix: Column) -> set[_KeyRange]:
    totals = (
        groups.where(prefix.isNotNull())
        .groupBy(prefix)
        .agg(F.sum("size"), F.count("*"))
    )
    return {_KeyRange(*row) for row in totals.collect()}
