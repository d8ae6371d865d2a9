"""Operators for hierarchies stored as unique `node` values, each with a `parent` that is null for a root.

Both operators use pointer doubling, so a chain of depth d takes log d iterations. They terminate
on any input, including missing parents and cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import make_rolling_materializer


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's `root`, `depth` and number of `descendants`, or nulls if no root is reachable.

    The intermediate state has one row per node, regardless of tree depth or width.
    """
    # Invariant: `above` is the ancestor exactly `stride` levels up, and `size` counts the node plus its
    # descendants fewer than `stride` levels down. Nodes with a depth below `stride` are already resolved.
    is_root = F.col("parent").isNull()
    is_pending = F.col("above").isNotNull()
    materialize_state = make_rolling_materializer()
    state = materialize_state(
        nodes.select(
            "node",
            F.col("parent").alias("above"),
            F.when(is_root, F.col("node")).alias("root"),
            F.when(is_root, 0).alias("depth"),
            F.lit(1).cast("long").alias("size"),
        )
    )
    stride, prev_pending_count = 1, None
    # Depths are contiguous, so if an iteration resolves no nodes, all remaining paths lead into cycles.
    while (pending_count := state.where(is_pending).count()) not in (
        0,
        prev_pending_count,
    ):
        ancestors = state.select(
            F.col("node").alias("via"),
            "above",
            "root",
            (F.col("depth") + stride).alias("depth"),
        )
        pending_nodes = state.where(is_pending).select(
            "node", F.col("above").alias("via"), "size"
        )
        descendant_counts = pending_nodes.groupBy(F.col("via").alias("node")).agg(
            F.sum("size").alias("deeper")
        )
        state = materialize_state(
            state.where(~is_pending)
            .unionByName(lookup_join(pending_nodes, ancestors, "via").drop("via"))
            .join(descendant_counts, "node", "left")
            .withColumn("size", F.col("size") + F.coalesce("deeper", F.lit(0)))
            .drop("deeper")
        )
        stride = stride * 2
        prev_pending_count = pending_count
    descendants = F.when(F.col("root").isNotNull(), F.col("size") - 1)
    return state.select("node", "root", "depth", descendants.alias("descendants"))


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` and known `ancestor` (including itself), with the shortest distance in `steps`.

    `is_root` indicates whether the ancestor is a root. The result has O(nodes * depth) rows, which
    suits a dimension such as a category tree; use `find_roots` for large forests.
    """
    self_paths = nodes.select(
        "node",
        F.col("node").alias("ancestor"),
        F.lit(0).alias("steps"),
        F.col("parent").alias("next"),
    )
    materialize_paths = make_rolling_materializer()
    paths, stride = materialize_paths(self_paths), 1
    while True:
        # Extend each path of `stride` nodes that has a next node with all paths starting at that node.
        frontier = paths.where(
            (F.col("steps") == stride - 1) & F.col("next").isNotNull()
        )
        if frontier.isEmpty():
            return paths.select(
                "node", "ancestor", "steps", F.col("next").isNull().alias("is_root")
            )
        suffixes = paths.withColumnRenamed("node", "via").withColumn(
            "steps", F.col("steps") + stride
        )
        extended = lookup_join(
            frontier.select("node", F.col("next").alias("via")),
            suffixes,
            "via",
            "inner",
        ).drop("via")
        shortest_paths = (
            paths.unionByName(extended)
            .groupBy("node", "ancestor", "next")
            .agg(F.min("steps").alias("steps"))
        )
        paths = materialize_paths(shortest_paths)
        stride = stride * 2
