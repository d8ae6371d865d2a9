"""Weighted PageRank with a guaranteed relative error bound for every node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize, make_rolling_materializer

ITERATIONS_PER_CHECK = 6


def pagerank(
    edges: DataFrame, *, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the `in_weight`, `out_weight` and `score` of every `node` from edges with a positive `weight`.

    The score is the node's stationary probability in a random walk that follows an edge with
    probability `damping` and otherwise teleports to a random node. Dangling nodes always teleport.
    Each score has a relative error of at most `tolerance`.

    The scores are proportional to the solution of rank = 1 + damping * inflow(rank). If an iteration
    changes no rank by more than e, every rank has a relative error of at most e. A hub's rank is far
    too large to converge that quickly in absolute terms. However, any change in excess of e adds
    only excess / rank / (1 - damping) to the error bound.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges)
    endpoints = F.array(
        F.struct(
            F.col("dst").alias("node"),
            F.col("weight").alias("inward"),
            F.lit(0).alias("outward"),
        ),
        F.struct(
            F.col("src").alias("node"),
            F.lit(0).alias("inward"),
            F.col("weight").alias("outward"),
        ),
    )
    nodes = materialize(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("inward").alias("in_weight"), F.sum("outward").alias("out_weight"))
    )
    normalized_edges = lookup_join(
        edges, nodes.withColumnRenamed("node", "src"), "src"
    ).select(
        "src", "dst", (damping * F.col("weight") / F.col("out_weight")).alias("share")
    )
    # Self-loops with a null share retain nodes without incoming edges and expose each node's previous rank.
    self_loops = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    transitions = materialize(
        normalized_edges.unionByName(self_loops, allowMissingColumns=True)
    )

    # Normalizing by the total, which has the same relative error, can double a rank's error.
    max_error = tolerance / 2.1
    excess = (
        F.greatest(F.abs("change") - max_error / 2, F.lit(0.0))
        / F.col("rank")
        / (1 - damping)
    )
    ranks = nodes.select("node", F.lit(1.0).alias("rank"))
    best_error = float("inf")
    checkpoint = make_rolling_materializer()
    while True:
        for _ in range(ITERATIONS_PER_CHECK):
            ranks = _update_ranks(transitions, ranks)
        ranks = checkpoint(ranks)
        num_nodes, total_rank, total_change, error = ranks.agg(
            F.count("*"),
            F.sum("rank"),
            F.sum("change"),
            F.least(F.max(F.abs("change")), max_error / 2 + F.sum(excess)),
        ).first()
        if num_nodes == 0 or error < max_error:
            return nodes.join(
                ranks.select(
                    "node", (F.col("rank") / F.lit(total_rank)).alias("score")
                ),
                "node",
            )
        # The total rank converges slowest, so rescale it to its equilibrium while the error keeps improving.
        if error < best_error and total_change < num_nodes:
            ranks = ranks.withColumn(
                "rank",
                1 + (F.col("rank") - 1) * (num_nodes / (num_nodes - total_change)),
            )
        best_error = min(error, best_error)


def _update_ranks(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    inflow = F.coalesce(F.sum(F.col("rank") * F.col("share")), F.lit(0.0))
    old_rank = F.max(F.when(F.col("share").isNull(), F.col("rank")))
    return (
        lookup_join(
            transitions, ranks.select(F.col("node").alias("src"), "rank"), "src"
        )
        .groupBy(F.col("dst").alias("node"))
        .agg((1 + inflow).alias("rank"), (1 + inflow - old_rank).alias("change"))
    )
