"""Modularity-based community detection: the Louvain method (Blondel et al., 2008) with synchronous updates.

In each sweep, every node finds the neighbouring community with the highest modularity gain.
Unconstrained synchronous moves would mostly swap nodes between communities, so a node moves only if
the target is larger than its own community. After a few sweeps, each community is contracted to one
node and the process repeats on the smaller graph. The algorithm is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.operators.edges import (
    symmetrize_edges,
    relabel_by_min_node,
    replace_with_labels,
)
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize, make_rolling_materializer

SWEEPS_PER_LEVEL = 2


def modularity_communities(edges: DataFrame, *, min_gain: float = 0.02) -> DataFrame:
    """Return each `node` with its `volume` (weighted degree) and `community` (the smallest member ID).

    `edges` must list each undirected edge once, with an integer `weight`. Communities grow only
    along edges. Iteration stops at the first level that improves modularity by less than `min_gain`.
    """
    adjacency = symmetrize_edges(materialize(edges))
    members = materialize(_init_singleton_communities(adjacency))
    total_volume = members.agg(F.sum("volume")).first()[0]
    if not total_volume:
        return members
    # Add zero-weight self-loops so that a node's current community is always a candidate.
    adjacency = adjacency.unionByName(
        members.select("node", "node", F.lit(0)).toDF("src", "dst", "weight")
    )
    assignments = members
    best_modularity = -1.0
    materialize_adjacency = make_rolling_materializer()
    while True:
        # Use one materializer per level, because each level's last sweep is read again at the end.
        materialize_sweep = make_rolling_materializer()
        for _ in range(SWEEPS_PER_LEVEL):
            assignments = materialize_sweep(
                _reassign_communities(adjacency, assignments, total_volume)
            )
        labels = assignments.select("node", "community")
        contracted = replace_with_labels(adjacency, labels, "src", "dst")
        adjacency = materialize_adjacency(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        modularity = _compute_modularity(adjacency, total_volume)
        if modularity > best_modularity:
            members = replace_with_labels(members, labels, "community")
        if modularity < best_modularity + min_gain:
            members = materialize(members)
            return members.drop("community").join(
                relabel_by_min_node(members.select("node", "community")), "node"
            )
        assignments = _init_singleton_communities(adjacency)
        best_modularity = modularity


def _init_singleton_communities(adjacency: DataFrame) -> DataFrame:
    nodes = adjacency.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("volume")
    )
    return nodes.withColumn("community", F.col("node"))


def _reassign_communities(
    adjacency: DataFrame, assignments: DataFrame, total_volume: int
) -> DataFrame:
    is_self_loop = F.col("src") == F.col("dst")
    candidates = (
        lookup_join(
            adjacency,
            assignments.select(F.col("node").alias("dst"), "community"),
            "dst",
        )
        .groupBy(F.col("src").alias("node"), "community")
        .agg(
            total("weight", where=~is_self_loop).alias("tie"),
            F.bool_or(is_self_loop).alias("is_own"),
        )
    )
    sizes = assignments.groupBy("community").agg(F.sum("volume").alias("size"))
    volume_excluding_node = F.col("size") - F.when(
        F.col("is_own"), F.col("volume")
    ).otherwise(0)
    gain = F.col("tie") - F.col("volume") * (volume_excluding_node / total_volume)
    sort_key = F.struct("size", "community")
    best_community = F.max_by(sort_key, F.struct(gain, "is_own", sort_key))
    current_community = F.max(F.when(F.col("is_own"), sort_key))
    return (
        lookup_join(
            lookup_join(candidates, sizes, "community"),
            assignments.select("node", "volume"),
            "node",
        )
        .groupBy("node", "volume")
        .agg(
            F.greatest(best_community, current_community)["community"].alias(
                "community"
            )
        )
    )


def _compute_modularity(adjacency: DataFrame, total_volume: int) -> float:
    """Compute the modularity of a graph in which each community has been contracted to one node."""
    internal_weight = total("weight", where=F.col("src") == F.col("dst"))
    terms = adjacency.groupBy("src").agg(
        (internal_weight / total_volume - (F.sum("weight") / total_volume) ** 2).alias(
            "term"
        )
    )
    return terms.agg(
        F.sum(F.col("term").cast("decimal(28,18)")).cast("double")
    ).first()[0]
