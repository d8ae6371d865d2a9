"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash within two hops. This removes
a constant fraction of the nodes regardless of topology, so a chain of n nodes needs about log n
iterations, each on a smaller graph. Iterations use only aggregations and lookup joins, so neither
a hub's neighbours nor a component's members are ever collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.edges import (
    symmetrize_edges,
    relabel_by_min_node,
    replace_with_labels,
)
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize, make_rolling_materializer

LOOKUPS_PER_PLAN = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` (the smallest member ID) of every `node` connected to another node."""
    materialize_edges = make_rolling_materializer()
    merge_mappings = []
    edges = materialize_edges(_deduplicate_edges(edges))
    while not edges.isEmpty():
        merge_mappings.append(
            materialize(_find_merge_targets(edges, draw=len(merge_mappings)))
        )
        edges = materialize_edges(
            _deduplicate_edges(
                replace_with_labels(edges, merge_mappings[-1], "src", "dst")
            )
        )

    # Compose the mappings in reverse so that each lookup is no larger than the graph at that iteration.
    labels = edges.toDF("node", "component").limit(0)
    for iteration, mapping in reversed(list(enumerate(merge_mappings))):
        labels = replace_with_labels(mapping, labels, "component")
        if iteration % LOOKUPS_PER_PLAN == 0:
            labels = materialize(labels)
    return relabel_by_min_node(labels)


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add the component ID of each row's node as `label_col`. An isolated node forms its own component."""
    return replace_with_labels(
        df.withColumn(label_col, F.col(node_col)),
        connected_components(edges),
        label_col,
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.where(F.col("src") != F.col("dst"))
    return non_loop_edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _find_merge_targets(edges: DataFrame, draw: int) -> DataFrame:
    """Map each `node` to the `component` it merges into. A two-hop search contracts a whole hub at once."""

    def select_min_hash_node(neighbours: DataFrame, candidate_col: str) -> DataFrame:
        candidates = neighbours.select(
            "src", F.explode(F.array("src", candidate_col)).alias("leader")
        )
        return candidates.groupBy("src").agg(
            F.min_by("leader", F.xxhash64(F.lit(draw), "leader"))
        )

    adjacency = symmetrize_edges(edges)
    one_hop_targets = select_min_hash_node(adjacency, "dst").toDF("dst", "leader")
    return select_min_hash_node(
        lookup_join(adjacency, one_hop_targets, "dst"), "leader"
    ).toDF("node", "component")
