"""Shared helpers for the graph operators. A graph is an edge list with `src` and `dst` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join


def symmetrize_edges(
    edges: DataFrame, src_col: str = "src", dst_col: str = "dst"
) -> DataFrame:
    """Return every edge in both directions, using a single pass over the input."""
    directions = F.array(
        F.struct(src_col, dst_col),
        F.struct(F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col)),
    )
    return edges.select(
        F.inline(directions),
        *(name for name in edges.columns if name not in (src_col, dst_col)),
    )


def replace_with_labels(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace values in `columns` using the two-column (old, new) mapping `labels`. Unmatched values are unchanged."""
    for name in columns:
        df = (
            lookup_join(df, labels.toDF(name, "_label"), name)
            .withColumn(name, F.coalesce("_label", name))
            .select(*df.columns)
        )
    return df


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Relabel each group in a (node, label) table with its smallest node ID."""
    node_col, label_col = labels.columns
    return replace_with_labels(
        labels, labels.groupBy(label_col).agg(F.min(node_col)), label_col
    )
