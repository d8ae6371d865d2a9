"""Nearest neighbour search over embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import finite_or_null
from tallyard.operators.neighbors import approximate_neighbors, exact_neighbors
from tallyard.sources.tables import load

OUTPUT_COLUMNS = ("vec_id", "neighbor_rank", "neighbor_id", "cosine")


def knn_exact(
    spark: SparkSession, data_dir: str, k: int = 5, width: int = 64
) -> DataFrame:
    """Find the exact `k` nearest neighbours of each valid embedding by cosine similarity."""
    return exact_neighbors(
        _filter_valid_embeddings(load(spark, data_dir, "embeddings"), width), k
    ).toDF(*OUTPUT_COLUMNS)


def knn_approx(
    spark: SparkSession, data_dir: str, k: int = 5, width: int = 64, recall: float = 0.7
) -> DataFrame:
    """Find `k` approximate nearest neighbours of each valid embedding, targeting the given `recall`."""
    return approximate_neighbors(
        _filter_valid_embeddings(load(spark, data_dir, "embeddings"), width),
        k,
        recall=recall,
    ).toDF(*OUTPUT_COLUMNS)


def _filter_valid_embeddings(embeddings: DataFrame, width: int) -> DataFrame:
    """Keep embeddings that are non-zero vectors of exactly `width` finite values."""
    vector = F.col("embedding")
    is_complete = (F.size(vector) == width) & (F.size(F.array_compact(vector)) == width)
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        embeddings.where(is_complete & (finite_or_null(max_abs) > 0))
        .select("vec_id", vector)
        .toDF("id", "vector")
    )
