"""Cosine nearest-neighbour search over rows with a unique `id` and a finite, non-zero `vector`.

Exact search partitions the vectors into cells around k-means centroids and probes every cell that
a distance bound cannot prune. Approximate search uses locality-sensitive hashing (LSH) and compares
only vectors that share a bucket in at least one hash table. Both shuffle queries and candidates into
tiles of bounded size, which are scored by matrix multiplication. Query vectors are deduplicated.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import get_top_n_per_group
from tallyard.operators.skew import get_split_count
from tallyard.operators.spherical_hash import SphericalHash
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import materialize

# Caps the number of centroids, the only vectors that are collected or broadcast. Larger cells get more tiles.
MAX_CELLS = 8192
# Expected number of rows on each side of a tile (queries and candidates). It scales with the data
# between these limits, because a vector is shuffled once for each tile it belongs to.
TILE_ROWS, MAX_TILE_ROWS = 2048, 65_536
# Cells are assigned round-robin to this many regions. A query is shuffled per region rather than per cell.
REGIONS = 8
# Cap on the expected number of vector components on each side of a region tile. Below this cap,
# a vector is shuffled at most about 2 * REGIONS times, regardless of the dataset size.
MAX_REGION_TILE_VALUES = 2**23
# Number of cosine similarities computed at once, which bounds task memory.
MAX_COSINES_PER_BATCH = 2**20
KMEANS_ITERATIONS = 2
# Centroid sums use fixed-point integers at this scale, so that they do not depend on row order.
FIXED_POINT_SCALE = 2**20
# Similarities equal to this many decimal places are ties, which are broken by lowest id.
DECIMALS = 9
NEIGHBOR_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbor": pa.int64(), "cosine": pa.float64()}
)

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def exact_neighbors(
    rows: DataFrame, k: int, *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the `k` nearest neighbours of each `id` as `rank` (1-based), `neighbor` and `cosine`.

    A query's own cell is searched first. Another cell is probed only if its boundary is no
    further away than the k-th neighbour found so far. The benefit of pruning depends on how
    clustered the vectors are; on uniformly distributed data, exact search is inherently quadratic.
    """
    index = _VectorIndex(rows, k, tile_rows)
    index.divide(index.size // tile_rows + 1)
    own_cell_matches = materialize(index.search(index.queries))
    if index.cells == 1:
        return index.answer(own_cell_matches)
    min_cosine = F.when(F.count("*") > k, F.min("cosine")).otherwise(-1.0)
    radii = own_cell_matches.groupBy("id").agg(
        F.sqrt(2 - 2 * min_cosine + 10.0 ** (1 - DECIMALS)).alias("reach")
    )
    return index.answer(
        own_cell_matches.unionByName(
            index.search_abroad(index.queries.join(radii, "id"))
        )
    )


def approximate_neighbors(
    rows: DataFrame, k: int, *, recall: float = 0.7, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Approximate `exact_neighbors` using LSH, with a target recall of `recall`.

    Each table hashes the vectors into tile-sized buckets. Tables are added until a pair as similar
    as the median neighbour found so far would collide with probability `recall`. True neighbours
    are at least that similar, and close ones need only one or two tables.
    """
    index = _VectorIndex(rows, k, tile_rows)
    hasher = SphericalHash.with_buckets(math.ceil(1.25 * index.size / index.tile_rows))
    matches = None
    tables_searched = 0
    tables_needed = 1
    while tables_searched < tables_needed:
        tables = range(
            tables_searched,
            min(tables_needed, max(2 * tables_searched, 1) + tables_searched),
        )
        hashed = index.hashed(hasher, tables)
        new_matches = index.search(
            hashed.where(F.col("copy") == 1).drop("copy"), hashed
        )
        matches = materialize(
            new_matches
            if matches is None
            else index.best(matches.unionByName(new_matches))
        )
        non_self_matches = matches.where(F.col("id") != F.col("neighbor"))
        median = non_self_matches.agg(F.median(F.round("cosine", 2))).first()[0]
        tables_searched = tables.stop
        tables_needed = hasher.tables_for(median or 0.0, recall)
    return index.answer(matches).withColumn("cosine", F.round("cosine", DECIMALS))


class _VectorIndex:
    """An index of candidate vectors, partitioned into cells, with excess duplicates removed."""

    def __init__(self, rows: DataFrame, k: int, tile_rows: int):
        self._rows, self._k = rows, k
        # Among duplicate vectors, only the k + 1 lowest ids can be returned as neighbours.
        candidates = get_top_n_per_group(rows, ["vector"], ["id"], k + 1, "copy")
        self._candidates = materialize(candidates.withColumn("cell", F.lit(0)))
        self.size = self._candidates.count()
        self.cells = 1
        self.tile_rows = max(
            tile_rows,
            min(MAX_TILE_ROWS, self.size // get_split_count(rows.sparkSession)),
        )

    @property
    def queries(self) -> DataFrame:
        """One `id` for each distinct `vector`, with its `cell`."""
        return self._candidates.where(F.col("copy") == 1).drop("copy")

    def divide(self, num_cells: int) -> None:
        """Train up to `num_cells` centroids and assign each candidate to the nearest one."""
        if num_cells <= 1:
            return
        centroids = _train_centroids(self._candidates, min(num_cells, MAX_CELLS))
        self.cells = len(centroids)
        self._centres = centroids_bc = self._rows.sparkSession.sparkContext.broadcast(
            centroids
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, centroids_bc.value):
                nearest = (
                    _normalize_vectors(batch["vector"]) @ centroids_bc.value.T
                ).argmax(axis=1)
                yield batch.append_column("cell", pa.array(nearest, pa.int32()))

        self._candidates = materialize(
            self._candidates.drop("cell").mapInArrow(
                assign_cells, self._candidates.schema
            )
        )

    def hashed(self, hasher: SphericalHash, tables: range) -> DataFrame:
        """Return one row per candidate and hash table, with the hash bucket in `cell`."""

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _normalize_vectors(batch["vector"])
                for table in tables:
                    yield batch.append_column(
                        "cell", pa.array(hasher.buckets(vectors, table))
                    )

        unassigned = self._candidates.drop("cell")
        return unassigned.mapInArrow(
            assign_buckets,
            unassigned.withColumn("cell", F.lit(None).cast("long")).schema,
        )

    def search_abroad(self, queries: DataFrame) -> DataFrame:
        """Return each query's top k + 1 candidates from other cells within its search radius, `reach`."""
        centroids_bc, top_n = self._centres, self._k + 1

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, centroids_bc.value):
                yield _assign_probe_regions(batch, centroids_bc.value)

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_region(queries, candidates, centroids_bc.value, top_n)

        schema = queries.withColumn("regions", F.lit(None).cast("array<int>")).schema
        query_regions = materialize(queries.mapInArrow(assign_regions, schema))
        routed_queries = query_regions.select(
            *queries.columns, F.explode("regions").alias("region")
        )
        candidates = self._candidates.withColumn("region", F.col("cell") % REGIONS)
        max_rows = MAX_REGION_TILE_VALUES // centroids_bc.value.shape[1]
        tile_rows = min(
            max_rows, max(self.tile_rows, math.ceil(1.25 * self.size / REGIONS))
        )
        return self._search_tiles(
            routed_queries, candidates, "region", tile_rows, score_tile
        )

    def search(
        self, routed_queries: DataFrame, candidates: DataFrame | None = None
    ) -> DataFrame:
        """Return each query's top k + 1 candidates, including itself, from its assigned cells."""
        top_n = self._k + 1

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_tile(queries, candidates, top_n)

        candidates = self._candidates if candidates is None else candidates
        return self._search_tiles(
            routed_queries, candidates, "cell", self.tile_rows, score_tile
        )

    def _search_tiles(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        key: str,
        tile_rows: int,
        score_tile: Callable[..., pa.Table],
    ) -> DataFrame:
        """Return the top matches from tiles that cover each query-candidate pair sharing a `key` exactly once."""
        tile_keys = [key, "query_lane", "candidate_lane"]
        num_partitions = get_shuffle_partitions(queries.sparkSession)

        def count_salts(rows: DataFrame, side: str) -> DataFrame:
            return rows.groupBy(key).agg(
                F.ceil(F.count("*") / tile_rows).alias(f"{side}_lanes")
            )

        salt_counts = materialize(
            count_salts(queries, "query").join(
                count_salts(candidates, "candidate"), key
            )
        )

        def group_by_tile(rows: DataFrame, side: str, other: str):
            own_salt = F.pmod(F.xxhash64("id"), f"{side}_lanes").alias(f"{side}_lane")
            other_salts = F.explode(
                F.sequence(F.lit(0), F.col(f"{other}_lanes") - 1)
            ).alias(f"{other}_lane")
            salted = lookup_join(rows, salt_counts, key, "inner").select(
                *rows.columns, own_salt, other_salts
            )
            # Both sides share a lineage, so re-alias the columns to avoid ambiguity in the cogroup.
            return (
                salted.toDF(*salted.columns)
                .repartition(num_partitions, *tile_keys)
                .groupBy(*tile_keys)
            )

        tiles = group_by_tile(queries, "query", "candidate").cogroup(
            group_by_tile(candidates, "candidate", "query")
        )
        return self.best(
            tiles.applyInArrow(score_tile, from_arrow_schema(NEIGHBOR_SCHEMA))
        )

    def best(self, matches: DataFrame) -> DataFrame:
        """Deduplicate the matches and keep the top k + 1 for each query."""
        return _rank_neighbors(
            matches.repartition("id").dropDuplicates(["id", "neighbor"]), self._k + 1
        ).drop("rank")

    def answer(self, matches: DataFrame) -> DataFrame:
        """Join each query's matches back to all rows with its vector and keep the top k, excluding self-matches."""
        row_queries = lookup_join(
            self._rows,
            self.queries.select("vector", F.col("id").alias("query")),
            "vector",
        )
        pairs = lookup_join(
            row_queries.drop("vector"),
            matches.withColumnRenamed("id", "query"),
            "query",
            "inner",
        )
        non_self_matches = pairs.where(F.col("id") != F.col("neighbor"))
        return _rank_neighbors(non_self_matches, self._k).select(
            "id", "rank", "neighbor", "cosine"
        )


def _rank_neighbors(pairs: DataFrame, top_n: int) -> DataFrame:
    return get_top_n_per_group(
        pairs, ["id"], [F.round("cosine", DECIMALS).desc(), "neighbor"], top_n, "rank"
    )


def _train_centroids(rows: DataFrame, num_cells: int) -> np.ndarray:
    """Train unit-length centroids with a few iterations of spherical k-means, seeded from pseudo-random rows."""
    row_hash = F.xxhash64("vector")
    seeds = rows.groupBy(F.pmod(row_hash, F.lit(num_cells)).alias("cell")).agg(
        F.min_by("vector", row_hash).alias("centre")
    )
    centroids = _normalize_vectors(seeds.toArrow().sort_by("cell")["centre"])
    for _ in range(KMEANS_ITERATIONS):
        centroids = _update_centroids(rows, centroids)
    return centroids


def _update_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = rows.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids_bc.value.shape, np.int64)
        for batch in _split_batches(batches, centroids_bc.value):
            vectors = _normalize_vectors(batch["vector"])
            np.add.at(
                sums,
                (vectors @ centroids_bc.value.T).argmax(axis=1),
                np.rint(vectors * FIXED_POINT_SCALE).astype(np.int64),
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": flat_indices, "sum": sums.flat[flat_indices]})

    partial_sums = rows.select("vector").mapInArrow(
        compute_partial_sums, "slot long, sum long"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.zeros(centroids.shape)
    sums.flat[totals["slot"].to_numpy()] = totals["sum"].to_numpy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def _split_batches(
    batches: Iterable[pa.RecordBatch], targets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks small enough to multiply by all `targets` at once."""
    chunk_size = max(1, MAX_COSINES_PER_BATCH // len(targets))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _should_probe_cell(
    cosine_gap: np.ndarray, centroid_cosines: np.ndarray, radius: np.ndarray
) -> np.ndarray:
    """Check whether another cell may contain a neighbour within `radius` of each query.

    `cosine_gap` is the query's similarity to its own centroid minus its similarity to the other centroid.
    """
    # The distance from the query to the boundary between the cells is `cosine_gap / centroid_distance`.
    centroid_distance = np.sqrt(np.maximum(2 - 2 * centroid_cosines, 0)) + 1e-7
    return cosine_gap <= radius * centroid_distance


def _assign_probe_regions(
    queries: pa.RecordBatch, centroids: np.ndarray
) -> pa.RecordBatch:
    row_idx = np.arange(queries.num_rows)
    own_cells = queries["cell"].to_numpy()
    cosines = _normalize_vectors(queries["vector"]) @ centroids.T
    cosine_gap = cosines[row_idx, own_cells, None] - cosines
    cell_mask = _should_probe_cell(
        cosine_gap,
        centroids[own_cells] @ centroids.T,
        queries["reach"].to_numpy()[:, None],
    )
    cell_mask[row_idx, own_cells] = False
    region_mask = np.column_stack(
        [cell_mask[:, region::REGIONS].any(axis=1) for region in range(REGIONS)]
    )
    offsets = pa.array(
        np.concatenate([[0], region_mask.sum(axis=1).cumsum()]), pa.int32()
    )
    regions = pa.ListArray.from_arrays(
        offsets, pa.array(np.nonzero(region_mask)[1], pa.int32())
    )
    return queries.append_column("regions", regions)


def _sort_keys(
    cosines: np.ndarray, places: np.ndarray, num_candidates: int
) -> np.ndarray:
    """Encode each pair as an integer that sorts by descending rounded cosine, then by candidate index (`places`)."""
    return places - np.rint(cosines * 10.0**DECIMALS).astype(np.int64) * num_candidates


def _search_region(
    queries: pa.Table, candidates: pa.Table, centroids: np.ndarray, top_n: int
) -> pa.Table:
    if not queries or not candidates:
        return NEIGHBOR_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    candidate_vecs = _normalize_vectors(candidates["vector"])
    cells = candidates["cell"].to_numpy()
    indices_by_cell = {cell: np.flatnonzero(cells == cell) for cell in np.unique(cells)}
    sentinel, matches = np.iinfo(np.int64).max, []
    for batch in queries.to_batches(
        max(1, MAX_COSINES_PER_BATCH // (top_n * candidate_vecs.shape[1]))
    ):
        query_vecs = _normalize_vectors(batch["vector"])
        own_cells = batch["cell"].to_numpy()
        radius = batch["reach"].to_numpy()
        own_cosine = (query_vecs * centroids[own_cells]).sum(axis=1)
        min_cosine = 1 - radius**2 / 2
        top_keys = np.full((batch.num_rows, top_n), sentinel)
        for cell, indices in indices_by_cell.items():
            in_radius = _should_probe_cell(
                own_cosine - query_vecs @ centroids[cell],
                (centroids @ centroids[cell])[own_cells],
                radius,
            )
            probe_rows = np.flatnonzero(in_radius & (own_cells != cell))
            cell_vecs = candidate_vecs[indices].T
            chunk_size = max(1, MAX_COSINES_PER_BATCH // len(indices))
            for start in range(0, len(probe_rows), chunk_size):
                rows = probe_rows[start : start + chunk_size]
                cosines = query_vecs[rows] @ cell_vecs
                has_match = cosines.max(axis=1) >= min_cosine[rows]
                keys = np.hstack(
                    [
                        top_keys[rows[has_match]],
                        _sort_keys(cosines[has_match], indices, len(candidate_vecs)),
                    ]
                )
                top_keys[rows[has_match]] = np.partition(keys, top_n - 1, axis=1)[
                    :, :top_n
                ]
        query_idx, slot = np.nonzero(top_keys != sentinel)
        matches.append(
            _build_neighbor_table(
                batch,
                query_vecs,
                query_idx,
                candidates,
                candidate_vecs,
                top_keys[query_idx, slot] % len(candidate_vecs),
            )
        )
    return pa.concat_tables(matches)


def _search_tile(queries: pa.Table, candidates: pa.Table, top_n: int) -> pa.Table:
    if not queries or not candidates:
        return NEIGHBOR_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    candidate_vecs = _normalize_vectors(candidates["vector"])
    top_n = min(top_n, candidates.num_rows)
    matches = []
    for batch in _split_batches(queries.to_batches(), candidate_vecs):
        query_vecs = _normalize_vectors(batch["vector"])
        keys = _sort_keys(
            query_vecs @ candidate_vecs.T,
            np.arange(len(candidate_vecs)),
            len(candidate_vecs),
        )
        candidate_idx = np.argpartition(keys, top_n - 1, axis=1)[:, :top_n].ravel()
        query_idx = np.repeat(np.arange(batch.num_rows), top_n)
        matches.append(
            _build_neighbor_table(
                batch, query_vecs, query_idx, candidates, candidate_vecs, candidate_idx
            )
        )
    return pa.concat_tables(matches)


def _build_neighbor_table(
    queries: pa.RecordBatch,
    query_vecs: np.ndarray,
    query_idx: np.ndarray,
    candidates: pa.Table,
    candidate_vecs: np.ndarray,
    candidate_idx: np.ndarray,
) -> pa.Table:
    """Build the (id, neighbor, cosine) table for the pairs given by `query_idx` and `candidate_idx`."""
    # Unlike the matrix product, this sum gives bit-identical results for (a, b) and (b, a).
    cosine = (query_vecs[query_idx] * candidate_vecs[candidate_idx]).sum(axis=1)
    return pa.table(
        {
            "id": queries["id"].take(query_idx),
            "neighbor": candidates["id"].take(candidate_idx),
            "cosine": cosine,
        }
    )
