"""Locality-sensitive hashing (LSH) of unit vectors by nearest random direction (Andoni et al. 2015)."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

MAX_DIRECTIONS = 256
SIMULATED_PAIRS = 4000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SphericalHash:
    """An LSH family that concatenates `digits` hashes, each picking the nearest of `directions` random directions.

    Concatenation allows any number of buckets. The directions are seeded by the hash table index,
    so nothing is trained, collected or broadcast.
    """

    directions: int
    digits: int

    @staticmethod
    def with_buckets(num_buckets: int) -> SphericalHash:
        digits = math.ceil(math.log(max(num_buckets, 2), MAX_DIRECTIONS))
        return SphericalHash(math.ceil(max(num_buckets, 1) ** (1 / digits)), digits)

    def buckets(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return each vector's bucket ID in one hash table. Bucket IDs are unique across tables."""
        rng = np.random.default_rng(table_index)
        bucket_ids = np.full(len(unit_vectors), table_index, np.int64)
        for _ in range(self.digits):
            axes = rng.normal(size=(unit_vectors.shape[1], self.directions))
            bucket_ids = bucket_ids * self.directions + (
                unit_vectors @ (axes / np.linalg.norm(axes, axis=0))
            ).argmax(axis=1)
        return bucket_ids

    def tables_for(self, cosine: float, chance: float) -> int:
        """Estimate the number of tables needed for vectors of similarity `cosine` to collide with probability `chance`."""
        if not 0 < chance < 1:
            raise ValueError("hashing can promise only a recall between 0 and 1")
        cosine = min(max(cosine, 0.0), 1.0)
        projections, noise = np.random.default_rng(0).normal(
            size=(2, SIMULATED_PAIRS, self.directions)
        )
        paired_projections = cosine * projections + math.sqrt(1 - cosine**2) * noise
        collision_prob = (
            np.mean(projections.argmax(axis=1) == paired_projections.argmax(axis=1))
            ** self.digits
        )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-chance) / math.log1p(-collision_prob))
        )
