"""Size-bounded Bloom filters that prune nearly all non-matching rows before a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A more saturated filter only produces more false positives, which the join then drops.
FILTER_BITS_PER_HASH, MAX_FILTER_BITS = 256, 2**27
FILTER_SHIFTS = (0, 32)


def build_bloom_filter(df: DataFrame, count: int) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over the `hash` column, sized for `count` rows.

    Return a membership test for unsigned 64-bit hashes with no false negatives and few false positives.
    """
    num_bits = min(
        2 ** ((count + 1) * FILTER_BITS_PER_HASH).bit_length(), MAX_FILTER_BITS
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
            for shift in FILTER_SHIFTS
        )
    )
    nonzero_words = (
        df.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.uint64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_positions = [(hashes >> shift) & (num_bits - 1) for shift in FILTER_SHIFTS]
        return np.logical_and.reduce(
            [(bitset[pos >> 6] >> (pos & 63)) & 1 for pos in bit_positions]
        )

    return might_contain
