"""Jaccard similarity between rows that have a unique `id` and an array of `tokens`.

Token sets are deduplicated before comparison, so a large group of duplicates costs no more than
a single row until its results are written out.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.components import label_components
from tallyard.operators.joins import lookup_join, salted_join
from tallyard.sources.scratch import materialize

HASHES_PER_BAND = 4
# Probability that two sets at the threshold collide in no band. Determines the number of bands.
FALSE_NEGATIVE_RATE = 1e-7
# Number of 64-bit words in a set's bitmap sketch, enough to distinguish sets of up to several hundred tokens.
SKETCH_WORDS = 4


def find_similar_pairs(df: DataFrame, threshold: float) -> DataFrame:
    """Return every pair `id_a` < `id_b` whose `similarity` meets the threshold, with its `shared` token count.

    The result is exact. Candidates come from the prefix, length and position filters of PPJoin
    (Xiao et al., 2008): with tokens ordered by ascending frequency, two similar sets must share a
    token in their prefixes. With a limited vocabulary, the number of false positives grows
    quadratically with the row count. The bitmap filter (Sandes et al., 2020) prunes them inside the
    join, before they are shuffled: each token flips one bit of its set's sketch, so the Hamming
    distance between two sketches is a lower bound on the number of tokens in which the sets differ.
    """
    min_jaccard = _as_fraction(threshold)
    members, sets = _deduplicate_sets(df)
    tokens = sets.select(
        "set", F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    )
    frequency_window = Window.partitionBy("set").orderBy("holders", "token")
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sketch = {
        f"sketch_{word}": F.bit_xor(_sketch_bit(word)).over(set_window)
        for word in range(SKETCH_WORDS)
    }
    size, suffix_size = F.col("size"), F.col("rest")
    prefixes = materialize(
        lookup_join(
            tokens, tokens.groupBy("token").agg(F.count("*").alias("holders")), "token"
        )
        # Upper bound on the overlap with another set if this is their first common token.
        .withColumns(
            {"rest": size + 1 - F.row_number().over(frequency_window), **sketch}
        )
        .where(
            (F.col("holders") > 1) & _meets_threshold(suffix_size, size, min_jaccard)
        )
        .select("token", "set", "size", "rest", *sketch)
    )

    def alias_columns(side_df: DataFrame, side: str) -> DataFrame:
        return side_df.toDF(
            "token", side, *(f"{side}_{name}" for name in side_df.columns[2:])
        )

    smaller = alias_columns(
        prefixes.where(
            _meets_threshold(suffix_size, 2 * size - suffix_size, min_jaccard)
        ),
        "src",
    )
    larger = alias_columns(prefixes, "dst")
    total_size = F.col("src_size") + F.col("dst_size")
    max_overlap = F.least("src_rest", "dst_rest")
    hamming_distance = sum(
        F.bit_count(F.col(f"src_{word}").bitwiseXOR(F.col(f"dst_{word}")))
        for word in sketch
    )
    candidates = (
        salted_join(smaller, larger, ["token"])
        .where(
            _meets_threshold(
                total_size - hamming_distance,
                total_size + hamming_distance,
                min_jaccard,
            )
        )
        .where(F.struct("src_size", "src") < F.struct("dst_size", "dst"))
        .where(_meets_threshold(max_overlap, total_size - max_overlap, min_jaccard))
        .select("src", "dst")
        .union(sets.where(F.col("members") > 1).select("set", "set"))
    )
    matches = materialize(_verify_candidates(candidates, sets, min_jaccard))
    matches_with_src_ids = materialize(
        salted_join(matches, members.toDF("src", "one"), ["src"])
    )
    return (
        salted_join(matches_with_src_ids, members.toDF("dst", "other"), ["dst"])
        .where((F.col("src") != F.col("dst")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("id_a"),
            F.greatest("one", "other").alias("id_b"),
            "shared",
            "similarity",
        )
    )


def find_similar_groups(df: DataFrame, threshold: float) -> DataFrame:
    """Label each `id` with a `group`: the lowest id in its connected component of similar pairs.

    Every edge is verified, but a few may be missed. MinHash banding (Broder, 1997) puts similar sets
    into the same bucket, where each is compared only with the bucket's representative. The cost is
    therefore linear even if most sets are similar.
    """
    min_jaccard = _as_fraction(threshold)
    members, sets = _deduplicate_sets(df)
    band_miss_rate = max(1 - threshold**HASHES_PER_BAND, FALSE_NEGATIVE_RATE)
    num_bands = math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(band_miss_rate))

    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform("hashes", lambda token: F.xxhash64(token, "band", F.lit(seed)))
        )

    buckets = materialize(
        sets.select(
            "set",
            F.transform("tokens", lambda token: F.xxhash64(token)).alias("hashes"),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .select(
            F.col("set").alias("src"),
            F.xxhash64(*map(min_hash, range(HASHES_PER_BAND))).alias("bucket"),
        )
    )
    representatives = (
        buckets.groupBy("bucket")
        .agg(
            F.min_by("src", F.xxhash64("src", "bucket")).alias("dst"),
            F.count("*").alias("sets"),
        )
        .where(F.col("sets") > 1)
    )
    candidates = lookup_join(buckets, representatives, "bucket", "inner").where(
        F.col("src") != F.col("dst")
    )
    grouped = label_components(
        members, "set", _verify_candidates(candidates, sets, min_jaccard), "group"
    )
    return (
        df.select("id")
        .join(grouped, "id", "left")
        .select("id", F.coalesce("group", "id").alias("group"))
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    """Check overlap / union_size >= threshold, using integer arithmetic to avoid rounding errors at the boundary."""
    return (
        overlap.cast("long") * threshold.denominator
        >= union_size.cast("long") * threshold.numerator
    )


def _sketch_bit(word: int) -> Column:
    """Return the bitmask for `token` in the given sketch word, or 0 if its bit is in another word."""
    offset = (
        F.pmod(F.xxhash64("token"), F.lit(64 * SKETCH_WORDS)).cast("int") - 64 * word
    )
    return F.when(
        offset.between(0, 63),
        F.call_function("shiftleft", F.lit(1).cast("long"), offset),
    ).otherwise(0)


def _deduplicate_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (set, id) and (set, tokens, members) tables for the distinct non-empty sets, keyed by lowest id."""
    df = df.select(
        "id", F.sort_array(F.array_distinct("tokens")).alias("tokens")
    ).where(F.size("tokens") > 0)
    sets = materialize(
        df.groupBy("tokens").agg(
            F.min("id").alias("set"), F.count("*").alias("members")
        )
    )
    return materialize(lookup_join(df, sets, "tokens").select("set", "id")), sets


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct (`src`, `dst`) candidates that meet the threshold, with `shared` and `similarity`."""
    pairs = candidates.select("src", "dst").distinct()
    for side in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            sets.select(
                F.col("set").alias(side), F.col("tokens").alias(f"{side}_tokens")
            ),
            side,
        )
    overlap = F.size(F.array_intersect("src_tokens", "dst_tokens"))
    union_size = F.size("src_tokens") + F.size("dst_tokens") - overlap
    return pairs.where(_meets_threshold(overlap, union_size, threshold)).select(
        "src",
        "dst",
        overlap.alias("shared"),
        (overlap / union_size).alias("similarity"),
    )
