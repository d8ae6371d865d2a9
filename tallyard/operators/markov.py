"""Absorbing Markov chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.sources.scratch import make_rolling_materializer

NEGLIGIBLE_THRESHOLD = 1e-15


def compute_expected_visits(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the expected number of `visits` to `dst` on a random walk from `src`, including the initial state.

    `states` has a `state` column and `transitions` has `src`, `dst` and `probability`. A state's absorption
    probability is 1 minus the sum of its outgoing probabilities. Absorption must be reachable from every state.

    The result is the fundamental matrix I + Q + Q^2 + ... . Each iteration doubles the number of terms
    in the series. The output is sparse, with a row only where `dst` is reachable from `src`.
    """
    visits = states.select(
        F.col("state").alias("src"),
        F.col("state").alias("dst"),
        F.lit(1.0).alias("visits"),
    )
    materialize_visits = make_rolling_materializer()
    materialize_power = make_rolling_materializer()
    matrix_power = materialize_power(
        transitions.select("src", "dst", F.col("probability").alias("visits"))
    )
    while not matrix_power.where(F.col("visits") > NEGLIGIBLE_THRESHOLD).isEmpty():
        visits = materialize_visits(
            _sum_terms(visits.unionByName(_matrix_product_terms(matrix_power, visits)))
        )
        matrix_power = materialize_power(
            _sum_terms(_matrix_product_terms(matrix_power, matrix_power))
        )
    return visits


def _matrix_product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    paths = left.toDF("src", "via", "there").join(
        right.toDF("via", "dst", "onward"), "via"
    )
    return paths.select(
        "src", "dst", (F.col("there") * F.col("onward")).alias("visits")
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("src", "dst").agg(F.sum("visits").alias("visits"))
