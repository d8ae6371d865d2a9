"""Interpolated Kneser-Ney bigram models (Kneser and Ney 1995), one per text class, as DataFrames of any size.

All classes back off to the same continuation counts, so a bigram that is rare or unseen in one class
is estimated from its symbol's statistics pooled across all classes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.columns import fits_broadcast
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize

DISCOUNT = 0.75
BIGRAM_COLUMNS = ["history", "symbol"]


@dataclass(frozen=True)
class BigramModels:
    """Per-class bigram models: P(symbol | history) = discounted(history, symbol) + freed(history) * backoff(symbol).

    `symbols` holds each `symbol` with its `backoff` probability and interpolation weight (`freed`).
    `bigrams` holds each observed `history` and `symbol` pair with its `discounted` probability.
    Both `freed` and `discounted` are structs with one field per class.
    """

    symbols: DataFrame
    bigrams: DataFrame

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add one probability column per class to a DataFrame with `history` and `symbol` columns."""
        joined = lookup_join(df, self.bigrams, BIGRAM_COLUMNS)
        joined = lookup_join(
            joined,
            self.symbols.select(F.col("symbol").alias("history"), "freed"),
            "history",
        )
        joined = lookup_join(joined, self.symbols.select("symbol", "backoff"), "symbol")
        probabilities = [
            (
                F.zeroifnull(f"discounted.{name}")
                + F.col(f"freed.{name}") * F.col("backoff")
            ).alias(name)
            for name in self.symbols.schema["freed"].dataType.names
        ]
        return joined.select(*df.columns, *probabilities)

    def packed(self, *order_by: Column | str) -> PackedBigramModels | None:
        """Collect the models for use on executors, indexing symbols by `order_by`. Return None if too large to broadcast."""
        if not fits_broadcast(self.symbols, self.bigrams):
            return None
        symbols = self.symbols.orderBy(*order_by).toArrow()
        bigrams = self.bigrams.toArrow()
        vocabulary = symbols["symbol"].combine_chunks()
        history_ids, symbol_ids = (
            np.asarray(pc.index_in(bigrams[column], vocabulary), np.int64)
            for column in BIGRAM_COLUMNS
        )
        classes = [field.name for field in symbols["freed"].type]
        return PackedBigramModels(
            vocabulary,
            np.asarray(symbols["backoff"]),
            {
                name: np.asarray(pc.struct_field(symbols["freed"], name))
                for name in classes
            },
            pa.array(history_ids * len(vocabulary) + symbol_ids),
            {
                name: np.append(pc.struct_field(bigrams["discounted"], name), 0.0)
                for name in classes
            },
        )


@dataclass(frozen=True)
class PackedBigramModels:
    """Array-backed `BigramModels`. `discounted` aligns with the bigram keys in `cells`, plus a final 0 for unseen bigrams."""

    symbols: pa.Array
    backoff: np.ndarray
    freed: dict[str, np.ndarray]
    cells: pa.Array
    discounted: dict[str, np.ndarray]

    def probabilities(
        self, history_ids: np.ndarray, symbol_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return per-class probabilities for bigrams given as indices into `symbols`."""
        bigram_keys = history_ids.astype(np.int64) * len(self.symbols) + symbol_ids
        bigram_indices = np.asarray(pc.index_in(bigram_keys, self.cells).fill_null(-1))
        backoff = self.backoff[symbol_ids]
        return {
            name: self.discounted[name][bigram_indices] + weights[history_ids] * backoff
            for name, weights in self.freed.items()
        }


def fit_kneser_ney(
    counts: DataFrame, symbols: DataFrame, discount: float = DISCOUNT
) -> BigramModels:
    """Fit smoothed models to `counts`, which has one row per observed `history` and `symbol` and one column per class.

    `symbols` must list every `symbol` exactly once, including unseen ones. Its other columns are preserved.
    """
    classes = [name for name in counts.columns if name not in BIGRAM_COLUMNS]

    def build_class_struct(build_field: Callable[[str], Column]) -> Column:
        return F.struct(*(build_field(name).alias(name) for name in classes))

    def interpolation_weight(name: str) -> Column:
        return F.coalesce(
            discount * F.try_divide(f"followers.{name}", f"total.{name}"), F.lit(1.0)
        )

    def discounted_probability(name: str) -> Column:
        return F.when(
            F.col(name) > 0, (F.col(name) - discount) / F.col(f"total.{name}")
        ).otherwise(0.0)

    counts = materialize(counts)
    successor_counts = build_class_struct(lambda name: F.count_if(F.col(name) > 0))
    history_stats = counts.groupBy("history").agg(
        build_class_struct(F.sum).alias("total"), successor_counts.alias("followers")
    )
    continuations = counts.groupBy("symbol").agg(F.count("*").alias("continuations"))
    backoff = (F.zeroifnull("continuations") + 1) / (counts.count() + symbols.count())
    smoothed = (
        symbols.join(continuations, "symbol", "left")
        .join(history_stats.withColumnRenamed("history", "symbol"), "symbol", "left")
        .select(
            *symbols.columns,
            backoff.alias("backoff"),
            build_class_struct(interpolation_weight).alias("freed"),
        )
    )
    bigrams = lookup_join(counts, history_stats, "history").select(
        *BIGRAM_COLUMNS, build_class_struct(discounted_probability).alias("discounted")
    )
    return BigramModels(materialize(smoothed), materialize(bigrams))
