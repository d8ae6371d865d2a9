"""Detect benchmark items in a corpus, including variants with different numbers, units and names.

Items and documents are converted to `templates`, whose n-gram windows are joined on their hashes.
A size-bounded Bloom filter of the item windows prunes nearly all other windows before the join.
Matches at the same offset form an alignment. An alignment is accepted if its slots are consistent:
the document repeats a value where the item does, and vice versa, as when a question is reused with
new values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.bit_filters import build_bloom_filter
from tallyard.llm.columns import join_doc_results, text_digest
from tallyard.llm.tasks import ColumnArrays, map_text_batches
from tallyard.llm.templates import TemplateBatch
from tallyard.operators.joins import lookup_join, salted_join
from tallyard.sources.scratch import materialize


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows are `window` words long, and a shorter item forms a single window. Items with fewer than
    `min_item_words` words are too short to distinguish from chance matches. An alignment requires
    at least a `min_consistency` fraction of its repeated slots to agree. Together, the alignments must
    cover at least a `min_coverage` fraction of the item's words, or at least `enough_words` words.
    """

    window: int = 8
    min_item_words: int = 5
    min_consistency: float = 0.75
    min_coverage: float = 0.5
    enough_words: int = 13


def flag_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the sorted `item_ids` it matches.

    `coverage` is the largest fraction of any matched item found in the document, and `reparameterised`
    indicates whether an item matched with substituted values. `benchmark_df` must have `item_id` and
    `text` columns. Matching ignores case, punctuation and whitespace. Null and empty texts never match,
    duplicate items count once, each row of `docs` yields one output row regardless of its ID, and other
    columns are ignored. Texts are never truncated, and empty input yields an empty result.
    """
    results_df = (
        _find_benchmark_matches(docs, benchmark_df, config)
        .groupBy("text_key")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return lookup_join(
        docs.select("doc_id", text_digest().alias("text_key")), results_df, "text_key"
    ).select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("coverage").alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    return join_doc_results(
        docs,
        text_digest(),
        _find_benchmark_matches(docs, benchmark_df, config)
        .select("text_key")
        .distinct(),
        "anti",
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the (`text_key`, `item_id`) pairs where the text contains the benchmark item."""

    def is_item_window(
        hashes: np.ndarray, word_counts: np.ndarray, window_size: int
    ) -> np.ndarray:
        return np.minimum(word_counts, config.window) == window_size

    window_sizes = range(min(config.min_item_words, config.window), config.window + 1)
    item_windows_df = materialize(
        _extract_windows(benchmark_df, window_sizes, is_item_window)
    )
    counts_by_size = dict(item_windows_df.groupBy(F.size("words")).count().collect())
    might_contain = build_bloom_filter(item_windows_df, sum(counts_by_size.values()))
    candidate_windows_df = _extract_windows(
        docs,
        sorted(counts_by_size) or [config.window],
        lambda hashes, *_: might_contain(hashes),
    )
    hits_df = salted_join(
        materialize(candidate_windows_df.drop("n_words")),
        item_windows_df.toDF(
            "item_key", "item_words", "item_start", "hash", "item_window"
        ),
        ["hash"],
    )
    num_covered_words = F.size(F.array_distinct(F.flatten(F.collect_set("places"))))
    matches_df = (
        _aggregate_window_hits(hits_df)
        .where(F.col("consistency") >= config.min_consistency)
        .groupBy("text_key", "item_key", "item_words")
        .agg(
            num_covered_words.alias("covered"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
        .withColumn("coverage", F.col("covered") / F.col("item_words"))
        .where(
            (F.col("coverage") >= config.min_coverage)
            | (F.col("covered") >= config.enough_words)
        )
    )
    return lookup_join(
        matches_df,
        benchmark_df.select(text_digest().alias("item_key"), "item_id").distinct(),
        "item_key",
    )


def _extract_windows(
    df: DataFrame, window_sizes: Sequence[int], predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Extract each distinct text's template windows matching `predicate`, with their `start` word index and `words`."""

    def extract_batch_windows(texts: pa.Array, keys: pa.Array) -> ColumnArrays:
        templates, batches = TemplateBatch.of(texts), []
        codes = templates.words.codes
        doc_indices = codes.owners()
        word_counts = codes.sizes()
        for window_size in window_sizes:
            for starts, hashes in templates.windows(window_size):
                mask = predicate(hashes, word_counts[doc_indices[starts]], window_size)
                selected_starts = starts[mask]
                selected_doc_indices = doc_indices[starts[mask]]
                columns = {
                    "text_key": keys.take(selected_doc_indices),
                    "n_words": word_counts[selected_doc_indices],
                    "start": selected_starts - codes.offsets[selected_doc_indices],
                    "hash": hashes[mask].view(np.int64),
                    "words": templates.contents(selected_starts, window_size),
                }
                batches.append(pa.record_batch(columns))
        return pa.concat_batches(batches)

    schema = "text_key binary, n_words int, start int, hash long, words array<struct<word: string, slot: boolean>>"
    return map_text_batches(
        df, extract_batch_windows, schema, text_digest().alias("text_key")
    ).distinct()


def _aggregate_window_hits(hits_df: DataFrame) -> DataFrame:
    """Group hits by text, item and offset to compute the covered item positions (`places`) and slot consistency."""
    word_pairs_df = hits_df.select(
        "text_key",
        "item_key",
        "item_words",
        "item_start",
        (F.col("start") - F.col("item_start")).alias("offset"),
        F.posexplode(
            F.arrays_zip(
                F.col("item_window").alias("asked"), F.col("words").alias("given")
            )
        ),
    )
    item_word = F.col("col.asked.word").alias("asked")
    doc_word = F.col("col.given.word").alias("given")
    item_position = (F.col("item_start") + F.col("pos")).alias("place")
    alignments_df = word_pairs_df.groupBy(
        "text_key", "item_key", "item_words", "offset"
    ).agg(
        F.array_sort(F.collect_set(item_position)).alias("places"),
        F.collect_set(
            F.when(
                F.col("col.asked.slot"), F.struct(item_position, item_word, doc_word)
            )
        ).alias("slots"),
        F.bool_or(item_word != doc_word).alias("reparameterised"),
    )

    def count_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    # A one-to-one substitution has as many distinct pairs as distinct values per side. Each extra pair is a conflict.
    num_values = F.least(
        count_distinct(F.col("slots.asked")), count_distinct(F.col("slots.given"))
    )
    num_conflicts = (
        count_distinct(F.arrays_zip("slots.asked", "slots.given")) - num_values
    )
    return alignments_df.withColumn(
        "consistency",
        1 - F.zeroifnull(F.try_divide(num_conflicts, F.size("slots") - num_values)),
    )
