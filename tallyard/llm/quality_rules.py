"""Quality rules whose thresholds adapt to each language and source.

Metrics are computed once per text and aggregated into one quantile sketch per language, source and
signal: a histogram with logarithmic buckets (DDSketch, Masson et al. 2019). These sketches merge by
adding counts, so tasks pre-aggregate before the shuffle, a small source can fall back to the merged
sketch of its language, and sketches from several crawls can simply be unioned. A text is kept if
every signal lies within Tukey's outer fences for its group. Unlike a fixed percentile cutoff, these
fences drop nothing from a clean group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.columns import join_doc_results, unique_column_name
from tallyard.llm.tasks import ColumnArrays, apply_text_udf
from tallyard.llm.words import RaggedArray, TokenizedTexts, split_words
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)

# Each bucket's upper bound is 2% above its lower bound. Values up to `SMALLEST` share the lowest bucket.
BUCKET_GROWTH, SMALLEST = 1.02, 1e-6


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two metrics. Its fences lie at least `margin` beyond the quartiles, since the IQR is often zero."""

    name: str
    numerator: str
    denominator: str
    margin: float
    two_sided: bool = False

    def value(self, metrics: Column) -> Column:
        return F.try_divide(metrics[self.numerator], metrics[self.denominator])

    def is_outside(self, metrics: Column, fences: Column) -> Column:
        value = self.value(metrics)
        bounds = fences[self.name]
        return (value > bounds["upper"]) | (
            F.lit(self.two_sided) & (value < bounds["lower"])
        )


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", margin=1.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", margin=0.02),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", margin=0.3),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", margin=0.2),
    QualitySignal("upper_case", "n_upper_words", "n_words", margin=0.2),
)


def judge_quality(
    docs: DataFrame,
    *,
    earlier_sketches: DataFrame | None = None,
    fence: float = 3.0,
    min_texts: int = 50,
) -> DataFrame:
    """Return each row's `doc_id`, metrics, `base_failed` flag, outlier signals (`outliers`) and `kept` flag.

    A text fails the base rules if it has fewer than `MIN_WORDS` words, as null and empty texts do, or
    if more than `MAX_REPEAT_PERCENT` percent of its words are in repeated n-grams. It is kept if it
    passes the base rules and has no outliers. A null language or source forms its own group.
    Duplicate rows are counted and evaluated individually, and other columns are ignored.
    `earlier_sketches` are merged with the sketches of `docs`.
    Texts are never truncated, and empty input gives an empty result.
    """
    metrics_df = materialize(compute_text_metrics(docs))
    metrics = F.struct(*METRIC_COLUMNS)
    fences = _compute_group_fences(metrics_df, earlier_sketches, fence, min_texts)
    results = join_doc_results(
        metrics_df, _null_safe_join_key("lang", "source"), fences, "left"
    ).select(
        "doc_id",
        *METRIC_COLUMNS,
        _fails_base_rules(metrics).alias("base_failed"),
        _outlier_signals(metrics, F.col("fences")).alias("outliers"),
    )
    return results.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def drop_low_quality(
    docs: DataFrame,
    *,
    earlier_sketches: DataFrame | None = None,
    fence: float = 3.0,
    min_texts: int = 50,
) -> DataFrame:
    """Return the rows that `judge_quality` marks as `kept`, with all their columns.

    Metrics are recomputed after joining the texts to their fences, which avoids shuffling the texts by id.
    """
    metrics_col = unique_column_name(docs, "_measures")
    fences_col = unique_column_name(docs, "_fences")
    fences = _compute_group_fences(
        materialize(compute_text_metrics(docs)), earlier_sketches, fence, min_texts
    )
    docs_with_fences = join_doc_results(
        docs,
        _null_safe_join_key("lang", "source"),
        fences.withColumnRenamed("fences", fences_col),
        "left",
    )
    # Use one predicate: a separate base rule filter would be pushed below the join and compute metrics a third time.
    n_violations = _fails_base_rules(F.col(metrics_col)).cast("int") + F.size(
        _outlier_signals(F.col(metrics_col), F.col(fences_col))
    )
    return (
        docs_with_fences.withColumn(metrics_col, _text_metrics_column())
        .where(n_violations == 0)
        .drop(metrics_col, fences_col)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source` and `METRIC_COLUMNS`. Words are split on ASCII whitespace.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words in n-grams of length `REPEAT_WINDOW` that occur more than once in the text.
    """
    key_cols = ("doc_id", "lang", "source")
    return docs.select(*key_cols, _text_metrics_column().alias("measures")).select(
        *key_cols, "measures.*"
    )


def build_signal_sketches(metrics_df: DataFrame) -> DataFrame:
    """Build sketches as the text count `n` per `lang`, `source`, `signal` and `bucket`. Union them to merge."""

    def bucketize(signal: QualitySignal) -> Column:
        value = F.greatest(signal.value(F.struct(*METRIC_COLUMNS)), F.lit(SMALLEST))
        bucket = F.ceil(F.log(value) / math.log(BUCKET_GROWTH))
        return F.struct(F.lit(signal.name).alias("signal"), bucket.alias("bucket"))

    entries = metrics_df.where(F.col("n_words") > 0).select(
        "lang", "source", F.inline(F.array(*map(bucketize, QUALITY_SIGNALS)))
    )
    return entries.groupBy(*entries.columns).agg(F.count("*").alias("n"))


def compute_adaptive_fences(
    sketches: DataFrame, *, fence: float = 3.0, min_texts: int = 50
) -> DataFrame:
    """Compute `fences`, a map from each signal to its `lower` and `upper` bound, per `lang` and `source`.

    The bounds lie `fence` interquartile ranges beyond the quartiles. A group with fewer than
    `min_texts` texts falls back to the bounds of its language, and then to those of the whole corpus.
    """
    level_keys = {
        "own": _null_safe_join_key("lang", "source"),
        "language": _null_safe_join_key("lang"),
        "corpus": F.lit(""),
    }
    merged_sketches = (
        sketches.select(
            F.explode(F.array(*level_keys.values())).alias("group"),
            "signal",
            "bucket",
            "n",
        )
        .groupBy("group", "signal", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    margins = F.create_map(
        *(
            F.lit(item)
            for signal in QUALITY_SIGNALS
            for item in (signal.name, signal.margin)
        )
    )
    fence_offset = F.greatest(
        fence * (F.col("third") - F.col("first")), margins[F.col("signal")]
    )
    bounds = F.struct(
        (F.col("first") - fence_offset).alias("lower"),
        (F.col("third") + fence_offset).alias("upper"),
    )
    fences_by_group = materialize(
        _compute_quartiles(merged_sketches)
        .where((F.col("n") >= min_texts) | (F.col("group") == ""))
        .groupBy("group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
                "fences"
            )
        )
    )
    groups = sketches.select("lang", "source").distinct()
    for level, group_key in level_keys.items():
        groups = lookup_join(
            groups.withColumn("group", group_key),
            fences_by_group.withColumnRenamed("fences", level),
            "group",
        )
    return groups.select("lang", "source", F.coalesce(*level_keys).alias("fences"))


def _compute_group_fences(
    metrics_df: DataFrame,
    earlier_sketches: DataFrame | None,
    fence: float,
    min_texts: int,
) -> DataFrame:
    sketches = build_signal_sketches(metrics_df)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    fences = compute_adaptive_fences(
        materialize(sketches), fence=fence, min_texts=min_texts
    )
    return fences.select(_null_safe_join_key("lang", "source").alias("group"), "fences")


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _outlier_signals(metrics: Column, fences: Column) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(signal.is_outside(metrics, fences), signal.name)
                for signal in QUALITY_SIGNALS
            )
        )
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Build a join key in which nulls compare equal."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Compute the `first` and `third` quartiles of each sketch. A sketch has at most about 2,000 buckets."""
    sketch_window = Window.partitionBy("group", "signal")
    ranked = sketches.withColumn(
        "rank",
        F.sum("n").over(sketch_window.orderBy("bucket"))
        / F.sum("n").over(sketch_window),
    )

    def estimate_quantile(probability: float) -> Column:
        return F.pow(
            F.lit(BUCKET_GROWTH),
            F.min(F.when(F.col("rank") >= probability, F.col("bucket"))) - 0.5,
        )

    return ranked.groupBy("group", "signal").agg(
        F.sum("n").alias("n"),
        estimate_quantile(0.25).alias("first"),
        estimate_quantile(0.75).alias("third"),
    )


def _text_metrics_column() -> Column:
    return apply_text_udf(
        _compute_batch_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )


def _compute_batch_metrics(texts: pa.Array) -> ColumnArrays:
    words = split_words(texts)
    lines = TokenizedTexts.from_arrow(pc.split_pattern(texts, "\n"))
    non_blank_lines = lines.codes.where(
        lines.spread(
            pc.match_substring_regex(lines.vocabulary, WORD_CHAR_PATTERN)
        ).values
    )
    return {
        "n_words": words.codes.sizes(),
        "word_chars": words.spread(pc.utf8_length(words.vocabulary)).sums(),
        "n_symbols": words.spread(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ).sums(),
        "n_dup_lines": non_blank_lines.sizes() - non_blank_lines.distinct().sizes(),
        "n_repeat_words": _flag_repeated_windows(words.hashes()).sums(),
        "n_lines": non_blank_lines.sizes(),
        "n_upper_words": words.spread(pc.utf8_is_upper(words.vocabulary)).sums(),
    }


def _flag_repeated_windows(hashes: RaggedArray) -> RaggedArray:
    """Flag each word that is part of an n-gram of length `REPEAT_WINDOW` occurring more than once in its text."""
    ngram_ids = hashes.windows(REPEAT_WINDOW).classes()
    positions = np.arange(len(hashes.values))
    is_repeated = (np.bincount(ngram_ids)[ngram_ids] > 1) & (
        hashes.room() >= REPEAT_WINDOW
    )
    return hashes.holding(
        positions
        < np.maximum.accumulate(np.where(is_repeated, positions + REPEAT_WINDOW, 0))
    )
