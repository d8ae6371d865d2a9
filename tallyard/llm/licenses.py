"""Licence detection by diagonal voting, using only DataFrame functions.

Each word k-gram of a text is hashed and joined to its occurrences in the templates. A match votes for
a diagonal: its text position minus its template position. An exact copy puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are merged into a span, which is verified by its edit distance from the template.
Only votes are shuffled, never words or texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.columns import (
    ascii_lower,
    create_literal_df,
    let,
    text_digest,
    sanitized_text,
)
from tallyard.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyard.operators.joins import lookup_join

# Matches ASCII alphanumerics and all non-ASCII characters. Java matches listed characters far faster than ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
# Each template word is encoded as one character in this range to compute a word-level edit distance.
FIRST_SYMBOL, LAST_SYMBOL = 0x100, 0xD7FF
# An inexact span is dropped if a higher-scoring span covers at least this fraction of it.
SPAN_OVERLAP_THRESHOLD = 0.8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    k: int = 3,
    max_drift: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the sorted `spans` matching a licence template for each row.

    Each span has zero-based word offsets `start` and `end` (exclusive), the `template` index and
    `label`, and a `score` that is 1 for an exact match. Up to `max_drift` words may be inserted or
    deleted at one position. Among similar notices only the best matches are reported, including
    ties. ASCII case and punctuation are ignored. Null texts are treated as empty, every input row
    produces an output row regardless of its id, and other columns are ignored.
    Texts are never truncated, and empty input returns an empty result.
    """
    diagonals = _match_diagonals(docs, _build_template_ngrams(docs, templates, k), k)
    best_spans = _select_best_spans(
        _verify_bands(_merge_diagonals(diagonals, k, max_drift))
    )
    n_words = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")
    word_counts = docs.select(
        "doc_id", n_words.alias("n_words"), text_digest().alias("text_key")
    )
    return lookup_join(word_counts, best_spans, "text_key").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words",
        F.regexp_extract_all(ascii_lower(sanitized_text()), F.lit(WORD_PATTERN), 0),
    ).drop("text")


def _explode_ngrams(df: DataFrame, k: int) -> DataFrame:
    """Explode `words` into one row per k-gram, with its position (`place`), `gram` and `hash`."""
    ngram_count = F.greatest(F.size("words") - k + 1, F.lit(0))
    ngram_array = F.arrays_zip(
        *(F.slice("words", offset + 1, ngram_count) for offset in range(k))
    )
    ngrams = df.select(
        *(name for name in df.columns if name != "words"),
        F.posexplode(ngram_array).alias("place", "gram"),
    )
    return ngrams.withColumn("hash", F.xxhash64("gram"))


def _build_template_ngrams(
    docs: DataFrame, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    template_rows = [(index, *template) for index, template in enumerate(templates)]
    templates_df = _with_words(
        create_literal_df(
            docs.sparkSession, template_rows, "template", *LicenseTemplate._fields
        )
    )
    max_words = LAST_SYMBOL - FIRST_SYMBOL
    length_error = F.raise_error(
        F.format_string(f"a template of %s must have {k} to {max_words} words", "label")
    )
    length = F.when(F.size("words").between(k, max_words), F.size("words")).otherwise(
        length_error
    )
    ngrams = _explode_ngrams(templates_df.withColumn("length", length), k)
    return ngrams.withColumnsRenamed(
        {"place": "template_place", "gram": "template_gram"}
    )


def _match_diagonals(docs: DataFrame, template_ngrams: DataFrame, k: int) -> DataFrame:
    """Collect the template positions of matching k-grams as `votes` per text, template and `diagonal`."""
    ngrams = _explode_ngrams(
        _with_words(docs.select(text_digest().alias("text_key"), "text")), k
    )
    return (
        ngrams.join(F.broadcast(template_ngrams), "hash")
        # Use array_contains instead of equality so the words confirm a hash match without becoming part of the join key.
        .where(F.array_contains(F.array("gram"), F.col("template_gram")))
        .withColumn("diagonal", F.col("place") - F.col("template_place"))
        .groupBy("text_key", "template", "label", "min_score", "length", "diagonal")
        .agg(F.collect_set("template_place").alias("votes"))
    )


def _merge_diagonals(diagonals: DataFrame, k: int, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands, each with sorted (`place`, `template_place`) word alignments.

    Diagonals that match the same template k-gram are separate occurrences and are not merged.
    Neither is a diagonal that already matches the whole template.
    """
    diagonal_window = Window.partitionBy("text_key", "template").orderBy("diagonal")
    is_partial = F.size("votes") < F.col("length") - k + 1
    continues_band = (
        (F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= max_drift)
        & is_partial
        & F.lag(is_partial).over(diagonal_window)
        & ~F.arrays_overlap("votes", F.lag("votes").over(diagonal_window))
    )
    matched_positions = F.array_distinct(
        F.flatten(F.transform("votes", lambda start: F.sequence(start, start + k - 1)))
    )
    alignments = F.transform(
        matched_positions,
        lambda pos: F.struct(
            (pos + F.col("diagonal")).alias("place"), pos.alias("template_place")
        ),
    )
    return (
        diagonals.withColumn("opens_band", ~F.coalesce(continues_band, F.lit(False)))
        .withColumn("band", F.count_if("opens_band").over(diagonal_window))
        .groupBy("text_key", "template", "label", "min_score", "length", "band")
        .agg(F.array_sort(F.flatten(F.collect_list(alignments))).alias("aligned"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Keep bands whose `score` (1 minus the normalized word edit distance to the template) is at least `min_score`."""

    def encode_position(template_pos: Column) -> Column:
        return F.decode(
            F.unhex(F.lpad(F.hex(template_pos + FIRST_SYMBOL), 4, "0")), "UTF-16BE"
        )

    def encode_aligned_word(word: Column, index: Column) -> Column:
        step = F.coalesce(
            word["place"] - F.get("aligned", index - 1)["place"], F.lit(1)
        )
        return F.when(
            step > 0,
            F.concat(
                F.repeat(F.lit("?"), step - 1), encode_position(word["template_place"])
            ),
        )

    encoded_template = F.array_join(
        F.transform(F.sequence(F.lit(0), F.col("length") - 1), encode_position), ""
    )
    score = let(
        F.array_join(F.transform("aligned", encode_aligned_word), ""),
        lambda span: 1
        - F.levenshtein(span, encoded_template) / F.greatest(F.length(span), "length"),
    )
    return (
        bands.where(F.size("aligned") >= F.col("min_score") * F.col("length"))
        .withColumns(
            {
                "start": F.array_min("aligned.place"),
                "end": F.array_max("aligned.place") + 1,
                "score": score,
            }
        )
        .where(F.col("score") >= F.col("min_score"))
    )


def _select_best_spans(spans: DataFrame) -> DataFrame:
    """Return each text's best `spans`, sorted. Spans are compared within overlapping groups, not across the whole text."""
    span_window = Window.partitionBy("text_key").orderBy(
        "start", "end", "template", "band"
    )
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens_heap", F.col("start") >= F.zeroifnull(previous_max_end))
        .withColumn("heap", F.count_if("opens_heap").over(span_window))
        .groupBy("text_key", "heap")
        .agg(
            F.collect_list(
                F.struct("start", "end", "template", "label", "score")
            ).alias("spans")
        )
        .groupBy("text_key")
        .agg(
            F.sort_array(
                F.flatten(F.collect_list(_drop_dominated_spans(F.col("spans"))))
            ).alias("spans")
        )
    )


def _drop_dominated_spans(spans: Column) -> Column:
    def dominates(other: Column, span: Column) -> Column:
        overlap = F.least(other["end"], span["end"]) - F.greatest(
            other["start"], span["start"]
        )
        return (other["score"] > span["score"]) & (
            overlap >= SPAN_OVERLAP_THRESHOLD * (span["end"] - span["start"])
        )

    return F.filter(
        spans,
        lambda span: (span["score"] == 1)
        | ~F.exists(spans, lambda other: dominates(other, span)),
    )
