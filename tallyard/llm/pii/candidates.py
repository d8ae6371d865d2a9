"""Extraction of regex matches for each PII kind, with their offsets and surrounding context."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.columns import let, text_digest, sanitized_text
from tallyard.llm.pii.kinds import PII_KINDS, PiiKind

CONTEXT_CHARS = 40


def find_candidates(docs: DataFrame) -> DataFrame:
    """Find the leftmost non-overlapping matches of each PII kind in each distinct text.

    Each row has the `text_key`, the `kind` index, the matched `value`, the context `before` and `after`
    it, whether it passed validation (`certain`), and `start` and `end` offsets in code points and bytes.

    Spark's regex functions do not return match offsets. Since the matches and the gaps between them
    cover the whole text, offsets are computed as a running sum of their lengths.
    """
    triggers = sorted({kind.trigger for kind in PII_KINDS})
    texts = docs.select(text_digest().alias("text_key"), sanitized_text().alias("text"))
    flagged_texts = texts.withColumn(
        "triggered", F.array(*(F.col("text").rlike(trigger) for trigger in triggers))
    )
    matches_by_kind = [
        F.when(F.col("triggered")[triggers.index(kind.trigger)], _extract_matches(kind))
        for kind in PII_KINDS
    ]
    matches = (
        flagged_texts.select(
            "text_key", F.posexplode(F.array(*matches_by_kind)).alias("kind", "matches")
        )
        .select("text_key", "kind", F.posexplode("matches").alias("number", "match"))
        .select("text_key", "kind", "number", "match.*")
        .distinct()
    )
    running_window = (
        Window.partitionBy("text_key", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_chars = F.length("value")
    n_bytes = F.octet_length("value")
    end = F.sum(F.col("gap_chars") + n_chars).over(running_window)
    byte_end = F.sum(F.col("gap_bytes") + n_bytes).over(running_window)
    candidates = matches.select(
        "text_key",
        "kind",
        "value",
        "before",
        "after",
        F.coalesce(
            dispatch_by_kind(lambda kind: kind.check and kind.check(F.col("value"))),
            F.lit(False),
        ).alias("certain"),
        (end - n_chars).alias("start"),
        end.alias("end"),
        (byte_end - n_bytes).alias("byte_start"),
        byte_end.alias("byte_end"),
    )
    kinds_requiring_validation = [
        index
        for index, kind in enumerate(PII_KINDS)
        if kind.check and not kind.otherwise
    ]
    return candidates.where(
        F.col("certain") | ~F.col("kind").isin(kinds_requiring_validation)
    )


def dispatch_by_kind(build_expr: Callable[[PiiKind], Column | None]) -> Column:
    """Select the `build_expr` expression for each candidate's kind, or null if it returns None."""
    exprs = [(index, build_expr(kind)) for index, kind in enumerate(PII_KINDS)]
    return F.coalesce(
        *(
            F.when(F.col("kind") == index, expr)
            for index, expr in exprs
            if expr is not None
        )
    )


def _extract_matches(kind: PiiKind) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                value.alias("value"),
                F.length(gaps[index]).alias("gap_chars"),
                F.octet_length(gaps[index]).alias("gap_bytes"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(
                F.split("text", kind.pattern),
                lambda gaps: build_match_structs(values, gaps),
            ),
        )

    return let(F.regexp_extract_all("text", F.lit(kind.pattern), 0), add_context)
