"""The spans of personal data in each text, and the texts with those spans masked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.columns import (
    join_doc_results,
    let,
    text_digest,
    unique_column_name,
    sanitized_text,
)
from tallyard.llm.pii.candidates import dispatch_by_kind, find_candidates
from tallyard.llm.pii.model import fit_span_classifier, extract_evidence
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize

MAX_EXAMPLES = 20_000


def find_personal_data(
    docs: DataFrame, *, threshold: float = 0.5, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by start offset and then by `PII_KINDS` order.

    Each span has a `kind`, a `start` and exclusive `end` in code points, the classifier's
    `probability`, and a `certain` flag. Emails, IP addresses, card numbers and phone numbers that
    pass validation are certain and always reported. Any other candidate is reported if its
    probability exceeds `threshold` and it is not contained in another span. The classifier is
    trained on at most `max_examples` candidates; labeler accuracies are estimated from all of them.

    Null and empty texts have no spans. Duplicate texts count once in training, every input row gets
    an output row regardless of its id, and other columns are ignored.
    Texts are never truncated, and empty input gives an empty result.
    """
    keyed_docs = docs.select("doc_id", text_digest().alias("text_key"))
    doc_spans = lookup_join(
        keyed_docs, _detect_spans_by_text(docs, threshold, max_examples), "text_key"
    )
    return doc_spans.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, *, threshold: float = 0.5, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Replace each span from `find_personal_data` with a mask such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans are fully redacted and each gets a mask. Texts without spans, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "_spans")
    byte_spans = F.transform(
        "spans", lambda span: span.dropFields("start", "end", "certain", "probability")
    )
    spans_by_text = _detect_spans_by_text(docs, threshold, max_examples).select(
        "text_key", byte_spans.alias(spans_col)
    )
    redacted_text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(
        _mask_spans(F.col(spans_col))
    )
    return (
        join_doc_results(docs, text_digest(), spans_by_text, "left")
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def _detect_spans_by_text(
    docs: DataFrame, threshold: float, max_examples: int
) -> DataFrame:
    evidence = materialize(extract_evidence(find_candidates(docs)))
    scored = evidence.withColumn(
        "probability", fit_span_classifier(evidence, max_examples).probability()
    )
    span_window = Window.partitionBy("text_key").orderBy(
        "start", F.desc("end"), F.desc("certain"), "kind"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    kind_name = dispatch_by_kind(
        lambda kind: F.when(F.col("certain"), kind.name).otherwise(
            kind.otherwise or kind.name
        )
    )
    detail_cols = ("end", "certain", "probability", "byte_start", "byte_end")
    span = F.struct(
        "start", F.col("kind").alias("order"), kind_name.alias("kind"), *detail_cols
    )
    return (
        scored.where(F.col("certain") | (F.col("probability") > threshold))
        .withColumn("reached", F.zeroifnull(max_previous_end))
        .where(F.col("certain") | (F.col("end") > F.col("reached")))
        .groupBy("text_key")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(span)),
                lambda span: span.dropFields("order"),
            ).alias("spans")
        )
    )


def _mask_spans(spans: Column) -> Column:
    """Return the text with its spans masked. The text is sliced as bytes, where seeking to an offset is O(1)."""

    def build_masked_text(text_bytes: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, unmasked text lies exactly between end n and start n + 1.
        def concat_gap_and_mask(span: Column, index: Column) -> Column:
            gap_start = F.zeroifnull(F.get(ends, index - 1))
            gap = F.substring(
                text_bytes, gap_start + 1, span["byte_start"] - gap_start
            ).cast("string")
            return F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))

        suffix = F.substring(
            text_bytes, F.array_max(ends) + 1, F.length(text_bytes)
        ).cast("string")
        return F.concat(
            F.array_join(F.transform(spans, concat_gap_and_mask), ""), suffix
        )

    sorted_ends = F.sort_array(spans["byte_end"])
    return let(
        sanitized_text().cast("binary"),
        lambda text_bytes: let(
            sorted_ends, lambda ends: build_masked_text(text_bytes, ends)
        ),
    )
