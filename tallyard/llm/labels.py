"""Labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.columns import join_doc_results, sanitized_text
from tallyard.sources.scratch import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` cast to string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Join `docs` to `labels` on `doc_id` and return distinct `text` and `label` pairs, labelled by `label_column`.

    Deduplication keeps a frequently repeated text from dominating a model. Null ids and labels other
    than 0 and 1 are ignored. The result is materialized because training reads it several times.
    """
    valid_labels = labels.where(F.col(label_column).isin(0, 1)).select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return materialize(
        join_doc_results(texts, F.col("doc_id"), valid_labels.distinct(), "inner")
        .drop("doc_id")
        .distinct()
    )
