"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII masking and tokenization.

Each stage takes the SparkSession, the previous stage's output, and the data directory containing the
auxiliary tables. Every stage except the last preserves its input columns, including extra ones. All
stages handle null values, empty or very long texts, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.cli import run_jobs_cli
from tallyard.llm.columns import unique_column_name
from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.jaccard_join import drop_near_duplicates
from tallyard.llm.pii import redact_personal_data
from tallyard.llm.queries import SENTENCEPIECE_MODEL_FILE, train_toxicity_model
from tallyard.llm.sentence_pieces import Tokenizer, encode_documents
from tallyard.llm.toxicity import drop_toxic
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`.

    Null and empty texts are scored with the model's prior.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each cluster.

    Duplicate rows are collapsed into one. Texts with no words are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Null and empty texts are retained."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and count `n_chars` of the masked texts anew. All rows stay, the others unchanged."""
    original_hash_col = unique_column_name(docs, "_original")
    masked_df = redact_personal_data(
        docs.withColumn(original_hash_col, F.xxhash64("text"))
    )
    if "n_chars" in docs.columns:
        is_unchanged = F.xxhash64("text") == F.col(original_hash_col)
        masked_df = masked_df.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return masked_df.drop(original_hash_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `ids` (including EOS), `n_tokens` and `lossless`.

    `lossless` is true if the tokens decode to exactly the input text. A null or empty text yields only the EOS ID.
    """
    encoded_df = encode_documents(
        docs.select("doc_id", "text"),
        Tokenizer.load(SENTENCEPIECE_MODEL_FILE),
        decode=True,
    )
    return encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_jobs_cli([run], "corpus_pipeline.py", __doc__, argv=None, spark=None)
