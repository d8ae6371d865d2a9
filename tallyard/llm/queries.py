"""Queries that run each corpus operator on the full tables of a data directory and return flattened results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.columns import create_literal_df, sanitized_text
from tallyard.llm.decontamination import flag_contamination
from tallyard.llm.jaccard_join import near_duplicate_groups
from tallyard.llm.labels import in_fold, get_labelled_texts
from tallyard.llm.license_templates import BASE_PHRASES
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.pii import find_personal_data
from tallyard.llm.pii.kinds import VALIDATED_PII_KINDS
from tallyard.llm.quality_classifier import fit_quality
from tallyard.llm.quality_rules import judge_quality
from tallyard.llm.sentence_pieces import Tokenizer, encode_documents
from tallyard.llm.sharding import assign_shards, text_size
from tallyard.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from tallyard.llm.url_filters import filter_urls
from tallyard.operators.joins import lookup_join
from tallyard.sources.tables import load

# (held-out fold, number of folds) for each classifier.
QUALITY_HELD_OUT = (0, 5)
TOXICITY_HELD_OUT = (1, 3)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# The URL path of a document's page ends with the document id.
URL_DOC_ID_PATTERN = r"^[^?#]*/([0-9]+)(?:/|\.html?)?(?:[?#]|$)"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document, as `kind:start:end` in `spans`.

    The counts and `base_sha256` cover the certain spans only, which do not depend on the rest of the corpus.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter("certain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    doc_spans = find_personal_data(load(spark, data_dir, "documents"))
    return doc_spans.withColumn(
        "certain", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *(count_certain_spans(kind.name) for kind in VALIDATED_PII_KINDS),
        F.sha2(format_spans(F.col("certain")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document, the positions of the three base phrases and the best score."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{spans_col}.label")), ",")

    doc_spans = scan_licenses(load(spark, data_dir, "documents"))
    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: span.template < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.zeroifnull(F.array_max("spans.score")).alias("score"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is of good quality, excluding the held-out fold from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_HELD_OUT)
    model = fit_quality(
        get_labelled_texts(
            docs, load(spark, data_dir, "labels").where(~is_held_out), "quality"
        )
    )
    return _select_predictions(
        docs.withColumn("score", model.score()), is_held_out, threshold
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Predict the probability that each document is toxic, excluding the held-out fold from training."""
    scored_docs = train_toxicity_model(spark, data_dir).with_scores(
        load(spark, data_dir, "documents")
    )
    return _select_predictions(scored_docs, in_fold(*TOXICITY_HELD_OUT), threshold)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the held-out fold."""
    labels = load(spark, data_dir, "labels").where(~in_fold(*TOXICITY_HELD_OUT))
    return fit_toxicity(
        get_labelled_texts(load(spark, data_dir, "documents"), labels, "toxic")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, units and names."""
    flagged_docs = flag_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged_docs.withColumn(
        "item_ids", F.array_join(F.col("item_ids").cast("array<string>"), ",")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and the fences of its language and source."""
    results = judge_quality(load(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    Shard boundaries depend on the whole corpus and are not stable when a shard is added, so `grown_shard` is null.
    """
    docs = load(spark, data_dir, "documents").withColumns(
        {"size": text_size(), "text_crc32": F.crc32(sanitized_text())}
    )
    return assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession,
    data_dir: str,
    model: str = SENTENCEPIECE_MODEL_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded_docs = encode_documents(
        load(spark, data_dir, "documents"),
        Tokenizer.load(model, tokenizer_dir),
        decode=True,
    )
    return encoded_docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation.

    A page counts as bad if the document referenced by its URL is labelled toxic or low quality.
    """
    doc_id = F.regexp_extract("url", URL_DOC_ID_PATTERN, 1).try_cast("long")
    pages = load(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    doc_labels = (
        load(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.bool_or(is_bad).alias("bad"))
    )
    return filter_urls(
        lookup_join(pages, doc_labels, "doc_id"),
        create_literal_df(spark, URL_RULES, "verdict", "host", "path"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using Jaccard similarity of five-word shingles."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def _select_predictions(
    scored_docs: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
