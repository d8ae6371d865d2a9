"""Duplicate listing detection and full-text search over product titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.text import words
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import get_top_n_per_group
from tallyard.operators.similarity import find_similar_groups, find_similar_pairs
from tallyard.plans.shop import extract_search_phrases
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75


def product_match_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find likely duplicates: all pairs of listings whose titles share at least `threshold` of their distinct words."""
    return find_similar_pairs(_load_title_tokens(spark, data_dir), threshold).toDF(
        "sku_a", "sku_b", "shared_words", "similarity"
    )


def product_match_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Map each listing to the master listing (lowest SKU) of its duplicate group.

    Unlike `product_match_pairs`, this may occasionally miss a match, but it scales linearly
    regardless of how many listings are similar.
    """
    listings = materialize(
        find_similar_groups(_load_title_tokens(spark, data_dir), threshold).toDF(
            "sku", "master_sku"
        )
    )
    group_sizes = listings.groupBy("master_sku").agg(F.count("*").alias("group_size"))
    return lookup_join(listings, group_sizes, "master_sku").select(
        "sku", "master_sku", "group_size"
    )


def product_search(
    spark: SparkSession, data_dir: str, phrases: int = 100, results: int = 10
) -> DataFrame:
    """Return the top `results` products by BM25 title score for each of the `phrases` most frequent search phrases."""
    phrase_counts = (
        extract_search_phrases(load(spark, data_dir, "web_hits"))
        .groupBy("phrase")
        .count()
    )
    query_terms = materialize(
        phrase_counts.orderBy(F.desc("count"), "phrase")
        .limit(phrases)
        .select(
            "phrase", F.explode(F.array_distinct(F.split("phrase", " "))).alias("term")
        )
    )
    titles = _load_title_tokens(spark, data_dir).withColumn("length", F.size("tokens"))
    postings = materialize(
        titles.select(
            F.col("id").alias("sku"), "length", F.explode_outer("tokens").alias("term")
        )
        .join(query_terms, "term", "semi")
        .groupBy("term", "sku", "length")
        .agg(F.count("*").alias("frequency"))
    )
    doc_frequencies = materialize(
        query_terms.join(
            postings.groupBy("term").agg(F.count("*").alias("holders")), "term"
        )
    )
    nonzero_length = F.nullif("length", F.lit(0))
    corpus_stats = titles.agg(
        F.struct(
            F.count(nonzero_length).alias("size"),
            F.avg(nonzero_length).alias("mean_length"),
        )
    ).scalar()

    term_frequency = F.col("frequency")
    idf = F.log(
        1
        + (F.col("catalogue.size") - F.col("holders") + 0.5) / (F.col("holders") + 0.5)
    )
    length_norm = K1 * (1 - B + B * F.col("length") / F.col("catalogue.mean_length"))
    scores = (
        lookup_join(postings, doc_frequencies, "term", "inner")
        .withColumn("catalogue", corpus_stats)
        .groupBy("phrase", "sku")
        .agg(
            F.sum(
                idf * (K1 + 1) * term_frequency / (term_frequency + length_norm)
            ).alias("score")
        )
    )
    top_results = get_top_n_per_group(
        scores, ["phrase"], [F.round("score", 9).desc(), "sku"], results, "result_rank"
    )
    return top_results.select("phrase", "result_rank", "sku", "score")


def _load_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "products").select(
        F.col("sku").alias("id"), words("title").alias("tokens")
    )
