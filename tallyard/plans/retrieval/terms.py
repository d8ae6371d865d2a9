"""TF-IDF keyword extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.text import words
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import prune_top_n_candidates, get_top_n_per_group
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

# Maximum number and byte length of broadcast terms. All other terms use a shuffle join.
COMMON_TERMS, COMMON_TERM_BYTES = 250_000, 64
# Scores are rounded to this many decimals for ranking. Ties are broken by term, ascending.
DECIMALS = 9


def tfidf_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` terms of each document by TF-IDF score.

    A few common terms make up most of any text. These are scored exactly through a broadcast join,
    and all other terms get an upper bound. Only terms that can still reach a document's top `k` are
    shuffled. The term counts are therefore read twice: to build the vocabulary and for scoring.
    """
    all_counts = materialize(
        _count_terms(load(spark, data_dir, "documents")), split_by="is_total"
    )
    doc_totals = all_counts.where("is_total")
    term_counts = all_counts.where(~F.col("is_total"))
    num_documents = (
        doc_totals.where(F.col("term_count") > 0)
        .agg(F.count_distinct("doc_id"))
        .scalar()
    )
    vocabulary = materialize(
        term_counts.groupBy("term").agg(F.count("*").alias("doc_count"))
    )
    score = F.col("term_count") * F.log(num_documents / F.col("doc_count"))
    upper_bounds = (
        term_counts.join(
            F.broadcast(materialize(_get_most_common_terms(vocabulary))), "term", "left"
        )
        .withColumn("is_common", F.col("doc_count").isNotNull())
        .fillna({"doc_count": 1})
        .select("doc_id", "term", "term_count", "is_common", score.alias("at_most"))
    )
    margin = 10.0 ** (1 - DECIMALS)
    candidates = prune_top_n_candidates(
        upper_bounds, "doc_id", "at_most", k, margin, exact="is_common", tiebreak="term"
    )
    # Many terms occur in only one document, so omit them from the lookup and default `doc_count` to 1.
    with_doc_counts = lookup_join(
        candidates, vocabulary.where(F.col("doc_count") > 1), "term"
    ).fillna({"doc_count": 1})
    top_terms = get_top_n_per_group(
        with_doc_counts,
        ["doc_id"],
        [F.round(score, DECIMALS).desc(), "term"],
        k,
        "term_rank",
    )
    return top_terms.select(
        "doc_id", "term_rank", "term", "term_count", "doc_count", score.alias("score")
    )


def _get_most_common_terms(vocabulary: DataFrame) -> DataFrame:
    """Return up to `COMMON_TERMS` short terms with the highest `doc_count`, using a histogram to find the cutoff."""
    short_terms = vocabulary.where(F.octet_length("term") <= COMMON_TERM_BYTES)
    histogram = short_terms.groupBy(F.col("doc_count").alias("level")).count()
    cumulative_counts = histogram.withColumn(
        "terms", F.sum("count").over(Window.orderBy(F.desc("level")))
    )
    min_doc_count = (
        cumulative_counts.where(F.col("terms") <= COMMON_TERMS)
        .agg(F.min("level"))
        .scalar()
    )
    return short_terms.where(F.col("doc_count") >= min_doc_count)


def _count_terms(documents: DataFrame) -> DataFrame:
    """Compute `term_count` per document and `term` without a shuffle by run-length encoding the sorted words.

    Each document also gets a row flagged `is_total`, with a null term and the total word count.
    """
    run_ends = F.transform(
        "words",
        lambda word, index: F.when(~word.eqNullSafe(F.get("words", index + 1)), index),
    )
    is_total = F.col("run") == 0
    term_count = F.when(is_total, F.size("words")).otherwise(
        F.col("end") - F.get("ends", F.col("run") - 1)
    )
    return (
        documents.select("doc_id", F.sort_array(words("text")).alias("words"))
        .withColumn("ends", F.array_prepend(F.array_compact(run_ends), -1))
        # Use posexplode_outer: with posexplode, Spark infers a filter that recomputes the whole array for every word.
        .select("*", F.posexplode_outer("ends").alias("run", "end"))
        .select(
            "doc_id", F.get("words", F.col("end")), term_count.cast("long"), is_total
        )
        .toDF("doc_id", "term", "term_count", "is_total")
    )
