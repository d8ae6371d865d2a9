"""Spelling corrections for search words that match no product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.text import words
from tallyard.operators.joins import salted_join
from tallyard.plans.shop import is_hit_type
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

# Join keys are built from a prefix of this length, which limits their number and size for very long words.
KEY_PREFIX_LENGTH = 24


def search_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search word found in no title, suggest the title word one edit away with the highest product count.

    An edit is an insertion, deletion, substitution or adjacent transposition. Words one edit apart
    become equal after deleting at most one letter from each, and so do their prefixes. Candidates
    are generated by joining on these deletion variants, then verified against the full words.
    """
    search_logs = [
        load(spark, data_dir, "app_searches"),
        load(spark, data_dir, "web_hits").where(is_hit_type("search")),
    ]
    app_searches, web_searches = (
        df.select(df.columns[0], "search_text").distinct() for df in search_logs
    )
    vocabulary = materialize(
        _count_words(load(spark, data_dir, "products"), "title").toDF(
            "fixed_word", "product_count"
        )
    )
    search_words = _count_words(app_searches.union(web_searches), "search_text").toDF(
        "search_word", "search_count"
    )
    unknown_words = materialize(
        search_words.join(
            vocabulary, F.col("search_word") == F.col("fixed_word"), "anti"
        )
    )

    candidates = salted_join(
        _explode_deletion_variants(unknown_words, "search_word"),
        _explode_deletion_variants(vocabulary, "fixed_word"),
        ["key"],
    )
    best_match = F.min(F.struct(-F.col("product_count"), "fixed_word"))["fixed_word"]
    corrections = (
        candidates.drop("key", "search_count")
        .distinct()
        .where(_is_one_edit_apart(F.col("search_word"), F.col("fixed_word")))
        .groupBy("search_word")
        .agg(
            F.count("*").alias("candidate_count"),
            best_match.alias("fixed_word"),
            F.max("product_count").alias("product_count"),
        )
    )
    return unknown_words.join(corrections, "search_word", "left").fillna(
        0, ["candidate_count", "product_count"]
    )


def _count_words(df: DataFrame, text_column: str) -> DataFrame:
    """Count the rows that contain each word."""
    return (
        df.select(F.explode(F.array_distinct(words(text_column))).alias("word"))
        .groupBy("word")
        .count()
    )


def _explode_deletion_variants(df: DataFrame, word_column: str) -> DataFrame:
    """Explode each row into one row per join `key`: the word's prefix and each single-letter deletion of that prefix."""
    prefix = F.left(word_column, F.lit(KEY_PREFIX_LENGTH))
    variants = F.transform(
        F.sequence(F.lit(0), F.length(prefix)),
        lambda pos: F.concat(F.left(prefix, pos), F.substr(prefix, pos + 2)),
    )
    return df.withColumn("key", F.explode(F.array_distinct(variants)))


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether a single edit at the first mismatch makes two words equal. The words must differ."""

    def matches_after_edit(pos: Column) -> Column:
        def suffixes_match(left_offset: int, right_offset: int) -> Column:
            return F.substr(left, pos + left_offset) == F.substr(
                right, pos + right_offset
            )

        is_transposed = F.substring(left, pos, 2) == F.reverse(
            F.substring(right, pos, 2)
        )
        return (
            suffixes_match(1, 1)
            | suffixes_match(1, 0)
            | suffixes_match(0, 1)
            | (is_transposed & suffixes_match(2, 2))
        )

    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return F.exists(
        F.array(F.array_position(char_matches, False).cast("int")), matches_after_edit
    )
