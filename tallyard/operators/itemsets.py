"""Frequent itemset mining. The operators expect baskets in the format returned by `deduplicate_baskets`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.edges import symmetrize_edges
from tallyard.operators.joins import lookup_join, salted_join
from tallyard.sources.scratch import materialize

# Baskets up to this size are exploded directly into pairs.
MAX_SHORT_BASKET_SIZE = 100


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets by their set of items, recording the number of occurrences in `copies`.

    Expects one row per `basket` with distinct `items`. Avoids generating pairs again for repeated baskets.
    """
    grouped = baskets.groupBy(F.sort_array("items").alias("items"))
    return grouped.agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))


def count_items(baskets: DataFrame) -> DataFrame:
    """Return the `count` of baskets that contain each `item`."""
    return (
        baskets.withColumn("item", F.explode("items"))
        .groupBy("item")
        .agg(_support_count())
    )


def find_frequent_pairs(
    baskets: DataFrame,
    min_count: int,
    *,
    keys: Sequence[str] = (),
    short_basket: int = MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Return the exact `count` per key of every pair `item` < `other` found in at least `min_count` baskets.

    Long baskets are counted in full without being expanded into all of their pairs.
    `baskets` is read more than once.
    """
    is_short = F.size("items") <= short_basket
    counts = (
        baskets.where(is_short & (F.size("items") > 1))
        .select(*keys, "copies", F.sort_array("items").alias("items"))
        .select("*", F.posexplode("items").alias("place", "item"))
        .withColumn(
            "other", F.explode(F.slice("items", F.col("place") + 2, short_basket))
        )
        .groupBy(*keys, "item", "other")
        .agg(_support_count())
    )
    long_baskets = baskets.where(~is_short)
    if not long_baskets.isEmpty():
        counts = materialize(counts)
        long_pairs = _expand_long_basket_pairs(
            long_baskets, counts.drop("count"), min_count, keys
        )
        all_pairs = long_pairs.unionByName(counts.withColumnRenamed("count", "copies"))
        counts = all_pairs.groupBy(*keys, "item", "other").agg(_support_count())
    return counts.where(F.col("count") >= min_count)


def _expand_long_basket_pairs(
    baskets: DataFrame, short_pairs: DataFrame, min_count: int, keys: Sequence[str]
) -> DataFrame:
    """Return one row per long basket and candidate frequent pair in it.

    An item is common if it occurs in at least `min_count` long baskets. A pair with a rare item can be
    frequent only if it also occurs in a short basket, so checking `short_pairs` is enough for those items.
    """
    lines = baskets.select(*keys, "basket", "copies", F.explode("items").alias("item"))
    item_flags = lines.groupBy(*keys, "item").agg(
        (F.sum("copies") >= min_count).alias("common")
    )
    lines = materialize(lookup_join(lines, item_flags, [*keys, "item"]))
    other_lines = lines.drop("copies").withColumnsRenamed(
        {"item": "other", "common": "other_common"}
    )
    is_ordered = F.col("item") < F.col("other")

    common_pairs = salted_join(
        lines.where("common"), other_lines.where("other_common"), [*keys, "basket"]
    ).where(is_ordered)
    rare_lines = lines.where(~F.col("common"))
    candidates = lookup_join(
        symmetrize_edges(short_pairs, "item", "other"),
        rare_lines,
        [*keys, "item"],
        "inner",
    )
    rare_pairs = lookup_join(
        candidates, other_lines, [*keys, "basket", "other"], "inner"
    ).where(F.col("other_common") | is_ordered)
    return common_pairs.unionByName(rare_pairs).select(
        *keys,
        F.least("item", "other").alias("item"),
        F.greatest("item", "other").alias("other"),
        "copies",
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    min_count: int,
    max_size: int,
    *,
    short_basket: int = MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Return the sorted `items` and `count` of each itemset of up to `max_size` items in at least `min_count` baskets.

    Itemsets grow by one item per iteration, as in Eclat (Zaki, 2000). Each basket is projected once
    per frequent `prefix` it contains, keeping only the items that are known to extend that prefix.
    """
    frequent_items = materialize(
        count_items(baskets).where(F.col("count") >= min_count)
    )
    itemsets = [frequent_items.select(F.array("item").alias("items"), "count")]
    lines = baskets.where(F.size("items") > 1).select(
        "basket", "copies", F.explode("items").alias("item")
    )
    projected = (
        lookup_join(lines, frequent_items, "item", "semi")
        .groupBy("basket", "copies")
        .agg(F.collect_list("item").alias("items"))
        .withColumn("prefix", F.slice("items", 1, 0))
    )
    for _ in range(2, max_size + 1):
        projected = materialize(projected.where(F.size("items") > 1))
        pairs = materialize(
            find_frequent_pairs(
                projected, min_count, keys=["prefix"], short_basket=short_basket
            )
        )
        itemsets.append(
            pairs.select(
                F.concat("prefix", F.array("item", "other")).alias("items"), "count"
            )
        )
        # Only frequent items extend a prefix, so each list has at most (basket lines / min_count) entries.
        extensions = pairs.groupBy("prefix", "item").agg(
            F.collect_list("other").alias("extensions")
        )
        projected = lookup_join(
            projected.withColumn("item", F.explode("items")),
            extensions,
            ["prefix", "item"],
            "inner",
        )
        projected = projected.select(
            "basket",
            "copies",
            F.array_intersect("extensions", "items").alias("items"),
            F.array_append("prefix", F.col("item")).alias("prefix"),
        )
    return reduce(DataFrame.unionByName, itemsets)


def _support_count() -> Column:
    return F.sum("copies").alias("count")
