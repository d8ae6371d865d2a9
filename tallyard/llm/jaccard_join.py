"""An exact Jaccard self-join of word shingles, by pigeonholing the blocks of `parity_sketches`.

1. Documents with the same shingles become one set, however many copies there are.
2. One aggregate finds the blocks that only one set has. A set with more of them than its slack
   links with nothing, which settles most of a corpus.
3. Every other set offers its slack + 1 rarest blocks. Two linked sets offer a block in common, while
   the blocks of a widespread passage come last and are seldom offered.
4. Each such set is compared with its anchor, the first set that has one of those blocks. The sets
   within half their slack of an anchor all link with each other, by the triangle inequality. So a
   crowd of close copies costs one comparison per member, and its links are counted without a look.
5. The sets of an anchor are packed into tiles of bounded size, and the join on blocks pairs a set
   with tiles instead of with other sets. One task verifies two tiles, so a crowd of looser copies
   is spread over many tasks, and its pairs never become rows.

No link is lost and none is invented, short of a collision between 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.columns import join_findings, whole_text
from tallyard.llm.parity_sketches import (
    place_in_bands,
    shingle_sets,
    sketch_blocks,
    verified_links,
)
from tallyard.llm.tasks import Columns, map_texts
from tallyard.llm.words import Lists, mix
from tallyard.operators.components import label_components
from tallyard.operators.joins import lookup, salted_join
from tallyard.session import shuffle_partitions
from tallyard.sources.scratch import materialize

# A set weighs this much in a tile beyond its shingles, which bounds the number of short sets in one.
SET_WEIGHT = 200
# The two halves of a set's 128-bit digest.
DIGEST = ["digest", "digest_rest"]
# The sets close to an anchor form one party, and its other sets a second. No tile mixes parties.
PARTY = ["anchor", "is_close"]
SHINGLED = "set_id long, shingles array<long>"


@dataclass(frozen=True)
class Similarity:
    """Texts link if their sets of `width`-word shingles share `percent` of their union.

    Words are cut at ASCII white space, and A to Z are lower-cased. `tile_shingles` sizes the
    tasks that verify, and has no effect on the result.
    """

    width: int = 5
    percent: int = 75
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 60 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the sketches have enough blocks only above 60 percent"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """For each row its `doc_id`, `n_shingles`, `component_id` and `n_links`.

    The component is named by the lowest id that a chain of links reaches, and `n_links` counts
    the other rows that the row links with, copies included. A null or wordless text links with
    nothing. Rows with a null or repeated id take part like any other. Other columns are ignored.
    Texts of any length are read whole, and an empty table gives an empty result.
    """
    grouped = _grouped_rows(docs, similarity)
    return grouped.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """One row of each component, with all its columns: that with the lowest id, a null id coming last.

    Wordless texts all stay, as they link with nothing. Of rows equal in id and text, one stays.
    """
    grouped = _grouped_rows(docs, similarity)
    verdicts = materialize(
        grouped.groupBy("row").agg(
            F.bool_or(F.col("row") == F.col("first")).alias("stays"),
            F.count("*").alias("n"),
        )
    )
    stays, repeated = F.col("stays"), F.col("n") > 1
    single = join_findings(
        docs, _row_identity(), verdicts.where(~stays | repeated).select("row"), "anti"
    )
    repeats = join_findings(
        docs, _row_identity(), verdicts.where(stays & repeated).select("row"), "semi"
    )
    return single.union(repeats.dropDuplicates(["doc_id", "text"]))


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Every link between two different sets, and the set of each row that has words.

    Links are `doc_id`, `other_id` and `jaccard`, where a set goes by the lowest id among its
    copies. The second table gives each `doc_id` that `representative`. A crowd of near copies has
    very many links; `near_duplicate_groups` sums them up without listing them.
    """
    rows, sets = _distinct_sets(docs, similarity)
    offers, members = _candidates(docs, sets, similarity)
    # Each link needs its similarity, so none is taken for granted.
    members = members.withColumn("is_close", F.lit(False))
    links = _verify(
        offers, members, similarity, _list_links, "one long, other long, jaccard double"
    )
    for end in ("one", "other"):
        names = sets.select(
            F.col("set_id").alias(end), F.col("first.doc_id").alias(f"{end}_id")
        )
        links = lookup(links, names, end)
    ends = ("one_id", "other_id")
    return (
        links.select(
            F.least(*ends).alias("doc_id"),
            F.greatest(*ends).alias("other_id"),
            "jaccard",
        ),
        lookup(rows, sets, DIGEST, "inner").select(
            "row.doc_id", F.col("first.doc_id").alias("representative")
        ),
    )


def _row_identity() -> Column:
    """Tells rows apart even if ids are null or repeated, and sorts them by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(whole_text()).alias("text_hash"),
    )


def _grouped_rows(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Each `row` with its `doc_id`, `n_shingles`, `n_links` and the `first` row of its component."""
    rows, sets = _distinct_sets(docs, similarity)
    offers, members = _candidates(docs, sets, similarity)
    verified = _verify(
        offers, members, similarity, _sum_up_links, "src long, dst long, n_links long"
    )
    linked = materialize(verified.union(_close_links(members)))
    degrees = linked.groupBy(F.col("src").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    joined = label_components(
        sets.join(degrees, "set_id"), "set_id", linked.select("src", "dst"), "component"
    )
    joined = materialize(joined.select(*DIGEST, "first", "n_links", "component"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("first_linked"))
    outcomes = sets.join(
        lookup(joined.drop("first"), firsts, "component"), DIGEST, "left"
    ).select(
        *DIGEST,
        F.coalesce("first_linked", "first").alias("first"),
        (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
    )
    return lookup(rows, outcomes, DIGEST).select(
        "row",
        "row.doc_id",
        "n_shingles",
        F.coalesce("first", "row").alias("first"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _distinct_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Each row with the digest of its set; and each set but the empty one with its `first` row and `copies`."""

    def describe(texts: pa.Array, identities: pa.Array) -> Columns:
        shingles = shingle_sets(texts, similarity.width)
        placed = place_in_bands(shingles.sizes(), similarity.percent)
        return {
            "row": identities,
            "n_shingles": shingles.sizes(),
            "n_bands": np.bincount(placed.owners, minlength=len(texts)),
            "digest": shingles.sums().view(np.int64),
            "digest_rest": shingles.holding(mix(shingles.values)).sums().view(np.int64),
        }

    identity = _row_identity().alias("row")
    row_type = docs.select(identity).schema["row"].dataType.simpleString()
    schema = (
        f"row {row_type}, n_shingles long, n_bands int, digest long, digest_rest long"
    )
    rows = materialize(map_texts(docs, describe, schema, identity))
    sets = (
        rows.where(F.col("n_shingles") > 0)
        .groupBy(*DIGEST, F.col("n_shingles").alias("size"), "n_bands")
        .agg(F.min("row").alias("first"), F.count("*").alias("copies"))
    )
    return rows.drop("n_bands"), materialize(
        sets.withColumn("set_id", F.monotonically_increasing_id())
    )


def _blocks(docs: DataFrame, similarity: Similarity, *name: str) -> DataFrame:
    """One row per `block` of each sketch, with its `band`, `slack` and `owner`: the column `name`, else the digest."""

    def sketch(texts: pa.Array, names: pa.Array | None = None) -> Columns:
        shingles = shingle_sets(texts, similarity.width)
        placed = place_in_bands(shingles.sizes(), similarity.percent)
        owners = shingles.sums().view(np.int64) if names is None else np.asarray(names)
        blocks = sketch_blocks(shingles, placed).to_arrow()
        return {
            "owner": owners[placed.owners],
            "band": placed.bands,
            "slack": placed.slack,
            "blocks": blocks,
        }

    sketches = map_texts(
        docs, sketch, "owner long, band int, slack int, blocks array<long>", *name
    )
    return sketches.select("owner", "band", "slack", F.explode("blocks").alias("block"))


def _unsettled_texts(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """One `text` for each `set_id` that in some band has too few blocks of its own to rule out a link."""
    own_blocks = (
        _blocks(docs, similarity)
        .groupBy("block")
        .agg(
            *(F.min(name).alias(name) for name in ("owner", "band", "slack")),
            F.max("owner").alias("last_owner"),
        )
        .where(F.col("owner") == F.col("last_owner"))
    )
    settled_bands = (
        own_blocks.groupBy("owner", "band", "slack")
        .count()
        .where(F.col("count") > F.col("slack"))
        .groupBy(F.col("owner").alias("digest"))
        .agg(F.count("*").alias("n_bands"))
    )
    unsettled = sets.join(settled_bands, ["digest", "n_bands"], "anti").select(
        "first", "set_id"
    )
    texts = join_findings(
        docs.select("doc_id", "text"), _row_identity(), unsettled, "inner"
    )
    spread = texts.select("set_id", "text").repartition(
        shuffle_partitions(docs.sparkSession), "set_id"
    )
    return materialize(spread.distinct())


def _offers(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Of each sketch's slack + 1 rarest blocks, those that others have too, with the lowest such set as `anchor`."""
    blocks = materialize(
        _blocks(texts, similarity, "set_id").withColumnRenamed("owner", "set_id")
    )
    shared = blocks.groupBy("block").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("anchor")
    )
    rarest_first = Window.partitionBy("set_id", "band").orderBy(
        F.asc_nulls_first("holders"), "block"
    )
    return materialize(
        lookup(blocks, shared.where(F.col("holders") > 1), "block")
        .withColumn("rank", F.row_number().over(rarest_first))
        .where((F.col("rank") <= F.col("slack") + 1) & F.col("holders").isNotNull())
        .select("set_id", "block", "anchor")
    )


def _candidates(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """The offers; and each set that makes one, with its `shingles`, `copies`, `anchor` and whether it `is_close`."""

    def shingle(texts: pa.Array, set_ids: pa.Array) -> Columns:
        shingles = shingle_sets(texts, similarity.width)
        return {
            "set_id": set_ids,
            "shingles": shingles.holding(shingles.values.view(np.int64)).to_arrow(),
        }

    texts = _unsettled_texts(docs, sets, similarity)
    offers = _offers(texts, similarity)
    shingled = map_texts(texts, shingle, SHINGLED, "set_id")
    anchors = offers.groupBy("set_id").agg(F.min("anchor").alias("anchor"))
    anchored = anchors.join(sets, "set_id").join(shingled, "set_id")
    distance = (
        F.col("size")
        + F.size("centre")
        - 2 * F.size(F.array_intersect("shingles", "centre"))
    )
    is_close = distance * (100 + similarity.percent) <= F.col("size") * (
        100 - similarity.percent
    )
    members = lookup(anchored, shingled.toDF("anchor", "centre"), "anchor").withColumn(
        "is_close", is_close
    )
    return offers.drop("anchor"), materialize(
        members.select("set_id", "shingles", "size", "copies", *PARTY)
    )


def _visits(offers: DataFrame, members: DataFrame, tile_shingles: int) -> DataFrame:
    """Each `set_id` with its own `tile`, and every `other_tile` of each party that offers a block that it offers."""
    parties = members.select(
        "set_id", "size", "is_close", F.xxhash64(*PARTY).alias("party")
    )
    pieces = parties.groupBy("party").agg(
        F.ceil(F.sum(F.col("size") + SET_WEIGHT) / tile_shingles).alias("pieces")
    )
    placed = materialize(
        offers.join(lookup(parties, pieces, "party").drop("size"), "set_id")
    )
    offering = (
        placed.select("block", "party", "pieces")
        .distinct()
        .toDF("block", "other_party", "other_pieces")
    )
    return (
        salted_join(placed, offering, ["block"])
        .where(~F.col("is_close") | (F.col("party") != F.col("other_party")))
        .drop("block")
        .distinct()
        .withColumn(
            "other_piece", F.explode(F.sequence(F.lit(0), F.col("other_pieces") - 1))
        )
        .select(
            "set_id",
            F.xxhash64("party", F.pmod(F.xxhash64("set_id"), "pieces")).alias("tile"),
            F.xxhash64("other_party", "other_piece").alias("other_tile"),
        )
    )


def _verify(
    offers: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    report: Callable,
    schema: str,
) -> DataFrame:
    """What `report` makes of the links, each found once, but for those between two sets close to one anchor."""

    def compare(tiles: pa.Table) -> pa.Table:
        shingles = Lists.from_arrow(tiles["shingles"].combine_chunks())
        unsigned = shingles.holding(shingles.values.view(np.uint64))
        across = tiles["low_tile"][0] != tiles["high_tile"][0]
        return report(
            tiles,
            verified_links(
                unsigned,
                similarity.percent,
                tiles["tile"].to_numpy() if across else None,
            ),
        )

    return (
        _visits(offers, members, similarity.tile_shingles)
        .join(members.select("set_id", "shingles", "copies"), "set_id")
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        .repartition(shuffle_partitions(offers.sparkSession), "low_tile", "high_tile")
        .groupBy("low_tile", "high_tile")
        .applyInArrow(compare, schema)
    )


def _close_links(members: DataFrame) -> DataFrame:
    """What `_sum_up_links` would say of the links between the sets close to each anchor, which link with it too."""
    close = members.where("is_close")
    counted = lookup(
        close, close.groupBy("anchor").agg(F.sum("copies").alias("rows")), "anchor"
    )
    return counted.select("set_id", "anchor", F.col("rows") - F.col("copies"))


def _list_links(members: pa.Table, links: Iterator) -> pa.Table:
    ids = members["set_id"].to_numpy()
    layout = pa.schema(
        {"one": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}
    )
    batches = [
        pa.record_batch([np.full(len(others), ids[one]), ids[others], jaccard], layout)
        for one, others, jaccard in links
    ]
    return pa.Table.from_batches(batches, layout)


def _sum_up_links(members: pa.Table, links: Iterator) -> pa.Table:
    """For each linked set, an edge to the leader of its component among the members, and the rows it links with."""
    ids = members["set_id"].to_numpy()
    copies = members["copies"].to_numpy()
    leaders = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for one, others, _ in links:
        n_links[one] += copies[others].sum()
        n_links[others] += copies[one]
        leaders[np.isin(leaders, leaders[others])] = leaders[one]
    return pa.table({"src": ids, "dst": ids[leaders], "n_links": n_links}).filter(
        n_links > 0
    )
