"""Ingest web hits from the collector's JSON files into a validated, date-partitioned table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import truncate_to_day, truncate_to_month
from tallyard.loads.intake import QUARANTINE, append_new
from tallyard.loads.suppression import without_erased_hits
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import SCHEMAS
from tallyard.streaming.runner import create_file_stream_reader, stream_to_store

HITS, UNREADABLE = "hits", "unreadable_lines"
# Internal routing column that holds each row's target table.
TARGET_COLUMN = "_target"

HIT_TYPES = ("view", "click", "search", "cart", "purchase", "error", "ping")
MAX_CLOCK_SKEW = timedelta(minutes=5)
MAX_DELAY = timedelta(days=30)
# Regexes that extract account and visitor IDs from raw lines, even when the JSON is malformed.
ACCOUNT_IN_LINE = r'"account_id"\s*:\s*"?(-?[0-9]+)'
VISITOR_IN_LINE = r'"visitor_id"\s*:\s*"([^"]*)'


def load_hits(
    spark: SparkSession, in_dir: str, out_dir: str, files_per_batch: int | None = None
) -> None:
    """Incrementally load new JSON Lines files from `in_dir`.

    Redelivered hits are deduplicated. Valid hits go to the `hits` table, partitioned by `hit_date`,
    and invalid ones to `quarantine` with a rejection reason. Lines that cannot be parsed as hits go to
    `unreadable_lines`, with any extractable account and visitor IDs so that erasure jobs can find them.
    """
    reader = create_file_stream_reader(
        spark, SCHEMAS["web_hits"] + ", raw_line string", files_per_batch
    )
    stream_to_store(
        reader.json(in_dir, columnNameOfCorruptRecord="raw_line"), out_dir, _merge_lines
    ).drain()


def read_loaded_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all loaded hits, including quarantined ones. Valid hits have a null `reason`."""
    store = Store(spark, out_dir)
    hits = store.read(HITS).unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    return hits.select(
        "hit_id", "hit_date", "ts", "visitor_id", "hit_type", "url", "props", "reason"
    )


def hit_rejection_reason() -> Column:
    """Return the first validation rule that a hit fails, or null if it is valid."""
    received_at = F.col("received_at")
    return (
        F.when(F.col("visitor_id").isNull() | (F.col("visitor_id") == ""), "no_visitor")
        .when(F.col("ts").isNull(), "no_time")
        .when(
            ~F.col("ts").between(received_at - MAX_DELAY, received_at + MAX_CLOCK_SKEW),
            "bad_clock",
        )
        .when(
            F.col("hit_type").isNull() | ~F.col("hit_type").isin(*HIT_TYPES), "bad_type"
        )
    )


def merge_hits(store: Store, hits: DataFrame) -> None:
    """Validate a batch of hits and append the new ones, excluding any that have been erased from the store."""
    # Batches from `load_hits` were already validated during parsing.
    hits = without_erased_hits(
        store,
        (
            hits
            if TARGET_COLUMN in hits.columns
            else _validate_and_route(hits, is_hit=F.lit(True))
        ),
    )
    valid_df = _filter_by_target(HITS, hits)
    invalid_df = _filter_by_target(QUARANTINE, hits)
    append_new(store, HITS, valid_df.drop("reason"), ["hit_id"], "hit_date")
    append_new(
        store,
        QUARANTINE,
        invalid_df.withColumn("month", truncate_to_month("hit_date")),
        ["hit_id"],
        "month",
    )


def _validate_and_route(df: DataFrame, is_hit: Column) -> DataFrame:
    """Add `TARGET_COLUMN` to every row, and populate `reason` and `hit_date` for rows that are hits."""
    is_valid = F.col("reason").isNull()
    # Trust the device's event time only for valid hits; otherwise fall back to `received_at`.
    hit_date = truncate_to_day(
        F.when(is_valid, F.col("ts")).otherwise(F.col("received_at"))
    )
    return (
        df.withColumn("reason", F.when(is_hit, hit_rejection_reason()))
        .withColumn("hit_date", F.when(is_hit, hit_date))
        .withColumn(
            TARGET_COLUMN,
            F.when(~is_hit, UNREADABLE).when(is_valid, HITS).otherwise(QUARANTINE),
        )
    )


def _filter_by_target(table_name: str, df: DataFrame) -> DataFrame:
    return df.where(F.col(TARGET_COLUMN) == table_name).drop(TARGET_COLUMN)


def _merge_lines(store: Store, lines: DataFrame) -> None:
    """Parse and validate the lines once, materializing them by target table so each write scans only its own rows."""
    hit_cols = lines.drop("raw_line").columns
    is_hit = (
        F.col("raw_line").isNull()
        & F.col("hit_id").isNotNull()
        & F.col("received_at").isNotNull()
    )
    lines = materialize(_validate_and_route(lines, is_hit), split_by=TARGET_COLUMN)
    merge_hits(store, lines.where(F.col(TARGET_COLUMN) != UNREADABLE).drop("raw_line"))
    raw_line = F.coalesce("raw_line", F.to_json(F.struct(*hit_cols)))
    unreadable_df = _filter_by_target(UNREADABLE, lines).select(
        raw_line.alias("raw_line")
    )
    if not unreadable_df.isEmpty():
        id_exprs = {
            "account_id": F.regexp_extract("raw_line", ACCOUNT_IN_LINE, 1).try_cast(
                "long"
            ),
            "visitor_id": F.nullif(
                F.regexp_extract("raw_line", VISITOR_IN_LINE, 1), F.lit("")
            ),
        }
        append_new(
            store,
            UNREADABLE,
            without_erased_hits(store, unreadable_df.withColumns(id_exprs)),
            ["raw_line"],
        )
