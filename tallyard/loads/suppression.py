"""Suppression list that keeps erased accounts out of an output directory when its feeds are reloaded.

The list stores SHA-256 digests, so it contains no raw account IDs or cookies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join
from tallyard.sources.store import Store

SUPPRESSION_TABLE = "suppressed"


def add_to_suppression_list(store: Store, ids_df: DataFrame) -> None:
    """Add the IDs in a single-column DataFrame (`account_id` or `visitor_id`) to the suppression list."""
    digests_df = ids_df.dropna().select(
        _hash_identifier(ids_df.columns[0]).alias("_digest")
    )
    store.append(
        SUPPRESSION_TABLE,
        digests_df.subtract(store.read(SUPPRESSION_TABLE, like=digests_df)),
    )


def without_erased_accounts(store: Store, rows: DataFrame) -> DataFrame:
    """Drop rows whose `account_id` is on the suppression list."""
    return _drop_suppressed(store, rows, _hash_identifier("account_id"))


def without_erased_hits(store: Store, hits: DataFrame) -> DataFrame:
    """Drop suppressed hits, matching signed-in hits only on `account_id` and anonymous hits on `visitor_id`."""
    return _drop_suppressed(
        store,
        hits,
        F.coalesce(_hash_identifier("account_id"), _hash_identifier("visitor_id")),
    )


def mask_suppressed_accounts(
    store: Store, rows: DataFrame, *pii_cols: str
) -> DataFrame:
    """Set `account_id` and `pii_cols` to null for suppressed accounts, keeping all rows."""
    if SUPPRESSION_TABLE not in store.tables:
        return rows
    suppressed_df = store.read(SUPPRESSION_TABLE).withColumn("_listed", F.lit(True))
    masked_cols = {
        name: F.when(F.col("_listed").isNull(), F.col(name))
        for name in ("account_id", *pii_cols)
    }
    flagged_df = lookup_join(
        rows.withColumn("_digest", _hash_identifier("account_id")),
        suppressed_df,
        "_digest",
    )
    return flagged_df.withColumns(masked_cols).select(*rows.columns)


def _drop_suppressed(store: Store, rows: DataFrame, digest: Column) -> DataFrame:
    if SUPPRESSION_TABLE not in store.tables:
        return rows
    return lookup_join(
        rows.withColumn("_digest", digest),
        store.read(SUPPRESSION_TABLE),
        "_digest",
        "anti",
    ).drop("_digest")


def _hash_identifier(col_name: str) -> Column:
    return F.unhex(
        F.sha2(F.concat(F.lit(f"{col_name}="), F.col(col_name).cast("string")), 256)
    )
