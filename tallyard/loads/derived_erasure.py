"""Propagate the erasure of deleted accounts to the derived tables written by other loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.loads.accounts import CHANGE_LOG, HISTORY, accounts_history
from tallyard.loads.erasure import AUDIT_TABLE, get_erased_accounts
from tallyard.loads.hits import HITS, UNREADABLE, merge_hits
from tallyard.loads.intake import QUARANTINE, CheckFailed
from tallyard.loads.orders import ORDER_LINES, order_facts_build
from tallyard.loads.suppression import (
    add_to_suppression_list,
    mask_suppressed_accounts,
    without_erased_accounts,
    without_erased_hits,
)
from tallyard.operators.joins import lookup_join
from tallyard.sources.batches import backfill
from tallyard.sources.store import Store
from tallyard.sources.tables import create_local_df, load

FACTS_FOLDER = "order_facts"
HISTORY_FOLDER = "account_history"
HITS_FOLDER = "web_hits"
AUDIT_SCHEMA = "table_name string, rows_before long, rows_removed long, rows_masked long, rows_after long"


@dataclass(frozen=True)
class _TableSpec:
    """A stored table, its audit name (None for auxiliary tables) and its erasure transform."""

    store: Store
    name: str
    audited_as: str | None
    clean: Callable[[DataFrame], DataFrame]


def derived_tables_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh order facts, account history and loaded hits, then erase deleted accounts from them.

    They are stored in the `order_facts`, `account_history` and `web_hits` subdirectories. Returns the
    audit counts from `erase_from_derived_tables`, which are also written to the `audit` table.
    """
    store = Store(spark, out_dir)
    facts_dir, history_dir, hits_dir = (
        f"{store.folder}/{name}" for name in (FACTS_FOLDER, HISTORY_FOLDER, HITS_FOLDER)
    )
    order_facts_build(spark, data_dir, facts_dir)
    accounts_history(spark, data_dir, history_dir, batches=1)
    backfill(merge_hits, load(spark, data_dir, "web_hits"), hits_dir, batches=1)
    erased = get_erased_accounts(load(spark, data_dir, "account_changes"))
    store.replace(
        AUDIT_TABLE,
        erase_from_derived_tables(spark, erased, facts_dir, history_dir, hits_dir),
    )
    store.publish()
    store.retire()
    return store.read(AUDIT_TABLE)


def erase_from_derived_tables(
    spark: SparkSession,
    erased: DataFrame,
    facts_dir: str,
    history_dir: str,
    hits_dir: str,
) -> DataFrame:
    """Erase the accounts in `erased` from the three derived stores and return audit counts per table.

    Order lines are retained with account and tier masked. The accounts' versions, hits and unreadable
    lines are deleted, along with anonymous records that share their visitor IDs. Each store adds the
    accounts to its suppression list so that later loads cannot reintroduce them.
    Superseded files are retired and all remaining files are scanned. The job does not delete files
    from earlier runs, and fails if any of them still reference an erased account.
    """
    facts_store, history_store, hits_store = stores = [
        Store(spark, path) for path in (facts_dir, history_dir, hits_dir)
    ]
    erased = erased.select("account_id")
    all_hits_df = hits_store.read(HITS).unionByName(
        hits_store.read(QUARANTINE), allowMissingColumns=True
    )
    add_to_suppression_list(
        hits_store,
        lookup_join(all_hits_df, erased, "account_id", "semi").select("visitor_id"),
    )
    for store in stores:
        add_to_suppression_list(store, erased)
    tables = [
        _TableSpec(
            facts_store,
            ORDER_LINES,
            "order_facts",
            lambda df: mask_suppressed_accounts(facts_store, df, "tier"),
        ),
        _TableSpec(
            history_store,
            HISTORY,
            "account_history",
            partial(without_erased_accounts, history_store),
        ),
        _TableSpec(
            history_store,
            CHANGE_LOG,
            None,
            partial(without_erased_accounts, history_store),
        ),
        _TableSpec(
            hits_store, HITS, "clean_hits", partial(without_erased_hits, hits_store)
        ),
        _TableSpec(
            hits_store,
            QUARANTINE,
            "quarantined_hits",
            partial(without_erased_hits, hits_store),
        ),
    ]
    if UNREADABLE in hits_store.tables:
        tables.append(
            _TableSpec(
                hits_store, UNREADABLE, None, partial(without_erased_hits, hits_store)
            )
        )
    counts_before = [
        _count_total_and_erased(table.store.read(table.name), erased)
        for table in tables
    ]
    for table in tables:
        table.store.rewrite(table.name, table.clean(table.store.read(table.name)))
    for store in stores:
        store.publish()
        store.retire()

    audit_rows = []
    for table, (rows_before, matches_before) in zip(tables, counts_before):
        rows_after, matches_after = _count_total_and_erased(
            table.store.read_every_file(table.name), erased
        )
        if matches_after:
            raise CheckFailed(
                f"{table.name} still holds erased ids; delete what `unused {table.store.folder}` lists"
            )
        if table.audited_as:
            rows_masked = matches_before if table.name == ORDER_LINES else 0
            rows_removed = rows_before - table.store.read(table.name).count()
            audit_rows.append(
                (table.audited_as, rows_before, rows_removed, rows_masked, rows_after)
            )
    return create_local_df(spark, audit_rows, AUDIT_SCHEMA)


def _count_total_and_erased(df: DataFrame, erased: DataFrame) -> tuple[int, int]:
    """Return the total row count and the number of rows that reference an erased account."""
    account_counts_df = df.groupBy("account_id").count()
    flagged_df = account_counts_df.join(
        erased.distinct().withColumn("is_erased", F.lit(1)), "account_id", "left"
    )
    return flagged_df.agg(
        *(
            F.zeroifnull(F.sum(F.col("count") * weight))
            for weight in (1, F.col("is_erased"))
        )
    ).first()
