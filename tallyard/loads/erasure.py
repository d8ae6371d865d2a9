"""Erase the personal data of deleted accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.loads.intake import CheckFailed
from tallyard.plans.shop import is_delete, get_latest_account_changes
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

AUDIT_TABLE = "audit"

# Columns that contain account IDs, by table.
ACCOUNT_ID_COLUMNS = {
    "account_changes": ("account_id", "referred_by"),
    "reviews": ("account_id",),
    "shop_orders": ("account_id",),
    "web_hits": ("account_id",),
}


def account_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write copies of the four source tables with deleted accounts erased, and return the audit counts.

    For accounts whose latest change is a delete, changes, reviews and hits are removed, along with
    anonymous hits that share their visitor IDs. Their orders are retained for accounting with account,
    address and remark set to null, and `referred_by` references to them are also nulled. Sources are
    not modified, and the copies are published only if a scan of the output finds no erased IDs.
    Previous copies are then retired; the job fails if one left by an earlier run still contains an erased ID.
    """
    source_dfs = {name: load(spark, data_dir, name) for name in ACCOUNT_ID_COLUMNS}
    erased_df = get_erased_accounts(source_dfs["account_changes"])
    retained_changes_df = source_dfs["account_changes"].join(
        erased_df, "account_id", "anti"
    )
    cleaned_dfs = {
        "account_changes": _mask_erased_accounts(
            retained_changes_df, erased_df, "referred_by"
        ),
        "reviews": source_dfs["reviews"].join(erased_df, "account_id", "anti"),
        "shop_orders": _mask_erased_accounts(
            source_dfs["shop_orders"], erased_df, "account_id", "ship_to", "remark"
        ),
        "web_hits": _drop_erased_hits(source_dfs["web_hits"], erased_df),
    }
    store = Store(spark, out_dir)
    for name, df in cleaned_dfs.items():
        store.replace(name, df.select(*source_dfs[name].columns))

    written_dfs = {name: store.read(name) for name in source_dfs}
    if _references_erased_accounts(written_dfs, erased_df):
        raise CheckFailed("a cleaned copy still holds the id of an erased account")
    audit_dfs = [
        _build_audit_row(name, source_dfs[name], cleaned_dfs[name], written_dfs[name])
        for name in source_dfs
    ]
    store.replace(AUDIT_TABLE, reduce(DataFrame.union, audit_dfs))
    store.publish()
    if store.retire() and _references_erased_accounts(
        {name: store.read_every_file(name) for name in source_dfs}, erased_df
    ):
        raise CheckFailed(
            f"copies of earlier runs still hold erased ids; delete what `unused {store.folder}` lists"
        )
    return store.read(AUDIT_TABLE)


def get_erased_accounts(changes_df: DataFrame) -> DataFrame:
    """Return the `account_id` of each account whose latest change is a delete."""
    return materialize(
        get_latest_account_changes(changes_df).where(is_delete()).select("account_id")
    )


def _references_erased_accounts(
    tables: dict[str, DataFrame], erased_df: DataFrame
) -> bool:
    id_dfs = [
        tables[name].select(id_col).toDF("account_id")
        for name, id_cols in ACCOUNT_ID_COLUMNS.items()
        for id_col in id_cols
    ]
    return (
        not reduce(DataFrame.union, id_dfs)
        .join(erased_df, "account_id", "semi")
        .isEmpty()
    )


def _mask_erased_accounts(
    df: DataFrame, erased_df: DataFrame, id_col: str, *pii_cols: str
) -> DataFrame:
    """Set `id_col` and `pii_cols` to null where `id_col` matches an erased account, and flag those rows as `masked`."""
    flagged_df = df.join(
        erased_df.select(
            F.col("account_id").alias(id_col), F.lit(True).alias("masked")
        ),
        id_col,
        "left",
    )
    return flagged_df.withColumns(
        {
            name: F.when(F.col("masked").isNull(), F.col(name))
            for name in (id_col, *pii_cols)
        }
    )


def _drop_erased_hits(hits_df: DataFrame, erased_df: DataFrame) -> DataFrame:
    """Drop erased accounts' hits and anonymous hits with their visitor IDs. Other accounts' hits are always kept."""
    erased_visitors_df = materialize(
        hits_df.join(erased_df, "account_id", "semi").select("visitor_id").distinct()
    )
    is_anonymous = F.col("account_id").isNull()
    signed_in_df = hits_df.where(~is_anonymous).join(erased_df, "account_id", "anti")
    return signed_in_df.unionByName(
        hits_df.where(is_anonymous).join(erased_visitors_df, "visitor_id", "anti")
    )


def _build_audit_row(
    table_name: str, source_df: DataFrame, cleaned_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    masked_df = (
        cleaned_df.where("masked")
        if "masked" in cleaned_df.columns
        else cleaned_df.limit(0)
    )
    stage_dfs = {"before": source_df, "masked": masked_df, "after": written_df}
    row_counts = {stage: F.count_if(F.col("stage") == stage) for stage in stage_dfs}
    return reduce(
        DataFrame.union,
        (df.select(F.lit(stage).alias("stage")) for stage, df in stage_dfs.items()),
    ).agg(
        F.lit(table_name).alias("table_name"),
        row_counts["before"].alias("rows_before"),
        (row_counts["before"] - row_counts["after"]).alias("rows_removed"),
        row_counts["masked"].alias("rows_masked"),
        row_counts["after"].alias("rows_after"),
    )
