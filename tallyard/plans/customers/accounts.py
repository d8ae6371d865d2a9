"""Snapshot diffs and referral trees derived from the account database's change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import timestamp_ntz_lit
from tallyard.operators.forests import find_roots
from tallyard.operators.joins import lookup_join
from tallyard.plans.shop import (
    ACCOUNT_COLUMNS,
    CHANGE_ORDER,
    is_delete,
    get_latest_account_changes,
)
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load


def account_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2024, 3, 1),
    new: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """Return the accounts added, removed or changed between two timestamps, with the columns that changed.

    Both snapshots are computed in a single aggregation of the change log, which avoids a join.
    """

    def state_at(as_of: datetime) -> Column:
        row = F.when(~is_delete(), F.struct(*ACCOUNT_COLUMNS))
        return F.max_by(
            row,
            F.when(
                F.col("changed_at") < timestamp_ntz_lit(as_of), F.struct(*CHANGE_ORDER)
            ),
        )

    before, after = F.col("before"), F.col("after")
    in_both = before.isNotNull() & after.isNotNull()
    changed_columns = [
        F.when(in_both & ~before[name].eqNullSafe(after[name]), name)
        for name in sorted(ACCOUNT_COLUMNS)
    ]
    return (
        load(spark, data_dir, "account_changes")
        .where(F.col("changed_at") < timestamp_ntz_lit(max(old, new)))
        .groupBy("account_id")
        .agg(state_at(old).alias("before"), state_at(new).alias("after"))
        .where(~before.eqNullSafe(after))
        .select(
            "account_id",
            F.when(in_both, "changed")
            .when(before.isNull(), "added")
            .otherwise("removed")
            .alias("difference"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        )
    )


def referral_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-deleted account's referral tree root, depth and number of direct and indirect referrals.

    An account whose referrer is deleted or unknown is a root. Referral chains with a cycle yield nulls.
    """
    latest_changes = get_latest_account_changes(
        load(spark, data_dir, "account_changes"), "referred_by"
    )
    current_accounts = materialize(
        latest_changes.where(~is_delete()).select(
            F.col("account_id").alias("node"), "referred_by"
        )
    )
    referrers = current_accounts.select(
        F.col("node").alias("referred_by"), F.col("node").alias("parent")
    )
    was_referred = F.col("referred_by").isNotNull()
    forest = lookup_join(
        current_accounts.where(was_referred), referrers, "referred_by"
    ).unionByName(current_accounts.where(~was_referred), allowMissingColumns=True)
    return find_roots(forest).toDF("account_id", "root_id", "depth", "descendants")
