"""Tables built from the account database's change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.loads.suppression import without_erased_accounts
from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import Ordering, following, previous
from tallyard.operators.ranking import get_latest_per_key
from tallyard.plans.shop import ACCOUNT_COLUMNS, CHANGE_ORDER, is_delete
from tallyard.sources.batches import BACKFILL_BATCHES, backfill
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load
from tallyard.streaming.runner import StreamingJob, stream_to_store, replay

LAST_CHANGES = "last_changes"
CHANGE_LOG = "change_log"
HISTORY = "history"

TRACKED_COLUMNS = ("country", "tier")
VERSION_KEY = ("account_id", "valid_from")


def mirror_accounts(changes: DataFrame, out_dir: str) -> StreamingJob:
    """Apply a CDC stream of inserts, updates and deletes to a replica of the account table.

    Spark's streaming state holds the latest change per account, so micro-batches never read the table.
    Deletes are retained as tombstones so that an older, late-arriving change cannot undo them.
    """
    latest_change = F.max(
        F.struct(*CHANGE_ORDER, "change_type", *ACCOUNT_COLUMNS)
    ).alias("last")

    def upsert_batch(store: Store, batch_df: DataFrame) -> None:
        store.upsert(
            LAST_CHANGES, batch_df.select("account_id", "last.*"), key=["account_id"]
        )

    return stream_to_store(
        changes.groupBy("account_id").agg(latest_change),
        out_dir,
        upsert_batch,
        mode="update",
    )


def read_mirrored_accounts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current state of the account replica, excluding deleted accounts."""
    accounts_df = Store(spark, out_dir).read(LAST_CHANGES).where(~is_delete())
    return accounts_df.select("account_id", "change_id", "changed_at", *ACCOUNT_COLUMNS)


def accounts_apply_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archived change log as a stream and return the resulting account replica."""
    changes = load(spark, data_dir, "account_changes")
    return read_mirrored_accounts(
        spark, replay(mirror_accounts, changes, out_dir, batches)
    )


def merge_history(store: Store, changes: DataFrame) -> None:
    """Merge a batch of changes into `history`, an SCD Type 2 table of each account's country and tier.

    A late-arriving change can split or merge versions, or make a former no-op change take effect.
    The tracked columns of the log are therefore retained, and each account's versions are recomputed
    from its earliest change in the batch. Older versions are untouched, however long the history is.
    Accounts that have been erased from the store are excluded.
    """
    incoming_df = without_erased_accounts(
        store,
        changes.select("account_id", *CHANGE_ORDER, "change_type", *TRACKED_COLUMNS),
    )
    if HISTORY not in store.tables:
        store.append(
            CHANGE_LOG, incoming_df.distinct(), sort_by=["account_id", "changed_at"]
        )
        store.upsert(HISTORY, _build_scd2_versions(incoming_df), key=VERSION_KEY)
        return
    cutoffs_df = materialize(
        incoming_df.groupBy("account_id").agg(F.min("changed_at").alias("since"))
    )
    since = F.col("since")
    changed_at = F.col("changed_at")
    valid_to = F.col("valid_to")

    def read_affected_accounts(table_name: str) -> DataFrame:
        return lookup_join(
            store.read_matching(table_name, cutoffs_df.select("account_id")),
            cutoffs_df,
            "account_id",
            "inner",
        )

    existing_changes_df = materialize(
        read_affected_accounts(CHANGE_LOG).where(changed_at >= since).drop("since")
    )
    stale_versions_df = materialize(
        read_affected_accounts(HISTORY).where(valid_to.isNull() | (valid_to >= since))
    )
    # Seed the recomputation with the version in effect at the cutoff instead of replaying all earlier changes.
    seed_df = stale_versions_df.where(F.col("valid_from") < since).select(
        "account_id",
        F.col("valid_from").alias("changed_at"),
        F.lit("update").alias("change_type"),
        *TRACKED_COLUMNS,
    )
    change_log_df = incoming_df.unionByName(existing_changes_df).unionByName(
        seed_df, allowMissingColumns=True
    )
    store.append(
        CHANGE_LOG,
        incoming_df.subtract(existing_changes_df),
        sort_by=["account_id", "changed_at"],
    )
    store.upsert(
        HISTORY,
        _build_scd2_versions(change_log_df),
        key=VERSION_KEY,
        clearing=stale_versions_df,
    )


def accounts_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill from the archived change log and return the SCD Type 2 history of each account's country and tier."""
    return backfill(
        merge_history, load(spark, data_dir, "account_changes"), out_dir, batches
    ).read(HISTORY)


def _build_scd2_versions(change_log_df: DataFrame) -> DataFrame:
    """Return one row per interval [`valid_from`, `valid_to`) in which an account exists with unchanged tracked values."""
    account_ordering = Ordering.of(change_log_df, ["account_id"], ["changed_at"])
    deduplicated_df = get_latest_per_key(
        change_log_df, ["account_id", "changed_at"], ["change_id"]
    )
    states_df = deduplicated_df.withColumn(
        "state", F.when(~is_delete(), F.struct(*TRACKED_COLUMNS))
    )
    transitions_df = account_ordering.scan(states_df, before=previous("state")).where(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    return (
        account_ordering.scan(transitions_df, valid_to=following("changed_at"))
        .where(F.col("state").isNotNull())
        .select(
            "account_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            *TRACKED_COLUMNS,
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
