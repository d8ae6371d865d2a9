"""Parquet table store for job output, with atomic multi-table commits.

Spark's `overwrite` mode deletes a table before writing the new one, and its `append` mode exposes
partial writes to readers. Here, every write goes to a new directory `<table>/write=<id>`, which
becomes visible only once a commit references it. A job that fails midway leaves the last published
tables intact. Nothing is overwritten, and a run deletes only what it wrote itself. A store
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.operators.joins import lookup_join
from tallyard.sources import files
from tallyard.sources.commits import (
    TableMetadata,
    is_committed,
    read_latest_commit,
    write_commit,
)
from tallyard.sources.pruning import PAGE_ROWS, build_key_range_filter
from tallyard.sources.scratch import materialize, new_scratch_path, short_lived_scratch

# A merge sets this key in `notes` if the files it replaces or drops must be deleted right after publishing.
TOMBSTONE_COLUMN = "retires"

log = logging.getLogger(__name__)


class Store:
    """The latest published snapshot of the tables in `folder`, plus this instance's uncommitted writes.

    If `folder` is omitted, tables are kept in scratch storage until the application exits. Once a
    table or partition spans more than `max_folders` directories, the small ones are compacted.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, max_folders: int = 30
    ):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark, "store")).rstrip("/")
        self._max_folders = max_folders
        self._commit = read_latest_commit(spark, self.folder)
        self._tables = self._commit.tables

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata values committed with the tables, such as a stream's current time."""
        return self._commit.notes

    @property
    def tables(self) -> list[str]:
        """The names of the tables that have been written."""
        return sorted(self._tables)

    def has_applied(self, batch_id: str | int) -> bool:
        """Return whether a batch has been published. Integers are streaming batch IDs, which increase monotonically."""
        if isinstance(batch_id, int):
            return batch_id <= self._commit.last_stream_batch
        return is_committed(self.spark, self.folder, batch_id)

    def partitions(self, name: str) -> list[date]:
        """Return the sorted partition dates of a partitioned table."""
        return sorted(
            {
                date.fromisoformat(_parse_partition_value(folder))
                for folder in self._folders(name)
            }
        )

    def read(
        self,
        name: str,
        *,
        like: DataFrame | None = None,
        partitions: Iterable[date] | None = None,
    ) -> DataFrame:
        """Read a table or selected `partitions`. If `like` is given, a missing table reads as empty with its schema."""
        if name not in self._tables:
            if like is None:
                raise FileNotFoundError(
                    f"no table {name} has been published in {self.folder}"
                )
            return like.limit(0)
        folders = self._folders(name)
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return _drop_upsert_metadata(self._newest(name, folders))

    def read_matching(
        self, name: str, keys_df: DataFrame, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows that match `keys_df`, using a semi join on all of its columns.

        The first column's values are pushed down to the scan as range filters, so if the table is
        sorted by that column, only the Parquet pages overlapping those ranges are read.
        """
        if name not in self._tables:
            return self.read(name, like=like)
        range_filter = build_key_range_filter(keys_df, keys_df.columns[0])

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                df.where(range_filter), keys_df.distinct(), keys_df.columns, "semi"
            ).select(*df.columns)

        return _drop_upsert_metadata(
            self._newest(name, self._folders(name), filter_by_keys)
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append rows to a table, optionally partitioned by a date column or sorted."""
        self._tables[name] = TableMetadata(
            df.schema.jsonValue(), partition_by, [], list(sort_by), self._folders(name)
        )
        self._write(name, df if sort_by else _rebalance(df, partition_by))
        self._merge_small_folders(name)

    def replace(
        self, name: str, df: DataFrame, *, partition_by: str | None = None
    ) -> None:
        """Replace the entire table with `df`, optionally partitioned by a date column."""
        self._tables[name] = TableMetadata(
            df.schema.jsonValue(), partition_by, [], [], []
        )
        self._write(name, _rebalance(df, partition_by) if partition_by else df)

    def replace_partitions(
        self, name: str, df: DataFrame, *, partition_by: str, file_rows: int
    ) -> None:
        """Replace the partitions present in `df` (dynamic partition overwrite) without repartitioning or reordering."""
        existing_folders = self._folders(name)
        table = self._tables[name] = TableMetadata(
            df.schema.jsonValue(), partition_by, [], [], []
        )
        self._write(name, df, file_rows)
        replaced = set(map(_parse_partition_value, table.folders))
        table.folders[:0] = [
            folder
            for folder in existing_folders
            if _parse_partition_value(folder) not in replaced
        ]

    def drop_partitions(self, name: str, partitions: Iterable[date]) -> None:
        """Drop partitions from a table. Their files remain until `retire` deletes them."""
        dropped = {str(value) for value in partitions}
        self._tables[name].folders = [
            folder
            for folder in self._folders(name)
            if _parse_partition_value(folder) not in dropped
        ]

    def upsert(
        self,
        name: str,
        df: DataFrame,
        *,
        key: Sequence[str],
        clearing: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, replacing all existing rows with the same `key`. Only the changes are written.

        Existing rows for the keys in `clearing` are deleted even if `df` has no rows for those keys.
        Files are sorted by the key.
        """
        changes_df = df.withColumn("_removed", F.lit(False))
        if clearing is not None and name in self._tables:
            tombstones_df = clearing.select(*key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_write", F.lit(self._commit.writes))
        self._tables[name] = TableMetadata(
            changes_df.schema.jsonValue(), None, [*key], [*key], self._folders(name)
        )
        self._write(name, changes_df)
        self._merge_small_folders(name)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Replace an existing table's contents with `df`, preserving its partitioning, key and sort order."""
        table = self._tables[name]
        table.folders = []
        if table.key:
            self.upsert(name, df, key=table.key)
        else:
            self.append(
                name, df, partition_by=table.partition_by, sort_by=table.sort_by
            )

    def new_export(self, name: str) -> str:
        """Allocate a new path for output other than a Parquet table, such as a model or a CSV report."""
        self._commit.exports[name] = self._new_folder(name)
        return self.export(name)

    def export(self, name: str) -> str:
        """Return the path most recently allocated for `name` by `new_export`."""
        return f"{self.folder}/{name}/{self._commit.exports[name]}"

    def publish(self, batch_id: str | int | None = None) -> None:
        """Atomically commit all pending writes and record `batch_id` as applied."""
        self._commit.batch = batch_id if isinstance(batch_id, str) else None
        if isinstance(batch_id, int):
            self._commit.last_stream_batch = batch_id
        self._commit.number += 1
        write_commit(self.spark, self.folder, self._commit)

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or failed writes. They are safe to delete once no job is using them."""
        referenced = {
            f"{name}/{folder}"
            for name, table in self._tables.items()
            for folder in table.folders
        }
        referenced |= {
            f"{name}/{folder}" for name, folder in self._commit.exports.items()
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}

        def list_children(path: str) -> list[str]:
            return [
                f"{path}/{child}"
                for child in files.list_dir(self.spark, f"{self.folder}/{path}")
            ]

        names = files.list_dir(self.spark, self.folder)
        write_dirs = [
            path
            for name in names
            for path in list_children(name)
            if path.startswith(f"{name}/write=")
        ]
        paths = [
            path
            for write_dir in write_dirs
            for path in (
                list_children(write_dir)
                if write_dir in referenced_parents
                else [write_dir]
            )
        ]
        return [f"{self.folder}/{path}" for path in paths if path not in referenced]

    def retire(self) -> list[str]:
        """Delete this run's unreferenced directories after publishing. Log and return those left by earlier runs.

        If none remain, a table without a key can be read as plain Parquet. Readers of the previous
        version lose access to its files.
        """
        remaining = [
            folder
            for folder in self.unused_folders()
            if not files.remove_if_owned(self.spark, folder)
        ]
        if remaining:
            log.warning(
                "%d unused folders of earlier runs remain; `unused %s` lists them",
                len(remaining),
                self.folder,
            )
        return remaining

    def read_every_file(self, name: str) -> DataFrame:
        """Read all data files in a table's directory, whether published or not."""
        schema = StructType.fromJson(self._tables[name].schema)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}")
            .select(*schema.names)
        )

    def _folders(self, name: str) -> list[str]:
        return list(self._tables[name].folders) if name in self._tables else []

    def _new_folder(self, name: str) -> str:
        self._commit.writes += 1
        return files.reserve_dir_name(
            f"{self.folder}/{name}", f"write={self._commit.writes:08}-"
        )

    def _write(self, name: str, df: DataFrame, file_rows: int = 0) -> None:
        table = self._tables[name]
        folder = self._new_folder(name)
        path = f"{self.folder}/{name}/{folder}"
        writer = df.write
        if table.sort_by:
            # Sort globally so each key lands in one file. Materialize first because sorting samples its input.
            writer = (
                materialize(df)
                .orderBy(*table.sort_by)
                .write.option("parquet.page.row.count.limit", PAGE_ROWS)
            )
        writer.option("maxRecordsPerFile", file_rows).parquet(
            path, partitionBy=table.partition_by
        )
        if table.partition_by:
            table.folders += [
                f"{folder}/{partition}"
                for partition in files.list_dir(self.spark, path)
            ]
        else:
            table.folders.append(folder)

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        root = f"{self.folder}/{name}"
        schema = StructType.fromJson(self._tables[name].schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _newest(
        self, name: str, folders: Sequence[str], filter_fn: Callable = lambda df: df
    ) -> DataFrame:
        """Read `folders`, excluding rows superseded by a later upsert of the same key (merge-on-read)."""
        df = filter_fn(self._scan(name, folders))
        key = self._tables[name].key
        if not key or len(folders) < 2:
            return df
        # Only the later, smaller directories can supersede rows, so skip aggregating the first and largest.
        latest_writes_df = (
            filter_fn(self._scan(name, folders[1:]))
            .groupBy(*key)
            .agg(F.max("_write").alias("_write"))
        )
        latest_writes_df = latest_writes_df.toDF(
            *(f"_later_{column}" for column in latest_writes_df.columns)
        )
        key_conditions = [
            F.col(column).eqNullSafe(F.col(f"_later_{column}")) for column in key
        ]
        return df.join(
            latest_writes_df,
            [*key_conditions, F.col("_write") < F.col("_later__write")],
            "anti",
        )

    def _merge_small_folders(self, name: str) -> None:
        table = self._tables[name]
        folders_by_partition = defaultdict(list)
        for folder in table.folders:
            folders_by_partition[_parse_partition_value(folder)].append(folder)
        fragmented = [
            folders
            for folders in folders_by_partition.values()
            if len(folders) > self._max_folders
        ]
        if to_compact := [
            folder
            for folders in fragmented
            for folder in self._small_tail(name, folders)
        ]:
            df = self._newest(name, to_compact)
            table.folders = [
                folder for folder in table.folders if folder not in to_compact
            ]
            if table.key and not table.folders:
                df = df.where(~F.col("_removed"))
            self._write(
                name, df if table.sort_by else _rebalance(df, table.partition_by)
            )

    def _small_tail(self, name: str, folders: list[str]) -> list[str]:
        """Select directories to compact, starting at the first that is no larger than all later ones combined.

        This limits write amplification to O(log n) rewrites per row.
        """
        sizes = [
            files.size(self.spark, f"{self.folder}/{name}/{folder}")
            for folder in folders
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        return folders[start:]


MergeFunction = Callable[[Store, DataFrame], None]


def apply_batch_once(
    merge_fn: MergeFunction, batch_df: DataFrame, folder: str, batch_id: str | int
) -> bool:
    """Idempotently merge a batch into the tables in `folder` and publish them. Return False if already applied."""
    store = Store(batch_df.sparkSession, folder)
    if store.has_applied(batch_id):
        return False
    with short_lived_scratch(batch_df.sparkSession):
        merge_fn(store, batch_df)
    store.publish(batch_id)
    if store.notes.get(TOMBSTONE_COLUMN):
        store.retire()
    return True


def _parse_partition_value(folder: str) -> str:
    """Extract the value from `write=<id>/<column>=<value>`, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _rebalance(df: DataFrame, partition_col: str | None) -> DataFrame:
    """Rebalance `df` for well-sized output files, coalescing small partitions and splitting large ones."""
    return (
        df.hint("rebalance", partition_col) if partition_col else df.hint("rebalance")
    )


def _drop_upsert_metadata(df: DataFrame) -> DataFrame:
    """Drop the tombstone rows and metadata columns added by `upsert`."""
    return (
        df.where(~F.col("_removed")).drop("_removed", "_write")
        if "_removed" in df.columns
        else df
    )
