"""Commit log for an output directory: numbered JSON files in `_commits`. The latest defines the current state."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyard.sources import files


@dataclass
class TableMetadata:
    """A table's schema, layout and Parquet data directories (`folders`, oldest first)."""

    schema: dict
    partition_by: str | None
    key: list[str]
    sort_by: list[str]
    folders: list[str]


@dataclass
class Commit:
    """Snapshot of an output directory: its tables, exports, the named `batch` just applied and streaming progress."""

    number: int = 0
    writes: int = 0
    batch: str | None = None
    last_stream_batch: int = -1
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)


def read_latest_commit(spark: SparkSession, store_dir: str) -> Commit:
    """Return the latest commit in `store_dir`, or an empty commit if there is none."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _commit_path(store_dir, version))

    # Commits are numbered consecutively from 1, so a binary search finds the latest without listing them all.
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = bisect_left(
        range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
    )
    return _read_commit(spark, store_dir, version) if version else Commit()


def is_committed(spark: SparkSession, store_dir: str, batch_name: str) -> bool:
    """Return whether any commit in the log applied the named batch."""
    attempts = map(int, files.list_dir(spark, _attempts_dir(store_dir, batch_name)))
    return any(
        files.exists(spark, _commit_path(store_dir, n))
        and _read_commit(spark, store_dir, n).batch == batch_name
        for n in attempts
    )


def write_commit(spark: SparkSession, store_dir: str, commit: Commit) -> None:
    """Publish a commit atomically with a single rename. Fails if another writer has used its number."""
    if commit.batch is not None:
        files.ensure_dir(
            spark, f"{_attempts_dir(store_dir, commit.batch)}/{commit.number}"
        )
    staging_path = f"{store_dir}/_commits/_draft-{uuid4().hex}"
    files.write_text(spark, staging_path, json.dumps(asdict(commit)))
    files.move_into_place(spark, staging_path, _commit_path(store_dir, commit.number))


def _read_commit(spark: SparkSession, store_dir: str, version: int) -> Commit:
    content = json.loads(files.read_text(spark, _commit_path(store_dir, version)))
    return Commit(
        **content
        | {
            "tables": {
                name: TableMetadata(**table)
                for name, table in content["tables"].items()
            }
        }
    )


def _attempts_dir(store_dir: str, batch_name: str) -> str:
    """Return the directory that records the commit number of each attempt to publish a batch."""
    return f"{store_dir}/_batches/{sha256(batch_name.encode()).hexdigest()}"


def _commit_path(store_dir: str, version: int) -> str:
    return f"{store_dir}/_commits/{version:012}.json"
