"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyard.session import configured
from tallyard.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Let each task keep one file open per output partition. By default it would first sort all its rows by partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing `short_lived_scratch` block exits."""
    return f"{_get_current_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's intermediate results on exit. They would otherwise accumulate in a streaming job."""
    with files.folder_for_block(spark, _get_app_scratch_dir(spark)) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `df` to scratch storage as Parquet and return a DataFrame that reads it back.

    This truncates lineage like `checkpoint()`. It also enables column pruning downstream and gives
    the optimizer the actual size, which determines whether a join can broadcast. Upstream shuffle
    files are released immediately, so a multi-step job only needs disk space for its largest step.

    `split_by` is a low-cardinality column to partition the output by, so that filters on it
    benefit from partition pruning.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "rows"), split_by)


def make_rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for loop state that keeps at most two iterations on disk.

    Each call writes its output and then deletes the previous call's, which must not be read again.
    """
    paths: list[str] = []

    def materialize_iteration(df: DataFrame) -> DataFrame:
        parent = _get_current_scratch_dir(df.sparkSession)
        paths.append(f"{parent}/{files.reserve_dir_name(parent, 'pass-')}")
        materialized_df = _write_and_reload(df, paths[-1])
        while len(paths) > 1:
            files.remove_if_owned(df.sparkSession, paths.pop(0))
        return materialized_df

    return materialize_iteration


def _write_and_reload(
    df: DataFrame, path: str, split_by: str | None = None
) -> DataFrame:
    with configured(
        df.sparkSession,
        SHUFFLE_CLEANUP_SETTINGS | (CONCURRENT_WRITER_SETTINGS if split_by else {}),
    ):
        df.write.parquet(path, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return _scoped_scratch_dir.get() or _get_app_scratch_dir(spark)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under the shared scratch root."""
    scratch_root = get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    if cache_key not in _app_scratch_dirs:
        _app_scratch_dirs[cache_key] = files.create_app_temp_dir(spark, scratch_root)
    return _app_scratch_dirs[cache_key]
