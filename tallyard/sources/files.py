"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Directory paths reserved by this process. `remove_if_owned` deletes nothing outside them.
_owned_dirs: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on the local file system rather than HDFS or an object store."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden. Empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or directory so that it appears atomically. Never overwrites the target."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def reserve_dir_name(parent: str, prefix: str) -> str:
    """Return a random name for a new directory in `parent`, marking it as owned so this run may delete it."""
    name = f"{prefix}{uuid4().hex[:12]}"
    _owned_dirs.add(f"{parent}/{name}")
    return name


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a directory this run reserved with `reserve_dir_name`, or a partition in one. Return False otherwise."""
    if _owned_dirs.isdisjoint([path, path.rpartition("/")[0]]):
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _owned_dirs.discard(path)
    return fs.delete(hadoop_path, True)


def create_app_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a randomly named temporary directory in `parent` that is deleted when the application exits."""
    fs, hadoop_path = _new_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named temporary directory in `parent` that is deleted when the `with` block exits."""
    fs, hadoop_path = _new_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


def _new_folder(spark: SparkSession, parent: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/tallyard-{uuid4().hex}")
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path
