"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.sources.store import Store
from tallyard.sources.tables import SCHEMAS
from tallyard.twins import get_reference_sql

START = datetime(2024, 3, 1)


def make_timestamp(
    days: float = 0, hours: float = 0, minutes: float = 0, micros: int = 0
) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00."""
    return START + timedelta(
        days=days, hours=hours, minutes=minutes, microseconds=micros
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables to a directory as Parquet files and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(
    spark: SparkSession, job: Callable, data_dir: str, **options
) -> int:
    """Assert that the job's columns, types and rows match its reference SQL, and return the row count."""
    actual = job(spark, data_dir, **options).toArrow()
    expected = run_sql(data_dir, get_reference_sql(job))
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
    return actual.num_rows


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbors = defaultdict(set)
    component_by_node = {}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack += neighbors[node]
    return component_by_node


@contextmanager
def crashing_before_publish() -> Iterator[None]:
    """Inject a failure after all data is written but before it is published, and expect the block to raise."""
    with patch.object(
        Store, "publish", side_effect=OSError("power cut")
    ), pytest.raises(Exception, match="power cut"):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of records read by its file scans."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )


def count_records_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return its per-task metrics, captured in a temporary event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: tuple) -> list:
    """Sort nulls first, and compare float columns last so that rounding errors do not affect the order."""
    non_float_key = [
        (0, "") if value is None else (1, "" if isinstance(value, float) else value)
        for value in row
    ]
    return [non_float_key, [value for value in row if isinstance(value, float)]]
