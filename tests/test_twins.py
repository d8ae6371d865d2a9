"""Test that every job with an exact result matches its reference SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyard.jobs import JOBS
from tallyard.session import HOT_KEY_ROWS_CONF
from tallyard.sources.tables import SCHEMAS
from tallyard.twins import get_reference_sql
from tests.support import assert_matches_reference_sql, write_tables

EXACT_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]
# Run the edge-case tables through the large-table code paths, in a time zone with daylight saving time.
EDGE_CASE_SETTINGS = {
    HOT_KEY_ROWS_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Europe/Berlin",
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, medium_dir, awkward_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
    datasets = {
        "sample": (medium_dir, {}),
        "awkward": (awkward_dir, EDGE_CASE_SETTINGS),
        "empty": (empty_dir, {}),
    }

    def compare(name: str, tables: str) -> int:
        session, (data_dir, settings) = spark.newSession(), datasets[tables]
        for key, value in settings.items():
            session.conf.set(key, value)
        return assert_matches_reference_sql(session, JOBS[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "empty"
