"""Tests for the command-line interface."""

from __future__ import annotations

import inspect
import json
from pathlib import Path

import pytest

from tallyard.cli import main
from tallyard.jobs import JOBS
from tallyard.sources.store import Store
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture
def tallyard(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_cli(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_all_jobs_are_listed_with_summary_and_documented_in_readme(tallyard):
    output = tallyard("list")
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in JOBS.items():
        assert name in output and inspect.getdoc(job).splitlines()[0] in output
        assert f"`{name}`" in readme


def test_run_passes_options_to_job_and_saves_result(
    spark, tallyard, small_dir, out_dir
):
    tallyard(
        "run",
        "segment_top_orders",
        small_dir,
        "--segment",
        "MACHINERY",
        "--k",
        3,
        "--save",
        out_dir,
    )
    saved_rows = collect_sorted_rows(
        spark.read.parquet(out_dir), "revenue_rank", "o_custkey"
    )
    machinery_customers = collect_sorted_rows(
        run_sql(
            small_dir, "SELECT c_custkey FROM customer WHERE c_mktsegment = 'MACHINERY'"
        )
    )
    assert [
        rank for rank, customer in saved_rows if (customer,) in machinery_customers
    ] == [1, 2, 3]


def test_parses_list_and_timestamp_options(tallyard, small_dir):
    output = tallyard(
        "run", "funnel", small_dir, "--steps", "search", "cart", "--hours", 2
    )
    assert "search" in output and "view" not in output
    output = tallyard(
        "run",
        "account_snapshot_diff",
        small_dir,
        "--old",
        "2000-01-01",
        "--new",
        "2024-01-01T12:00",
    )
    assert "added" in output and "removed" not in output


def test_merge_is_idempotent_and_show_prints_merged_table(tallyard, small_dir, out_dir):
    command = ["merge", "orders", f"{small_dir}/shop_orders.parquet", out_dir]
    assert [tallyard(*command), tallyard(*command)] == ["merged\n", "merged before\n"]
    assert tallyard(*command, "--name", "second delivery") == "merged\n"
    assert tallyard("show", out_dir) == "orders\n"
    assert "first_received_at" in tallyard("show", out_dir, "orders")
    assert tallyard("unused", out_dir) == ""


def test_json_hits_are_loaded_and_streamed(spark, tallyard, small_dir, tmp_path):
    [(sku,)] = collect_sorted_rows(run_sql(small_dir, "SELECT min(sku) FROM products"))
    timestamp = "2024-03-01T12:00:00"
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    hit = {
        "hit_id": 1,
        "received_at": timestamp,
        "ts": timestamp,
        "visitor_id": "v",
        "hit_type": "view",
        "sku": sku,
    }
    (input_dir / "hits.json").write_text(json.dumps(hit))

    tallyard("load-hits", input_dir, tmp_path / "hits")
    assert Store(spark, str(tmp_path / "hits")).read("hits").count() == 1
    products_path = f"{small_dir}/products.parquet"
    tallyard(
        "stream",
        "trending_products",
        input_dir,
        tmp_path / "board",
        products_path,
        "--format",
        "json",
    )
    assert sku in tallyard("show", tmp_path / "board", "board")


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "x"],
        ["run", "funnel"],
        ["run", "orders_upsert", "x"],
        ["--conf", "x", "list"],
    ],
)
def test_invalid_command_exits_with_usage_error(tallyard, capsys, arguments):
    with pytest.raises(SystemExit, match="2"):
        tallyard(*arguments)
    assert "usage: tallyard" in capsys.readouterr().err
