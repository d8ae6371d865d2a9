"""Tests for query plan properties that do not affect results but determine a job's cost on large tables."""

from __future__ import annotations

import re

import pytest

from tallyard.jobs import JOBS
from tallyard.session import configured
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, small_dir):
    """Provide a function that returns a job's executed plan, with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with configured(spark, settings):
        yield lambda name: get_executed_plan(JOBS[name](spark, small_dir))


def test_top_orders_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of("segment_top_orders")
    assert (
        "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double,l_discount:double>"
        in plan
    )
    assert "EqualTo(c_mktsegment,BUILDING)" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_page_traffic_uses_predicate_pushdown(plan_of):
    plan = plan_of("canonical_url_traffic")
    assert "EqualNullSafe(hit_type,view)" in plan and "props" not in plan


def test_top_n_per_group_applies_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan_of("top_parts_per_brand"))


def test_json_is_parsed_once_without_python_udfs(plan_of):
    plan = plan_of("props_typed")
    assert plan.count("parseJson") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["pricing_summary", "stock_balances", "fifo_allocation", "promotion_periods"],
)
def test_plan_has_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1
