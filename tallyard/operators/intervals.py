"""Operators for half-open time intervals. A null end means that the interval is unbounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import (
    Ordering,
    following,
    last_before,
    max_before,
    sum_before,
)
from tallyard.sources.scratch import materialize

# Page size for `track_best_active_interval`, which compares each step with the intervals starting or ending on its page.
STEPS_PER_PAGE = 32


def drop_empty_intervals(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Keep only intervals that are unbounded or have a positive duration."""
    return intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start)))


def label_overlapping_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    identity: str,
    label: str,
) -> DataFrame:
    """Group overlapping or adjacent non-empty intervals and add each group's start time as `label`."""
    intervals = drop_empty_intervals(intervals, start, end)
    ordering = Ordering.of(intervals, keys, [start, identity])
    end_bound = F.struct(F.col(end).isNull().alias("forever"), F.col(end).alias("time"))
    scanned = ordering.scan(intervals, _reach=max_before(end_bound))
    starts_group = F.col("_reach").isNull() | (F.col(start) > F.col("_reach.time"))
    scanned = scanned.withColumn("_opens", F.when(starts_group, F.col(start)))
    scanned = ordering.scan(scanned, _opened=last_before("_opens"))
    return scanned.select(
        *intervals.columns, F.coalesce("_opens", "_opened").alias(label)
    )


def count_concurrent_intervals(
    intervals: DataFrame, keys: Sequence[str], *, start: str, end: str
) -> DataFrame:
    """Return the ranges [`since`, `until`) in which a key has a constant, positive number of `running` intervals."""
    endpoints = F.array(
        F.struct(F.col(start).alias("since"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("since"), F.lit(-1).alias("change")),
    )
    deltas = materialize(
        drop_empty_intervals(intervals, start, end)
        .select(*keys, F.inline(endpoints))
        .where(F.col("since").isNotNull())
        .groupBy(*keys, "since")
        .agg(F.sum("change").alias("change"))
    )
    scanned = Ordering.of(deltas, keys, ["since"]).scan(
        deltas, before=sum_before("change"), until=following("since")
    )
    active_count = (F.col("before") + F.col("change")).alias("running")
    return scanned.select(*keys, "since", "until", active_count).where(
        F.col("running") > 0
    )


def track_best_active_interval(
    intervals: DataFrame,
    key: str,
    *,
    start: str,
    end: str,
    identity: str,
    merit: Column,
) -> DataFrame:
    """Return each key's active interval count (`running`) and maximum `merit` (`best`) after every start and end.

    Each state is valid from `since`. When states share a timestamp, the highest `step` takes precedence.

    Unlike a count, a running maximum cannot be decremented when an interval ends. Instead, each
    key's steps are bucketed into fixed-size pages. A page lists the intervals that start or end on
    it plus the best one that fully spans it, and each step takes the maximum over the active entries.
    Even for a hot key, a list has at most `STEPS_PER_PAGE + 1` entries.
    """
    endpoints = F.array(
        F.struct(
            F.lit(False).alias("never"),
            F.col(start).alias("since"),
            F.lit(1).alias("change"),
        ),
        F.struct(
            F.col(end).isNull().alias("never"),
            F.col(end).alias("since"),
            F.lit(-1).alias("change"),
        ),
    )
    deltas = drop_empty_intervals(intervals, start, end).select(
        key, identity, merit.alias("merit"), F.inline(endpoints)
    )
    ordering = Ordering.of(deltas, [key], ["never", "since", identity])
    steps = materialize(
        ordering.scan(
            deltas, place=sum_before(F.lit(1)), before=sum_before("change")
        ).select(
            key,
            identity,
            "merit",
            "since",
            (F.col("place") + 1).alias("step"),
            (F.col("before") + F.col("change")).alias("running"),
            ((F.col("place") + 1) % STEPS_PER_PAGE == 0).alias("turns_page"),
        ),
        split_by="turns_page",
    )
    spans = materialize(
        steps.groupBy(key, identity, "merit")
        .agg(F.min("step").alias("opens"), F.max("step").alias("closes"))
        .withColumns(
            {"first_page": _page_index("opens"), "last_page": _page_index("closes")}
        )
        .withColumn("is_long", F.col("last_page") > F.col("first_page") + 1),
        split_by="is_long",
    )
    endpoint_page = F.explode(F.array_distinct(F.array("first_page", "last_page")))
    pages = (
        spans.select(key, endpoint_page.alias("page"), "opens", "closes", "merit")
        .unionByName(_best_spanning_score_per_page(steps, spans, key))
        .groupBy(key, "page")
        .agg(F.collect_list(F.struct("opens", "closes", "merit")).alias("spans"))
    )
    step = F.col("step")
    active_spans = F.filter(
        "spans", lambda span: (span.opens <= step) & (step < span.closes)
    )
    return (
        steps.where(F.col("since").isNotNull())
        .withColumn("page", _page_index("step"))
        .join(pages, [key, "page"], "left")
        .select(
            key,
            "since",
            "step",
            "running",
            F.array_max(active_spans["merit"]).alias("best"),
        )
    )


def _best_spanning_score_per_page(
    steps: DataFrame, spans: DataFrame, key: str
) -> DataFrame:
    """Return one span per `page`, with the maximum `merit` of the spans that start before it and end after it.

    As in a segment tree, a span's interior pages are split into aligned blocks of 1, 2, 4, ... pages,
    at most two of each size. Each page takes the maximum over the blocks that contain it.
    """
    low = F.col("low")
    high = F.col("high")
    page = F.col("page")
    blocks = (
        spans.where("is_long")
        .withColumn(
            "level",
            F.explode(
                _power_of_two_exponents(F.col("last_page") - F.col("first_page") - 1)
            ),
        )
        .withColumn("low", F.expr("shiftright(first_page, level) + 1"))
        .withColumn("high", F.expr("shiftright(last_page, level)"))
        .where(low < high)
        .withColumn(
            "block",
            F.explode(
                F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
            ),
        )
        .where(F.col("block").isNotNull())
        .groupBy(key, "level", "block")
        .agg(F.max("merit").alias("merit"))
    )
    # Steps are 1-based, so this skips each key's first page. No span can start before that page.
    page_blocks = (
        steps.where("turns_page")
        .select(key, _page_index("step").alias("page"))
        .withColumn("level", F.explode(_power_of_two_exponents(page)))
        .withColumn("block", F.expr("shiftright(page, level)"))
    )
    return (
        lookup_join(page_blocks, blocks, [key, "level", "block"])
        .groupBy(key, page)
        .agg(F.max("merit").alias("merit"))
        .withColumns(
            {"opens": page * STEPS_PER_PAGE, "closes": (page + 1) * STEPS_PER_PAGE}
        )
    )


def _page_index(step_col: str) -> Column:
    return F.floor(F.col(step_col) / STEPS_PER_PAGE)


def _power_of_two_exponents(upper_bound: Column) -> Column:
    """Return the exponents of all powers of two up to and including a positive `upper_bound`."""
    return F.sequence(F.lit(0), F.length(F.bin(upper_bound)) - 1)
