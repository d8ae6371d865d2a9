"""Visitor behaviour analytics: sessions, funnels, searches, retention and experiments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.strict_json import as_string, get_json_field, with_parsed_json
from tallyard.functions.text import normalize_text
from tallyard.functions.times import week_number, week_start
from tallyard.operators.calendars import build_cohort_table
from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import Ordering, last_before, max_before, previous
from tallyard.operators.temporal import asof_join
from tallyard.plans.shop import (
    HIT_ORDER,
    get_current_orders,
    is_hit_type,
    filter_traceable_hits,
)
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

FUNNEL_STEPS = ("view", "click", "cart", "purchase")
SEARCH_OUTCOMES = ("click", "cart", "purchase")


def sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each visitor's hits by inactivity gap, reporting hit count, entry and exit page and order value.

    Each order is counted once per session, using the total from its latest revision.
    """
    raw_hits = filter_traceable_hits(load(spark, data_dir, "web_hits"))
    orders = get_current_orders(
        load(spark, data_dir, "shop_orders"), "total_cents"
    ).drop("order_status")
    has_order = is_hit_type("purchase") & F.col("order_id").isNotNull()
    columns = ["visitor_id", *HIT_ORDER, "url"]
    # Join only the small subset of hits that reference an order.
    purchases = lookup_join(
        raw_hits.where(has_order).select(*columns, "order_id"), orders, "order_id"
    )
    hits = purchases.unionByName(
        raw_hits.where(~has_order).select(*columns), allowMissingColumns=True
    )

    by_visitor = Ordering.of(raw_hits, ["visitor_id"], HIT_ORDER)
    hits = by_visitor.scan(by_visitor.distinct(hits), previous_ts=previous("ts"))
    is_same_session = F.col("ts") <= F.col("previous_ts") + timedelta(
        minutes=gap_minutes
    )
    hits = hits.withColumn(
        "opens", F.when(is_same_session, None).otherwise(F.col("ts"))
    )
    hits = by_visitor.scan(hits, opened=last_before("opens"))

    page = F.struct(*HIT_ORDER, "url")
    return (
        hits.groupBy(
            "visitor_id",
            F.coalesce("opens", "opened").alias("session_start"),
            "order_id",
            "total_cents",
        )
        .agg(
            F.count("*").alias("hits"),
            F.min(page).alias("entry"),
            F.max(page).alias("exit"),
        )
        .groupBy("visitor_id", "session_start")
        .agg(
            F.max("exit")["ts"].alias("session_end"),
            F.sum("hits").alias("hit_count"),
            F.min("entry")["url"].alias("entry_url"),
            F.max("exit")["url"].alias("exit_url"),
            total("total_cents").alias("order_cents"),
        )
    )


def funnel(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[str] = FUNNEL_STEPS,
    hours: int = 24,
) -> DataFrame:
    """Count the visitors who reach each of the funnel `steps` in strict order, within `hours` of the first.

    Each hit tracks only the latest start time of any step sequence leading to it. A later start
    leaves more of the conversion window, so earlier starts can be discarded.
    """
    if not steps or len(set(steps)) < len(steps):
        raise ValueError("a funnel needs one or more different steps")
    hits = (
        filter_traceable_hits(load(spark, data_dir, "web_hits"))
        .where(F.col("hit_type").isin(*steps))
        .select(
            "visitor_id",
            "ts",
            F.array_position(F.lit(list(steps)), F.col("hit_type")).alias("step"),
        )
        # Break timestamp ties by descending step, so that simultaneous hits do not count as a sequence.
        .withColumn("later_first", -F.col("step"))
    )
    by_visitor = Ordering.of(hits, ["visitor_id"], ["ts", "later_first"])
    progress = by_visitor.distinct(hits).withColumn(
        "started", F.when(F.col("step") == 1, F.col("ts"))
    )
    for step in range(2, len(steps) + 1):
        progress = by_visitor.scan(
            progress,
            offered=max_before(F.when(F.col("step") == step - 1, F.col("started"))),
        )
        completes_step = (F.col("step") == step) & (
            F.col("ts") <= F.col("offered") + timedelta(hours=hours)
        )
        progress = progress.withColumn(
            "started",
            F.when(completes_step, F.col("offered")).otherwise(F.col("started")),
        )

    max_steps = (
        progress.where(F.col("started").isNotNull())
        .groupBy("visitor_id")
        .agg(F.max("step").alias("step"))
    )
    step_counts = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step_name).alias("step_name"),
            F.count_if(F.col("step") >= step_no).alias("visitors"),
        )
        for step_no, step_name in enumerate(steps, start=1)
    ]
    return (
        max_steps.agg(F.array(*step_counts).alias("steps"))
        .select(F.inline("steps"))
        .withColumn(
            "step_rate",
            F.try_divide("visitors", F.lag("visitors").over(Window.orderBy("step_no"))),
        )
    )


def search_outcomes(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Count the searches per phrase that led to a click, an add-to-cart and a purchase.

    An action is attributed to the visitor's latest non-empty search within the preceding `minutes`.
    Frequent phrases with no resulting actions indicate gaps in the catalogue or in search quality.
    """
    hits = filter_traceable_hits(load(spark, data_dir, "web_hits"))
    searches = materialize(
        hits.where(is_hit_type("search"))
        .select(
            "visitor_id",
            "hit_id",
            F.col("ts").alias("searched_at"),
            normalize_text("search_text").alias("phrase"),
        )
        .where(F.col("phrase") != "")
        .distinct()
    )
    actions = hits.where(F.col("hit_type").isin(*SEARCH_OUTCOMES)).select(
        "visitor_id", "ts", "hit_type"
    )
    return (
        asof_join(
            actions,
            searches,
            "visitor_id",
            at="ts",
            since="searched_at",
            tiebreak="hit_id",
        )
        .where(F.col("ts") <= F.col("searched_at") + timedelta(minutes=minutes))
        .unionByName(searches, allowMissingColumns=True)
        .groupBy("phrase", "hit_id")
        .agg(
            *(
                F.bool_or(is_hit_type(outcome)).alias(outcome)
                for outcome in SEARCH_OUTCOMES
            )
        )
        .groupBy("phrase")
        .agg(
            F.count("*").alias("searches"),
            *(F.count_if(name).alias(f"led_to_{name}") for name in SEARCH_OUTCOMES),
        )
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by the week of their first visit."""
    visits = (
        load(spark, data_dir, "web_hits")
        .where(F.col("visitor_id").isNotNull())
        .select("visitor_id", week_number("received_at").alias("week"))
    )
    return build_cohort_table(visits, "visitor_id", "week").select(
        week_start("cohort").alias("cohort_week"),
        F.col("age").alias("week_no"),
        "cohort_size",
        F.col("active").alias("active_visitors"),
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def experiment_readout(
    spark: SparkSession, data_dir: str, control: str = "a"
) -> DataFrame:
    """Compute the conversion rate per A/B test arm, with a two-proportion z-score against the `control` arm.

    Visitors exposed to multiple variants are excluded, as they cannot be assigned to a single arm.
    """
    hits = load(spark, data_dir, "web_hits").where(F.col("visitor_id").isNotNull())
    arms = materialize(
        with_parsed_json(hits, "document", "props")
        .withColumn("shown", get_json_field("document", "variant"))
        .groupBy("visitor_id", as_string("shown").alias("variant"))
        .agg(F.bool_or(is_hit_type("purchase")).alias("bought"))
        .groupBy("visitor_id")
        .agg(
            F.count("variant").alias("variants"),
            F.max("variant").alias("variant"),
            F.max("bought").alias("bought"),
        )
        .where(F.col("variants") == 1)
        .groupBy("variant")
        .agg(F.count("*").alias("visitors"), F.count_if("bought").alias("converted"))
    )
    is_control = F.col("variant") == control
    baseline = arms.where(is_control).select(F.struct("visitors", "converted")).scalar()
    visitors = F.col("visitors")
    converted = F.col("converted")
    control_visitors = F.col("baseline.visitors")
    control_converted = F.col("baseline.converted")
    pooled_rate = (converted + control_converted) / (visitors + control_visitors)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / visitors + 1 / control_visitors)
    )
    uplift = converted / visitors - control_converted / control_visitors
    return arms.withColumn("baseline", baseline).select(
        *arms.columns,
        (converted / visitors).alias("conversion_rate"),
        F.when(~is_control, F.try_divide(uplift, standard_error)).alias("z_score"),
    )
