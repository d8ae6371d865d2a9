"""Helpers for data quality reports, which have one row per `rule_name` with `rows_checked` and `violations`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import total


def evaluate_rules(df: DataFrame, **rules: tuple[Column, Column]) -> DataFrame:
    """Evaluate each rule's (rows checked, violations) aggregates over `df` and return one row per rule."""
    results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            rows_checked.alias("rows_checked"),
            violations.alias("violations"),
        )
        for name, (rows_checked, violations) in rules.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def violation_aggregates(condition: Column) -> tuple[Column, Column]:
    """Return the aggregates for a rule that checks every row and counts those matching `condition` as violations."""
    return F.count("*"), F.count_if(condition)


def check_referential_integrity(
    rule_name: str, foreign_keys: DataFrame, primary_keys: DataFrame
) -> DataFrame:
    """Count the values in `foreign_keys` that are null or missing from `primary_keys`, which must be unique.

    Both inputs have a single column. Foreign keys are pre-aggregated so that hot keys do not skew the join.
    """
    joined = (
        foreign_keys.toDF("link")
        .groupBy("link")
        .count()
        .join(primary_keys.toDF("target"), F.expr("link = target"), "left")
    )
    return evaluate_rules(
        joined,
        **{rule_name: (total("count"), total("count", where=F.col("target").isNull()))},
    )


def build_quality_report(*rule_results: DataFrame) -> DataFrame:
    """Union the rule results and add a `passed` flag for each rule."""
    return reduce(DataFrame.unionByName, rule_results).withColumn(
        "passed", F.col("violations") == 0
    )
