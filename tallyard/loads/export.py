"""Export current orders as plain CSV files for downstream tools that do not use this library."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.functions.times import timestamp_ntz_lit, truncate_to_month
from tallyard.loads.intake import CheckFailed
from tallyard.operators.ranking import get_latest_per_key
from tallyard.plans.shop import explode_basket_lines
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

ORDERS = "orders"
LINES = "lines"
MANIFEST = "manifest"
MONTH_COLUMN = "order_month"

# RFC 4180 with LF line endings. Nulls are written as empty fields and empty strings as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark's CSV reader distinguishes "" from an empty field only if `nullValue` is set to a sentinel.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "nullValue": "￾null￾"}


def orders_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    earlier: Sequence[date] = (date(2024, 6, 1),),
) -> DataFrame:
    """Publish order snapshots as monthly CSV files: one as of the start of each `earlier` date, then the current one.

    Each snapshot replaces the previous one. Returns the final manifest from `publish_orders`.
    """
    revisions = load(spark, data_dir, "shop_orders")
    export_dir = Store(spark, out_dir).folder
    for cutoff_date in sorted(earlier):
        publish_orders(
            spark,
            revisions.where(F.col("received_at") < timestamp_ntz_lit(cutoff_date)),
            export_dir,
        )
    return publish_orders(spark, revisions, export_dir)


def publish_orders(
    spark: SparkSession, revisions: DataFrame, out_dir: str
) -> DataFrame:
    """Write each order's latest revision to the month-partitioned CSV datasets `orders` and `lines`, with a `manifest`.

    The files are read back and published only if their control totals and a checksum over all
    values match the source. The previous export is then retired. Returns the manifest, computed
    from all data files in the output directory.
    """
    store = Store(spark, out_dir)
    latest_df = materialize(
        get_latest_per_key(revisions, ["order_id"], ["revision"]).withColumn(
            MONTH_COLUMN, truncate_to_month("placed_at")
        )
    )
    flattened_cols = [
        f"{name}.*" if name == "ship_to" else name
        for name in latest_df.columns
        if name != "basket"
    ]
    lines_df = explode_basket_lines(
        latest_df.select("order_id", MONTH_COLUMN, "basket")
    ).withColumnRenamed("line_no", "place")
    datasets = {ORDERS: latest_df.select(*flattened_cols), LINES: lines_df}

    def compute_manifest(paths: dict[str, str]) -> DataFrame:
        written_dfs = {
            name: spark.read.options(**CSV_READ_OPTIONS)
            .csv(paths[name], df.schema)
            .select(*df.columns)
            for name, df in datasets.items()
        }
        return materialize(_compute_control_totals(written_dfs))

    for name, df in datasets.items():
        df.hint("rebalance", MONTH_COLUMN).write.partitionBy(MONTH_COLUMN).options(
            **CSV_OPTIONS
        ).csv(store.new_export(name))
    manifest_df = compute_manifest({name: store.export(name) for name in datasets})
    if set(manifest_df.collect()) != set(_compute_control_totals(datasets).collect()):
        raise CheckFailed("the written CSV files do not add up to their source")
    manifest_df.drop("checksum").coalesce(1).write.options(**CSV_OPTIONS).csv(
        store.new_export(MANIFEST)
    )
    store.publish()
    if store.retire():
        manifest_df = compute_manifest(
            {name: f"{store.folder}/{name}" for name in datasets}
        )
    return manifest_df.drop("checksum")


def _compute_control_totals(datasets: dict[str, DataFrame]) -> DataFrame:
    def aggregate_by_month(
        dataset_name: str, amount: Column, text_col: str
    ) -> DataFrame:
        df = datasets[dataset_name]
        return df.groupBy(F.lit(dataset_name).alias("data_set"), MONTH_COLUMN).agg(
            F.count("*").alias("record_count"),
            total(amount).alias("amount_cents"),
            F.count(text_col).alias("text_count"),
            total(F.length(text_col)).alias("text_length"),
            F.bit_xor(F.xxhash64(*df.columns)).alias("checksum"),
        )

    order_totals_df = aggregate_by_month(ORDERS, F.col("total_cents"), "remark")
    return order_totals_df.union(
        aggregate_by_month(LINES, F.col("qty") * F.col("unit_cents"), "sku")
    )
