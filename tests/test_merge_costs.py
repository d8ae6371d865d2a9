"""Tests that the cost of merging a small batch is roughly independent of table size. The feeds are synthetic."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.jobs import MERGE_JOBS, STREAMING_JOBS
from tallyard.session import configured
from tallyard.sources.store import apply_batch_once
from tallyard.sources.tables import SCHEMAS
from tallyard.streaming.runner import create_file_stream_reader
from tests.support import count_records_read

# SQL expressions for each feed's columns, in terms of a row's key `k`, unique ID `n` and timestamp `t`.
FEEDS = {
    "shop_orders": "k order_id; n revision; t placed_at; k account_id; 'placed' order_status",
    "account_changes": "n change_id; k account_id; 'update' change_type; t changed_at; string(n) tier",
    "web_hits": "n hit_id; md5(string(k)) visitor_id",
    "parcel_scans": "n scan_id; md5(string(k)) parcel_no; 'hub' scan_type; t scanned_at",
    "offer_messages": """n message_id;
        to_json(named_struct('v', 1, 'seller', 's', 'sku', md5(string(k)), 'price', '1.00', 'stock', 1)) payload""",
}
JOBS = {
    name: MERGE_JOBS[name] for name in ("orders", "daily_revenue", "account_history")
}
JOBS |= {
    name: STREAMING_JOBS[name]
    for name in (
        "accounts",
        "distinct_hits",
        "visitors",
        "stalled_parcels",
        "best_offers",
    )
}


@pytest.mark.parametrize("name", JOBS)
def test_records_read_per_batch_stay_bounded_as_table_grows_tenfold(
    spark, tmp_path, name
):
    job, feed = JOBS[name]

    def ingest_batch(table_size: int, row_ids: range, key_expr: str) -> None:
        """Ingest rows spaced ten minutes apart. The initial load ends at the same timestamp for any table size."""
        timestamp_expr = (
            f"timestamp_ntz'2024-06-01' + (id - {table_size}) * interval 10 minutes"
        )
        df = spark.range(row_ids.start, row_ids.stop).selectExpr(
            "id n", f"{key_expr} k", f"{timestamp_expr} t"
        )
        df = df.selectExpr("t received_at", *FEEDS[feed].split(";"))
        df = (
            df.withColumn("revision", F.col("revision").cast("int"))
            if feed == "shop_orders"
            else df
        )
        df = df.to(StructType.fromDDL(SCHEMAS[feed]))
        out_dir = f"{tmp_path}/{table_size}/out"
        if name in MERGE_JOBS:
            apply_batch_once(job, df, out_dir, str(row_ids))
        else:
            df.write.parquet(f"{tmp_path}/{table_size}/in/{uuid4().hex}")
            job(
                create_file_stream_reader(spark, SCHEMAS[feed]).parquet(
                    f"{tmp_path}/{table_size}/in"
                ),
                out_dir,
            ).drain()

    def measure_records_read(table_size: int) -> int:
        ingest_batch(table_size, range(table_size), "id")
        scattered_key_expr = f"(id - {table_size}) * {table_size // 3} + 7"
        return count_records_read(
            spark,
            partial(
                ingest_batch,
                table_size,
                range(table_size, table_size + 3),
                scattered_key_expr,
            ),
        )

    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        small_table_reads = measure_records_read(10_000)
        large_table_reads = measure_records_read(100_000)
    assert large_table_reads < 2 * small_table_reads + 1000
