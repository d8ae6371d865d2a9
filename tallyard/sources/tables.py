"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "web_hits": """hit_id long, received_at timestamp_ntz, ts timestamp_ntz, visitor_id string, account_id long,
        hit_type string, sku string, order_id long, url string, channel string, device string, search_text string,
        load_ms int, props string""",
    "shop_orders": """order_id long, revision int, received_at timestamp_ntz, placed_at timestamp_ntz,
        account_id long, order_status string, total_cents long, payment_ref string,
        ship_to struct<country: string, city: string>, basket array<struct<sku: string, qty: int, unit_cents: long>>,
        remark string""",
    "account_changes": """change_id long, account_id long, change_type string, changed_at timestamp_ntz,
        received_at timestamp_ntz, full_name string, email string, country string, tier string, referred_by long""",
    "products": "sku string, title string, brand string, category_id long, list_cents long, listed_on date",
    "categories": "category_id long, parent_id long, category_name string",
    "promotions": "promo_id long, sku string, starts_at timestamp_ntz, ends_at timestamp_ntz, percent_off int",
    "offer_messages": "message_id long, received_at timestamp_ntz, payload string",
    "settlement_lines": "file_name string, line_no int, raw_line string",
    "stock_moves": """move_id long, moved_at timestamp_ntz, depot string, sku string, move_type string, units int,
        unit_cost decimal(12,2), currency string""",
    "fx_rates": "currency string, rate_date date, eur_per_unit decimal(12,6)",
    "parcel_scans": """scan_id long, parcel_no string, order_id long, carrier string, scan_type string, site string,
        scanned_at timestamp_ntz, received_at timestamp_ntz""",
    "reviews": "review_id long, sku string, account_id long, posted_at timestamp_ntz, stars int, review_text string",
    "app_searches": "search_id long, received_at timestamp_ntz, search_text string",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey long, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "events": "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (file or directory). A declared schema avoids inference from Parquet footers."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Arrow makes it a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
