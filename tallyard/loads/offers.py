"""Ingest marketplace sellers' offer messages, which come in two schema versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import parse_euro_cents
from tallyard.functions.strict_json import (
    as_integer,
    as_string,
    get_json_field,
    get_json_fields,
    with_parsed_json,
)
from tallyard.functions.times import truncate_to_month
from tallyard.loads.intake import QUARANTINE, append_new
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

OFFERS_TABLE = "offers"

KNOWN_FIELDS = ("v", "seller", "sku", "price", "stock")
VALUE_COLUMNS = ("seller", "sku", "price_cents", "stock")
MAX_COUNT = 999_999_999
NEGATIVE_ZERO_PATTERN = r":\s*-0\s*[,}]"


def merge_offers(store: Store, messages: DataFrame) -> None:
    """Append valid messages to the typed `offers` table and invalid ones to `quarantine`, skipping duplicates.

    Fields that neither schema version defines are stored as JSON in `extras`, so new fields are
    preserved until the schema is updated.
    """
    messages = materialize(parse_offers(messages))
    envelope_cols = [
        "message_id",
        "received_at",
        truncate_to_month("received_at").alias("received_month"),
    ]
    is_valid = F.col("reason").isNull()
    valid_df = messages.where(is_valid).select(
        *envelope_cols, "version", *VALUE_COLUMNS, "extras"
    )
    invalid_df = messages.where(~is_valid).select(*envelope_cols, "payload", "reason")
    append_new(store, OFFERS_TABLE, valid_df, ["message_id"], "received_month")
    append_new(store, QUARANTINE, invalid_df, ["message_id"], "received_month")


def offers_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load offer messages of both schema versions into one typed table and quarantine invalid ones.

    Previously loaded messages are skipped. Returns all stored messages; quarantined ones have a
    `reason` and null value columns.
    """
    store = Store(spark, out_dir)
    merge_offers(store, load(spark, data_dir, "offer_messages"))
    store.publish()
    stored_df = store.read(OFFERS_TABLE).unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    return stored_df.select(
        "message_id",
        *VALUE_COLUMNS,
        F.sort_array(F.map_keys("extras")).alias("extra_keys"),
        "reason",
    )


def parse_offers(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding `version`, typed values, `extras` and `reason` (the first failed validation rule).

    Version 1 encodes the price as a string in euros, and version 2 as `{"cents": ...}`. An invalid
    stock count is set to null without rejecting the message.
    """
    # Counts must be unsigned, but -0 would parse as 0 and pass validation. For payloads containing it,
    # read numeric fields from a copy with -0 replaced by -1.
    signed_payload = F.when(
        F.col("payload").rlike(NEGATIVE_ZERO_PATTERN),
        F.replace("payload", F.lit("-0"), F.lit("-1")),
    )
    numeric_doc = F.coalesce("signed", "document")
    version = F.col("version")
    extra_fields = F.map_filter(
        get_json_fields("document"), lambda name, value: ~name.isin(*KNOWN_FIELDS)
    )
    value_exprs = {
        "seller": F.nullif(as_string(get_json_field("document", "seller")), F.lit("")),
        "sku": F.nullif(as_string(get_json_field("document", "sku")), F.lit("")),
        "price_cents": F.when(
            version == 1,
            parse_euro_cents(as_string(get_json_field("document", "price"))),
        ).otherwise(_parse_count(get_json_field(numeric_doc, "price", "cents"))),
        "stock": _parse_count(get_json_field(numeric_doc, "stock")).cast("int"),
        "extras": F.transform_values(
            extra_fields, lambda name, value: F.to_json(value)
        ),
    }
    rejection_reason = (
        F.when(F.col("document").isNull(), "bad_json")
        .when(version.isNull() | ~version.isin(1, 2), "bad_version")
        .when(F.col("seller").isNull() | F.col("sku").isNull(), "bad_key")
        .when(F.col("price_cents").isNull(), "bad_price")
    )
    return (
        with_parsed_json(
            with_parsed_json(messages, "document", "payload"), "signed", signed_payload
        )
        .withColumn(
            "version", _parse_count(get_json_field(numeric_doc, "v")).cast("int")
        )
        .withColumns(value_exprs)
        .select(
            *messages.columns, "version", *value_exprs, rejection_reason.alias("reason")
        )
    )


def _parse_count(json_value: Column) -> Column:
    int_value = as_integer(json_value)
    return F.when(int_value.between(0, MAX_COUNT), int_value)
