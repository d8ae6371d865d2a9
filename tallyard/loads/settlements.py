"""Ingest the payment provider's settlement files and reconcile them against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import EURO_AMOUNT_PATTERN, parse_euro_cents, total
from tallyard.functions.strict_csv import parse_csv_fields
from tallyard.functions.times import truncate_to_month
from tallyard.loads.intake import QUARANTINE, append_new
from tallyard.plans.shop import get_current_orders
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import load

PAYMENTS, OPEN_ITEMS = "payments", "open_items"

LINE_KEY = ("file_name", "line_no")
CSV_COLUMNS = ("payment_ref", "amount", "booked_on", "tender", "memo")
VALUE_COLUMNS = ("payment_ref", "amount_cents", "booked_on", "tender", "memo")
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PAYMENT_START_PATTERN = rf'\A([^,"]+),(-?{EURO_AMOUNT_PATTERN}),'


def merge_settlements(store: Store, lines: DataFrame) -> None:
    """Idempotently append valid CSV lines to `payments`, partitioned by booking month, and the rest to `quarantine`."""
    lines = materialize(parse_settlement_lines(lines))
    is_valid = F.col("reason").isNull()
    payments_df = lines.where(is_valid).select(
        *LINE_KEY, *VALUE_COLUMNS, truncate_to_month("booked_on").alias("booking_month")
    )
    append_new(store, PAYMENTS, payments_df, LINE_KEY, "booking_month")
    append_new(
        store,
        QUARANTINE,
        lines.where(~is_valid).select(*LINE_KEY, "raw_line", "reason"),
        LINE_KEY,
    )


def settlement_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the payment provider's CSV lines into a typed table and quarantine malformed lines.

    Lines that are already stored are skipped. Returns all stored lines; quarantined lines have a
    `reason` and null values.
    """
    store = Store(spark, out_dir)
    merge_settlements(store, load(spark, data_dir, "settlement_lines"))
    store.publish()
    stored_df = store.read(PAYMENTS).unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    return stored_df.select(*LINE_KEY, *VALUE_COLUMNS, "reason")


def parse_settlement_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed columns, with the first failed validation rule as `reason`."""
    raw_fields = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(CSV_COLUMNS)
    }
    typed_cols = {
        "payment_ref": raw_fields["payment_ref"],
        "amount_cents": parse_euro_cents(raw_fields["amount"], signed=True),
        "booked_on": F.when(
            raw_fields["booked_on"].rlike(ISO_DATE_PATTERN),
            raw_fields["booked_on"].try_cast("date"),
        ),
        "tender": raw_fields["tender"],
        "memo": raw_fields["memo"],
    }
    rejection_reason = (
        F.when(F.col("fields").isNull(), "bad_shape")
        .when(F.col("payment_ref").isNull(), "no_ref")
        .when(F.col("amount_cents").isNull(), "bad_amount")
        .when(F.col("booked_on").isNull(), "bad_date")
    )
    return (
        lines.where(F.col("line_no") != 1)
        .withColumn("fields", parse_csv_fields("raw_line", len(CSV_COLUMNS)))
        .withColumns(typed_cols)
        .select(*LINE_KEY, "raw_line", *VALUE_COLUMNS, rejection_reason.alias("reason"))
    )


def payment_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the amounts due and paid per payment reference, and export unsettled ones to the `open_items` CSV report.

    Any line that starts with a reference and an amount counts as a payment, because the money was
    transferred even if the rest of the line is malformed. Nothing is due on cancelled or returned orders.
    """
    payments_df = (
        load(spark, data_dir, "settlement_lines")
        .where(F.col("raw_line").rlike(PAYMENT_START_PATTERN))
        .select(
            *LINE_KEY,
            F.regexp_extract("raw_line", PAYMENT_START_PATTERN, 1).alias("payment_ref"),
            parse_euro_cents(
                F.regexp_extract("raw_line", PAYMENT_START_PATTERN, 2), signed=True
            ).alias("paid"),
        )
        .distinct()
        .drop(*LINE_KEY)
    )
    amount_due = F.when(
        ~F.col("order_status").isin("cancelled", "returned"), F.col("total_cents")
    )
    receivables_df = (
        get_current_orders(
            load(spark, data_dir, "shop_orders"), "payment_ref", "total_cents"
        )
        .where(F.col("payment_ref").isNotNull())
        .select("payment_ref", F.coalesce(amount_due, F.lit(0)).alias("due"))
    )
    outcome = (
        F.when(F.col("order_count") == 0, "no_order")
        .when(F.col("paid_cents") == F.col("due_cents"), "settled")
        .when(F.col("payment_count") == 0, "unpaid")
        .when(F.col("paid_cents") < F.col("due_cents"), "underpaid")
        .otherwise("overpaid")
    )
    balances_df = materialize(
        payments_df.unionByName(receivables_df, allowMissingColumns=True)
        .groupBy("payment_ref")
        .agg(
            F.count("due").alias("order_count"),
            F.count("paid").alias("payment_count"),
            total("due").alias("due_cents"),
            total("paid").alias("paid_cents"),
        )
        .withColumn("outcome", outcome)
    )
    store = Store(spark, out_dir)
    balances_df.where(F.col("outcome") != "settled").hint("rebalance").write.csv(
        store.new_export(OPEN_ITEMS),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    store.publish()
    return balances_df
