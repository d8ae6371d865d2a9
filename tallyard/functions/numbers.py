"""Numeric expressions that handle null, non-finite and malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, column

EURO_AMOUNT_PATTERN = r"[0-9]{1,9}\.[0-9]{2}"


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < float("inf"), column(value))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum over the rows matching `where`, returning 0 instead of null if there are no values."""
    filtered_value = column(value) if where is None else F.when(where, column(value))
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def parse_euro_cents(text: ColumnOrName, *, signed: bool = False) -> Column:
    """Parse an amount like `12.50` into cents without a float conversion. Return null for any other format."""
    sign_pattern = "-?" if signed else ""
    is_valid = column(text).rlike(rf"\A{sign_pattern}{EURO_AMOUNT_PATTERN}\z")
    return F.when(is_valid, F.translate(text, ".", "").try_cast("long"))
