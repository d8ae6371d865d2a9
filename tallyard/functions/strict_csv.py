"""Strict CSV parsing. Avoids `from_csv`, which repairs malformed quoting instead of reporting it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, column

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_csv_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Parse a record into unquoted fields. Return null unless it has exactly `num_fields` well-formed fields."""
    is_valid = column(line).rlike(
        r"\A" + ",".join([FIELD_PATTERN] * num_fields) + r"\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(is_valid, F.transform(raw_fields, _unquote_field))


def _unquote_field(field: Column) -> Column:
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
