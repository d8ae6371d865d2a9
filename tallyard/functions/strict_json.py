"""Strict JSON parsing without type coercion: `"7"` and `7.0` are not the integer 7, and `17` is not a string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, column

OBJECT_START_PATTERN = r"\A\s*+\{"
# Maps the first character of a JSON value to its type. Any other character indicates a number.
JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_parsed_json(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Parse `text` into the variant column `output_col`, which is null unless the text is exactly one JSON object."""
    # Spark stops parsing after the first value and ignores trailing content. To detect that, wrap the
    # text in an array, append a sentinel, and accept it only if the sentinel is the second element.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), column(text), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_fully_parsed = F.try_variant_get(output_col, "$[1]", "long") == sentinel
    # Use a separate projection so the text is parsed only once, however often the result is referenced.
    parsed_df = df.withColumn(
        output_col,
        F.when(column(text).rlike(OBJECT_START_PATTERN), F.try_parse_json(wrapped)),
    )
    return parsed_df.withColumn(
        output_col,
        F.when(is_fully_parsed, F.try_variant_get(output_col, "$[0]", "variant")),
    )


def get_json_field(value: ColumnOrName, *path: str) -> Column:
    """Return the possibly nested JSON field at `path` (case-sensitive), or null if it is missing."""
    return F.try_variant_get(value, ".".join(["$", *path]), "variant")


def get_json_fields(value: ColumnOrName) -> Column:
    """Return the fields of a JSON object as a map, or null for any other value."""
    return column(value).try_cast("map<string,variant>")


def as_string(value: ColumnOrName) -> Column:
    """Return the decoded text of a JSON string, or null for any other value."""
    return F.when(
        F.schema_of_variant(value) == "STRING", column(value).try_cast("string")
    )


def as_integer(value: ColumnOrName) -> Column:
    """Return a JSON number as a long if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", column(value).try_cast("long")
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name: `object`, `array`, `string`, `boolean`, `null` or `number`."""
    type_by_first_char = F.create_map(
        *(F.lit(part) for entry in JSON_TYPE_BY_FIRST_CHAR.items() for part in entry)
    )
    return F.coalesce(
        F.try_element_at(type_by_first_char, F.left(F.to_json(value), F.lit(1))),
        F.lit("number"),
    )
