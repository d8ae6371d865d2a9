"""Column expressions and DataFrame helpers shared by the corpus operators. All run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize

BROADCAST_BYTES_CONF = "spark.tallyard.corpusBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Per-row memory overhead in a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 48


def sanitized_text() -> Column:
    """Return the `text` column as all operators read it, with nulls as empty strings and invalid UTF-8 repaired."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text.

    Results use it as their join key, so duplicate texts share results and IDs may be null or non-unique.
    """
    return F.unhex(F.sha2(sanitized_text(), 256))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], *column_names: str
) -> DataFrame:
    """Create a DataFrame of literals from one or more Python tuples."""
    structs = [
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(column_names, row, strict=True)
            )
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def fits_broadcast(*dfs: DataFrame) -> bool:
    """Check whether the estimated total size of materialized DataFrames is within the `BROADCAST_BYTES_CONF` limit."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    total_bytes = sum(df.agg(F.sum(row_bytes)).first()[0] or 0 for df in dfs)
    return total_bytes <= int(
        dfs[0].sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def join_doc_results(
    docs: DataFrame, join_key: Column, results_df: DataFrame, how: str
) -> DataFrame:
    """Join documents on `join_key` to a narrow results table keyed by its first column, then drop the key.

    The table's size is estimated first. Within the `BROADCAST_BYTES_CONF` limit it is broadcast to
    avoid shuffling the texts. Otherwise both sides are shuffled, with hot keys split. Both
    strategies return the same rows.
    """
    key_col = unique_column_name(docs, "_key")
    results_df = materialize(
        results_df.withColumnRenamed(results_df.columns[0], key_col)
    )
    keyed_df = docs.withColumn(key_col, join_key)
    if fits_broadcast(results_df):
        return keyed_df.join(F.broadcast(results_df), key_col, how).drop(key_col)
    return lookup_join(keyed_df, results_df, key_col, how).drop(key_col)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows for classifier training, taking those with the lowest hashes in hash order."""
    normalized_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**40)) / 2**40
    # Pre-filter so that each task does not contribute its own `max_rows` candidates to the global limit.
    return (
        df.where(normalized_hash < (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(normalized_hash, *df.columns)
        .limit(max_rows)
    )
