"""Helpers for running NumPy and Arrow code on a task's texts in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.columns import sanitized_text

# Working memory is roughly a dozen times the larger of this and the longest text, since texts are never split.
BATCH_BYTES = 3 * 2**20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnArrays = Mapping[str, pa.Array | np.ndarray]


def apply_text_udf(batch_fn: Callable[[pa.Array], ColumnArrays], schema: str) -> Column:
    """Apply `batch_fn` to batches of texts as an Arrow UDF, returning a struct column with one value per text."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(pc.binary_length(texts)):
                yield to_record_batch(
                    batch_fn(texts[batch_slice]), arrow_schema
                ).to_struct_array()

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, spark_schema)(sanitized_text())


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[..., ColumnArrays],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Map `batch_fn` over batches of texts and `extra_cols`. Each batch may produce any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(pc.binary_length(batch.column(0))):
                yield to_record_batch(
                    batch_fn(*batch[batch_slice].columns), arrow_schema
                )

    _limit_arrow_batch_size(df.sparkSession)
    return df.select(sanitized_text().alias("text"), *extra_cols).mapInArrow(
        process_batches, schema
    )


def iter_batch_slices(sizes: pa.Array) -> Iterator[slice]:
    """Split consecutive rows of the given sizes into slices of about `BATCH_BYTES`."""
    batch_ids = np.cumsum(np.asarray(sizes), dtype=np.int64) // BATCH_BYTES
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def to_record_batch(columns: ColumnArrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named arrays, ordered and cast to match `schema`."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size unless already set. Spark's default uses 200 MB off-heap per task."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        # Leave headroom, because Spark closes a batch only after it exceeds the limit.
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES * 9 // 10)
