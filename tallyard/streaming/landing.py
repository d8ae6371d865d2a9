"""Land a stream in a plain partitioned directory that any Parquet reader can use."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.sources import files
from tallyard.streaming.runner import StreamingJob, discard


def land_stream(stream: DataFrame, out_dir: str) -> StreamingJob:
    """Write each micro-batch to its own `batch_id=<n>` partition, so a crash neither loses nor duplicates rows."""
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: land_batch(batch_df, batch_id, out_dir)
    )
    return StreamingJob(stream.sparkSession, writer, out_dir)


def land_batch(batch_df: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write a micro-batch to a hidden staging directory and rename it into place.

    After a crash, Spark replays the same rows with the same batch ID. An existing partition is always
    complete, so the write is skipped on replay. Duplicates from the source itself are not removed.
    """
    spark = batch_df.sparkSession
    partition_path = f"{out_dir}/batch_id={batch_id}"
    if files.exists(spark, partition_path):
        discard(batch_df)
        return
    staging_path = f"{out_dir}/_drafts/{uuid4().hex}"
    batch_df.write.parquet(staging_path)
    files.move_into_place(spark, staging_path, partition_path)


def read_landed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all rows landed so far, each with its `batch_id`."""
    return spark.read.parquet(out_dir).withColumn(
        "batch_id", F.col("batch_id").cast("long")
    )
