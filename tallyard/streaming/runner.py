"""Sources, sinks and execution helpers shared by the streaming jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyard.functions.times import truncate_to_day, timestamp_ntz_lit
from tallyard.session import configured
from tallyard.sources import files
from tallyard.sources.batches import BACKFILL_BATCHES, split_into_batches
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.store import MergeFunction, Store, apply_batch_once

# Merge sessions within each partition first, so a hot visitor's hits are not all shuffled to one task.
STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# Renames are already atomic on a local filesystem, and Spark's default manager would spawn several processes for each.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
REPORT_INTERVAL_SECONDS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamingJob:
    """An unstarted stream and its sink. Every run resumes from the checkpoint in `out_dir`, regardless of trigger."""

    spark: SparkSession
    writer: DataStreamWriter
    out_dir: str

    def start(self, trigger_interval: str = "0 seconds") -> StreamingQuery:
        """Run in the background until stopped, with at most one batch per `trigger_interval`, e.g. `"1 minute"`."""
        return self._start(self.writer.trigger(processingTime=trigger_interval))

    def drain(self) -> StreamingQuery:
        """Process all input that has arrived since the last run, then stop."""
        return monitor_query(self._start(self.writer.trigger(availableNow=True)))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = STREAM_SETTINGS | (
            LOCAL_CHECKPOINT_SETTINGS
            if files.is_local_filesystem(self.spark, self.out_dir)
            else {}
        )
        # A query copies the session settings when it starts.
        with configured(self.spark, settings):
            return writer.option(
                "checkpointLocation", get_checkpoint_path(self.out_dir)
            ).start()


def monitor_query(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to terminate, periodically logging how many rows its watermark dropped."""
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(REPORT_INTERVAL_SECONDS)
        last_logged_batch_id = _log_dropped_rows(query, last_logged_batch_id)
    return query


def _log_dropped_rows(query: StreamingQuery, last_logged_batch_id: int) -> int:
    """Log dropped-row counts for batches after `last_logged_batch_id`, and return the last batch ID logged."""
    for progress in query.recentProgress:
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count and progress.batchId > last_logged_batch_id:
            last_logged_batch_id = progress.batchId
            log.warning(
                "batch %d dropped %d rows as late repeats; if new, raise disorder_hours",
                last_logged_batch_id,
                dropped_count,
            )
    return last_logged_batch_id


def get_checkpoint_path(out_dir: str) -> str:
    """Return a job's checkpoint path, which is inside its output directory so that the two stay in sync."""
    return f"{out_dir}/_checkpoint"


def require_unchanged_option(
    spark: SparkSession, out_dir: str, option: str, value: int
) -> None:
    """Record an option that a job's state depends on at the first run, and raise if a later run changes it."""
    option_dir = f"{out_dir}/_options/{option}"
    recorded_values = files.list_dir(spark, option_dir)
    if recorded_values and recorded_values != [str(value)]:
        raise ValueError(
            f"the state in {out_dir} was built with {option}={recorded_values[0]}, not {value}"
        )
    files.ensure_dir(spark, f"{option_dir}/{value}")


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for new files in a directory or its subdirectories, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_to_parquet(stream: DataFrame, out_dir: str) -> StreamingJob:
    """Append rows to a Parquet directory. Spark's metadata log there gives readers exactly-once output."""
    return StreamingJob(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", out_dir),
        out_dir,
    )


def stream_to_store(
    stream: DataFrame, out_dir: str, merge: MergeFunction, mode: str = "append"
) -> StreamingJob:
    """Merge each batch into stored tables exactly once, even if it is redelivered after a restart."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive execution for stateful streams. A merge is a plain batch query and relies on it.
        with configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            if not apply_batch_once(merge, batch, out_dir, batch_id):
                discard(batch)

    return StreamingJob(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        out_dir,
    )


def discard(batch: DataFrame) -> None:
    """Write a replayed batch to the noop sink. Stateful operators commit state only if their output is consumed."""
    batch.write.format("noop").mode("append").save()


def get_stream_clock(store: Store) -> Column:
    """Return the latest arrival time a job has seen, initially null. Timeouts use this instead of the wall clock."""
    return timestamp_ntz_lit(store.notes.get("clock"))


def advance_stream_clock(
    store: Store, batch: DataFrame, timestamp_col: str = "received_at"
) -> Column:
    """Advance the stream clock to the batch's latest timestamp, if later, and return the clock."""
    store.notes["clock"] = batch.agg(
        F.greatest(F.max(timestamp_col), get_stream_clock(store)).cast("string")
    ).first()[0]
    return get_stream_clock(store)


def schedule_timeouts(
    store: Store, table_name: str, df: DataFrame, deadline: Column
) -> None:
    """Append unexpired rows to a table partitioned by `due_date`, and drop partitions the stream clock has passed."""
    store.append(
        table_name,
        df.where(deadline >= get_stream_clock(store)).withColumn(
            "due_date", truncate_to_day(deadline)
        ),
        partition_by="due_date",
    )
    clock_date = (store.notes["clock"] or "").partition(" ")[0]
    store.drop_partitions(
        table_name,
        [day for day in store.partitions(table_name) if str(day) < clock_date],
    )


def replay(
    job: Callable[[DataFrame, str], StreamingJob],
    df: DataFrame,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> str:
    """Stream an archived feed through a job in batches ordered by `received_at`, and return the output directory.

    This backfills a new job; the live feed can then continue in the same directory. Batches are
    staged under `_replay`, so an interrupted replay can be rerun. On completion it deletes the data
    it staged and leaves the empty batch directories as markers.
    """
    spark = df.sparkSession
    out_dir = out_dir or new_scratch_path(spark, "stream")
    input_dir = f"{out_dir}/_replay/inbox"
    staging_dirs = {}
    cleanup_paths = []
    for name, batch in split_into_batches(df, batches).items():
        batch_dir = f"{input_dir}/{sha256(name.encode()).hexdigest()}"
        if not files.exists(spark, batch_dir):
            staging_dirs[batch_dir], data_subdir = (
                f"{out_dir}/_replay/{uuid4().hex}",
                files.reserve_dir_name(batch_dir, "rows-"),
            )
            batch.write.parquet(f"{staging_dirs[batch_dir]}/{data_subdir}")
            cleanup_paths.append(f"{batch_dir}/{data_subdir}")
    files.ensure_dir(spark, input_dir)
    query = job(
        create_file_stream_reader(spark, df.schema).parquet(input_dir), out_dir
    ).start()
    try:
        _process_available(query)
        last_logged_batch_id = -1
        for batch_dir, staging_dir in staging_dirs.items():
            files.move_into_place(spark, staging_dir, batch_dir)
            _process_available(query)
            last_logged_batch_id = _log_dropped_rows(query, last_logged_batch_id)
    finally:
        query.stop()
    for data_subdir in cleanup_paths:
        files.remove_if_owned(spark, data_subdir)
    return out_dir


def _process_available(query: StreamingQuery) -> None:
    # The first call can return based on a file listing that started before the latest batch arrived.
    query.processAllAvailable()
    query.processAllAvailable()
