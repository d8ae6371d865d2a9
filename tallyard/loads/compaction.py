"""Small-file compaction for hit tables fragmented by repeated appends."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.loads.hits import HITS
from tallyard.loads.intake import CheckFailed
from tallyard.operators.ordering import add_row_index
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import materialize
from tallyard.sources.store import Store
from tallyard.sources.tables import SCHEMAS

COMPACTED, REPORT = "hits", "days"
DAY, LOADED_DAY = "received_date", "hit_date"
SORT_ORDER = ("visitor_id", "hit_id")


def compact_hits(
    spark: SparkSession, in_dir: str, out_dir: str, file_rows: int = 1_000_000
) -> DataFrame:
    """Compact each `received_date` partition of `in_dir` into the fewest sorted files of up to `file_rows` rows.

    The files are published to `out_dir` after all row counts are validated. `in_dir` is never modified,
    so every partition stays fully readable if the job is interrupted. Partitions whose file paths, sizes
    and modification times are unchanged are skipped; those removed from `in_dir` are dropped from the output.
    Returns daily counts of rows, distinct hits, distinct visitors and files, as measured at write time.
    """
    store = Store(spark, out_dir)
    hits_df = spark.read.schema(f"{SCHEMAS['web_hits']}, {DAY} date").parquet(in_dir)
    old_digests = store.notes.get("sources", {})
    new_digests = _compute_source_digests(spark, in_dir)
    changed_days = [
        day
        for day in old_digests | new_digests
        if old_digests.get(day) != new_digests.get(day)
    ]
    if changed_days or REPORT not in store.tables:
        source_counts = _count_rows_per_day(
            hits_df.where(F.col(DAY).isin(changed_days))
        )
        store.replace_partitions(
            COMPACTED,
            _repartition_into_files(hits_df, source_counts, file_rows),
            partition_by=DAY,
            file_rows=file_rows,
        )
        store.drop_partitions(
            COMPACTED, set(map(date.fromisoformat, changed_days)) - set(source_counts)
        )
        metrics_df = materialize(
            _compute_report_metrics(store.read(COMPACTED, partitions=source_counts))
        )
        _validate_row_counts(
            source_counts, dict(metrics_df.select(DAY, "row_count").collect())
        )
        store.replace(
            REPORT,
            store.read(REPORT, like=metrics_df)
            .where(~F.col(DAY).isin(changed_days))
            .union(metrics_df),
        )
        store.notes["sources"] = new_digests
        store.publish()
        store.retire()
    return store.read(REPORT)


def compact_loaded_hits(
    spark: SparkSession, out_dir: str, file_rows: int = 1_000_000
) -> None:
    """Compact, in place, the daily partitions that `load_hits` has appended to since their last compaction.

    Each is rewritten as the fewest sorted files of up to `file_rows` rows, which replace the old files
    after the row count is validated. Run this between loads, because a store supports only one writer.
    """
    store = Store(spark, out_dir)
    compacted_writes = store.notes.get("compacted", {})
    changed_days = [
        date.fromisoformat(day)
        for day, writes in _get_writes_by_day(store).items()
        if compacted_writes.get(day) != writes
    ]
    if changed_days:
        hits_df = store.read(HITS, partitions=changed_days)
        source_counts = _count_rows_per_day(hits_df, LOADED_DAY)
        repartitioned_df = _repartition_into_files(
            hits_df, source_counts, file_rows, LOADED_DAY
        )
        store.replace_partitions(
            HITS, repartitioned_df, partition_by=LOADED_DAY, file_rows=file_rows
        )
        _validate_row_counts(
            source_counts,
            _count_rows_per_day(store.read(HITS, partitions=changed_days), LOADED_DAY),
        )
        store.notes["compacted"] = _get_writes_by_day(store)
        store.publish()
        store.retire()


def _get_writes_by_day(store: Store) -> dict[str, list[str]]:
    """Map each daily partition of the loaded hits to the write directories that contain its files."""
    writes_by_day = defaultdict(set)
    for path in store.read(HITS).inputFiles():
        write_dir, partition_dir, _ = path.split("/")[-3:]
        writes_by_day[partition_dir.removeprefix(f"{LOADED_DAY}=")].add(write_dir)
    return {day: sorted(write_dirs) for day, write_dirs in writes_by_day.items()}


def _validate_row_counts(expected: dict[date, int], actual: dict[date, int]) -> None:
    if wrong := sorted(
        day for day, row_count in expected.items() if actual.get(day) != row_count
    ):
        raise CheckFailed(
            f"row counts changed while compacting {len(wrong)} days, the first being {wrong[0]}"
        )


def _compute_source_digests(spark: SparkSession, in_dir: str) -> dict[str, int]:
    """Hash each daily partition's file paths, sizes and modification times without reading file contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(in_dir)
    )
    day = F.regexp_extract("path", f"/{DAY}=([0-9-]+)/", 1)
    return dict(
        files_df.groupBy(day)
        .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        .collect()
    )


def _compute_report_metrics(hits_df: DataFrame) -> DataFrame:
    """Compute daily metrics. Distinct counts are aggregated separately, since combining them would expand the rows."""
    file_row_counts_df = (
        hits_df.select(DAY, F.input_file_name().alias("file"))
        .groupBy(DAY, "file")
        .count()
    )
    return (
        file_row_counts_df.groupBy(DAY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("file_count"))
        .join(
            hits_df.groupBy(DAY).agg(F.count_distinct("hit_id").alias("distinct_hits")),
            DAY,
        )
        .join(
            hits_df.groupBy(DAY).agg(
                F.count_distinct("visitor_id").alias("distinct_visitors")
            ),
            DAY,
        )
        .select(DAY, "row_count", "distinct_hits", "distinct_visitors", "file_count")
    )


def _count_rows_per_day(hits_df: DataFrame, date_col: str = DAY) -> dict[date, int]:
    return dict(hits_df.groupBy(date_col).count().collect())


def _repartition_into_files(
    hits_df: DataFrame, row_counts: dict[date, int], file_rows: int, date_col: str = DAY
) -> DataFrame:
    """Repartition and sort the days in `row_counts` so that each task writes whole, sorted files.

    Days with more than `file_rows` rows are split into file-sized chunks by row index to parallelize
    the write. If a task receives several chunks of one day, the partial chunk sorts last, so the
    writer's per-file row limit still splits on chunk boundaries.
    """

    def filter_days(oversized: bool) -> DataFrame:
        return hits_df.where(
            F.col(date_col).isin(
                [
                    str(day)
                    for day, count in row_counts.items()
                    if (count > file_rows) == oversized
                ]
            )
        )

    chunked_df = filter_days(oversized=False).withColumn("file", F.lit(0))
    if max(row_counts.values(), default=0) > file_rows:
        indexed_df = add_row_index(
            filter_days(oversized=True), [date_col], SORT_ORDER, "place"
        )
        chunked_df = chunked_df.unionByName(
            indexed_df.select(
                *hits_df.columns, F.floor(F.col("place") / file_rows).alias("file")
            )
        )
    num_partitions = get_shuffle_partitions(hits_df.sparkSession)
    return (
        chunked_df.repartition(num_partitions, date_col, "file")
        .sortWithinPartitions(date_col, *SORT_ORDER)
        .drop("file")
    )
