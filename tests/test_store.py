"""Test the table store, batch splitting and scratch storage."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from tallyard.session import configured
from tallyard.sources import files
from tallyard.sources.batches import split_into_batches
from tallyard.sources.pruning import build_key_range_filter
from tallyard.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    make_rolling_materializer,
    get_scratch_root,
)
from tallyard.sources.store import Store, apply_batch_once
from tallyard.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_executed_plan,
    collect_sorted_rows,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key int, value int")


def get_input_dirs(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_readers_see_only_published_snapshots(spark, out_dir, pairs):
    writer = Store(spark, out_dir)
    writer.replace("a", pairs((1, 1)))
    with pytest.raises(FileNotFoundError):
        Store(spark, out_dir).read("a")
    writer.publish()
    writer.replace("a", pairs((2, 2)))
    writer.append("b", pairs((3, 3)))
    early_reader = Store(spark, out_dir)
    writer.publish()
    assert (early_reader.tables, collect_sorted_rows(early_reader.read("a"))) == (
        ["a"],
        [(1, 1)],
    )
    assert [collect_sorted_rows(Store(spark, out_dir).read(name)) for name in "ab"] == [
        [(2, 2)],
        [(3, 3)],
    ]


def test_finds_latest_commit_for_any_commit_count(spark, out_dir):
    for commit_count in range(18):
        store = Store(spark, out_dir)
        assert store.notes.get("commits", 0) == commit_count
        store.notes["commits"] = commit_count + 1
        store.publish()


def test_concurrent_writer_cannot_overwrite_commit(spark, out_dir):
    first_writer = Store(spark, out_dir)
    second_writer = Store(spark, out_dir)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_apply_batch_once_is_idempotent(spark, out_dir, pairs):
    def merge(store, df):
        store.append("log", df)

    assert [
        apply_batch_once(merge, pairs((1, 1)), out_dir, batch_id)
        for batch_id in ("x", "y", "x")
    ] == [True, True, False]
    assert Store(spark, out_dir).read("log").count() == 2


def test_upserts_match_dict_semantics_across_compactions(spark, out_dir, pairs):
    rng = random.Random(1)
    keys = [None, *range(7)]
    store = Store(spark, out_dir, max_folders=2)
    # Make the first write large so that some compactions skip it and must retain their tombstones.
    expected = {key: [(key, rng.randrange(10**9)) for _ in range(60)] for key in keys}
    store.upsert("t", pairs(*sum(expected.values(), [])), key=["key"])
    for step in range(6):
        changes = {
            key: [(key, rng.randrange(10**9)) for _ in range(1 + step**3)]
            for key in rng.sample(keys, 2)
        }
        deleted_keys = rng.sample(keys, 2)
        expected = expected | dict.fromkeys(deleted_keys, []) | changes
        deletes_df = pairs(*((key, 0) for key in deleted_keys))
        store.upsert(
            "t", pairs(*sum(changes.values(), [])), key=["key"], clearing=deletes_df
        )
        assert_same_rows(
            collect_sorted_rows(store.read("t")), sum(expected.values(), [])
        )
        assert len(get_input_dirs(store.read("t"))) <= 2


def test_compacts_small_appends_without_rewriting_large_append(spark, out_dir):
    store = Store(spark, out_dir, max_folders=3)
    store.append("t", spark.range(100_000))
    large_append_dirs = get_input_dirs(store.read("t"))
    for _ in range(5):
        store.append("t", spark.range(2))
    assert store.read("t").count() == 100_010
    assert (
        large_append_dirs < get_input_dirs(store.read("t"))
        and len(get_input_dirs(store.read("t"))) <= 3
    )


def test_compacts_only_fragmented_partitions_and_prunes_on_read(spark, out_dir):
    store = Store(spark, out_dir, max_folders=2)
    store.append(
        "t",
        create_local_df(spark, [(MONDAY, 0), (TUESDAY, 0)], "day date, n int"),
        partition_by="day",
    )
    monday_dirs = get_input_dirs(store.read("t", partitions=[MONDAY]))
    for n in (1, 2):
        store.append(
            "t",
            create_local_df(spark, [(TUESDAY, n)], "day date, n int"),
            partition_by="day",
        )
    assert collect_sorted_rows(store.read("t")) == [
        (MONDAY, 0),
        (TUESDAY, 0),
        (TUESDAY, 1),
        (TUESDAY, 2),
    ]
    assert get_input_dirs(store.read("t", partitions=[MONDAY])) == monday_dirs
    assert len(get_input_dirs(store.read("t", partitions=[TUESDAY]))) == 1
    first_dir, second_dir, third_dir, _ = sorted(map(str, Path(out_dir, "t").iterdir()))
    assert store.unused_folders() == [
        f"{first_dir}/day={TUESDAY}",
        second_dir,
        third_dir,
    ]


def test_read_matching_pushes_down_key_range(spark, out_dir, pairs):
    store = Store(spark, out_dir)
    store.upsert("t", pairs(*((key, 0) for key in range(50))), key=["key"])
    store.upsert("t", pairs((41, 1), (42, 1)), key=["key"])
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        matched_df = store.read_matching(
            "t", pairs((40, 0), (42, 0), (42, 0), (99, 0)).select("key")
        )
        assert "GreaterThanOrEqual(key,40)" in get_executed_plan(matched_df)
    assert collect_sorted_rows(matched_df) == [(40, 0), (42, 1)]


def test_unused_folders_lists_replaced_and_unpublished_writes(spark, out_dir, pairs):
    store = Store(spark, out_dir)
    for value in range(2):
        store.replace("t", pairs((1, value)))
        store.publish()
    store.replace("t", pairs((1, 2)))
    replaced_dir, _, unpublished_dir = sorted(map(str, Path(out_dir, "t").iterdir()))
    assert Store(spark, out_dir).unused_folders() == [replaced_dir, unpublished_dir]


def test_retire_deletes_only_unused_writes_owned_by_current_run(spark, out_dir, pairs):
    previous_run_dir = f"{out_dir}/t/write=00000000-earlier"
    pairs((9, 9)).write.parquet(previous_run_dir)
    Store(spark, out_dir).replace("t", pairs((1, 0)))
    store = Store(spark, out_dir)
    for value in (1, 2):
        store.replace("t", pairs((1, value)))
        store.publish()
    assert store.retire() == [previous_run_dir]
    assert not files.remove_if_owned(spark, out_dir) and not files.remove_if_owned(
        spark, f"{out_dir}/t"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/t"), "key", "value") == [
        (1, 2),
        (9, 9),
    ]


def test_has_applied_tracks_all_committed_batches_but_not_failed_ones(spark, out_dir):
    with patch.object(files, "move_into_place", side_effect=OSError), pytest.raises(
        OSError
    ):
        Store(spark, out_dir).publish("failed")
    store = Store(spark, out_dir)
    for batch_id in ("first", *range(1001)):
        store.publish(batch_id)
    assert list(
        map(Store(spark, out_dir).has_applied, ["first", 0, "failed", 1001])
    ) == [True, True, False, False]


@pytest.mark.parametrize(
    "key",
    [
        "id * id * 7 - 10000000",
        "concat('é\\'', id * 7)",
        "timestamp_micros(id * id * 999)",
    ],
)
@pytest.mark.parametrize("step", [1, 700])
def test_key_range_filter_matches_all_keys_and_is_exact_for_small_key_sets(
    spark, key, step
):
    df = spark.range(9000).selectExpr("id", f"{key} AS key")
    keys_df = df.where(f"id % {step} = 0")
    assert collect_sorted_rows(
        df.where(build_key_range_filter(keys_df, "key")), "id"
    ) == collect_sorted_rows(keys_df, "id")


@pytest.mark.parametrize("count", [1, 4])
def test_batches_are_chronological_and_contain_each_row_once(spark, count):
    rows = [(make_timestamp(hours=3 * max(i, 20)),) for i in range(80)]
    batches = split_into_batches(
        create_local_df(spark, rows, "received_at timestamp_ntz"), count
    )
    assert len(batches) == count
    assert [
        row for batch_df in batches.values() for row in collect_sorted_rows(batch_df)
    ] == rows


def test_append_changes_only_affected_batch_id(spark):
    ids_before, ids_after = (
        list(
            split_into_batches(
                create_local_df(
                    spark,
                    [(make_timestamp(day),) for day in range(days)],
                    "received_at timestamp_ntz",
                )
            )
        )
        for days in (20, 22)
    )
    assert ids_before[:2] == ids_after[:2] and ids_before[2] != ids_after[2]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, pairs):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, allow_core_confs), configured(
        spark, {CHECKPOINT_DIR_CONF: str(tmp_path)}
    ):
        materialized_df = materialize(pairs((1, 2)))
    assert collect_sorted_rows(materialized_df) == [(1, 2)]
    assert all(str(tmp_path) in path for path in get_input_dirs(materialized_df))


def test_merge_cleans_up_only_its_own_intermediate_results(spark, out_dir, pairs):
    batch_df = materialize(pairs((1, 2)))
    scratch_dirs = set()

    def merge(store, df):
        materialized_df = materialize(df)
        scratch_dirs.update(get_input_dirs(materialized_df))
        store.append("t", materialized_df)

    apply_batch_once(merge, batch_df, out_dir, "only")
    assert [files.exists(spark, path) for path in scratch_dirs] == [False]
    assert (
        collect_sorted_rows(Store(spark, out_dir).read("t"))
        == collect_sorted_rows(batch_df)
        == [(1, 2)]
    )


def test_rolling_materializer_retains_only_input_and_latest_iteration(spark, pairs):
    initial_df, materialize_iteration, scratch_dirs = (
        materialize(pairs((1, 0))),
        make_rolling_materializer(),
        [],
    )
    state_df = initial_df
    for _ in range(3):
        state_df = materialize_iteration(
            state_df.withColumn("value", state_df["value"] + 1)
        )
        scratch_dirs += get_input_dirs(state_df)
    assert [files.exists(spark, path) for path in scratch_dirs] == [False, False, True]
    assert (collect_sorted_rows(initial_df), collect_sorted_rows(state_df)) == (
        [(1, 0)],
        [(1, 3)],
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_scratch_root(cluster_session)
