"""Tests for load output, crash recovery and idempotency. All input, including the malformed lines, is synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tallyard.loads import (
    accounts,
    compaction,
    derived_erasure,
    erasure,
    export,
    hits,
    offers,
    orders,
    overview,
    settlements,
)
from tallyard.sources import files
from tallyard.sources.batches import split_into_batches
from tallyard.sources.store import Store, apply_batch_once
from tallyard.sources.tables import load
from tallyard.twins import get_reference_sql
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    crashing_before_publish,
    make_input_df,
    count_records_read,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def make_hit_json(hit_id: int, **overrides) -> str:
    hit = {
        "hit_id": hit_id,
        "received_at": make_timestamp(1),
        "ts": make_timestamp(micros=1),
        "visitor_id": "v",
        "hit_type": "view",
    }
    return json.dumps(hit | overrides, default=lambda ts: ts.isoformat())


def make_revision(order_id: int, revision: int, **overrides) -> dict:
    order = {
        "order_id": order_id,
        "revision": revision,
        "received_at": make_timestamp(revision),
        "placed_at": make_timestamp(),
    }
    return (
        order
        | {"order_status": "placed", "total_cents": 100, "ship_to": {"country": "DE"}}
        | overrides
    )


def make_account_change(day: int, tier: str | None, account_id: int = 1) -> dict:
    change = {
        "change_id": day,
        "account_id": account_id,
        "changed_at": make_timestamp(day),
        "received_at": make_timestamp(day),
    }
    return change | {"change_type": "update" if tier else "delete", "tier": tier}


def get_partition_names(df) -> set[str]:
    return {path.split("/")[-2] for path in df.inputFiles()}


@pytest.fixture
def in_dir(tmp_path) -> Path:
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_hits_are_validated_and_deduplicated_across_redelivery_and_crash(
    spark, in_dir, out_dir
):
    first_batch = [
        make_hit_json(1, url=""),
        make_hit_json(1, url=""),
        make_hit_json(2, visitor_id=""),
        '{"hit_id": 3, "cut',
        "{}",
    ]
    (in_dir / "a.json").write_text("\n".join(first_batch))
    hits.load_hits(spark, str(in_dir), out_dir)

    (in_dir / "b.json").write_text(
        "\n".join(
            [
                *first_batch,
                make_hit_json(4, ts=make_timestamp(1, minutes=5)),
                make_hit_json(5, ts=make_timestamp(2)),
            ]
        )
    )
    with crashing_before_publish():
        hits.load_hits(spark, str(in_dir), out_dir)
    assert hits.read_loaded_hits(spark, out_dir).count() == 2
    hits.load_hits(spark, str(in_dir), out_dir)

    assert collect_sorted_rows(
        hits.read_loaded_hits(spark, out_dir),
        "hit_id",
        "hit_date",
        "ts",
        "url",
        "reason",
    ) == [
        (1, date(2024, 3, 1), make_timestamp(micros=1), "", None),
        (2, date(2024, 3, 2), make_timestamp(micros=1), None, "no_visitor"),
        (4, date(2024, 3, 2), make_timestamp(1, minutes=5), None, None),
        (5, date(2024, 3, 2), make_timestamp(2), None, "bad_clock"),
    ]
    store = Store(spark, out_dir)
    assert get_partition_names(store.read(hits.HITS)) == {
        "hit_date=2024-03-01",
        "hit_date=2024-03-02",
    }
    assert collect_sorted_rows(store.read(hits.UNREADABLE)) == [
        ('{"hit_id": 3, "cut', None, None),
        ("{}", None, None),
    ]


def test_quarantine_reasons_and_clock_skew_bounds(spark, in_dir, out_dir):
    cases = [
        ({"visitor_id": None, "ts": None}, "no_visitor"),
        ({"ts": None, "hit_type": None}, "no_time"),
        ({"ts": make_timestamp(-29)}, None),
        ({"ts": make_timestamp(-29, micros=-1), "hit_type": None}, "bad_clock"),
        ({"ts": make_timestamp(1, minutes=5)}, None),
        ({"ts": make_timestamp(1, minutes=5, micros=1)}, "bad_clock"),
        ({"hit_type": "View"}, "bad_type"),
        ({"hit_type": None}, "bad_type"),
    ]
    (in_dir / "a.json").write_text(
        "\n".join(
            make_hit_json(hit_id, **overrides)
            for hit_id, (overrides, _) in enumerate(cases)
        )
    )
    hits.load_hits(spark, str(in_dir), out_dir)
    assert collect_sorted_rows(
        hits.read_loaded_hits(spark, out_dir), "hit_id", "reason"
    ) == list(enumerate(reason for _, reason in cases))


def test_each_table_scans_only_its_own_rows_of_a_batch(spark, in_dir, out_dir):
    def measure_records_read(day: int) -> int:
        timestamps = {"received_at": make_timestamp(day), "ts": make_timestamp(day)}
        hit_ids = range(1000 * day, 1000 * day + 1000)
        lines = [
            make_hit_json(hit_id, visitor_id="v" if hit_id % 4 else "", **timestamps)
            for hit_id in hit_ids
        ]
        (in_dir / f"{day}.json").write_text("\n".join([*lines, "{}"]))
        return count_records_read(
            spark, lambda: hits.load_hits(spark, str(in_dir), out_dir)
        )

    # Each line is read twice: as JSON and from the parsed copy. Later loads also read its date to find the
    # partitions that may contain duplicates.
    assert measure_records_read(0) < 2100
    assert measure_records_read(40) < 3100


@pytest.mark.parametrize(
    "job, table",
    [
        (orders.order_facts_build, orders.ORDER_LINES),
        (overview.account_overview_build, overview.OVERVIEW_TABLE),
    ],
)
def test_rebuild_leaves_no_duplicates_for_direct_parquet_readers(
    spark, small_dir, out_dir, job, table
):
    job(spark, small_dir, out_dir)
    assert (
        job(spark, small_dir, out_dir).count()
        == spark.read.parquet(f"{out_dir}/{table}").count()
        > 0
    )


def test_export_round_trips_text_and_overwrites_previous_output(spark, in_dir, out_dir):
    remarks = [
        ' a, "b" ',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\slash\\",
        '"',
        '""',
        "#😀",
        " ",
        "null",
        "",
        None,
    ]
    initial_revisions = [
        make_revision(order_id, 1, remark=text, basket=[None, {"sku": text}])
        for order_id, text in enumerate(remarks)
    ]
    redated_revisions = [
        make_revision(99, 1, placed_at=make_timestamp(-40)),
        make_revision(99, 200, placed_at=make_timestamp(micros=1)),
    ]
    manifest_df = export.orders_export(
        spark,
        write_tables(in_dir, shop_orders=initial_revisions + redated_revisions),
        out_dir,
    )
    total_length = sum(map(len, remarks[:-1]))
    march = date(2024, 3, 1)
    assert collect_sorted_rows(manifest_df) == [
        ("lines", march, 22, 0, 10, total_length),
        ("orders", march, 12, 1200, 10, total_length),
    ]

    def read_csv_records(dataset: str) -> list[dict]:
        texts = [
            path.read_bytes().decode() for path in Path(out_dir, dataset).rglob("*.csv")
        ]
        return [
            record
            for text in texts
            for record in csv.DictReader(io.StringIO(text, newline=""))
        ]

    exported_remarks = {
        int(record["order_id"]): record["remark"]
        for record in read_csv_records(export.ORDERS)
    }
    assert exported_remarks == dict(enumerate(text or "" for text in remarks)) | {
        99: ""
    }
    assert [
        len(read_csv_records(name))
        for name in (export.ORDERS, export.LINES, export.MANIFEST)
    ] == [12, 22, 2]


def test_unknown_offer_fields_are_preserved(spark, in_dir, out_dir):
    payload = '{"v": 2, "seller": "s", "sku": "k", "price": {"cents": 5}, "Stock": [1, "two"], "note": null}'
    messages = [{"message_id": 1, "received_at": make_timestamp(), "payload": payload}]
    offers.offers_ingest(spark, write_tables(in_dir, offer_messages=messages), out_dir)
    stored = Store(spark, out_dir).read(offers.OFFERS_TABLE).first()
    assert (stored.price_cents, stored.stock, stored.extras) == (
        5,
        None,
        {"Stock": '[1,"two"]', "note": "null"},
    )


def test_order_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, out_dir
):
    early_df, late_df = split_into_batches(
        load(spark, awkward_dir, "shop_orders"), 2
    ).values()
    assert orders.upsert_orders(late_df, out_dir, "late")
    rows_before_crash = collect_sorted_rows(
        Store(spark, out_dir).read(orders.CURRENT_ORDERS)
    )
    with crashing_before_publish():
        orders.upsert_orders(early_df, out_dir, "early")
    assert (
        collect_sorted_rows(Store(spark, out_dir).read(orders.CURRENT_ORDERS))
        == rows_before_crash
    )

    assert orders.upsert_orders(early_df, out_dir, "early")
    assert not orders.upsert_orders(early_df, out_dir, "early")
    assert orders.upsert_orders(late_df, out_dir, "late, under another name")
    expected = run_sql(awkward_dir, get_reference_sql(orders.orders_upsert))
    assert_same_rows(
        collect_sorted_rows(Store(spark, out_dir).read(orders.CURRENT_ORDERS)),
        collect_sorted_rows(expected),
    )


def test_daily_revenue_retracts_changed_orders_and_rewrites_only_affected_dates(
    spark, out_dir
):
    placed = [make_revision(day, 2, placed_at=make_timestamp(day)) for day in range(3)]
    changed = [
        make_revision(0, 1, total_cents=1),
        make_revision(1, 3, order_status="cancelled"),
        make_revision(2, 3, placed_at=make_timestamp(5)),
    ]
    for batch_id, batch in enumerate([placed, changed]):
        apply_batch_once(
            orders.merge_daily_revenue,
            make_input_df(spark, "shop_orders", *batch),
            out_dir,
            batch_id,
        )
    revenue_df = Store(spark, out_dir).read(orders.DAILY_REVENUE)
    assert collect_sorted_rows(revenue_df, "order_date", "gross_cents") == [
        (make_timestamp(0).date(), 100),
        (make_timestamp(5).date(), 100),
    ]
    last_write = max(Path(out_dir, orders.DAILY_REVENUE).iterdir())
    assert set(pq.read_table(last_write)["order_date"].to_pylist()) == {
        make_timestamp(day).date() for day in (1, 2, 5)
    }


def test_late_changes_split_and_merge_account_versions(spark, out_dir):
    def merge_and_read_history(*changes: dict) -> list[tuple]:
        apply_batch_once(
            accounts.merge_history,
            make_input_df(spark, "account_changes", *changes),
            out_dir,
            str(changes),
        )
        return collect_sorted_rows(
            Store(spark, out_dir).read(accounts.HISTORY),
            "valid_from",
            "valid_to",
            "tier",
        )

    assert merge_and_read_history(
        make_account_change(1, "basic"), make_account_change(5, "basic")
    ) == [(make_timestamp(1), None, "basic")]
    assert merge_and_read_history(make_account_change(3, "plus")) == [
        (make_timestamp(1), make_timestamp(3), "basic"),
        (make_timestamp(3), make_timestamp(5), "plus"),
        (make_timestamp(5), None, "basic"),
    ]
    assert merge_and_read_history(
        make_account_change(3, "basic") | {"change_id": 99},
        make_account_change(8, None),
    ) == [(make_timestamp(1), make_timestamp(8), "basic")]
    assert merge_and_read_history(make_account_change(9, "basic")) == [
        (make_timestamp(1), make_timestamp(8), "basic"),
        (make_timestamp(9), None, "basic"),
    ]
    last_write = max(Path(out_dir, accounts.HISTORY).iterdir())
    assert pq.read_table(last_write)["valid_from"].to_pylist() == [make_timestamp(9)]


def test_open_items_report_is_standard_csv(spark, in_dir, out_dir):
    special_char_ref = ' a,"b"'
    data_dir = write_tables(
        in_dir,
        shop_orders=[
            make_revision(1, 1, payment_ref="paid"),
            make_revision(2, 1, payment_ref=special_char_ref),
        ],
        settlement_lines=[
            {"file_name": "f", "line_no": line_no, "raw_line": "paid,0.50,"}
            for line_no in (2, 3, 3)
        ],
    )
    outcomes = collect_sorted_rows(
        settlements.payment_reconciliation(spark, data_dir, out_dir),
        "payment_ref",
        "outcome",
    )
    assert outcomes == [(special_char_ref, "unpaid"), ("paid", "settled")]
    [report_path] = Path(Store(spark, out_dir).export(settlements.OPEN_ITEMS)).glob(
        "*.csv"
    )
    [item] = csv.DictReader(report_path.read_text().splitlines())
    assert (item["payment_ref"], item["due_cents"], item["outcome"]) == (
        special_char_ref,
        "100",
        "unpaid",
    )


@pytest.fixture
def with_deleted_account(spark, in_dir) -> str:
    """Write input tables in which account 1 is deleted.

    Account 2 was referred by account 1, shares a cookie with it, and was deleted and then reactivated.
    """
    identities = [
        (1, "shared"),
        (None, "shared"),
        (2, "shared"),
        (None, "other"),
        (1, None),
        (None, None),
    ]
    return write_tables(
        in_dir,
        account_changes=[
            make_account_change(1, "a"),
            make_account_change(2, None),
            make_account_change(3, None, 2),
            make_account_change(4, "a", 2) | {"referred_by": 1},
        ],
        reviews=[{"review_id": i, "account_id": i or None} for i in range(3)],
        shop_orders=[make_revision(i, 1, account_id=i, remark="hi") for i in (1, 2)],
        web_hits=[
            {"hit_id": i, "account_id": identity[0], "visitor_id": identity[1]}
            for i, identity in enumerate(identities)
        ],
    )


def test_erasure_affects_only_the_deleted_account(spark, with_deleted_account, out_dir):
    erasure.account_erasure(spark, with_deleted_account, out_dir)
    read_output = Store(spark, out_dir).read
    assert collect_sorted_rows(
        read_output("account_changes"), "change_id", "referred_by"
    ) == [(3, None), (4, None)]
    assert collect_sorted_rows(read_output("reviews"), "review_id") == [(0,), (2,)]
    assert collect_sorted_rows(read_output("web_hits"), "hit_id") == [(2,), (3,), (5,)]
    orders_df = read_output("shop_orders").select(
        "order_id", "total_cents", "account_id", "ship_to.country", "remark"
    )
    assert collect_sorted_rows(orders_df) == [
        (1, 100, None, None, None),
        (2, 100, 2, "DE", "hi"),
    ]
    assert load(spark, with_deleted_account, "web_hits").count() == 6


@pytest.fixture
def before_and_after_deletion(tmp_path) -> list[str]:
    """Write snapshots of the feeds before and after the deletion of account 1, which has an order and hits."""
    hit = {
        "received_at": make_timestamp(1),
        "ts": make_timestamp(1),
        "hit_type": "view",
        "visitor_id": "shared",
    }
    feeds = {
        "shop_orders": [
            make_revision(
                1, 1, account_id=1, basket=[{"sku": "k", "qty": 1, "unit_cents": 5}]
            )
        ],
        "web_hits": [
            hit | {"hit_id": 1, "account_id": 1, "ts": None},
            hit | {"hit_id": 2},
        ],
        **dict.fromkeys(["reviews", "products", "categories"], []),
    }
    feeds["web_hits"].append(hit | {"hit_id": 3, "account_id": 2})
    changes = [
        make_account_change(0, "a"),
        make_account_change(1, "a", 2),
        make_account_change(2, None),
    ]
    return [
        write_tables(tmp_path / str(count), account_changes=changes[:count], **feeds)
        for count in (2, 3)
    ]


def test_second_erasure_removes_the_previous_copy(
    spark, before_and_after_deletion, out_dir
):
    for data_dir in before_and_after_deletion:
        erasure.account_erasure(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/account_changes"), "account_id"
    ) == [(2,)]


def test_reloading_older_feeds_does_not_restore_erased_data(
    spark, before_and_after_deletion, out_dir
):
    before_dir, after_dir = before_and_after_deletion
    first_report = collect_sorted_rows(
        derived_erasure.derived_tables_erasure(spark, after_dir, out_dir)
    )
    assert first_report == [
        ("account_history", 2, 1, 0, 1),
        ("clean_hits", 2, 1, 0, 1),
        ("order_facts", 1, 0, 1, 1),
        ("quarantined_hits", 1, 1, 0, 0),
    ]
    redelivered_df = load(spark, before_dir, "web_hits")
    apply_batch_once(
        hits.merge_hits,
        redelivered_df,
        f"{out_dir}/{derived_erasure.HITS_FOLDER}",
        "under another name",
    )
    second_report = collect_sorted_rows(
        derived_erasure.derived_tables_erasure(spark, before_dir, out_dir)
    )
    assert second_report == [
        (table, remaining, 0, 0, remaining) for table, *_, remaining in first_report
    ]
    facts_df = spark.read.parquet(
        f"{out_dir}/{derived_erasure.FACTS_FOLDER}/{orders.ORDER_LINES}"
    )
    assert collect_sorted_rows(facts_df, "order_id", "account_id", "tier") == [
        (1, None, None)
    ]


def test_malformed_lines_of_erased_account_are_deleted_and_not_reloaded(
    spark, before_and_after_deletion, in_dir, out_dir
):
    hits_dir = f"{out_dir}/{derived_erasure.HITS_FOLDER}"
    lines = [
        '{"account_id": 1, "url": "cut',
        '{"account_id":"1"}',
        '{"visitor_id": "w", "account_id": 12, "cut',
    ]
    (in_dir / "a.json").write_text("\n".join(lines))
    hits.load_hits(spark, str(in_dir), hits_dir)
    derived_erasure.derived_tables_erasure(spark, before_and_after_deletion[1], out_dir)
    (in_dir / "b.json").write_text("\n".join(lines))
    hits.load_hits(spark, str(in_dir), hits_dir)
    assert collect_sorted_rows(
        Store(spark, hits_dir).read_every_file(hits.UNREADABLE)
    ) == [(lines[2], 12, "w")]


def add_small_file(in_dir: Path, day: str, hit_ids: range) -> None:
    visitors = [None, "busy", "busy", "Z", "é", ""]
    partition_dir = in_dir / f"received_date={day}"
    partition_dir.mkdir(exist_ok=True)
    rows = [
        {"hit_id": hit_id, "visitor_id": visitors[hit_id % len(visitors)]}
        for hit_id in hit_ids
    ]
    pq.write_table(
        make_arrow_table("web_hits", rows),
        partition_dir / f"{len(list(partition_dir.iterdir()))}.parquet",
    )


def test_compaction_writes_fewest_sorted_files_and_skips_unchanged_partitions(
    spark, in_dir, out_dir, either_way
):
    for hit_ids in (range(200), range(150, 330), range(330, 410)):
        add_small_file(in_dir, "2024-03-01", hit_ids)
    add_small_file(in_dir, "2024-03-02", range(50))

    def compact() -> list[tuple]:
        report_df = compaction.compact_hits(spark, str(in_dir), out_dir, file_rows=50)
        return collect_sorted_rows(
            report_df, "row_count", "distinct_hits", "file_count"
        )

    assert compact() == [(50, 50, 1), (460, 410, 10)]
    first_day_files = (
        Store(spark, out_dir)
        .read(compaction.COMPACTED, partitions=[date(2024, 3, 1)])
        .inputFiles()
    )
    add_small_file(in_dir, "2024-03-02", range(50, 51))
    assert compact() == [(51, 51, 2), (460, 410, 10)]

    compacted_df = Store(spark, out_dir).read(compaction.COMPACTED)
    assert set(first_day_files) < set(compacted_df.inputFiles())
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(
        spark.read.parquet(str(in_dir))
    )
    for path in compacted_df.inputFiles():
        rows = pq.ParquetFile(unquote(urlparse(path).path)).read().to_pylist()
        sort_keys = [
            (row["visitor_id"] is not None, row["visitor_id"] or "", row["hit_id"])
            for row in rows
        ]
        assert len(rows) <= 50 and sort_keys == sorted(sort_keys)


def test_compaction_syncs_changed_and_removed_partitions_and_noop_run_reads_no_hits(
    spark, tmp_path, out_dir
):
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    for source_dir, day, hit_ids in [
        (old_dir, 1, range(500)),
        (old_dir, 2, range(9)),
        (new_dir, 1, range(1, 501)),
    ]:
        source_dir.mkdir(exist_ok=True)
        add_small_file(source_dir, f"2024-03-0{day}", hit_ids)
    for source_dir in (old_dir, new_dir):
        report_df = compaction.compact_hits(spark, str(source_dir), out_dir)
    assert collect_sorted_rows(report_df, "received_date", "row_count") == [
        (date(2024, 3, 1), 500)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/{compaction.COMPACTED}"), "hit_id"
    ) == list(zip(range(1, 501)))
    assert (
        count_records_read(
            spark,
            lambda: compaction.compact_hits(spark, str(new_dir), out_dir).collect(),
        )
        < 10
    )


def test_in_place_compaction_rewrites_only_changed_partitions(spark, out_dir):
    def load_batch(day: int, hit_ids: range) -> None:
        base_hit = {
            "ts": make_timestamp(day),
            "received_at": make_timestamp(day),
            "hit_type": "view",
        }
        batch_df = make_input_df(
            spark,
            "web_hits",
            *(base_hit | {"hit_id": n, "visitor_id": f"v{n % 3}"} for n in hit_ids),
        )
        apply_batch_once(hits.merge_hits, batch_df, out_dir, str(hit_ids))

    def compact() -> list[set[str]]:
        compaction.compact_loaded_hits(spark, out_dir, file_rows=20)
        store = Store(spark, out_dir)
        return [
            set(store.read(hits.HITS, partitions=[day]).inputFiles())
            for day in store.partitions(hits.HITS)
        ]

    for day, hit_ids in [
        (0, range(10)),
        (0, range(10, 20)),
        (0, range(20, 30)),
        (1, range(30, 35)),
    ]:
        load_batch(day, hit_ids)
    loaded_rows = collect_sorted_rows(Store(spark, out_dir).read(hits.HITS))
    files_before = compact()
    assert (
        list(map(len, files_before)) == [2, 1]
        and collect_sorted_rows(Store(spark, out_dir).read(hits.HITS)) == loaded_rows
    )
    load_batch(1, range(33, 40))
    files_after = compact()
    assert (
        files_after[0] == files_before[0]
        and len(files_after[1]) == 1
        and compact() == files_after
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/{hits.HITS}"), "hit_id"
    ) == list(zip(range(40)))
