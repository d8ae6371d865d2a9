"""Test streaming jobs one micro-batch at a time, restarting each job between batches."""

from __future__ import annotations

import json
from datetime import datetime
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallyard.loads.accounts import mirror_accounts, read_mirrored_accounts
from tallyard.session import CLUSTER_SETTINGS, configured
from tallyard.sources.store import Store
from tallyard.sources.tables import SCHEMAS
from tallyard.streaming import landing, offers, parcels, purchases, traffic, visitors
from tallyard.streaming.runner import StreamingJob, create_file_stream_reader
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    make_timestamp,
    crashing_before_publish,
    make_input_df,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def state_as_on_a_cluster(spark):
    with configured(spark, CLUSTER_SETTINGS | {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Return a function that writes feed rows to the source directory and runs a job on all available input."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run(job, *rows: dict, feed: str = "web_hits") -> StreamingQuery:
        pq.write_table(
            make_arrow_table(feed, rows), source_dir / f"{uuid4().hex}.parquet"
        )
        return job(
            create_file_stream_reader(spark, SCHEMAS[feed]).parquet(str(source_dir)),
            out_dir,
        ).drain()

    return run


@pytest.fixture
def stored(spark, out_dir):
    return lambda table, *columns: collect_sorted_rows(
        Store(spark, out_dir).read(table), *columns
    )


def make_hit(hit_id: int, ts: datetime, hit_type: str = "view", **overrides) -> dict:
    return {
        "hit_id": hit_id,
        "ts": ts,
        "received_at": ts,
        "hit_type": hit_type,
        "visitor_id": "v",
    } | overrides


def count_state_rows(query: StreamingQuery) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_deduplication_keeps_only_first_occurrence_regardless_of_lateness(
    deliver, stored
):
    first_hit = make_hit(1, make_timestamp())
    null_ts_hit = make_hit(2, make_timestamp()) | {"ts": None}
    deliver(traffic.deduplicate_hits, first_hit, first_hit, null_ts_hit)
    assert (
        count_state_rows(
            deliver(traffic.deduplicate_hits, first_hit, make_hit(3, make_timestamp(9)))
        )
        == 0
    )
    deliver(
        traffic.deduplicate_hits,
        null_ts_hit,
        make_hit(4, make_timestamp(9), received_at=make_timestamp(9, minutes=-11)),
        make_hit(5, make_timestamp(-300)),
    )
    assert stored(traffic.DISTINCT_HITS, "hit_id") == [(1,), (2,), (3,), (4,), (5,)]


def test_visitor_totals_use_two_day_watermark_and_log_dropped_hits(
    deliver, stored, caplog
):
    deliver(visitors.track_visitors, make_hit(1, make_timestamp(9)))
    deliver(
        visitors.track_visitors,
        make_hit(2, make_timestamp(7, minutes=1)),
        make_hit(3, make_timestamp(6)),
    )
    assert stored(visitors.VISITORS, "hit_count", "first_seen") == [
        (2, make_timestamp(7, minutes=1))
    ]
    assert "dropped 1 rows" in caplog.text


def test_click_state_is_evicted_without_new_purchases(deliver):
    job = partial(purchases.match_clicks_to_purchases, lanes=1)
    deliver(job, make_hit(99, make_timestamp(), "purchase"))
    # Deduplication state holds the last click; join state holds the last two.
    assert (
        count_state_rows(
            deliver(
                job,
                *(make_hit(day, make_timestamp(day), "click") for day in range(1, 31)),
            )
        )
        == 3
    )
    assert count_state_rows(deliver(job, make_hit(60, make_timestamp(60)))) == 0


def test_clock_skew_does_not_drop_on_time_hits_and_crash_does_not_double_count(
    deliver, stored
):
    job = traffic.count_hits_hourly
    noon = make_timestamp(hours=12)
    deliver(
        job,
        make_hit(1, make_timestamp(400), received_at=noon),
        make_hit(2, make_timestamp(hours=14), received_at=noon),
    )
    with crashing_before_publish():
        deliver(
            job,
            make_hit(3, make_timestamp(hours=10), received_at=noon),
            make_hit(4, make_timestamp(hours=10, micros=-1), received_at=noon),
        )
    query = deliver(job, make_hit(5, make_timestamp(3)))
    assert stored(traffic.HOURLY_HITS, "window_start", "hit_count") == [
        (make_timestamp(hours=hour), 1) for hour in (10, 14, 72)
    ]
    assert count_state_rows(query) == 2


def test_inactive_visitor_becomes_dormant_and_retains_totals_on_return(deliver, stored):
    def process_hits(*hits: dict) -> list[tuple]:
        deliver(visitors.track_visitors, *hits)
        return stored(
            visitors.VISITORS, "hit_count", "purchase_count", "last_sku", "is_dormant"
        )

    first_hit = make_hit(1, make_timestamp(), "purchase", sku="a")
    assert process_hits(first_hit, make_hit(2, make_timestamp(7), visitor_id=None)) == [
        (1, 1, "a", False)
    ]
    assert process_hits(
        first_hit, make_hit(3, make_timestamp(7, micros=1), visitor_id=None)
    ) == [(1, 1, "a", True)]
    assert process_hits(
        make_hit(4, make_timestamp(-1), received_at=make_timestamp(8), sku="older")
    ) == [(2, 1, "a", False)]


def test_out_of_order_hit_merges_sessions_and_result_is_written_on_close(
    spark, deliver, out_dir
):
    deliver(
        visitors.build_sessions,
        make_hit(1, make_timestamp()),
        make_hit(2, make_timestamp(hours=1)),
    )
    assert visitors.read_open_sessions(spark, out_dir).count() == 2
    deliver(
        visitors.build_sessions,
        make_hit(
            3,
            make_timestamp(minutes=30),
            "purchase",
            received_at=make_timestamp(hours=2),
        ),
        make_hit(4, make_timestamp(2)),
    )
    assert collect_sorted_rows(spark.read.parquet(out_dir)) == [
        ("v", make_timestamp(), make_timestamp(hours=1), 3, True)
    ]
    assert collect_sorted_rows(visitors.read_open_sessions(spark, out_dir)) == [
        ("v", make_timestamp(2), make_timestamp(2), 1, False)
    ]


def test_join_matches_click_arriving_after_purchase_and_evicts_old_state(
    spark, deliver, out_dir
):
    job = partial(purchases.match_clicks_to_purchases, lanes=1)
    deliver(
        job,
        make_hit(1, make_timestamp(), "click"),
        make_hit(2, make_timestamp(micros=-1), "click"),
        make_hit(3, make_timestamp(1), "purchase"),
    )
    deliver(
        job,
        make_hit(4, make_timestamp(hours=23), "click", received_at=make_timestamp(1)),
        make_hit(5, make_timestamp(1), "click"),
        make_hit(3, make_timestamp(1), "purchase"),
    )
    query = deliver(
        job,
        make_hit(6, make_timestamp(9), "click"),
        make_hit(7, make_timestamp(9), "purchase"),
    )
    assert collect_sorted_rows(
        spark.read.parquet(out_dir), "click_id", "purchase_id"
    ) == [(1, 3), (4, 3)]
    # Deduplication state holds the last two hits; join state holds the click once and the purchase in two day buckets.
    assert count_state_rows(query) == 5
    with pytest.raises(ValueError, match="lanes=1"):
        deliver(partial(job, lanes=2))


def test_abandoned_cart_alerts_once_without_further_visitor_activity(deliver, stored):
    job = purchases.alert_abandoned_carts
    abandoned_cart_hit = make_hit(1, make_timestamp(), "cart", visitor_id="gone")
    deliver(job, abandoned_cart_hit, make_hit(2, make_timestamp(), "cart"))
    deliver(
        job, make_hit(3, make_timestamp(1), "purchase"), make_hit(4, make_timestamp(2))
    )
    assert stored(purchases.ALERTS) == []
    deliver(job, make_hit(5, make_timestamp(2, micros=1)))
    deliver(job, abandoned_cart_hit, make_hit(6, make_timestamp(9)))
    assert stored(purchases.ALERTS, "hit_id") == [(1,)]
    assert stored(purchases.UNDECIDED_CARTS) == stored(purchases.RECENT_PURCHASES) == []


def test_product_outside_top_n_can_overtake_leader(spark, deliver, stored):
    products_df = make_input_df(spark, "products", {"sku": "a"}, {"sku": "b"})
    job = partial(traffic.rank_trending_products, products=products_df, places=1)
    deliver(
        job,
        make_hit(1, make_timestamp(), sku="a"),
        make_hit(2, make_timestamp(), sku="b"),
        make_hit(3, make_timestamp(), sku="b"),
        make_hit(4, make_timestamp(), sku="0, unlisted"),
    )
    assert stored(traffic.BOARD, "sku", "visitors") == [("a", 1)]
    deliver(
        job,
        make_hit(5, make_timestamp(hours=23), sku="b", visitor_id="w"),
        make_hit(6, make_timestamp(hours=23), sku="a"),
    )
    assert stored(traffic.BOARD, "sku", "visitors") == [("b", 2)]


def test_parcel_stall_is_reported_closed_and_retracted(spark, deliver, out_dir):
    def process_scan(scan_id: int, day: int, received: int, **overrides) -> list[tuple]:
        scan = {
            "scan_id": scan_id,
            "parcel_no": "p",
            "carrier": "c",
            "scan_type": "hub",
            "scanned_at": make_timestamp(day),
        }
        deliver(
            parcels.watch_parcels,
            scan | {"received_at": make_timestamp(received)} | overrides,
            feed="parcel_scans",
        )
        return collect_sorted_rows(
            parcels.read_stalls(spark, out_dir), "scan_id", "resumed_at"
        )

    assert process_scan(1, day=0, received=3) == []
    assert process_scan(2, day=4, received=4, parcel_no="another") == [(1, None)]
    assert process_scan(3, day=5, received=5, scan_type="delivered") == [
        (1, make_timestamp(5))
    ]
    assert process_scan(4, day=2, received=6) == []


def test_best_offer_falls_back_to_runner_up_and_is_removed_when_sold_out(
    deliver, stored
):
    def process_offers(*updates: tuple) -> list[tuple]:
        messages = [
            {
                "message_id": message_id,
                "received_at": make_timestamp(message_id),
                "payload": json.dumps(
                    {
                        "v": 1,
                        "seller": seller,
                        "sku": "k",
                        "price": price,
                        "stock": stock,
                    }
                ),
            }
            for message_id, seller, price, stock in updates
        ]
        deliver(offers.keep_best_offers, *messages, feed="offer_messages")
        return stored(offers.BEST_OFFERS, "seller", "price_cents", "live_offers")

    assert process_offers((1, "a", "1.00", 5), (2, "b", "2.00", 5)) == [("a", 100, 2)]
    assert process_offers((3, "a", "3.00", 5), (1, "a", "1.00", 5)) == [("b", 200, 2)]
    assert process_offers((4, "a", "3.00", 0), (5, "b", "2.00", 0)) == []


def test_deleted_account_is_restored_only_by_newer_change(spark, deliver, out_dir):
    def process_change(day: int, change_type: str) -> list[tuple]:
        change = {
            "change_id": day,
            "account_id": 1,
            "change_type": change_type,
            "changed_at": make_timestamp(day),
        }
        deliver(mirror_accounts, change, feed="account_changes")
        return collect_sorted_rows(read_mirrored_accounts(spark, out_dir), "change_id")

    assert [
        process_change(2, "delete"),
        process_change(1, "insert"),
        process_change(3, "update"),
    ] == [[], [], [(3,)]]


def test_replayed_batch_is_written_once_and_preserves_source_duplicates(
    spark, deliver, out_dir
):
    def land_then_crash(batch_df, batch_id):
        landing.land_batch(batch_df, batch_id, out_dir)
        raise OSError("power cut")

    def build_crashing_job(stream_df, job_dir):
        return StreamingJob(
            spark, stream_df.writeStream.foreachBatch(land_then_crash), job_dir
        )

    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(build_crashing_job, {"event_id": 1}, {"event_id": 1}, feed="events")
    deliver(landing.land_stream, {"event_id": 2}, feed="events")
    assert collect_sorted_rows(
        landing.read_landed_rows(spark, out_dir), "event_id", "batch_id"
    ) == [(1, 0), (1, 0), (2, 1)]


def test_replay_retains_only_recent_sessions_in_state(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "archive",
        web_hits=[make_hit(day, make_timestamp(day)) for day in range(12)],
    )
    assert visitors.stream_sessions(spark, data_dir, out_dir).count() == 12
    assert collect_sorted_rows(
        visitors.read_open_sessions(spark, out_dir), "session_start"
    ) == [(make_timestamp(11),)]


def test_completed_replay_deletes_staged_files_and_does_not_rerun(
    spark, tmp_path, deliver, stored, out_dir
):
    data_dir = write_tables(
        tmp_path / "archive",
        web_hits=[make_hit(day, make_timestamp(day)) for day in range(3)],
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                traffic.stream_windows(spark, data_dir, out_dir), "hit_count"
            )
            == [(1,)] * 3
        )
        assert list(Path(out_dir, "_replay").rglob("*.parquet")) == []
    deliver(traffic.count_hits_hourly, make_hit(9, make_timestamp(2)))
    assert stored(traffic.HOURLY_HITS, "hit_count") == [(1,), (1,), (2,)]


def test_interrupted_replay_resumes_and_continues_with_live_feed(
    spark, small_dir, deliver, stored, out_dir
):
    with crashing_before_publish():
        traffic.stream_windows(spark, small_dir, out_dir)
    replay_row_count = assert_matches_reference_sql(
        spark, traffic.stream_windows, small_dir, out_dir=out_dir
    )
    deliver(traffic.count_hits_hourly, make_hit(1, make_timestamp(365)))
    assert len(stored(traffic.HOURLY_HITS)) == replay_row_count + 1
