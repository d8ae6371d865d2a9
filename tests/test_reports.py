"""Test reports against hand-computed results on small inputs, covering options the reference SQL leaves at default."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyard.jobs import JOBS
from tallyard.plans.quality.profile import profile_columns, profile_columns_approx
from tallyard.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def given(spark, tmp_path):
    """Write input tables, and return a function that runs a job on them."""

    def write_inputs(**tables):
        data_dir = write_tables(tmp_path, **tables)
        return lambda job, *columns, **options: collect_sorted_rows(
            JOBS[job](spark, data_dir, **options), *columns
        )

    return write_inputs


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constants for row in rows]


def make_visitor_hits(*hits: dict) -> list[dict]:
    return [
        {"hit_id": hit_id, "visitor_id": "v"} | hit for hit_id, hit in enumerate(hits)
    ]


def make_orders(columns: str, *rows: tuple) -> list[dict]:
    orders = table(columns, *rows, revision=1, order_status="placed")
    return [{"order_id": order_id} | order for order_id, order in enumerate(orders)]


def make_basket(sku: str, qty: int = 1, unit_cents: int = 1) -> list[dict]:
    return [{"sku": sku, "qty": qty, "unit_cents": unit_cents}]


def test_domestic_revenue_filters_by_region(given):
    run = given(
        region=table("r_regionkey r_name", (0, "EAST"), (1, "WEST")),
        nation=table("n_nationkey n_name n_regionkey", (0, "A", 0), (1, "B", 1)),
        customer=table("c_custkey c_nationkey", (0, 0), (1, 1)),
        supplier=table("s_suppkey s_nationkey", (0, 0), (1, 1)),
        orders=table("o_orderkey o_custkey", (0, 0), (1, 1)),
        lineitem=table(
            "l_orderkey l_suppkey",
            (0, 0),
            (1, 0),
            (1, 1),
            (1, 1),
            l_extendedprice=8.0,
            l_discount=0.25,
        ),
    )
    assert run("region_supplier_revenue", region="WEST") == [(1, "B", "WEST", 2, 12.0)]


def test_churn_flags_customer_with_no_orders_next_year(given):
    orders = [
        (1, make_timestamp()),
        (1, make_timestamp(365)),
        (2, make_timestamp()),
        (2, make_timestamp(1)),
        (2, make_timestamp(730)),
    ]
    run = given(orders=table("o_custkey o_orderdate", *orders))
    assert run("customer_churn", year=2024) == [
        (2024, 1, 1, 1, False),
        (2024, 2, 2, 0, True),
    ]


def test_overlapping_windows_count_distinct_users(given):
    run = given(
        events=table(
            "ts user_id",
            (make_timestamp(minutes=1), 1),
            (make_timestamp(minutes=11), 1),
            (make_timestamp(minutes=11), None),
        )
    )
    assert run(
        "event_windows",
        "window_kind",
        "event_count",
        "user_count",
        size_minutes=20,
        slide_minutes=10,
    ) == [
        ("sliding", 1, 1),
        ("sliding", 2, 1),
        ("sliding", 3, 1),
        ("tumbling", 3, 1),
    ]


def test_session_gap_is_inclusive_and_orders_count_once_per_session(given):
    timestamps = [
        make_timestamp(),
        make_timestamp(minutes=5),
        make_timestamp(minutes=10, micros=1),
    ]
    hits = make_visitor_hits(
        *table(
            "ts url",
            *zip(timestamps, [None, "b", "c"]),
            hit_type="purchase",
            order_id=0,
        )
    )
    run = given(web_hits=hits + hits, shop_orders=make_orders("total_cents", (70,)))
    assert run(
        "sessions", "hit_count", "entry_url", "exit_url", "order_cents", gap_minutes=5
    ) == [
        (1, "c", "c", 70),
        (2, None, "b", 70),
    ]


def test_funnel_allows_later_entry_but_ignores_simultaneous_steps(given):
    steps = [
        ("search", make_timestamp()),
        ("search", make_timestamp(hours=1)),
        ("cart", make_timestamp(hours=3)),
        ("purchase", make_timestamp(hours=3)),
    ]
    run = given(web_hits=make_visitor_hits(*table("hit_type ts", *steps)))
    actual = run("funnel", steps=["search", "cart", "purchase"], hours=2)
    assert actual == [
        (1, "search", 1, None),
        (2, "cart", 1, 1.0),
        (3, "purchase", 0, 0.0),
    ]


def test_attribution_splits_order_across_touchpoints_in_lookback_window(given):
    touchpoints = table(
        "channel ts",
        ("old", make_timestamp(-2, micros=-1)),
        ("ads", make_timestamp(-2)),
        ("ads", make_timestamp(-1)),
        ("mail", make_timestamp()),
    )
    hits = make_visitor_hits(
        {"hit_type": "purchase", "order_id": 0, "ts": make_timestamp()}, *touchpoints
    )
    run = given(web_hits=hits, shop_orders=make_orders("total_cents", (90,)))
    assert_same_rows(
        run("channel_attribution", lookback_days=2),
        [("ads", 1, 90, 0, 60.0), ("mail", 1, 0, 90, 30.0)],
    )


def test_click_is_attributed_only_to_latest_search(given):
    searches = table(
        "search_text ts",
        ("Lamp", make_timestamp()),
        ("red lamp!", make_timestamp(minutes=1)),
        hit_type="search",
    )
    actions = table(
        "hit_type ts",
        ("click", make_timestamp(minutes=2)),
        ("click", make_timestamp(minutes=3)),
        ("cart", make_timestamp(minutes=7)),
    )
    run = given(web_hits=make_visitor_hits(*searches, *actions))
    assert run("search_outcomes", minutes=5) == [
        ("lamp", 1, 0, 0, 0),
        ("red lamp", 1, 1, 0, 0),
    ]


def test_experiment_variant_is_scored_against_configured_control(given):
    exposures = [("x", "purchase"), ("x", "purchase"), ("y", "view"), ("y", "view")]
    hits = [
        (str(visitor_id), f'{{"variant": "{variant}"}}', hit_type)
        for visitor_id, (variant, hit_type) in enumerate(exposures)
    ]
    run = given(web_hits=table("visitor_id props hit_type", *hits))
    assert run("experiment_readout", control="y") == [
        ("x", 2, 2, 1.0, 2.0),
        ("y", 2, 0, 0.0, None),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(given):
    run = given(
        shop_orders=make_orders(
            "basket",
            (make_basket("a", 5),),
            (make_basket("c", 2),),
            (make_basket("b", 2),),
            (make_basket("d"),),
        )
    )
    classes = run(
        "abc_classes",
        "sku",
        "cumulative_share",
        "abc_class",
        a_percent=50,
        b_percent=90,
    )
    assert classes == [
        ("a", 0.5, "A"),
        ("b", 0.7, "B"),
        ("c", 0.9, "B"),
        ("d", 1.0, "C"),
    ]


def test_repurchase_curve_censors_recent_buyers(given):
    orders = [
        (1, make_timestamp()),
        (1, make_timestamp(2)),
        (2, make_timestamp()),
        (2, make_timestamp(hours=1)),
        (2, make_timestamp(6)),
        (3, make_timestamp()),
        (4, make_timestamp(6)),
    ]
    run = given(shop_orders=make_orders("account_id placed_at", *orders))
    assert run("repurchase_curve", as_of=make_timestamp(10).date()) == [
        (2, 4, 1, 0.25),
        (6, 2, 1, 0.625),
    ]


def test_overlapping_promotion_days_are_not_double_counted(given):
    run = given(
        promotions=table(
            "promo_id starts_at ends_at",
            (1, make_timestamp(-5), make_timestamp(1)),
            (2, make_timestamp(), make_timestamp(2)),
            sku="a",
        ),
        shop_orders=make_orders(
            "placed_at basket",
            (make_timestamp(1), make_basket("a", 6)),
            (make_timestamp(2), make_basket("a", 8)),
            (make_timestamp(10), make_basket("a")),
        ),
    )
    assert run(
        "promotion_uplift",
        since=make_timestamp().date(),
        until=make_timestamp(10).date(),
    ) == [("a", 2.0, 6, 8.0, 8, 3.0)]


def test_fifo_issues_oldest_units_at_receipt_fx_rate(given):
    moves = [
        (1, make_timestamp(), "receipt", 3, Decimal("2.00"), "USD"),
        (2, make_timestamp(9), "receipt", 4, Decimal("0.25"), "EUR"),
        (3, make_timestamp(9), "receipt", 5, Decimal("2.00"), "USD"),
        (4, make_timestamp(10), "issue", 4),
    ]
    run = given(
        stock_moves=table(
            "move_id moved_at move_type units unit_cost currency",
            *moves,
            depot="D",
            sku="a",
        ),
        fx_rates=table(
            "currency rate_date eur_per_unit",
            ("USD", make_timestamp().date(), Decimal("0.5")),
        ),
    )
    assert run("fifo_allocation", "issue_id", "receipt_id", "units") == [
        (4, 1, 3),
        (4, 2, 1),
    ]
    assert run("cost_of_goods") == [("D", date(2024, 3, 1), 4, 0, 325)]
    assert run("stock_ageing", as_of=make_timestamp(17).date(), band_days=7) == [
        ("D", 7, 8, 5, 75)
    ]
    assert run("receipt_costs_eur", "move_id", "cost_cents", rate_life_days=9) == [
        (1, 300),
        (2, 100),
        (3, 500),
    ]


def test_adjacent_transit_intervals_do_not_overlap(given):
    noon = make_timestamp(hours=12)
    scans = [
        (1, "p", "pickup", make_timestamp(hours=1)),
        (2, "p", "delivered", noon),
        (3, "q", "pickup", noon),
    ]
    run = given(
        parcel_scans=table(
            "scan_id parcel_no scan_type scanned_at", *scans, carrier="c"
        )
    )
    assert run("parcels_in_transit", lost_after_days=1) == [
        ("c", make_timestamp().date(), 0, 1),
        ("c", make_timestamp(1).date(), 1, 1),
    ]


def test_profiling_supports_arbitrary_column_names_and_types(spark):
    rows = [
        (2**53, [1], "", None),
        (2**53 + 1, [1], None, None),
        (2**53 + 1, [], "é", None),
    ]
    df = create_local_df(
        spark, rows, "`a.b` long, count array<int>, text string, nothing date"
    )
    expected = [
        ("a.b", 3, 0, 2),
        ("count", 3, 0, 2),
        ("nothing", 3, 3, 0),
        ("text", 3, 1, 2),
    ]
    assert (
        collect_sorted_rows(
            profile_columns(df),
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
        )
        == expected
    )
    assert collect_sorted_rows(profile_columns_approx(df)) == expected


@pytest.mark.parametrize(
    "job, options",
    [
        ("event_windows", {"size_minutes": 50, "slide_minutes": 15}),
        ("funnel", {"steps": ["view", "view"]}),
        ("click_to_purchase", {"hours": 0}),
        ("product_match_pairs", {"threshold": 0}),
        ("product_pagerank", {"damping": 1}),
        ("orders_upsert", {"batches": 0}),
    ],
)
def test_rejects_invalid_options(spark, small_dir, job, options):
    with pytest.raises(ValueError):
        JOBS[job](spark, small_dir, **options)


def test_order_is_delivered_despite_missing_pickup_scan(given):
    run = given(
        shop_orders=table(
            "order_id",
            (1,),
            (2,),
            (3,),
            (4,),
            revision=1,
            order_status="placed",
            placed_at=make_timestamp(),
        ),
        parcel_scans=table(
            "scan_id parcel_no order_id scan_type scanned_at",
            (1, "a", 1, "pickup", make_timestamp(1)),
            (2, "a", 1, "delivered", make_timestamp(2)),
            (3, "b", None, "hub", make_timestamp(2)),
            (4, "b", 1, "delivered", make_timestamp(3)),
            (5, "c", 2, "delivered", make_timestamp(2)),
            (6, "d", 2, "hub", make_timestamp(1)),
            (7, "e", 3, "pickup", make_timestamp(-1)),
        ),
    )
    columns = (
        "order_id",
        "parcel_count",
        "hours_to_pickup",
        "hours_to_delivery",
        "clock_fault",
    )
    assert run("order_milestones", *columns) == [
        (1, 2, 24, 72, False),
        (2, 2, None, None, False),
        (3, 1, -24, None, True),
        (4, 0, None, None, False),
    ]


def test_crawler_detection_excludes_weekly_and_signed_in_visitors(given):
    hits = [
        {"visitor_id": "weekly", "received_at": make_timestamp(7 * n, hours=n)}
        for n in range(24)
    ]
    hits += [
        {"visitor_id": visitor_id, "received_at": make_timestamp(hours=n)}
        for visitor_id in ("bot", "night owl")
        for n in range(20)
    ]
    run = given(
        web_hits=make_visitor_hits(
            *hits,
            {
                "visitor_id": "night owl",
                "received_at": make_timestamp(90),
                "account_id": 1,
            },
        )
        * 2
    )
    assert run("suspected_crawlers") == [
        ("bot", 20, 20, 20, make_timestamp(), make_timestamp(hours=19))
    ]


def test_hub_dwell_time_ends_at_next_scan(given):
    arrivals = [(n, str(n), "hub", make_timestamp()) for n in range(4)]
    departures = [
        (10 + n, str(n), "on_van", make_timestamp(minutes=minutes))
        for n, minutes in enumerate([10, 20.9, 500])
    ]
    scans = table(
        "scan_id parcel_no scan_type scanned_at",
        *arrivals,
        *departures,
        carrier="c",
        site="H",
    )
    assert given(parcel_scans=scans * 2)("hub_dwell_times") == [("c", "H", 3, 20, 500)]


def test_product_ratings_deduplicate_by_account_and_shrink_toward_mean(given):
    reviews = [
        (1, "a", 7, make_timestamp(1), 1),
        (2, "a", 7, make_timestamp(2), 5),
        (3, "a", None, make_timestamp(1), 4),
        (4, "a", None, make_timestamp(1), 0),
    ]
    order = {
        "order_id": 1,
        "revision": 1,
        "order_status": "placed",
        "account_id": 7,
        "placed_at": make_timestamp(),
    }
    run = given(
        reviews=table(
            "review_id sku account_id posted_at stars",
            *reviews,
            (5, "b", 7, make_timestamp(1), 3),
        ),
        shop_orders=[order | {"basket": [{"sku": "a"}]}],
    )
    assert run("product_ratings", prior_ratings=3) == [
        ("a", 2, 1, 4.5, 4.2),
        ("b", 1, 0, 3.0, 3.75),
    ]


def test_feed_delays_count_each_row_once(given):
    hits = make_visitor_hits(
        *(
            {"ts": ts, "received_at": make_timestamp(2)}
            for ts in (
                None,
                make_timestamp(3),
                make_timestamp(2, hours=-1),
                make_timestamp(1),
                make_timestamp(-29),
            )
        )
    )
    run = given(
        web_hits=hits + hits[:2], shop_orders=[], account_changes=[], parcel_scans=[]
    )
    assert run("feed_delays") == [("web_hits", date(2024, 3, 3), 5, 2, 1, 1, 2, 1, 1)]


def test_status_transitions_are_ordered_by_revision_not_arrival_time(given):
    revisions = [
        (1, 1, "placed", make_timestamp(2)),
        (1, 3, "shipped", make_timestamp(1)),
        (2, 2, "placed", make_timestamp()),
        (2, 3, "shipped", make_timestamp()),
    ]
    run = given(
        shop_orders=table("order_id revision order_status received_at", *revisions) * 2
    )
    assert run("order_status_flow") == [
        (None, "placed", 2, 1, 0),
        ("placed", "shipped", 2, 1, 1),
    ]


def test_json_profile_returns_one_row_per_member_and_type(given):
    payloads = ['{"a": "x"}', '{"a": "y"}', '{"a": true}', '{"a": ', None]
    run = given(
        web_hits=make_visitor_hits(
            *(
                {"props": payload, "received_at": make_timestamp(day)}
                for day, payload in enumerate(payloads)
            )
        )
    )
    assert run("json_member_profile") == [
        ("a", "boolean", 1, make_timestamp(2), make_timestamp(2)),
        ("a", "string", 2, make_timestamp(), make_timestamp(1)),
    ]


def test_integrity_report_counts_orphaned_references_and_missing_records(given):
    run = given(
        products=[{"sku": "a", "category_id": 9}],
        categories=[{"category_id": 1}],
        web_hits=make_visitor_hits(
            {"sku": "a", "order_id": 1}, {"sku": "b"}, {"sku": "b"}
        ),
        shop_orders=table(
            "order_id revision account_id",
            (1, 1, 1),
            (2, 2, 5),
            basket=[{"sku": "a"}, None],
        ),
        account_changes=table(
            "account_id change_type referred_by", (1, "insert", None), (2, "update", 1)
        ),
        parcel_scans=[{"order_id": 3}],
        stock_moves=[],
    )
    assert run("feed_integrity_report", "rule_name", "rows_checked", "violations") == [
        ("account_lost_insert", 2, 1),
        ("hit_of_unknown_order", 1, 0),
        ("hit_of_unknown_product", 3, 2),
        ("line_of_unknown_product", 2, 0),
        ("move_of_unknown_product", 0, 0),
        ("order_lost_revision", 2, 1),
        ("order_of_unknown_account", 2, 1),
        ("product_of_unknown_category", 1, 1),
        ("referral_by_unknown_account", 1, 0),
        ("scan_of_unknown_order", 1, 1),
    ]


def test_spelling_fixes_handle_each_edit_type_at_any_position_and_word_length(given):
    long_word = "abcdefghijklmnopqrstuvwxyz" * 40
    typos = [
        long_word[:n] + replacement + long_word[n + num_deleted :]
        for n in (0, 23, 24, 1038)
        for replacement, num_deleted in (("", 1), ("9", 0), ("9", 1))
    ]
    typos += [
        long_word[:n] + long_word[n + 1] + long_word[n] + long_word[n + 2 :]
        for n in (0, 23, 1038)
    ]
    searches = enumerate(["Lmap lmap lamp", "lap", "amlp", f"{long_word}99", *typos])
    run = given(
        products=table(
            "sku title", ("1", "lamp"), ("2", "Lamp, map"), ("3", long_word)
        ),
        app_searches=table("search_id search_text", *searches) * 2,
        web_hits=make_visitor_hits(
            {"hit_type": "search", "search_text": "lap"},
            {"hit_type": "view", "search_text": "lap"},
        ),
    )
    base_expected = [
        ("lmap", 1, 2, "lamp", 2),
        ("lap", 2, 2, "lamp", 2),
        ("amlp", 1, 0, None, 0),
        (f"{long_word}99", 1, 0, None, 0),
    ]
    assert_same_rows(
        run("search_spelling_fixes"),
        base_expected + [(typo, 1, 1, long_word, 1) for typo in typos],
    )


def test_price_series_is_time_weighted_and_forward_filled(given):
    offers = [(12, "a", "4.00", 1), (18, "b", "2.00", 1), (54, "b", "2.00", 0)]
    payload_template = (
        '{"v": 1, "sku": "k", "seller": "%s", "price": "%s", "stock": %d}'
    )
    messages = [
        (hour, make_timestamp(hours=hour), payload_template % tuple(offer))
        for hour, *offer in offers
    ]
    assert given(offer_messages=table("message_id received_at payload", *messages))(
        "offer_price_series"
    ) == [
        ("k", date(2024, 3, 1), 12, 200, 400, 300, 200),
        ("k", date(2024, 3, 2), 24, 200, 200, 200, 200),
        ("k", date(2024, 3, 3), 24, 200, 400, 350, 200),
    ]


def test_risk_signals_are_point_in_time_correct(given):
    revisions = [
        (1, 1, make_timestamp(0), "placed"),
        (2, 1, make_timestamp(7), "placed"),
        (1, 2, make_timestamp(7), "cancelled"),
        (3, 1, make_timestamp(8), "placed"),
    ]
    run = given(
        shop_orders=table(
            "order_id revision received_at order_status",
            *revisions,
            account_id=1,
            total_cents=100,
        ),
        account_changes=table(
            "change_id changed_at received_at",
            (1, make_timestamp(), make_timestamp(7)),
            account_id=1,
            tier="plus",
        ),
        web_hits=make_visitor_hits({"account_id": 1, "received_at": make_timestamp()}),
    )
    actual = run(
        "order_risk_signals",
        "order_id",
        "prior_orders",
        "prior_cancelled",
        "prior_cents",
        "visitors_7d",
    )
    assert actual == [(1, 0, 0, 0, 0), (2, 1, 0, 100, 1), (3, 2, 1, 100, 0)]


def test_reorder_point_includes_lead_time_demand_and_safety_stock(given):
    moves = [
        (1, make_timestamp(-9), "stocktake", 10),
        (2, make_timestamp(0), "issue", 2),
        (3, make_timestamp(2), "issue", 4),
        (4, make_timestamp(3), "issue", 99),
    ]
    run = given(
        stock_moves=table(
            "move_id moved_at move_type units", *moves, depot="d", sku="k"
        )
    )
    options = {
        "plan_date": date(2024, 3, 4),
        "history_days": 3,
        "lead_days": 4,
        "safety_factor": 1.5,
    }
    assert run("replenishment_plan", **options) == [("d", "k", 4, 2, 2, 14, 10)]
