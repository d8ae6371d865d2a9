"""Tests for daily prices from synthetic offer messages and the cost of forward-filling days without messages."""

from __future__ import annotations

import json
import random
from datetime import datetime

from tallyard.plans.catalogue.prices import offer_price_series
from tests.support import (
    assert_matches_reference_sql,
    make_timestamp,
    count_records_shuffled,
    write_tables,
)


def make_offer(
    received_at: datetime,
    sku: str | None,
    cents: int,
    seller: str | None = "s",
    stock: int | None = 1,
) -> dict:
    payload = {
        "v": 2,
        "sku": sku,
        "seller": seller,
        "price": {"cents": cents},
        "stock": stock,
    }
    return {"received_at": received_at, "payload": json.dumps(payload)}


def with_message_ids(messages: list[dict]) -> list[dict]:
    return [
        message | {"message_id": message_id}
        for message_id, message in enumerate(messages)
    ]


def test_rolling_30_day_low_handles_missing_days_stockouts_and_malformed_messages(
    spark, tmp_path, either_way
):
    rng, messages = random.Random(6), []
    for sku in [None, *map(str, range(30))]:
        hour = 0
        for _ in range(60 if sku == "0" else 8):
            hour += rng.choice([0, 0, 1, 2, 3, 28, 29, 30, 31, 70]) * 24 + rng.choice(
                [0, 0, 12]
            )
            seller = rng.choice(["a", "a", "a", "b", None])
            stock = rng.choice([1, 1, 1, 0, 0, None])
            messages.append(
                make_offer(
                    make_timestamp(hours=hour % 9600),
                    sku,
                    rng.randrange(900),
                    seller,
                    stock,
                )
            )
    messages += [
        {"received_at": make_timestamp(400), "payload": payload}
        for payload in (None, "", "{")
    ]
    data_dir = write_tables(tmp_path, offer_messages=with_message_ids(messages) * 2)
    assert assert_matches_reference_sql(spark, offer_price_series, data_dir) > 1000


def test_forward_filled_days_are_not_shuffled_with_a_hot_key(
    spark, tmp_path, splitting
):
    num_products, num_days = 20, 1000
    messages = [
        make_offer(make_timestamp(), str(sku), 100) for sku in range(num_products)
    ]
    messages += [
        make_offer(make_timestamp(num_days, minutes=minute), "hot", 100 + minute)
        for minute in range(30)
    ]
    data_dir = write_tables(tmp_path, offer_messages=with_message_ids(messages))
    records_shuffled = count_records_shuffled(
        spark, lambda: assert_matches_reference_sql(spark, offer_price_series, data_dir)
    )
    assert records_shuffled < num_products * num_days / 4
