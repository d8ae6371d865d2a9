"""Small synthetic tables that cover the edge cases of the input feeds.

Every table is skewed: one hot key holds about a third of the rows. Timestamps fall on coarse intervals
with one microsecond of jitter, so that ties and boundary values are common, and they span the start of
European daylight saving time. Nullable columns contain some nulls, and some rows are duplicated.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAN, INF = float("nan"), float("inf")
FIRST_DAY = datetime(2024, 3, 25)

SKUS = [f"SK-{number:03}" for number in range(260)] + [
    "sk-000",
    "SK-000 ",
    "ＳK",
    "😀",
    "",
]
COUNTRIES = ["DE", "FR", "de", "", None]
STATUSES = [
    "placed",
    "amended",
    "shipped",
    "shipped",
    "cancelled",
    "returned",
    "Cancelled",
]
WORDS = "red blue oak steel lamp chair crème größe 10cm 20cm x1 x2 светло 椅子".split()

# Synthetic test inputs, including deliberately malformed values.
URLS = [
    "https://www.shop.example/p/1/",
    "HTTP://M.Shop.Example/p/1?utm=a#top",
    "https://shop.example/p/1//#a?b",
    "https://www.m.shop.example/p/1",
    "https://m.www.shop.example",
    "https://www./",
    "https://www.?x",
    "https:///",
    "http:///a/\n",
    " https://shop.example",
    "ftp://shop.example",
    "https://shop.example/Ü%20/?q=/",
    "",
    None,
]
PROPS = [
    "{}",
    "[]",
    "",
    "undefined",
    '{"variant":"a"',
    '{"variant":"a"} x',
    '{"Variant":"b"}',
    '{"variant":1}',
    None,
]
EVENT_PROPS = [
    '{"k": 7}',
    ' { "a" : [1, {"k": 2}], "k" : -3 } ',
    '{"k": 9223372036854775807}',
    '{"k": 9223372036854775808}',
    '{"k": 1.0}',
    '{"k": 1e2}',
    '{"k": "1"}',
    '{"k": true}',
    '{"k": null}',
    '{"K": 1}',
    '{"\\u006b": 4}',
    '{"k": 1}{"k": 2}',
    '{"k": 1}]',
    '[{"k": 1}]',
    "{'k': 1}",
    "7",
    "",
    None,
]
BAD_VALUES = [
    "null",
    '""',
    "17",
    '"1"',
    "1.0",
    "-0",
    "-1",
    "1e0",
    "1000000000",
    "[]",
    '"1.5"',
    '{"cents": -0}',
]
CSV_HEADER = "payment_ref,amount,booked_on,tender,memo"
CSV_AMOUNTS = ["10.00"] * 10 + [
    "12.50",
    "-2.50",
    "-0.00",
    '"10.00"',
    "1.5",
    "+1.00",
    "1234567890.00",
    "٣.00",
]
CSV_TAILS = [
    "2024-02-29,card,",
    '2024-03-01,"wallet","a, ""b"""',
    "2024-03-31,, till\\3 ",
    '"2024-04-01","",""""',
    "2023-02-29,card,",
    "2024-3-1,card,",
    " 2024-03-01,card,",
    ",card,",
    "2024-03-01,card",
    "2024-03-01,card,a,b",
    '2024-03-01,card,"open',
    '2024-03-01,card,a"b',
    '2024-03-01,card,"a"b',
]


class EdgeCaseGenerator(random.Random):
    """Generates reproducible edge-case tables from a single seed."""

    def hot(self, values: list):
        """Sample with skew: return the first value a third of the time, otherwise choose uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def or_null(self, value):
        return None if self.random() < 0.06 else value

    def time(
        self,
        days: int,
        step: timedelta = timedelta(minutes=30),
        start: datetime = FIRST_DAY,
    ) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 0, 0, 0, 1, -1]))
        return start + step * self.randrange(timedelta(days=days) // step) + jitter

    def number(self, values: list[float]) -> float | None:
        return (
            self.choice([None, NAN, INF, -INF])
            if self.random() < 0.08
            else self.choice(values)
        )

    def text(self, max_words: int) -> str | None:
        words = [
            self.choice([word, word.title()])
            for word in self.choices(WORDS, k=self.randint(0, max_words))
        ]
        return self.or_null(
            self.choice([" ", ", ", " - ", "_"]).join(words) + self.choice(["", "!"])
        )

    def ids(self, count: int) -> list[int]:
        """Return unique IDs in random order, including a few that are negative or exceed double precision."""
        return self.sample([*range(-3, count - 5), 2**53 + 1, 2**53], count)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def web_hits(self) -> list[dict]:
        visitors = [f"v{i}" for i in range(40)] + ["V0", ""]
        delays = [
            timedelta(minutes=m)
            for m in (0, 0, 0, 0, 0, 30, 90, 120, -120, -5, 150, -150, 30 * 24 * 60)
        ]
        hit_types = [
            "view",
            "view",
            "view",
            "click",
            "click",
            "cart",
            "purchase",
            "search",
            "error",
            "ping",
            "View",
        ]
        rows = []
        for hit_id in self.ids(2400):
            visitor = self.hot(visitors)
            received_at = self.time(9) - timedelta(days=self.choice([0, 0, 0, 0, 30]))
            if visitor in ("v5", "v6"):
                received_at -= timedelta(days=8)
            ts = (
                received_at
                - self.choice(delays)
                + timedelta(microseconds=self.choice([0] * 8 + [1, -1]))
            )
            variant = (
                self.choice("ab")
                if visitor == "v1"
                else "abA"[visitors.index(visitor) % 3]
            )
            hit_type = self.choice(hit_types)
            rows.append(
                {
                    "hit_id": hit_id,
                    "received_at": received_at,
                    "ts": self.or_null(
                        datetime(1970, 1, 1) if self.random() < 0.03 else ts
                    ),
                    "visitor_id": self.or_null(visitor),
                    "account_id": self.randrange(40) if self.random() < 0.02 else None,
                    "hit_type": self.or_null(
                        "view"
                        if hit_type == "purchase" and visitor.endswith("7")
                        else hit_type
                    ),
                    "sku": self.or_null(self.hot(SKUS[:12] + SKUS[-5:])),
                    "order_id": self.or_null(self.hot(list(range(210)))),
                    "url": self.choice(URLS),
                    "channel": self.choice(
                        [
                            "ads",
                            "mail",
                            "Mail",
                            "direct",
                            "",
                            None,
                            None,
                            None,
                            None,
                            None,
                        ]
                    ),
                    "device": self.or_null(self.choice(["phone", "desktop"])),
                    "search_text": self.text(3),
                    "load_ms": self.or_null(self.choice([-1, 0, self.randrange(5000)])),
                    "props": (
                        self.choice(PROPS)
                        if self.random() < 0.4
                        else json.dumps({"variant": variant})
                    ),
                }
            )
        outage_hit = {"received_at": FIRST_DAY + timedelta(days=8), "hit_type": "error"}
        rows += [outage_hit | {"hit_id": 5000 + i} for i in range(9)]
        bot_hit = {
            "visitor_id": "crawler",
            "hit_type": "view",
            "props": '{"a": [1], "b": null, "c": {}, "d": false}',
        }
        rows += [
            bot_hit
            | {"hit_id": 6000 + i, "received_at": FIRST_DAY + timedelta(hours=i)}
            for i in range(20)
        ]
        january_overrides = {
            "received_at": datetime(2024, 1, 28, 23),
            "ts": None,
            "visitor_id": None,
        }
        rows += [
            row | january_overrides | {"hit_id": 7000 + i}
            for i, row in enumerate(rows[:13])
        ]
        return self.with_repeats(rows)

    def shop_orders(self) -> list[dict]:
        def make_basket() -> list[dict | None] | None:
            is_large = self.random() < 0.02
            skus = (
                self.sample(SKUS, 110)
                if is_large
                else [self.hot(SKUS[:30]) for _ in range(self.randint(0, 5))]
            )
            line_items = [
                {
                    "sku": self.or_null(sku),
                    "qty": self.or_null(self.choice([1, 1, 2, 3, 0, -1])),
                    "unit_cents": self.or_null(self.choice([100, 100, 250, 0, -5])),
                }
                for sku in skus
            ]
            return self.or_null(line_items + [None] * self.choice([0, 0, 0, 1]))

        rows = [
            {
                "order_id": order_id,
                "revision": revision,
                "received_at": self.time(40),
                "placed_at": self.time(10, timedelta(hours=12))
                + timedelta(days=self.choice([0, 0, 0, -90, 70, 110])),
                "account_id": self.choice([None] + [self.hot(list(range(45)))] * 4),
                "order_status": self.choice(STATUSES),
                "total_cents": self.or_null(self.choice([0, 1000, 1000, 1250, -300])),
                "payment_ref": self.or_null(f"pay_{self.hot(list(range(150)))}"),
                "ship_to": self.or_null(
                    {"country": self.hot(COUNTRIES), "city": "Town"}
                ),
                "basket": make_basket(),
                "remark": self.choice([None, "ring twice"]),
            }
            for order_id in range(200)
            for revision in self.sample(
                range(1, 300), 200 if order_id == 0 else self.randint(1, 3)
            )
        ]
        return self.with_repeats(rows)

    def account_changes(self) -> list[dict]:
        rows = []
        for change_id in self.ids(500):
            account = self.hot(list(range(70)))
            base_time = self.choice(
                [datetime(2024, 2, 27), FIRST_DAY, FIRST_DAY, datetime(2024, 5, 29)]
            )
            rows.append(
                {
                    "change_id": change_id,
                    "account_id": account,
                    "change_type": self.choice(
                        [
                            "insert",
                            "update",
                            "update",
                            "update",
                            "update",
                            "DELETE",
                            "delete",
                        ]
                    ),
                    "changed_at": self.time(6, timedelta(hours=12), base_time),
                    "received_at": self.time(30),
                    "full_name": self.or_null("Test Person"),
                    "email": self.choice(["a@mail.example"] * 5 + ["A@mail.example "]),
                    "country": self.hot(COUNTRIES[:1] * 6 + COUNTRIES),
                    "tier": self.or_null(
                        self.choice(["basic", "basic", "basic", "plus"])
                    ),
                    "referred_by": self.choice(
                        [account - 1] * 12 + [account + 1, account, 0, 0, 999, None]
                    ),
                }
            )
        return self.with_repeats(rows)

    def products(self) -> list[dict]:
        return [
            {
                "sku": sku,
                "title": (
                    "Red oak lamp, 10cm" if self.random() < 1 / 3 else self.text(14)
                ),
                "brand": self.or_null(self.choice(["Acme", "acme"])),
                "category_id": self.or_null(self.hot(list(range(45)))),
                "listed_on": date(2023, 1, 1) + timedelta(days=self.randrange(300)),
            }
            for sku in SKUS[:8] + SKUS[10:]
        ]

    def categories(self) -> list[dict]:
        chain = {i: i + 1 for i in range(20)} | {20: None}
        cycles = {21: 22, 22: 23, 23: 21, 24: 21, 25: 25, 26: 24}
        other_parents = {27: 999, 28: 27, 29: None} | {
            i: self.choice([29, 5]) for i in range(30, 40)
        }
        return [
            {
                "category_id": category_id,
                "parent_id": parent_id,
                "category_name": f"Shelf {category_id % 7}",
            }
            for category_id, parent_id in (chain | cycles | other_parents).items()
        ]

    def promotions(self) -> list[dict]:
        rows = []
        for promo_id in self.ids(260):
            start = self.time(60, timedelta(hours=12), FIRST_DAY - timedelta(days=40))
            end = start + timedelta(hours=self.choice([-12, 0, 12, 12, 24, 48, 120]))
            rows.append(
                {
                    "promo_id": promo_id,
                    "sku": self.hot(SKUS[:12]),
                    "starts_at": start,
                    "ends_at": self.or_null(end) if start > FIRST_DAY else end,
                    "percent_off": self.or_null(self.choice([0, 10, 10, 25, -5])),
                }
            )
        return rows

    def offer_messages(self) -> list[dict]:
        def make_payload() -> str | None:
            version = self.choice([1, 2])
            cents = self.choice([100, 100, 250, 0, 999_999_999])
            fields = {
                "v": str(version),
                "seller": self.choice(
                    ['"ab"', '"\\u0061b"', '"Ab"', '" c\\"d"', '"é"']
                ),
                "sku": json.dumps(self.hot(SKUS[:25])),
                "price": (
                    f'"{cents // 100}.{cents % 100:02}"'
                    if version == 1
                    else f'{{"cents": {cents}}}'
                ),
                "stock": self.choice(["0", "0", "3", "7"]),
            }
            if self.random() < 0.4:
                fields[self.choice([*fields, "Stock", "é", "_x"])] = self.choice(
                    BAD_VALUES
                )
            if self.random() < 0.05:
                del fields[self.choice(list(fields))]
            text = (
                "{"
                + ", ".join(f'"{name}": {value}' for name, value in fields.items())
                + "}"
            )
            return self.choice(
                [text] * 30
                + [
                    text[:-1],
                    f"[{text}]",
                    text + "}",
                    text + text,
                    f" {text}\n",
                    "",
                    None,
                ]
            )

        rows = [
            {"message_id": i, "received_at": self.time(2), "payload": make_payload()}
            for i in self.ids(500)
        ]
        return self.with_repeats(rows)

    def settlement_lines(self) -> list[dict]:
        def make_csv_line() -> str:
            payment_ref = self.choice(
                [f"pay_{self.hot(list(range(160)))}"] * 12
                + ['"pay_1"', "", '""', " pay_2"]
            )
            amount = self.choice(CSV_AMOUNTS)
            return self.choice(
                [f"{payment_ref},{amount},{self.hot(CSV_TAILS)}"] * 20
                + ["", f"{payment_ref},{amount}"]
            )

        rows = [
            {
                "file_name": file_name,
                "line_no": line_no,
                "raw_line": make_csv_line() if line_no > 1 else CSV_HEADER,
            }
            for file_name in ("a.csv", "b.csv")
            for line_no in range(1, 180)
        ]
        return self.with_repeats(rows)

    def stock_moves(self) -> list[dict]:
        depot_sku_keys = [(depot, sku) for depot in ("D1", "D2") for sku in SKUS[:8]]
        rows = [
            dict(zip(("depot", "sku"), self.hot(depot_sku_keys)))
            | {
                "move_id": move_id,
                "moved_at": self.time(20, timedelta(hours=8)),
                "move_type": self.choice(
                    ["receipt"] * 5 + ["issue"] * 6 + ["stocktake", "relabel", "Issue"]
                ),
                "units": self.or_null(self.choice([1, 1, 2, 3, 5, 9, 0, -1])),
                "unit_cost": self.or_null(
                    self.choice(
                        [Decimal("0.01"), Decimal("12.35"), Decimal("9999999999.99")]
                    )
                ),
                "currency": self.or_null(self.hot(["USD", "EUR", "GBP", "eur", "XXX"])),
            }
            for move_id in self.ids(900)
        ]
        return self.with_repeats(rows)

    def fx_rates(self) -> list[dict]:
        rates = [Decimal("0.5"), Decimal("0.870629"), Decimal("1.5"), None]
        return [
            {
                "currency": currency,
                "rate_date": FIRST_DAY.date() + timedelta(day),
                "eur_per_unit": self.choice(rates),
            }
            for currency in ("USD", "GBP", "EUR")
            for day in (1, 2, 3, 4, 15, 16, 18)
        ]

    def parcel_scans(self) -> list[dict]:
        rows = []
        for scan_id in self.ids(800):
            scan_type = self.choice(
                ["pickup", "pickup", "hub", "hub", "on_van", "delivered"]
            )
            parcel = self.hot(list(range(120)))
            ts = self.time(8, timedelta(hours=12)) + timedelta(
                days={"pickup": 0, "delivered": 3}.get(scan_type, 1)
            )
            if parcel % 5 == 1:
                ts += timedelta(days=6)
            if parcel == 0:
                ts += timedelta(
                    days=200 if scan_type == "delivered" else 12 * self.randrange(20)
                )
            rows.append(
                {
                    "scan_id": scan_id,
                    "parcel_no": f"PK{parcel}",
                    "order_id": self.or_null(self.hot(list(range(210)))),
                    "carrier": self.hot(["swift", "slow", "Swift"]),
                    "scan_type": scan_type,
                    "site": self.or_null("H1"),
                    "scanned_at": ts,
                    "received_at": self.time(11, timedelta(hours=12)),
                }
            )
        return self.with_repeats(rows)

    def reviews(self) -> list[dict]:
        return [
            {
                "review_id": review_id,
                "sku": self.hot(SKUS),
                "account_id": self.or_null(self.hot(list(range(70)))),
                "posted_at": self.time(100),
                "stars": self.or_null(self.randint(0, 5)),
                "review_text": self.text(12),
            }
            for review_id in self.ids(150)
        ]

    def wholesale(self) -> dict[str, list[dict]]:
        def sample_date() -> datetime | None:
            year = self.choice([1969, 1970, 1972, 1973])
            return self.or_null(
                datetime(year, self.choice([1, 2, 12]), self.choice([1, 28]))
            )

        def sample_key(count: int) -> int | None:
            return self.or_null(self.hot(list(range(count + 2))))

        line_items = [
            {
                "l_orderkey": self.hot(list(range(5, 125))),
                "l_partkey": sample_key(20),
                "l_suppkey": sample_key(8),
                "l_linenumber": sample_key(3),
                "l_quantity": self.number([1.0, 2.0, 9.0, 50.0, 0.0]),
                "l_extendedprice": self.number([100.0, 100.0, 250.5, -20.0]),
                "l_discount": self.number([0.0, -0.0, 0.25, 1.0]),
                "l_tax": self.number([0.0, 0.08]),
                "l_returnflag": self.or_null(self.hot(["A", "a", "", "ｚ", "😀"])),
                "l_linestatus": None,
                "l_shipdate": self.choice(
                    [sample_date()] * 30 + [datetime(2024, 3, 31, 2, 30, 0, 999_999)]
                ),
            }
            for _ in range(900)
        ]
        orders = [
            {
                "o_orderkey": order_key,
                "o_custkey": sample_key(20),
                "o_orderstatus": self.or_null(self.choice(["F", "O", "P", "f", "O "])),
                "o_totalprice": self.number([10.0, 99.5]),
                "o_orderdate": sample_date(),
                "o_orderpriority": self.or_null("1-URGENT"),
            }
            for order_key in range(120)
        ]
        segments = ["BUILDING", "MACHINERY", "building", None]
        return {
            "region": [{"r_regionkey": i, "r_name": f"Region {i}"} for i in range(2)],
            "nation": [
                {"n_nationkey": i, "n_name": f"Nation {i}", "n_regionkey": i % 2}
                for i in range(3)
            ],
            "customer": [
                {
                    "c_custkey": i,
                    "c_nationkey": sample_key(2),
                    "c_mktsegment": self.hot(segments),
                }
                for i in range(20)
            ],
            "supplier": [
                {"s_suppkey": i, "s_nationkey": sample_key(2)} for i in range(8)
            ],
            "part": [
                {
                    "p_partkey": part_key,
                    "p_name": self.or_null(f"Part {part_key}"),
                    "p_brand": self.hot(["B1", "B2", None]),
                    "p_type": self.hot(["PROMO", "PROMO X", None]),
                }
                for part_key in range(20)
            ],
            "orders": orders,
            "lineitem": self.with_repeats(line_items),
        }

    def events(self) -> list[dict]:
        rows = [
            {
                "event_id": self.randrange(500),
                "ts": self.or_null(self.time(9)),
                "user_id": self.or_null(self.hot(list(range(15)))),
                "event_type": self.or_null(
                    self.choice(["view", "click", "purchase", "Click"])
                ),
                "value": self.number([0.5, 12.25]),
                "props": self.choice(EVENT_PROPS),
            }
            for _ in range(900)
        ]
        return self.with_repeats(rows)

    def app_searches(self) -> list[dict]:
        def add_typo(word: str) -> str:
            pos = self.randrange(len(word))
            letter = self.choice("ar1é椅𝔞")
            prefix, rest = word[:pos], word[pos:]
            return prefix + self.choice(
                [
                    rest,
                    rest[1:],
                    letter + rest,
                    letter + rest[1:],
                    rest[1::-1] + rest[2:],
                ]
            )

        def make_query() -> str | None:
            return self.or_null(
                " ".join(add_typo(add_typo(word)) for word in self.choices(WORDS, k=3))
            )

        rows = [
            {"search_id": i, "received_at": self.time(9), "search_text": make_query()}
            for i in self.ids(300)
        ]
        return self.with_repeats(rows)

    def documents(self) -> list[dict]:
        return [
            {"doc_id": doc_id, "text": self.text(2000 if doc_id == 0 else 9)}
            for doc_id in self.ids(120)
        ]

    def embeddings(self) -> list[dict]:
        def make_vector() -> list[float]:
            return [float(self.randint(-9, 9)) for _ in range(64)]

        base = make_vector()
        invalid = [None, [], [1.0] * 63, [1.0] * 65, [0.0] * 64]
        invalid += [[1.0] * 63 + [bad_value] for bad_value in (None, NAN, INF, -INF)]
        vectors = (
            [base] * 40
            + [[2 * value for value in base]] * 3
            + invalid
            + [make_vector() for _ in range(70)]
        )
        return [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in zip(self.ids(len(vectors)), vectors)
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = EdgeCaseGenerator(seed)
    builders = [
        gen.web_hits,
        gen.shop_orders,
        gen.account_changes,
        gen.products,
        gen.categories,
        gen.promotions,
        gen.offer_messages,
        gen.settlement_lines,
        gen.stock_moves,
        gen.fx_rates,
        gen.parcel_scans,
        gen.reviews,
        gen.events,
        gen.documents,
        gen.embeddings,
    ]
    return (
        {build.__name__: build() for build in builders}
        | gen.wholesale()
        | {"app_searches": gen.app_searches()}
    )
