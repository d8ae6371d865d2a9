"""Tests for column expressions on dirty data. All strings, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyard.functions import times
from tallyard.functions.numbers import parse_euro_cents, finite_or_null
from tallyard.functions.strict_csv import parse_csv_fields
from tallyard.functions.strict_json import (
    as_integer,
    as_string,
    get_json_field,
    with_parsed_json,
)
from tallyard.functions.text import canonicalize_url, normalize_text, words
from tallyard.session import configured
from tallyard.sources.tables import create_local_df


@pytest.fixture
def check(spark):
    """Provide a function asserting that an expression over column `x` maps each key of `cases` to its value."""

    def assert_cases(
        expression, cases: dict, data_type: str = "string", prepare=lambda rows: rows
    ) -> None:
        df = prepare(
            create_local_df(spark, [(value,) for value in cases], f"x {data_type}")
        )
        assert dict(zip(cases, df.select(expression).toArrow()[0].to_pylist())) == cases

    return assert_cases


def parsed(rows):
    return with_parsed_json(rows, "document", "x")


def test_non_finite_numbers_become_null(check):
    cases = {
        1.5: 1.5,
        -1e308: -1e308,
        float("nan"): None,
        float("inf"): None,
        float("-inf"): None,
        None: None,
    }
    check(finite_or_null("x"), cases, "double")


def test_euro_amounts_require_exactly_two_decimals(check):
    invalid_cases = dict.fromkeys(
        [
            "1.5",
            "1",
            ".50",
            "+1.00",
            " 1.00",
            "1.00\n",
            "1,00",
            "٣.00",
            "1234567890.00",
            "",
        ]
    )
    check(
        parse_euro_cents("x", signed=True),
        {"0.29": 29, "-12.50": -1250, "999999999.99": 99_999_999_999} | invalid_cases,
    )
    check(parse_euro_cents("x"), {"12.50": 1250, "-12.50": None})


def test_csv_parser_unquotes_fields_and_rejects_malformed_rows(check):
    cases = {
        "a,b,c": ["a", "b", "c"],
        ",,": ["", "", ""],
        '"a,1","say ""hi""", c\\': ["a,1", 'say "hi"', " c\\"],
        '"","""",x': ["", '"', "x"],
    }
    check(
        parse_csv_fields("x", 3),
        cases | dict.fromkeys(["", "a,b", "a,b,c,d", 'a,b,"c', 'a,b"b,c', '"a"x,b,c']),
    )


def test_long_csv_field_is_not_truncated(check):
    check(
        F.length(parse_csv_fields("x", 2)[1]), {'a,"' + 'x""' * 200_000 + '"': 400_000}
    )


def test_json_parser_accepts_only_a_single_complete_object(check):
    invalid_inputs = [
        "",
        "7",
        "null",
        "[]",
        '[{"k":1}]',
        '{"k":1',
        '{"k":1} x',
        '{"k":1}]',
        '{"k":1},2]',
        "{}{}",
        "{'k':1}",
    ]
    cases = dict.fromkeys(["{}", ' \n{"k": 1}\t'], True) | dict.fromkeys(
        [*invalid_inputs, None], False
    )
    check(F.col("document").isNotNull(), cases, prepare=parsed)


def test_json_values_are_not_coerced(check):
    value = get_json_field("document", "k")
    invalid_cases = dict.fromkeys(
        f'{{"k": {text}}}'
        for text in ('"7"', "7.0", "7e0", "true", "null", "[7]", 2**63)
    )
    check(
        as_integer(value),
        {'{"k": -7}': -7, '{"\\u006b": 7}': 7, '{"K": 7}': None} | invalid_cases,
        prepare=parsed,
    )
    check(
        as_string(value),
        {'{"k": " \\u00e9"}': " é", '{"k": 17}': None, '{"k": {}}': None},
        prepare=parsed,
    )


def test_tokenizes_and_normalizes_unicode_text(check):
    check(
        words("x"),
        {
            "Crème_BRÛLÉE, 10cm²!": ["crème", "brûlée", "10cm²"],
            "椅子 😀": ["椅子"],
            "?!": [],
            None: [],
        },
    )
    check(normalize_text("x"), {"  Red--LAMP ": "red lamp", None: ""})


def test_canonicalizes_url_variants(check):
    canonical_url = "shop.example/p"
    cases = {
        "HTTPS://WWW.Shop.Example/P//?a=/#b": canonical_url,
        "http://m.shop.example/p#?": canonical_url,
        "http://www.m.a": "m.a",
    }
    check(
        canonicalize_url("x"),
        cases | dict.fromkeys(["https://www./", "ftp://a", " http://a", "", None]),
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_time_functions_are_independent_of_session_time_zone(spark, check, zone):
    dst_gap_ts = datetime(2024, 3, 31, 2, 30, 0, 1)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    hour = timedelta(hours=1)
    cases = [
        (times.timestamp_to_ntz(times.ntz_to_timestamp("x")), dst_gap_ts, pre_epoch_ts),
        (
            times.period_start(times.period_number("x", hour), hour),
            datetime(2024, 3, 31, 2),
            times.EPOCH - hour,
        ),
        (
            times.week_start(times.week_number("x")),
            date(2024, 3, 25),
            date(1969, 12, 29),
        ),
        (
            times.month_start(times.month_number("x")),
            date(2024, 3, 1),
            date(1969, 12, 1),
        ),
    ]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        for expression, *expected in cases:
            check(
                expression,
                dict(zip([dst_gap_ts, pre_epoch_ts], expected)),
                "timestamp_ntz",
            )
