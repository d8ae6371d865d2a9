"""Tests for rule-based URL filtering with a fallback to host and domain reputation. All hosts are fictitious."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tallyard.llm.queries import url_verdicts
from tallyard.llm.url_filters import (
    ReputationConfig,
    drop_blocked,
    filter_urls,
    compute_host_reputation,
)
from tallyard.sources.tables import create_local_df
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns
from tests.support import collect_sorted_rows, write_tables

RULE_SCHEMA = "verdict string, host string, path string"


def make_pages_df(spark, label_counts: dict[str, tuple[int, int]]):
    """Build pages from each host's (bad, good) counts, plus one unlabeled page per host."""
    labels = {
        host: [True] * n_bad + [False] * n_good + [None]
        for host, (n_bad, n_good) in label_counts.items()
    }
    rows = [(host, is_bad) for host in labels for is_bad in labels[host]]
    page_rows = [
        (page_id, f"https://{host}/page", is_bad)
        for page_id, (host, is_bad) in enumerate(rows)
    ]
    return create_local_df(spark, page_rows, "page_id long, url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark, tmp_path):
    cases = {
        "https://Shop.EXAMPLE.com/en/A?x=/fr/#y": (
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/es/\n1#http://example.com/en/": ("net", "/es/\n1", "net/es/", "block"),
        "://É.net/fr/": ("É.net", "/fr/", "net/fr/", "block"),
        "http://internet/fr/": ("internet", "/fr/", None, "allow"),
        f"http://{'a.' * 50_000}net/fr/": (
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "file:///99999999999999999999999": (
            "",
            "/99999999999999999999999",
            None,
            "allow",
        ),
        "example.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    data_dir = write_tables(
        tmp_path,
        pages=[{"page_id": n, "url": url} for n, url in enumerate(cases)],
        labels=[],
    )
    assert [
        row[1:5] for row in collect_sorted_rows(url_verdicts(spark, data_dir))
    ] == list(cases.values())


def test_joins_labels_to_pages_on_doc_id_in_url(spark, tmp_path):
    pages = [
        {
            "page_id": n,
            "url": f"http://{('fine', 'foul')[n % 2]}.org/en/{100 + n}.html?p=1",
        }
        for n in range(60)
    ]
    labels = [
        {"doc_id": 100 + n, "toxic": int(n % 4 == 1), "quality": int(n % 4 != 3)}
        for n in range(50)
    ]
    verdicts_df = url_verdicts(
        spark, write_tables(tmp_path, pages=pages, labels=labels)
    )
    assert set(collect_sorted_rows(verdicts_df, "host", "verdict")) == {
        ("fine.org", "allow"),
        ("foul.org", "block"),
    }


def test_blocks_hosts_with_sufficient_host_or_domain_evidence(spark):
    baseline_counts = {
        f"{subdomain}.site{n}.org": (1, 19) for n in range(20) for subdomain in "ab"
    }
    label_counts = {
        "a.spam.org": (30, 1),
        "b.spam.org": (25, 0),
        "new.spam.org": (0, 0),
        "me@a.spam.org.:8080": (0, 0),
    }
    label_counts |= {
        "alone.org": (30, 0),
        "unlucky.org": (1, 0),
        "c.site0.org": (2, 0),
        "pardoned.spam.org": (20, 0),
    }
    rules = [
        ("allow", "Pardoned.spam.org", None),
        ("allow", "site1.org", "/"),
        ("block", "site1.org", "/"),
    ] * 2
    verdicts_df = filter_urls(
        make_pages_df(spark, baseline_counts | label_counts),
        create_local_df(spark, rules, RULE_SCHEMA),
    )
    blocked_hosts = {
        host
        for host, verdict in collect_sorted_rows(verdicts_df, "host", "verdict")
        if verdict == "block"
    }
    assert blocked_hosts == {*list(label_counts)[:5], "a.site1.org", "b.site1.org"}


def test_shrinkage_reduces_mse_and_lower_bound_is_calibrated(spark):
    rng, true_rates, label_counts = Random(17), {}, {}
    for domain in range(80):
        domain_mean = rng.betavariate(2, 4)
        for subdomain in range(8):
            host = f"h{subdomain}.d{domain}.net"
            true_rates[host] = rng.betavariate(30 * domain_mean, 30 * (1 - domain_mean))
            n_bad = sum(rng.random() < true_rates[host] for _ in range(6))
            label_counts[host] = (n_bad, 6 - n_bad)
    verdicts = collect_sorted_by_id(
        filter_urls(
            make_pages_df(spark, label_counts), create_local_df(spark, [], RULE_SCHEMA)
        ),
        "page_id",
    )
    shrinkage_mse = np.mean(
        [(row["bad_share"] - true_rates[row["host"]]) ** 2 for row in verdicts]
    )
    raw_mse = np.mean(
        [
            (n_bad / 6 - true_rates[host]) ** 2
            for host, (n_bad, _) in label_counts.items()
        ]
    )
    assert shrinkage_mse < raw_mse / 2.5
    assert np.mean(
        [row["bad_share_low"] <= true_rates[row["host"]] for row in verdicts]
    ) == pytest.approx(0.95, abs=0.05)


def test_extracts_registered_domain_and_suffix_from_host(spark):
    expected = [
        ("10.1.2.3:80", "10.1.2.3", "numeric"),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("me.blogs.example", "me.blogs.example", "blogs.example"),
        ("www.shop.de", "shop.de", "de"),
    ]
    pages_df = create_local_df(
        spark, [(host, True) for host, *_ in expected], "host string, bad boolean"
    )
    reputation_df = compute_host_reputation(
        pages_df, ReputationConfig(shared_suffixes=["blogs.example"])
    )
    assert collect_sorted_rows(reputation_df, "host", "domain", "suffix") == expected


def test_many_rules_per_host_match_brute_force_search(spark):
    rng = Random(18)
    hosts = ["org", "b.org", "a.b.org", "c.b.org", "ab.org"]

    def make_random_path(min_length: int) -> str:
        return "/" + "".join(rng.choices("aé😀/", k=rng.randint(min_length, 9)))

    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts[:3]), make_random_path(4))
        for _ in range(3000)
    ]
    host_paths = [(rng.choice(hosts), make_random_path(0)) for _ in range(400)] * 2

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
            for verdict, rule_host, prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else ("allow", None)

    expected = [find_longest_match(*host_path) for host_path in host_paths]
    rows = [
        (page_id, f"http://{host}{path}?q", None)
        for page_id, (host, path) in enumerate(host_paths)
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, bad boolean")
    )
    rules_df = create_local_df(spark, rules, RULE_SCHEMA)
    assert [
        (row["verdict"], row["rule"])
        for row in collect_sorted_by_id(filter_urls(pages_df, rules_df), "page_id")
    ] == expected
    allowed_df = drop_blocked(pages_df, rules_df)
    assert allowed_df.dtypes == pages_df.dtypes
    assert collect_sorted_rows(allowed_df, "page_id") == [
        (n,) for n, (verdict, _) in enumerate(expected) if verdict == "allow"
    ]
