"""Test URL parsing, rule matching and shrinkage estimates on synthetic crawls."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from featurewatch.llm import frames, jobs
from featurewatch.llm.host_reputation import (
    DEFAULT_STRENGTH,
    fit_reputation,
    classify_urls,
)
from tests.support import assert_rows, rows


@pytest.fixture
def pages(table):
    return lambda records: table(
        "page_id long, url string, bad boolean",
        [(n, *r) for n, r in enumerate(records)],
    )


def reference_parse_url(url):
    parts = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
    host = re.sub("[A-Z]", lambda match: match[0].lower(), parts[1])
    path = parts[2]
    matching_rules = [
        r.host + r.path
        for r in jobs.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(pages):
    verdicts = {
        None: "allow",
        "": "allow",
        "example.net/x": "allow",
        "http://example.net": "allow",
        "http://example.net?/": "allow",
        "HTTP://WWW.Example.NET/en/a?b#c": "allow",
        "http://www.example.net/EN/": "block",
        "http://badexample.net/en/": "block",
        "://net/": "block",
        "http://internet/": "allow",
        "http://É.example.com/de/\nx://org/fr/": "block",
        "http://a.org/fr/" + "x" * 10**6: "allow",
    }
    df = pages([(url, None) for url in verdicts] * 2).withColumns(
        {"host": lit(1), "_host_name": lit("mine")}
    )
    classified_df = classify_urls(df, fit_reputation(df, col("bad")), jobs.URL_RULES)
    expected = [
        (*reference_parse_url(url), verdict, 0.5, "mine")
        for url, verdict in verdicts.items()
    ]
    assert_rows(
        classified_df.select(
            "host", "path", "rule", "verdict", "bad_rate", "_host_name"
        ),
        expected * 2,
    )


def test_extracts_registered_domain_and_suffix_from_host(pages):
    hosts = [
        "me@a.shop.co.uk.:80",
        "a.b.example.com",
        "10.0.0.1",
        "[::1]:80",
        "localhost",
    ]
    assert_rows(
        fit_reputation(
            pages([(f"http://{host}/", True) for host in hosts]), col("bad")
        ).select("domain", "suffix"),
        [
            ("shop.co.uk", "co.uk"),
            ("example.com", "com"),
            ("10.0.0.1", ""),
            ("[::1]", ""),
            ("localhost", "localhost"),
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**20], ids=["salted", "broadcast"])
def test_domain_prior_dominates_until_host_has_enough_labels(
    pages, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 50)
    host_counts = {f"h{n}.farm.test": (20 - n % 5, n % 5) for n in range(30)}
    host_counts |= {f"h{n}.site{n % 9}.test": (n % 5, 20 - n % 5) for n in range(90)}
    outlier_counts = {
        "honest.farm.test": (5, 195),
        "unlucky.site1.test": (1, 0),
        "hacked.site2.test": (1900, 100),
    }
    labels = [
        (host, n < bad)
        for host, (bad, good) in (host_counts | outlier_counts).items()
        for n in range(bad + good)
    ]
    labels += [("new.farm.test", None), ("new.site2.test", None)]
    df = pages([(f"http://{host}/", bad) for host, bad in labels])
    classified_df = classify_urls(df, fit_reputation(df, col("bad")))
    blocked_hosts = {
        host for (host,) in rows(classified_df.filter("verdict = 'block'"), "host")
    }
    assert blocked_hosts == {host for host in host_counts if "farm" in host} | {
        "new.farm.test",
        "hacked.site2.test",
    }
    rates = dict(rows(classified_df, "host", "bad_rate"))
    assert (
        rates["new.farm.test"] > 0.75
        and rates["new.site2.test"] < 0.3
        and rates["unlucky.site1.test"] < 0.5
    )
    assert classified_df.count() == len(labels)


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(pages):
    rng = random.Random(1)
    domain_means = [rng.betavariate(3, 5) for _ in range(40)]
    true_rates = {
        f"h{host}.d{domain}.test": rng.betavariate(15 * mean, 15 * (1 - mean))
        for domain, mean in enumerate(domain_means)
        for host in range(15)
    }
    df = pages(
        [
            (f"http://{host}", rng.random() < rate)
            for host, rate in true_rates.items()
            for _ in range(8)
        ]
    )
    estimates = fit_reputation(df, col("bad")).collect()
    raw_squared_error = sum(
        (row.n_bad / row.n_labelled - true_rates[row.host]) ** 2 for row in estimates
    )
    assert (
        sum((row.bad_rate - true_rates[row.host]) ** 2 for row in estimates)
        < 0.5 * raw_squared_error
    )
    assert (
        0.9
        < sum(row.bad_rate_low <= true_rates[row.host] for row in estimates)
        / len(true_rates)
        < 0.99
    )


def test_lower_bound_matches_posterior_quantile(pages):
    """A single host uses the default prior strength, and with so few pages its posterior is far from normal."""
    (host,) = fit_reputation(
        pages([("http://a.test/", True)] * 3), col("bad"), confidence=0.99
    ).collect()
    concentration = 3 + DEFAULT_STRENGTH
    rng = random.Random(1)
    draws = sorted(
        rng.betavariate(
            host.bad_rate * concentration, (1 - host.bad_rate) * concentration
        )
        for _ in range(100_000)
    )
    assert host.bad_rate_low == pytest.approx(draws[1000], abs=0.01)


def test_incremental_fit_matches_full_refit(pages):
    old = [
        (
            f"http://h{n % 6}.{'farm' if n % 2 else 'shop'}.test/",
            n % 2 == 1 and n % 11 > 0,
        )
        for n in range(300)
    ]
    new = [
        ("http://h1.farm.test/", False),
        ("http://new.farm.test/", None),
        ("http://new.shop.test/", None),
    ]
    updated_df = fit_reputation(
        pages(new), col("bad"), earlier=fit_reputation(pages(old), col("bad"))
    )
    assert_rows(updated_df, rows(fit_reputation(pages(old + new), col("bad"))))
    assert rows(classify_urls(pages(new), updated_df), "page_id", "verdict") == [
        (0, "block"),
        (1, "block"),
        (2, "allow"),
    ]


def test_handles_empty_input_and_allows_unknown_hosts(pages):
    empty_reputation_df = fit_reputation(pages([]), col("bad"))
    assert rows(classify_urls(pages([]), empty_reputation_df)) == []
    assert rows(
        classify_urls(pages([("http://a.test", True)]), empty_reputation_df),
        "verdict",
        "bad_rate",
    ) == [("allow", None)]


def test_url_verdicts_job_matches_reference(spark, data_dir):
    urls = rows(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "url")
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    assert_rows(
        verdicts_df.select("page_id", "host", "path", "rule"),
        [(n, *reference_parse_url(url)) for n, url in urls],
    )
    rule_verdicts = {(rule.host + rule.path, rule.verdict) for rule in jobs.URL_RULES}
    assert set(rows(verdicts_df, "rule", "verdict")) <= rule_verdicts | {
        (None, "allow"),
        (None, "block"),
    }
