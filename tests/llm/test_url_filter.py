"""Test URL filtering. All hosts and pages in this file are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from isopleth.llm import queries, url_filter
from isopleth.llm.url_filter import compute_host_scores, classify_urls, build_rule_table
from tests.llm.corpus import ascii_lower, broadcast_disabled
from tests.support import table


def make_pages_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("host", "path", "rule", "verdict", "targets")
        ),
    )


def match_url_rule(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host, rule_parts = ascii_lower(host), {
        rule: rule.split("/", 1) for rule in queries.URL_RULES
    }
    matching_rules = [
        rule
        for rule, (domain, prefix) in rule_parts.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def assert_verdicts_match_rules(actual: list, rows: list[tuple]) -> None:
    assert Counter(row[:4] for row in actual) == Counter(
        (row[0], *match_url_rule(row[1])) for row in rows
    )
    for row in actual:
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if row.distrust - row.trust >= 0.1 else "allow"
        )


def test_rule_matching_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http:///es/",
        "http://org",
        "http://org/",
        "http://example.org?/es/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/x#y",
        "http://example.org/ES/",
        "http://badexample.org/es/",
        "x://É.com/de/",
    ]
    urls += [
        "http://example.org/en/12?u=http://a.com/fr/",
        "http://example.org:80/es/",
        "http://a.com/fr/\n/",
    ]
    urls += ["http://" + "a." * 50_000 + "com/de/" + "b" * 10**5]
    rows = [
        *((n, url, None) for n, url in enumerate(urls)),
        *[(None, urls[8], "<a " * 10**5)] * 2,
    ]
    assert_verdicts_match_rules(
        classify_urls(
            make_pages_df(spark, rows), build_rule_table(spark, queries.URL_RULES)
        ).collect(),
        rows,
    )


def test_falls_back_to_link_scores_when_no_rule_matches(spark):
    links = {
        "good.test": ["cited.test", "mixed.test"],
        "spam.test": ["victim.test"],
        "farm.test": ["SPAM.test"],
        "feeder.test": ["farm.test"],
        "mixed.test": ["spam.test"],
        "cited.test": ["cited.test"],
        "victim.test": [],
    }
    rows = [
        (
            n,
            f"http://{host}/",
            "<a href='/own'>"
            + "".join(f'<A class=x HREF="https://{target}/p">' for target in targets),
        )
        for n, (host, targets) in enumerate(links.items())
    ]
    rules = build_rule_table(spark, {"good.test/": "allow", "spam.test/": "block"})
    rows_by_host = {
        row.host: row
        for row in classify_urls(make_pages_df(spark, rows), rules).collect()
    }
    assert {host for host, row in rows_by_host.items() if row.verdict == "block"} == {
        "spam.test",
        "farm.test",
        "feeder.test",
    }
    assert rows_by_host["mixed.test"][-2:] == pytest.approx((0.425, 0.425))
    assert rows_by_host["feeder.test"][-2:] == pytest.approx((0, 0.425 * 0.85))


def test_host_scores_match_exact_pagerank_on_graph_with_hub(spark):
    rng, num_hosts = random.Random(1), 40
    links = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    ]
    seeds = np.array(
        [[rng.random() * (rng.random() < 0.2) for _ in "ab"] for _ in range(num_hosts)]
    )
    links_df = spark.createDataFrame(
        [(str(src), str(dst)) for src, dst in links], "source string, target string"
    )
    seed_rows = [(str(n), *row) for n, row in enumerate(seeds.tolist())]
    seeds_df = spark.createDataFrame(seed_rows, ["host", "trust", "distrust"])
    actual = np.zeros((num_hosts, 2))
    adjacency = np.zeros((num_hosts, num_hosts))
    with broadcast_disabled(spark):
        for row in compute_host_scores(
            links_df, seeds_df, damping=0.4, tolerance=1e-3
        ).collect():
            actual[int(row.host)] = row[1:]
    for src, dst in links:
        adjacency[src, dst] = src != dst
    for column, link_matrix in enumerate((adjacency, adjacency.T)):
        transition_matrix = link_matrix / np.maximum(
            link_matrix.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transition_matrix.T, seeds[:, column]
        )
        assert (
            np.abs(actual[:, column] - expected).sum() <= 1e-3 * seeds[:, column].sum()
        )


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), build_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    unmatched_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.test/", "")]), build_rule_table(spark, {})
    )
    assert tuple(unmatched_df.first()) == (1, "a.test", "/", None, "allow", 0, 0)


def test_url_report_matches_rules_on_sample_pages(spark, sample_dir):
    rows = [(row["page_id"], row["url"]) for row in table(sample_dir, "pages")]
    assert_verdicts_match_rules(queries.url_report(spark, sample_dir).collect(), rows)


def test_links_are_partitioned_once_and_hub_is_salted(spark, writes, monkeypatch):
    monkeypatch.setattr(url_filter, "_LINKS_PER_SALT", 10)
    links_df = spark.range(100).selectExpr(
        "stack(2, 'hub', 'spoke' || id, 'spoke' || id, 'end') AS (source, target)"
    )
    seeds_df = spark.createDataFrame(
        [("hub", 1.0, 0.0), ("end", 0.0, 1.0)], ["host", "trust", "distrust"]
    )
    scores = {
        row.host: row[1:]
        for row in compute_host_scores(links_df, seeds_df, damping=0.5).collect()
    }
    assert [*scores["hub"], *scores["spoke7"], *scores["end"]] == pytest.approx(
        [1, 0.25, 0.005, 0.005, 0.25, 1]
    )

    (routes_df,) = (
        spark.read.parquet(path) for path, _ in writes if "/routes-" in path
    )
    assert routes_df.filter("host = 'hub'").select("salt").distinct().count() == 10
    iteration_plans = [plan for _, plan in writes if "InMemoryTableScan" in plan]
    assert [
        "Exchange" in plan[plan.index("Join") : plan.index("InMemoryTableScan")]
        for plan in iteration_plans
    ] == [False] * 3
