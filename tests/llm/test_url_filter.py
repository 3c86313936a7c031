"""Tests for URL filtering. All URLs are synthetic."""

import random

import numpy as np
import pytest

from landfall.llm import queries
from landfall.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_host_links,
    classify_pages,
    propagate_trust,
    create_rule_table,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, run_reference_sql, with_clashes

PAGES_SCHEMA = "page_id long, url string, html string"


def make_links_html(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}.test/">link</a>' for host in hosts)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://W.Example.NET/en/a?x=/de/#y",
            "w.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://anexample.net/en/", "anexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=http://a.net/", "example.net", "", None, ALLOW),
        (
            "x://a.b.example.com/de/",
            "a.b.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        ("http://ÉA.org/fr/\n", "Éa.org", "/fr/\n", "org/fr/", ALLOW),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
        ("example.net/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_clashes(
        make_df(spark, [(None, url) for url, *_ in cases] * 2, PAGES_SCHEMA)
    )
    classified_df = classify_pages(
        pages_df, create_rule_table(spark, queries.URL_RULES)
    )
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases] * 2,
    )


def test_extracts_only_cross_host_links(spark):
    html = """<A class=x HREF='//B.test/p'> <a href=http://c.test?q> <a href="/local">
        <a href="https://a.test/self"> <img src="http://d.test/"> <a data-href="http://e.test/">"""
    rows = [("a.test", html * 2), ("", html), ("f.test", None)]
    pages_df = make_df(spark, rows, "host string, html string")
    assert_rows_equal(
        extract_host_links(pages_df), [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_exceeds_distrust(spark):
    links = {
        "good": ["reporter"],
        "reporter": ["spam"],
        "farm": ["spam"],
        "feeder": ["farm"],
    }
    links |= {"spam": ["victim"], "victim": [], "hermit": []}
    pages = [
        (1, f"http://{host}.test/", make_links_html(*targets))
        for host, targets in links.items()
    ]
    rules = [
        (ALLOW, "good.test/"),
        (BLOCK, "spam.test/"),
        (ALLOW, "spam.test/"),
        ("?", "test/"),
    ]
    classified_df = classify_pages(
        make_df(spark, pages, PAGES_SCHEMA),
        create_rule_table(spark, [*rules, (BLOCK, None)]),
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == BLOCK
    }
    assert blocked_hosts == {"spam.test", "farm.test", "feeder.test"}


def test_target_only_hosts_are_seeded_from_home_page_rule(spark):
    links = {"farm": ["www.spam"], "fan": ["forum"], "reader": ["unknown"]}
    pages = [
        (1, f"http://{host}.test/", make_links_html(*targets))
        for host, targets in links.items()
    ]
    rules_df = create_rule_table(
        spark, [(BLOCK, "spam.test/"), (BLOCK, "forum.test/rude/")]
    )
    assert_rows_equal(
        classify_pages(make_df(spark, pages, PAGES_SCHEMA), rules_df).select(
            "host", "verdict"
        ),
        [("farm.test", BLOCK), ("fan.test", ALLOW), ("reader.test", ALLOW)],
    )


def test_distrust_propagates_when_split_across_thousands_of_hosts(spark):
    hub = 0
    upstream_host = 1
    link_farms = range(2, 3002)
    edges = [
        edge for farm in link_farms for edge in ((farm, hub), (upstream_host, farm))
    ]
    scores_df = propagate_trust(
        make_df(spark, edges, "source long, target long"),
        make_df(spark, [(hub, False)], "host long, trusted boolean"),
    )
    distrust_by_host = {row.host: row.distrust for row in scores_df.collect()}
    assert distrust_by_host.get(upstream_host, 0) == pytest.approx(0.15 * 0.85**2)


@pytest.mark.parametrize("farms", [3, 3000])
def test_blocks_hosts_linking_only_to_blocked_hub_regardless_of_host_count(
    spark, farms
):
    spam_links = {f"farm{i}": ["spam"] for i in range(farms)} | {"feeder": ["farm0"]}
    legitimate_links = {
        "good": ["reporter"],
        "reporter": ["spam"],
        "directory": ["spam", *"abcdefghi"],
    }
    pages = [
        (1, f"http://{host}.test/", make_links_html(*targets))
        for host, targets in (spam_links | legitimate_links).items()
    ]
    rules_df = create_rule_table(spark, [(ALLOW, "good.test/"), (BLOCK, "spam.test/")])
    classified_rows = classify_pages(
        make_df(spark, pages, PAGES_SCHEMA), rules_df
    ).collect()
    assert {row.host for row in classified_rows if row.verdict == ALLOW} == {
        f"{host}.test" for host in legitimate_links
    }


def test_handles_host_with_as_many_rules_as_pages(spark):
    ids_df = spark.range(100_000)
    pages_df = ids_df.selectExpr(
        "id AS page_id", "'x://a.test/' || id || '/p' AS url", "'' AS html"
    )
    rules_df = ids_df.selectExpr(
        "'block' AS verdict", "'a.test/' || (3 * id) || '/' AS rule"
    )
    classified_df = classify_pages(pages_df, rules_df)
    assert classified_df.count() == 100_000
    expected_rule = "IF(page_id % 3 = 0, 'a.test/' || page_id || '/', NULL)"
    assert classified_df.filter(f"rule IS DISTINCT FROM {expected_rule}").isEmpty()


def test_trust_scores_solve_pagerank_equations(spark):
    rng = random.Random(11)
    num_hosts = 25
    damping = 0.4
    edges = {(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(50)}
    edges |= {(host, 0) for host in range(1, num_hosts, 2)}
    seeds = [(0, False), (1, False), (2, True), (3, True)]
    scores = propagate_trust(
        make_df(spark, edges, "source long, target long"),
        make_df(spark, seeds, "host long, trusted boolean"),
        damping,
    ).collect()

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*zip(*edges)] = 1
    for score_col, graph, trusted in (
        ("trust", adjacency, True),
        ("distrust", adjacency.T, False),
    ):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        seed_scores = np.array(
            [(host, trusted) in seeds for host in range(num_hosts)]
        ) * (1 - damping)
        actual = np.zeros(num_hosts)
        actual[[row.host for row in scores]] = [row[score_col] for row in scores]
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, seed_scores
        )
        assert actual == pytest.approx(expected, abs=1e-3)


def test_rule_verdicts_match_reference_sql_on_sample_data(spark, small):
    classified_rows = queries.page_verdicts(spark, small).collect()
    assert {row.verdict for row in classified_rows} == {ALLOW, BLOCK}
    rule_verdicts = [
        (*row[:4], row.verdict if row.rule else None) for row in classified_rows
    ]
    assert_rows_equal(rule_verdicts, run_reference_sql(small, "fitting_url_rules"))


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_pages(
        make_df(spark, [], PAGES_SCHEMA), create_rule_table(spark, [])
    ).isEmpty()
