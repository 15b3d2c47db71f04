"""URL filtering by rule, with host reputation as the fallback. All hosts are synthetic."""

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.storage import scratch
from tallyhouse.llm.url_filter import (
    PropagationOptions,
    extract_host_links,
    classify_urls,
    compute_reputation_scores,
    build_rule_table,
)
from tallyhouse.sources.tables import create_control_df
from tests.llm.support import to_sorted_tuples, uses_python_workers


def make_pages_df(spark, rows):
    df = create_control_df(spark, rows, "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS source")


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/x">link</a>' for host in hosts)


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x://É.org/fr/a://b", "É.org", "/fr/a://b", "org/fr/", "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://a.net?q=/en/", "a.net", "", None, "block"),
        (
            "http://" + "a." * 50_000 + "net/",
            "a." * 50_000 + "net",
            "/",
            "net/",
            "block",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    rules_df = build_rule_table(spark, [*queries.URL_RULES, ("block", None, "/")])
    result_df = classify_urls(
        make_pages_df(spark, [(None, case[0], None) for case in cases]), rules_df
    )
    assert to_sorted_tuples(
        row[1:5] for row in result_df.collect()
    ) == to_sorted_tuples(case[1:] for case in cases)
    assert not uses_python_workers(result_df)


def test_trust_propagates_forward_and_distrust_backward(spark):
    html_by_host = {
        "good.test": make_links_html("cited.test"),
        "cited.test": make_links_html("casino.test"),
        "farm.test": make_links_html("bad.test", "bad.test", "casino.test"),
        "feeder.test": make_links_html("farm.test"),
        "bad.test": make_links_html("victim.test"),
        "victim.test": "",
        "tie.test": "",
    }
    rules = [("allow", "good.test", "/"), ("block", "bad.test", "/")]
    rules += [("allow", "tie.test", "/"), ("block", "tie.test", "/")]
    pages_df = make_pages_df(
        spark, [(1, f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    classified_df = classify_urls(pages_df, build_rule_table(spark, rules), ["casino"])
    rows_by_host = {row.host: row for row in classified_df.collect()}
    blocked_hosts = {
        host for host, row in rows_by_host.items() if row.verdict == "block"
    }
    assert blocked_hosts == {"bad.test", "farm.test", "feeder.test", "tie.test"}
    assert (
        rows_by_host["cited.test"].trust == 0.85
        and rows_by_host["cited.test"].distrust == 0.425
    )


def test_reputation_scores_match_exact_pagerank_solution(spark):
    links = np.random.default_rng(9).random((30, 30)) < 0.08
    links[:, 0] = True
    np.fill_diagonal(links, False)
    links_df = create_control_df(
        spark, np.argwhere(links).tolist(), "source long, target long"
    )
    seeds_df = create_control_df(
        spark, [(3, True), (4, True), (0, False)], "host long, trusted boolean"
    )
    with scratch(spark) as materialize:
        scores = compute_reputation_scores(
            links_df, seeds_df, PropagationOptions(damping=0.5), materialize
        ).collect()
    for column, adjacency, seed_hosts in (
        ("trust", links, [3, 4]),
        ("distrust", links.T, [0]),
    ):
        transitions = adjacency / np.maximum(adjacency.sum(1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.5 * transitions.T, np.isin(range(30), seed_hosts)
        )
        assert [row[column] for row in sorted(scores)] == pytest.approx(
            expected, abs=2e-3
        )


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        "<A class=x HREF=//B.test>b</A><a href='/own'></a><a href='http://a.test/'></a>"
        "<!-- <a href='http://c.test'> --><script>'<a href=http://d.test>'</script>"
        "<a data-href='http://e.test'></a><link href='http://f.test'>" + "<a " * 50_000
    )
    links_df = extract_host_links(make_pages_df(spark, [(1, "http://a.test/", html)]))
    assert to_sorted_tuples(links_df.collect()) == [("a.test", "b.test")]


def test_empty_tables(spark):
    assert (
        classify_urls(make_pages_df(spark, []), build_rule_table(spark, [])).collect()
        == []
    )


def test_sample_page_verdicts_match_their_rules(spark, medium_data):
    verdicts = {host + path: verdict for verdict, host, path in queries.URL_RULES}
    rows = queries.url_verdicts(spark, medium_data).collect()
    assert {row.rule for row in rows} == {*verdicts, None}
    assert all(row.verdict == verdicts[row.rule] for row in rows if row.rule)
