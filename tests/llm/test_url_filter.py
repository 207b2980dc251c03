"""Tests for URL rules and for trust and distrust propagation on small synthetic link graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from curbpulse.llm.queries import url_verdicts
from curbpulse.llm.url_filter import (
    UrlRule,
    extract_host_links,
    classify_pages,
    propagate_trust,
)
from tests.llm import corpus
from tests.support import to_multiset

URL_CASES = {
    "http://a.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "https://net/#top": ("net", "/", "net/", "block"),
    "https://bare.net?x=/": ("bare.net", "", None, "allow"),
    "https://internet/": ("internet", "/", None, "allow"),
    "https://port.net:80/": ("port.net:80", "/", None, "allow"),
    "ftp://É.org/fr/a\nb#c": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
    "http://b.example.com/de/1": ("b.example.com", "/de/1", "example.com/de/", "block"),
    "http://c.example.com/de": ("c.example.com", "/de", None, "allow"),
    "x?to=http://one.com/http://two.net/": (
        "one.com",
        "/http://two.net/",
        None,
        "allow",
    ),
    "http://big-casino.example.com/": ("big-casino.example.com", "/", None, "block"),
    "http://roads.example.com/": ("roads.example.com", "/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_html_links(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    rows = [
        *enumerate(URL_CASES),
        (0, next(iter(URL_CASES))),
        (None, None, "<a " * 100_000),
    ]
    result = url_verdicts(spark, corpus.write_tables(tmp_path, pages=rows))
    assert to_multiset(result.drop("trust", "distrust")) == to_multiset(
        (row[0], *URL_CASES[row[1]]) for row in rows
    )


def test_propagated_distrust_blocks_linking_hosts_unless_outweighed_by_trust(spark):
    outlinks = {
        "good.test": ["vouched.test"],
        "vouched.test": ["bad2.test"],
        "feeder.test": ["farm.test"],
        "farm.test": ["bad1.test", "bad1.test", "farm.test"],
        "bad1.test": ["victim.test"],
        "bad2.test": [],
        "victim.test": [],
        "listed.test": [],
    }
    rows = [
        (n, f"http://{host}/", make_html_links(*outlinks[host]))
        for n, host in enumerate(outlinks)
    ]
    pages = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows, "pages"), "host", "rule", "trust"
    )
    rules = [
        UrlRule("allow", "good.test"),
        UrlRule("block", "bad1.test"),
        UrlRule("block", "bad2.test"),
    ]
    seeds = spark.createDataFrame(
        [("listed.test", None, 1)], "host STRING, trust INT, distrust INT"
    )
    by_host = {row.host: row for row in classify_pages(pages, rules, seeds).collect()}
    blocked = {
        host.removesuffix(".test")
        for host, row in by_host.items()
        if row.verdict == "block"
    }
    assert blocked == {"bad1", "bad2", "farm", "feeder", "listed"}
    assert by_host["feeder.test"].distrust == pytest.approx(0.85**2)


@pytest.mark.parametrize("n_unrelated", [0, 5000])
def test_unrelated_seeds_do_not_affect_verdicts(spark, n_unrelated):
    outlinks = {
        "feeder.test": ["farm.test"],
        "farm.test": ["one.bad.test"],
        "one.bad.test": [],
    }
    hosts = [*outlinks, *(f"other{n}.bad.test" for n in range(n_unrelated))]
    rows = [
        (n, f"http://{host}/", make_html_links(*outlinks.get(host, [])))
        for n, host in enumerate(hosts)
    ]
    classified_df = classify_pages(
        corpus.make_dataframe(spark, rows, "pages"), [UrlRule("block", "bad.test")]
    )
    actual = [
        (row.verdict, row.distrust)
        for row in sorted(classified_df.collect())[: len(outlinks)]
    ]
    assert actual == [("block", pytest.approx(0.85**n_hops)) for n_hops in (2, 1, 0)]


def test_scores_match_exact_pagerank_solution(spark):
    rng, hosts = random.Random(0), range(30)
    links = {tuple(rng.sample(hosts, 2)) for _ in range(60)} | {
        (n, 0) for n in range(1, 12)
    }
    seeds = [(str(n), float(n < 3), float(n % 10 == 0)) for n in hosts]
    scores_df = propagate_trust(
        spark.createDataFrame(
            [tuple(map(str, link)) for link in links], "source STRING, target STRING"
        ),
        spark.createDataFrame(seeds, "host STRING, trust DOUBLE, distrust DOUBLE"),
        damping=0.4,
    )
    actual = np.zeros((2, len(hosts)))
    adjacency = np.zeros((len(hosts), len(hosts)))
    for host, *host_scores in scores_df.collect():
        actual[:, int(host)] = host_scores
    adjacency[tuple(zip(*links))] = 1
    for score_index, matrix in enumerate([adjacency, adjacency.T]):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1), 1)[:, None]
        seed_scores = [seed[1 + score_index] for seed in seeds]
        expected = np.linalg.solve(
            np.eye(len(hosts)) - 0.4 * transition_matrix.T, seed_scores
        )
        assert np.abs(actual[score_index] - expected).sum() <= 1e-3 * sum(seed_scores)


def test_only_links_to_other_hosts_are_edges(spark):
    html = """<A HREF=//Two.test><a href='/local'><a href = 'http://three.test?x'>
              <a href="http://one.test/self"><a data-href="http://no.test"><img src="//no.test">"""
    pages = spark.createDataFrame(
        [("one.test", html), ("", html), ("x", None)], "host STRING, html STRING"
    )
    assert to_multiset(extract_host_links(pages)) == to_multiset(
        [("one.test", "two.test"), ("one.test", "three.test")]
    )
