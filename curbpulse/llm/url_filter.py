"""Allow or block web pages using URL rules, falling back to host scores from the link graph.

Trust propagates forwards along links from trusted hosts via personalized PageRank (TrustRank; Gyöngyi
et al., 2004). Distrust propagates backwards from blocked hosts to those that link to them
(Anti-TrustRank; Krishnan and Raj, 2006). Only built-in expressions, joins and aggregations are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.texts import with_struct_fields
from curbpulse.operators.combine import join_skewed, union_all
from curbpulse.storage import stored, materialize_with_metrics

# Hostname keywords that indicate advertising, gambling, adult and spam sites.
SUSPICIOUS_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)

# Captures the host of an absolute or protocol-relative link.
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'<>\s]++)"""
)
_SCORE_COLUMNS = ("trust", "distrust")


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    suspicious_words: Sequence[str] = SUSPICIOUS_WORDS,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` per row.

    The longest rule matching ``url`` determines the verdict, with ties broken by rule order. If none
    matches, a page is blocked when its host's distrust exceeds its trust by more than ``threshold``.

    Each host is seeded with the fractions of its pages that the rules allow and block, or with a
    distrust of 1 if its name contains a suspicious word, plus any scores in ``seeds`` (``host``,
    ``trust``, ``distrust``). Scores propagate along the links in ``html``; see ``propagate_trust``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. A null ``html``
    has no links. Duplicate rows are preserved, and other columns are ignored.
    """
    parsed = pages.select("page_id", "url", "html")
    parsed = with_struct_fields(parsed, _parse_url(F.col("url"))).drop("url")
    rule_results = with_struct_fields(parsed.drop("html"), _match_longest_rule(rules))
    page_seeds = _seeds_from_pages(rule_results, suspicious_words)
    all_seeds = union_all(
        [page_seeds]
        if seeds is None
        else [page_seeds, seeds.select("host", *_SCORE_COLUMNS)]
    )
    scores = propagate_trust(extract_host_links(parsed), all_seeds, damping, tolerance)

    is_distrusted = F.col("distrust") - F.col("trust") > threshold
    verdict = F.coalesce("verdict", F.when(is_distrusted, "block").otherwise("allow"))
    scored = join_skewed(rule_results, scores, "host", "left").fillna(
        0.0, _SCORE_COLUMNS
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), *_SCORE_COLUMNS
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host graph, excluding self-links."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST)))
    links = pages.select(F.col("host").alias("source"), targets.alias("target"))
    links = links.withColumn("target", _lower_ascii(F.col("target")))
    return links.filter("source != '' AND source != target").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    In each iteration, a host scales its previous score delta by ``damping`` and splits it evenly:
    trust over its outgoing links, and distrust over its incoming links. A final score is the sum of
    all deltas. This is personalized PageRank scaled so that an isolated seed keeps its weight, which
    makes thresholds independent of the number of hosts. Iteration stops once all remaining deltas
    could add at most ``tolerance`` to either score type in total, regardless of the number of seeds.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    transitions = stored(_moves(links, damping))
    totals = {
        kind: F.sum(F.when(F.col("kind") == kind, F.col("amount")))
        for kind in _SCORE_COLUMNS
    }
    seed_scores = seeds.unpivot(
        "host", [F.col(k).cast("double") for k in _SCORE_COLUMNS], "kind", "amount"
    )
    delta, delta_totals = materialize_with_metrics(
        seed_scores.filter("amount > 0"), **totals
    )
    deltas = [delta]
    while any(
        (delta_totals[kind] or 0) * damping / (1 - damping) > tolerance
        for kind in _SCORE_COLUMNS
    ):
        contributions = (
            transitions.join(delta, ["host", "kind"])
            .groupBy(F.col("receiver").alias("host"), "kind")
            .agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        )
        delta, delta_totals = materialize_with_metrics(contributions, **totals)
        deltas.append(delta)
    sums = [F.coalesce(total, F.lit(0.0)).alias(kind) for kind, total in totals.items()]
    return union_all(deltas).groupBy("host").agg(*sums)


def _moves(links: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition weight (``share``) from ``host`` to ``receiver`` per ``kind``."""
    edges = links.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, receiver)"
    )
    weights = edges.groupBy("host", "kind").agg((damping / F.count("*")).alias("share"))
    return join_skewed(edges, weights, ["host", "kind"])


def _seeds_from_pages(
    rule_results: DataFrame, suspicious_words: Sequence[str]
) -> DataFrame:
    def verdict_rate(verdict: str) -> Column:
        return F.avg(F.col("verdict").eqNullSafe(verdict).cast("double"))

    is_suspicious = F.exists(
        F.split("host", "[^a-z]+"), lambda word: word.isin(list(suspicious_words))
    )
    distrust = F.when(is_suspicious, 1.0).otherwise(verdict_rate("block"))
    trust = F.when(is_suspicious, 0.0).otherwise(verdict_rate("allow"))
    return rule_results.groupBy("host").agg(
        trust.alias("trust"), distrust.alias("distrust")
    )


def _parse_url(url: Column) -> Column:
    def extract_group(group: int) -> Column:
        return F.regexp_extract(
            F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group
        )

    return F.struct(
        _lower_ascii(extract_group(1)).alias("host"), extract_group(2).alias("path")
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def build_result(name: str | None, verdict: str | None) -> Column:
        values = {"rule": name, "verdict": verdict}
        return F.struct(
            *(F.lit(value).cast("string").alias(n) for n, value in values.items())
        )

    cases = F.when(F.col("host") == "", build_result(None, None))
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        cases = cases.when(
            host_matches & F.col("path").startswith(path),
            build_result(host + path, verdict),
        )
    return cases.otherwise(build_result(None, None))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
