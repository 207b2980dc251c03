"""Tests that the secret-scanning automaton agrees with a regex engine. All credentials are fake."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from curbpulse.llm.automaton import compile_patterns
from curbpulse.llm.queries import secret_spans
from curbpulse.llm.secret_scan import SecretRule, find_secrets, redact_secrets
from tests.llm import corpus
from tests.support import to_multiset

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
GENERIC_SECRET_RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
SAMPLE_SECRETS = {
    "github": "ghp_" + "Zz" * 18,
    "slack": "xoxb-" + "Zz-" * 8 + "Z",
    "stripe": "sk_test_" + "Zz" * 12,
    "google": "AIza" + "Z" * 35,
    "jwt": "eyJZz.eyJZz.Zz",
    "bearer": "Bearer " + "Zz" * 12,
    "url_login": "://someone:made-up@",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\n" + "Zz" * 32,
}


def reference_generic_spans(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            GENERIC_SECRET_RULES.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(label for _, _, label in spans)
    return (
        *(serialized.count(kind) for kind in GENERIC_SECRET_RULES),
        corpus.sha256(serialized),
        serialized,
    )


def test_generic_rules_match_regex_reference(spark, tmp_path):
    fragments = "token|Secret|API_KEY|apikey|passwd|"
    fragments += "toKen|toKen|=|=|:| |'|\"|AKIA|ABCDEFG1234567|abcdef01|é|😀|\n"
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments.split("|"), k=80))) for n in range(600)]
    rows += [(600, "token=secret='" + "z" * 20), (601, "é" + "ab" * 600_000)]
    rows += [
        (602, "token" + " " * 9000 + "=" + "z" * 12),
        (603, "token="),
        (604, "z" * 20),
    ]
    rows += corpus.edge_case_documents() + corpus.sample_rows(
        "documents", "doc_id", "text"
    )
    expected = [(doc_id, *reference_generic_spans(text)) for doc_id, text in rows]
    assert all(sum(row[column] for row in expected) > 10 for column in (1, 2, 3))
    assert to_multiset(
        secret_spans(spark, corpus.write_tables(tmp_path, documents=rows))
    ) == to_multiset(expected)


def test_detects_each_token_format(spark):
    docs = corpus.make_dataframe(
        spark, enumerate(f"é, {secret} …" for secret in SAMPLE_SECRETS.values())
    )
    for row, (kind, secret) in zip(
        sorted(find_secrets(docs).collect()), SAMPLE_SECRETS.items()
    ):
        assert [span[:3] for span in row.secrets] == [(kind, 3, 3 + len(secret))]


def test_redacts_only_secrets(spark):
    cases = {
        f'é token = "{"ab" * 20}" and {"0" * 16}': 'é token = "[REDACTED]" and [REDACTED]',
        f"{'f' * 16}AKIA{'Z' * 16} 😀": "[REDACTED] 😀",
        "token: short": "token: short",
        "": "",
        None: None,
    }
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, enumerate(cases)), "secrets", "row"
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("text", "secrets")) == to_multiset(
        (t, "secrets") for t in cases.values()
    )
    assert to_multiset(find_secrets(redacted_df).selectExpr("size(secrets)")) == {
        (0,): len(cases)
    }


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a{2,4}b?", "(?i:aB)+c", "[^ab]a*[b-c]{2,}", "c[^c]*c"]
)
def test_single_pass_finds_all_match_starts(pattern):
    data = bytes(random.Random(0).choices(b"abc", [20, 20, 1], k=5000))
    automaton = compile_patterns(["never", pattern], find_starts=True)
    match_starts = np.flatnonzero(
        automaton.matches[automaton.states_after(data[::-1])[::-1]] == 2
    )
    regex = re.compile(pattern.encode())
    assert match_starts.tolist() == [
        offset for offset in range(len(data)) if regex.match(data, offset)
    ]


def test_automaton_is_minimal():
    # The textbook DFA has four states, plus one for bytes other than "a" and "b".
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["(a*b*)*(abb|aabb)"]).transitions) == 5


@pytest.mark.parametrize("secret", [r"(a)\1", "^a", "a+?", "a*"])
def test_rejects_unsupported_patterns(spark, secret):
    with pytest.raises(ValueError):
        find_secrets(corpus.make_dataframe(spark, []), [SecretRule("own", "", secret)])
