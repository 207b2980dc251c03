"""Tests for line-level quality rules, document filtering and the underlying metrics."""

from __future__ import annotations

from collections import Counter

import pytest

from curbpulse.llm.quality import QualityRules, clean_documents, filter_clean_documents
from curbpulse.llm.queries import quality_verdicts
from tests.llm import corpus
from tests.support import to_multiset
from tests.tables import get_sample_dir

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LINE_CASES = {
    "Home | News | About us | Contact.": "navigation",
    "Home page|About us|Our shop|Need some help?": "navigation",
    "Home page| About us |Need some help?": "navigation",
    "The value |x| is never below zero for any number.": None,
    "Shop » Garden tools » Spades": "navigation",
    "This site USES COOKIES to count its visitors.": "boilerplate",
    corpus.prose(1).split("\n")[0]: "boilerplate",
    "A heading without a full stop": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
    "Either a | b or, as the older books would have written it, b | a is true here.": None,
    "A sentence. And one that breaks": None,
    "短い文です。": None,
    " \r": None,
}


def reference_quality_metrics(text: str | None) -> tuple:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rows = corpus.edge_case_documents() + corpus.sample_rows(
        "documents", "doc_id", "text"
    )
    rows += enumerate(
        ["a a a", "a a a a", "a b c a b c\n\n\nx\nx\nx \nx", "again\n" * 40_000], 2000
    )
    rows += [(n, corpus.prose(n, n)) for n in (49, 50)]
    result = quality_verdicts(
        spark, corpus.write_tables(tmp_path, documents=rows)
    ).toArrow()
    assert to_multiset(result.select(METRIC_COLUMNS)) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())


def test_lines_are_flagged_by_expected_rule(spark):
    body = corpus.prose(1, 300)
    docs = corpus.make_dataframe(
        spark, enumerate(f"{body}\n{line}" for line in LINE_CASES)
    )
    for row, (line, expected_rule) in zip(
        sorted(clean_documents(docs).collect()), LINE_CASES.items()
    ):
        violated_rules = {
            rule for rule in LINE_CASES.values() if rule and row[f"n_{rule}_lines"]
        }
        assert violated_rules == {expected_rule} - {None}, line
        assert row.clean_text == (body if expected_rule else row.text)
        assert (row.lost_chars, row.kept) == (len(line) if expected_rule else 0, True)


@pytest.mark.parametrize("extra, kept", [(0, True), (1, False)])
def test_max_lost_percent_threshold_is_inclusive(spark, extra, kept):
    body = corpus.prose(2)
    docs = corpus.make_dataframe(
        spark, [(1, body + "\n" + "x" * (len(body) + 1 + extra))]
    )
    assert clean_documents(docs, QualityRules(max_lost_percent=50)).first().kept is kept


def test_labeled_documents_are_classified_correctly(spark):
    kept_by_id = dict(
        quality_verdicts(spark, get_sample_dir("sf0.01"))
        .select("doc_id", "kept")
        .collect()
    )
    labels = corpus.sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    texts = dict(corpus.sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    is_correct = [
        kept_by_id[n] == bool(label)
        for n, label in labels
        if len(corpus.split_words(texts[n])) >= 50
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_extra_columns_pass_through_despite_name_conflicts(spark):
    rows = [(1, corpus.prose(1) + "\nMenu"), (2, None), *[(None, corpus.prose(3))] * 2]
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows), "kept", "row", "clean_text"
    )
    filtered_df = filter_clean_documents(docs)
    assert filtered_df.columns == docs.columns
    expected = [(1, corpus.prose(1), "kept"), *[(None, corpus.prose(3), "kept")] * 2]
    assert to_multiset(filtered_df.select("doc_id", "text", "kept")) == to_multiset(
        expected
    )
    assert to_multiset(clean_documents(docs).select("row", "kept")) == {
        ("row", True): 3,
        ("row", False): 1,
    }
