"""Tests that winnowing finds exactly the word windows shared with the benchmark."""

from __future__ import annotations

import random
import re

import duckdb
import pytest

from curbpulse.llm.decontamination import drop_contaminated, find_contamination
from curbpulse.llm.queries import benchmark_overlap
from curbpulse.plans.expected import expected_sql
from tests.llm import corpus
from tests.support import to_multiset


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower_ascii(text))

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(window, len(item))
        windows = [
            item[start : start + size] for start in range(len(item) - size + 1) if item
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


def test_benchmark_overlap_matches_reference_sql(spark, tmp_path):
    words = corpus.prose(1, 30).split()
    items = [
        (2, " ".join(words)),
        (10, " ".join(words[5:])),
        (None, corpus.prose(909, 12)),
    ]
    items += [
        (100, "two, wörds"),
        (100, "one"),
        (101, None),
        (102, "?!"),
        (103, corpus.prose(906, 15)),
    ]
    rows = [
        (1000 + n, "Start -- " + ",\n".join(words[7 : 7 + n])) for n in (9, 10, 11, 23)
    ]
    data_dir = corpus.write_tables(
        tmp_path,
        documents=rows
        + corpus.edge_case_documents()
        + corpus.sample_rows("documents", "doc_id", "text"),
        benchmark=items * 2 + corpus.sample_rows("benchmark", "item_id", "text"),
    )
    result = benchmark_overlap(spark, data_dir).collect()
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert to_multiset(result) == to_multiset(
            conn.sql(expected_sql(benchmark_overlap)).fetchall()
        )
    by_id = {row.doc_id: row[1:] for row in result}
    assert by_id[1009] == (10, 0, 0, corpus.sha256(""), False)
    assert by_id[1010] == (11, 10, 2, corpus.sha256("10,2"), True)


@pytest.mark.parametrize("window, gram", [(10, 6), (7, 1), (6, 3), (5, 9)])
def test_contamination_matches_brute_force_for_any_ngram_size(spark, window, gram):
    rng = random.Random(window)

    def make_random_rows(count: int, sizes: range) -> list[tuple]:
        return [
            (n, " ".join(rng.choices("aBé", k=rng.choice(sizes)))) for n in range(count)
        ]

    rows = make_random_rows(150, range(60))
    items = make_random_rows(25, range(4, 30))
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows), "document", "n_words", "item_id"
    )
    benchmark = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, items, "benchmark"), "doc_id", "stretches"
    )
    result = sorted(
        map(tuple, find_contamination(docs, benchmark, window, gram).collect())
    )
    assert result == [
        (doc_id, *brute_force(text, items, window)) for doc_id, text in rows
    ]


def test_only_contaminated_rows_are_dropped(spark):
    item = corpus.prose(1, 12)
    clean_text = corpus.prose(2)
    clean_rows = [(1, clean_text), (None, clean_text), (2, None), (2, None)]
    rows = clean_rows + [(1, f"{clean_text} {item}"), (None, item), (None, item)]
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows), "document"
    )
    result = drop_contaminated(
        docs, corpus.make_dataframe(spark, [(1, item)], "benchmark")
    )
    assert result.columns == docs.columns
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(clean_rows)
    assert drop_contaminated(
        docs, corpus.make_dataframe(spark, [], "benchmark")
    ).count() == len(rows)
