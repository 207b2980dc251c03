"""Tests that sparse suffix sorting removes the same spans as a brute-force scan of all windows."""

from __future__ import annotations

import os
import random
import re

import pytest

from curbpulse.llm.queries import repeated_span_removal
from curbpulse.llm.suffix_dedup import remove_repeated_spans
from curbpulse.llm.suffix_runs import merge_runs
from tests.llm import corpus
from tests.support import to_multiset


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, size in bytes, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = doc_id, len(data), spans, kept_bytes
    return [results[row] for row in rows]


def test_span_removal_matches_brute_force(spark, tmp_path):
    passage = corpus.prose(0, 60)
    long_text = corpus.prose(906, 70_000)
    rows = [
        (n, f"{corpus.prose(n, 30)}{passage[: n - 1000]}{n}") for n in range(1060, 1120)
    ]
    rows += [
        (2000, long_text[::-1] + long_text[150_000:]),
        (2001, "short"),
        (2002, "short"),
    ]
    rows += [
        (None, passage),
        (2003, "ab" * 49 + "a"),
        (2004, "ab" * 51),
        (2005, passage),
    ]
    rows += corpus.edge_case_documents() + corpus.sample_rows(
        "documents", "doc_id", "text"
    )
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), corpus.sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in brute_force(rows, 100)
    ]
    data_dir = corpus.write_tables(tmp_path, documents=rows)
    assert to_multiset(repeated_span_removal(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    "window, gram, bucket_size",
    [(16, 4, 50_000), (16, 9, 300), (16, 5, 600), (14, 14, 2000), (1, 1, 50)],
)
def test_removed_spans_are_independent_of_ngram_and_bucket_size(
    spark, window, gram, bucket_size
):
    rng = random.Random(gram)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randrange(200)))) for n in range(200)]
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows + rows[:20]), "place", "variant", "spans"
    )
    result = remove_repeated_spans(docs, window, gram, bucket_size).collect()
    actual = [
        (n, size, tuple(map(tuple, spans)), bytes(kept_bytes))
        for n, size, spans, kept_bytes in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows + rows[:20], window))


def test_deduplicates_passage_across_texts_with_same_doc_id(spark):
    docs = corpus.make_dataframe(
        spark, [(1, "A" + corpus.prose(0)), (1, "B" + corpus.prose(0))]
    )
    assert to_multiset(remove_repeated_spans(docs).selectExpr("size(removed)")) == {
        (0,): 1,
        (1,): 1,
    }


@pytest.mark.parametrize("n_runs", [1, 2, 3, 8, 13])
def test_loser_tree_merges_front_coded_runs(n_runs):
    def compute_lcp_lengths(strings: list[bytes]) -> list[int]:
        return [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
        ]

    rng, strings, lcp_lengths, run_offsets = random.Random(n_runs), [], [], [0]
    for _ in range(n_runs):
        sizes = rng.choices(range(9), k=rng.choice([0, 1, 40, 90]))
        run = sorted(bytes(rng.choices(b"\0a\xff", k=size)) for size in sizes)
        strings += run
        lcp_lengths += compute_lcp_lengths(run)
        run_offsets.append(len(strings))
    order, merged_lcp_lengths = merge_runs(
        lcp_lengths, [s[n:] for s, n in zip(strings, lcp_lengths)], run_offsets
    )
    assert [strings[index] for index in order] == sorted(strings)
    assert merged_lcp_lengths.tolist() == compute_lcp_lengths(sorted(strings))
