"""Tests that each stage handles its target defects and every query accepts empty tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from curbpulse.llm import queries
from curbpulse.llm.preferences import format_preferences
from curbpulse.storage import stored
from tests.llm import corpus
from tests.support import to_multiset
from tests.tables import get_sample_dir

QUERIES = [
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.secret_spans,
    queries.repeated_span_removal,
    queries.url_verdicts,
    queries.language_predictions,
    queries.token_round_trip,
    queries.language_model_scores,
    queries.benchmark_overlap,
    corpus_pipeline.run,
]


def test_each_stage_takes_effect(spark, tmp_path):
    benchmark_text = corpus.prose(0, 20)
    # The password is a fake test value.
    texts = {
        1: corpus.prose(1, 3000) + "\nHome | News | Contact",
        2: "Too short.",
        3: corpus.prose(3).replace(" ", " | "),
        4: corpus.prose(1, 3000),
        5: corpus.prose(1, 3000) + " More.",
        6: f"{corpus.prose(6)}\n{benchmark_text}",
        7: corpus.prose(7) + " password=made-up-for-a-test and so on.",
        8: corpus.prose(8),
    }
    data_dir = corpus.write_tables(
        tmp_path, documents=texts.items(), benchmark=[(1, benchmark_text)]
    )
    docs = corpus.make_dataframe(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        doc_ids_by_stage.append(sorted(row.doc_id for row in rows))
    assert doc_ids_by_stage == [[1, 4, 5, 6, 7, 8], [1, 6, 7, 8], [1, 7, 8], [1, 7, 8]]

    decode = Tokenizer.from_file(queries.get_tokenizer_path()).decode
    assert {
        r.doc_id: decode(r.token_ids)
        for r in corpus_pipeline.run(spark, data_dir).collect()
    } == {
        1: texts[4],
        7: corpus.prose(7) + " password=[REDACTED] and so on.",
        8: texts[8],
    }


@pytest.mark.parametrize("place, n_rows", [(0, 8), (1, 12), (2, 16), (3, 16), (4, 16)])
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, place, n_rows
):
    extra_columns = ["kept", "row", "fingerprint", "document", "secrets", "token_ids"]
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, corpus.edge_case_documents()), *extra_columns
    )
    data_dir = corpus.write_tables(
        tmp_path, benchmark=[(None, None), (1, "in no document")]
    )
    result = corpus_pipeline.STAGES[place][1](spark, docs, data_dir).toArrow()
    assert len(result) == n_rows
    if place < len(corpus_pipeline.STAGES) - 1:
        assert result.column_names == docs.columns
        assert to_multiset(result.select(extra_columns)) == {
            tuple(extra_columns): n_rows
        }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, corpus.write_tables(tmp_path)).collect() == []


def test_plans_use_python_and_shuffles_only_where_needed(spark):
    def get_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    data_dir = get_sample_dir("sf0.001")
    turns_df = queries.read_table(spark, data_dir, "conversations")
    quality_df = queries.quality_verdicts(spark, data_dir)
    urls_df = queries.url_verdicts(spark, data_dir)
    for df in (quality_df, urls_df, format_preferences(turns_df, turns_df)):
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", get_plan(df))
    for df in (
        quality_df,
        queries.secret_spans(spark, data_dir),
        queries.token_round_trip(spark, data_dir),
    ):
        assert "Exchange" not in get_plan(df) and get_plan(df).count("EvalPython") <= 1
        assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_plan(df)
