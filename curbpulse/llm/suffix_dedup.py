"""Remove long substrings that also occur earlier in the corpus (Lee et al., 2022).

Duplicates are found with a sparse suffix array built by a distributed merge sort: tasks sort their
suffixes and shuffle them as front-coded runs, then a loser tree merges each bucket of runs. Hashes
are used only to filter and partition suffixes; removal is based on exact byte comparison.

1. Count the leading n-grams of the sampled suffixes in one pass. A suffix with a unique n-gram
   cannot match another and is skipped.
2. Sort and merge the remaining suffixes, bucketed by n-gram. The bucket count scales with the
   suffix count. Two sources of skew are handled first: exact duplicate texts are removed without
   sorting, and the windows around a hot n-gram are partitioned individually.
3. Remove the duplicate spans found by the merges from their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.suffix_sample import (
    DOCUMENT_KEYS,
    GRAM_SCHEMA,
    MAX_WINDOW,
    RUN_SCHEMA,
    SPAN_SCHEMA,
    SuffixSampler,
)
from curbpulse.llm.texts import ship_library
from curbpulse.operators.combine import join_skewed
from curbpulse.storage import materialize_with_metrics

_RESULT_SCHEMA = """
    doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start INT, end INT>>, kept_bytes BINARY"""
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_spans(
    docs: DataFrame,
    window_bytes: int = 100,
    gram_bytes: int = 32,
    bucket_size: int = 50_000,
) -> DataFrame:
    """Remove from each text all bytes covered by a window that has an earlier occurrence.

    A window is ``window_bytes`` UTF-8 bytes of one document. Occurrences are ordered by integer
    ``doc_id``, then by offset. Windows may overlap, and all are matched against the original input.
    ``gram_bytes`` and ``bucket_size`` (suffixes per merge) affect only performance.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, exclusive ends) and ``kept_bytes``,
    which may contain partial UTF-8 characters. Other columns are ignored. Null text is treated as
    empty. Duplicate rows count as one document and each gets the same result. Null ids sort last,
    and different texts with the same id are ordered by hash.
    """
    if not 1 <= gram_bytes <= window_bytes <= MAX_WINDOW:
        raise ValueError(f"1 <= gram_bytes <= window_bytes <= {MAX_WINDOW} must hold")
    ship_library(docs.sparkSession)
    sampler = SuffixSampler(window_bytes, gram_bytes)
    texts = _with_sort_keys(docs)
    first_occurrences = texts.groupBy(F.sha2("text", 256)).agg(
        F.min(F.struct(*DOCUMENT_KEYS)).alias("first")
    )
    unique_docs, metrics = materialize_with_metrics(
        first_occurrences.select("first.*").join(
            _find_shared_ngrams(texts, sampler, bucket_size), DOCUMENT_KEYS, "left"
        ),
        suffixes=F.sum("suffixes"),
    )
    n_buckets = (metrics["suffixes"] or 0) // bucket_size + 1
    spans = (
        texts.join(unique_docs.filter("suffixes > 0"), DOCUMENT_KEYS)
        .mapInArrow(partial(sampler.sorted_runs, buckets=n_buckets), RUN_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda runs: sampler.repeated_spans(runs), SPAN_SCHEMA)
        .select(*DOCUMENT_KEYS, F.array("start", "end").alias("span"))
    )
    # Every first occurrence gets a span list, so null after the left join marks an exact duplicate.
    spans_by_doc = (
        spans.unionByName(unique_docs.select(*DOCUMENT_KEYS), allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.collect_set("span").alias("spans"))
    )
    remove_spans = partial(_remove_spans, window_bytes=window_bytes)
    return texts.join(spans_by_doc, DOCUMENT_KEYS, "left").mapInArrow(
        remove_spans, _RESULT_SCHEMA
    )


def _with_sort_keys(docs: DataFrame) -> DataFrame:
    """Return each text as bytes with non-null sort keys. An odd ``variant`` encodes a null id."""
    return docs.selectExpr(
        f"coalesce(bigint(doc_id), {2**63 - 1}) AS place",
        "hash(text) & -2 | int(doc_id IS NULL) AS variant",
        "binary(coalesce(string(text), '')) AS text",
    )


def _find_shared_ngrams(
    texts: DataFrame, sampler: SuffixSampler, skew_threshold: int
) -> DataFrame:
    """Return per-document ``repeated`` and hot (``crowded``) n-grams and a suffix count bound."""
    ngram_counts = texts.mapInArrow(sampler.gram_counts, GRAM_SCHEMA)
    totals = (
        ngram_counts.groupBy("gram")
        .agg(F.sum("count").alias("total"))
        .filter("total > 1")
    )
    is_hot_key = F.col("total") > skew_threshold
    suffixes_per_occurrence = F.when(
        is_hot_key, sampler.window - sampler.gram + 1
    ).otherwise(1)
    return (
        join_skewed(ngram_counts, totals, "gram")
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.collect_set(F.when(~is_hot_key, F.col("gram"))).alias("repeated"),
            F.collect_set(F.when(is_hot_key, F.col("gram"))).alias("crowded"),
            F.sum(F.col("count") * suffixes_per_occurrence).alias("suffixes"),
        )
    )


def _remove_spans(
    batches: Iterable[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed_spans, kept_bytes = [], [], []
        for value, spans in zip(batch["text"], batch["spans"].to_pylist()):
            text = value.as_py()
            if spans is None:
                spans = [(0, len(text))] if len(text) >= window_bytes else []
            sizes.append(len(text))
            removed_spans.append(_merge_spans(spans))
            bounds = [
                0,
                *(offset for span in removed_spans[-1] for offset in span),
                len(text),
            ]
            kept_bytes.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        is_null_id = batch["variant"].to_numpy() % 2 == 1
        yield pa.record_batch(
            {
                "doc_id": pa.array(batch["place"].to_numpy(), mask=is_null_id),
                "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept_bytes": pa.array(kept_bytes, pa.binary()),
            }
        )


def _merge_spans(spans: list) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged
