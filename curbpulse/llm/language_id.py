"""Identify the language of texts from their words, backing off to character n-grams.

Implements the HeLI method (Jauhiainen et al., 2016). For a word seen in any language, the cost in
each language is its negative log frequency there. An out-of-vocabulary (OOV) word gets the mean
cost of its known n-grams at the largest size with a match, down to single letters. The language
with the lowest total cost is predicted.

The feature set grows with the corpus, so only frequent features are broadcast. This resolves most
words map-side. The remaining words, and the n-grams of OOV words, are joined with the rare features.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import (
    SpanHashes,
    group_sums,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from curbpulse.llm.texts import map_texts, quoted, sanitized_text
from curbpulse.operators.combine import join_skewed, union_all
from curbpulse.storage import ScratchTable, stored

UNDETERMINED = "und"
# Sentinel ``size`` that marks a feature as a whole word rather than an n-gram.
_WHOLE_WORD = 0
# Lower bound on the per-size total in the missing-feature penalty, to keep it high on small corpora.
_MIN_TOTAL = 500_000
_OTHER, _MARK, _LETTER = range(3)
_TEXT_COSTS_SCHEMA = (
    "n_words BIGINT, has_letter BOOLEAN, costs ARRAY<DOUBLE>, unsettled ARRAY<STRING>"
)
_NGRAM_COSTS_SCHEMA = (
    "size INT, n_known BIGINT, costs ARRAY<DOUBLE>, unsettled ARRAY<STRING>"
)

# Feature size -> (feature hashes, cost matrix with one row per hash and a trailing row of zeros).
CostTables = dict[int, tuple[pd.Index, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """Feature costs for each of the ``languages``.

    ``tables`` holds the frequent features. ``rare`` holds the rest, with columns ``size``,
    ``feature`` and ``costs``.
    """

    languages: list[str]
    tables: CostTables
    rare: DataFrame


def train_language_model(
    labelled_docs: DataFrame,
    max_gram: int = 5,
    min_frequency: float = 2e-6,
    max_cells: int = 20_000_000,
) -> LanguageModel:
    """Train a model from word and character n-gram counts per ``lang``.

    Words are lowercased runs of letters and marks; n-grams of size two or more include the spaces
    around the word. No features are pruned. Those with a relative frequency of at least
    ``min_frequency`` for their size in any language are broadcast, up to ``max_cells`` (features
    times languages); neither limit affects the results. Rows with a null ``lang`` or no words are
    ignored, and duplicate rows are counted each time.
    """
    words = F.explode(F.split(F.lower(sanitized_text()), r"[^\p{L}\p{M}]+"))
    tokens = labelled_docs.where("lang IS NOT NULL").select("lang", words.alias("word"))
    scratch = ScratchTable()
    word_counts = scratch.store(
        tokens.where("word != ''").groupBy("lang", "word").count()
    )
    features_by_size = F.array(F.array("word"), *map(_grams, range(1, max_gram + 1)))
    counts = scratch.store(
        word_counts.select(
            "lang", "count", F.posexplode(features_by_size).alias("size", "features")
        )
        .withColumn("feature", F.explode("features"))
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )
    totals = [{} for _ in range(max_gram + 1)]
    for lang, size, total in counts.groupBy("lang", "size").sum("count").collect():
        totals[size][lang] = total
    languages = sorted(
        totals[_WHOLE_WORD], key=lambda lang: (-totals[_WHOLE_WORD][lang], lang)
    )
    features = scratch.store(_compute_feature_costs(counts, totals, languages))
    is_frequent = _is_frequent(
        features, min_frequency, max_cells // max(len(languages), 1)
    )
    frequent, rare = (
        features.where(c).drop("frequency") for c in (is_frequent, ~is_frequent)
    )
    return LanguageModel(
        languages,
        _build_cost_tables(frequent.toArrow(), max_gram, len(languages)),
        rare,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its confidence (``score``) from ``text`` only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by most training words, then by language name. Rows are classified
    independently. Other columns pass through, unless an output column overwrites them. They are
    materialized as an intermediate result, so ``keep_text=False`` avoids a copy of the texts.
    """
    # Placeholder output columns ensure that the passthrough struct is never empty.
    docs = docs.drop("lang_pred", "score")
    docs = docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    passthrough = docs if keep_text else docs.drop("text")
    if not model.languages:
        return passthrough
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(model.tables)
    lower_text = F.lower(sanitized_text())
    docs = docs.select(
        F.struct(*map(quoted, passthrough.columns)).alias("others"), "text"
    )
    docs = map_texts(
        docs,
        lambda texts: _compute_text_costs(broadcast_tables.value, texts),
        _TEXT_COSTS_SCHEMA,
        lower_text,
    )
    docs = _with_row_id(docs.drop("text"))

    unresolved_words = _explode_unresolved(docs)
    rare_words = model.rare.where(F.col("size") == _WHOLE_WORD).drop("size")
    oov_words = (
        unresolved_words.drop("row")
        .distinct()
        .join(rare_words, "feature", "left")
        .where("costs IS NULL")
    )
    word_costs = union_all(
        [
            rare_words,
            _compute_backoff_costs(
                oov_words.select("feature"), model, broadcast_tables
            ),
        ]
    )
    costs_by_row = join_skewed(unresolved_words, word_costs, "feature").groupBy("row")
    docs = docs.join(costs_by_row.agg(_sum_costs(model).alias("more")), "row", "left")
    total_costs = F.coalesce(
        F.zip_with("costs", "more", lambda cost, extra_cost: cost + extra_cost), "costs"
    )
    docs = docs.withColumn("costs", total_costs).withColumn(
        "least", F.array_min("costs")
    )

    best_lang = F.get(
        F.lit(model.languages),
        F.array_position("costs", F.col("least")).cast("int") - 1,
    )
    # Words are strongly correlated, so divide cost differences by the square root of the word count.
    normalizer = F.expr(
        "aggregate(costs, 0D, (sum, c) -> sum + pow(10, (least - c) / sqrt(n_words)))"
    )
    predicted_row = (
        F.col("others")
        .withField("lang_pred", best_lang)
        .withField("score", 1 / normalizer)
    )
    row = F.when(F.col("has_letter"), predicted_row).otherwise(F.col("others"))
    return docs.select(F.inline(F.array(row)))


def _compute_feature_costs(
    counts: DataFrame, totals: list[dict], languages: list[str]
) -> DataFrame:
    """Compute ``costs`` and the maximum ``frequency`` in any language per ``size`` and ``feature``.

    A feature missing from a language is treated as 0.1 occurrences out of the largest total for
    that size, so it always costs more than a feature seen once.
    """

    def look_up_by_size(values: list[float]) -> Column:
        return F.lit(list(map(float, values)))[F.col("size")]

    frequencies = [
        F.max(F.when(F.col("lang") == lang, F.col("count")))
        / look_up_by_size([lang_totals.get(lang, 1) for lang_totals in totals])
        for lang in languages
    ]
    penalty = look_up_by_size(
        [
            1 + math.log10(max([_MIN_TOTAL, *lang_totals.values()]))
            for lang_totals in totals
        ]
    )
    costs = F.transform(
        "frequencies", lambda f: F.coalesce(-F.log10(f), penalty).cast("float")
    )
    max_frequency = F.array_max("frequencies")
    return (
        counts.groupBy("size", "feature")
        .agg(F.array(*frequencies).cast("ARRAY<DOUBLE>").alias("frequencies"))
        .select(
            "size", "feature", costs.alias("costs"), max_frequency.alias("frequency")
        )
    )


def _is_frequent(features: DataFrame, min_frequency: float, limit: int) -> Column:
    """Return a filter for at most ``limit`` features, in whole frequency buckets, highest first."""
    is_candidate = F.col("frequency") >= min_frequency
    bucket = F.floor(F.log2("frequency"))
    histogram = sorted(
        features.where(is_candidate).groupBy(bucket).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    excluded_buckets = (
        bucket_id
        for (bucket_id, _), count in zip(histogram, cumulative_counts)
        if count > limit
    )
    return is_candidate & (bucket > next(excluded_buckets, -math.inf))


def _compute_backoff_costs(
    oov_words: DataFrame, model: LanguageModel, broadcast_tables: Broadcast
) -> DataFrame:
    """Compute ``costs`` for the words in ``feature`` from their longest known n-grams, if any."""
    words = _with_row_id(
        map_texts(
            oov_words,
            lambda block: _compute_ngram_costs(broadcast_tables.value, block),
            _NGRAM_COSTS_SCHEMA,
            oov_words.feature,
        )
    )
    ngrams = _explode_unresolved(words).withColumns(
        {"size": F.length("feature"), "n_known": F.lit(1)}
    )
    partial_costs = [
        words.where("n_known > 0"),
        ngrams.join(model.rare, ["size", "feature"]),
    ]
    mean_costs = (
        union_all(df.select("row", "size", "n_known", "costs") for df in partial_costs)
        .groupBy("row", "size")
        .agg(F.sum("n_known").alias("n_known"), _sum_costs(model).alias("costs"))
        .groupBy("row")
        .agg(F.expr("max_by(transform(costs, cost -> cost / n_known), size) AS costs"))
    )
    return words.select("row", "feature").join(mean_costs, "row").drop("row")


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and materialize it so the ids are stable across task retries."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()))


def _explode_unresolved(df: DataFrame) -> DataFrame:
    return df.select("row", F.explode("unsettled").alias("feature"))


def _sum_costs(model: LanguageModel) -> Column:
    return F.array(*(F.sum(F.col("costs")[i]) for i in range(len(model.languages))))


def _compute_text_costs(tables: CostTables, block: pa.Array) -> dict:
    """Sum the costs of frequent words in each lowercased text and list the unresolved words."""
    texts = [text.decode() for text in block.to_pylist()]
    code_points = _to_code_points(" ".join(["", *texts, ""]))
    char_classes = _build_char_class_table().take(code_points)
    boundaries = np.flatnonzero(np.diff(char_classes == _OTHER)) + 1
    starts = boundaries[::2]
    ends = boundaries[1::2]
    offsets = lengths_to_offsets([len(t) + 1 for t in texts])
    n_words = np.diff(np.searchsorted(starts, offsets))
    costs, is_known = _look_up_costs(
        *tables[_WHOLE_WORD], SpanHashes(code_points).of(starts, ends)
    )
    starts, ends = starts[~is_known], ends[~is_known]
    n_unresolved = np.diff(np.searchsorted(starts, offsets))
    # Otherwise Arrow retains memory from earlier blocks for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    return {
        "n_words": n_words,
        "has_letter": np.maximum.reduceat(char_classes, offsets[:-1]) == _LETTER,
        "costs": _matrix_to_list_array(group_sums(costs, n_words)),
        "unsettled": to_list_array(
            _decode_spans(code_points, starts, ends), n_unresolved
        ),
    }


def _compute_ngram_costs(tables: CostTables, block: pa.Array) -> dict:
    """Sum the costs of each word's longest frequent n-grams.

    Also lists the unresolved n-grams of that size or larger.
    """
    words = [word.decode() for word in block.to_pylist()]
    code_points = _to_code_points(" ".join(["", *words, ""]))
    hashes = SpanHashes(code_points)
    space_offsets = lengths_to_offsets([len(word) + 1 for word in words])
    sizes = np.zeros(len(words), np.int32)
    n_known = np.zeros(len(words), np.int64)
    costs = np.zeros((len(words), tables[_WHOLE_WORD][1].shape[1]))
    pending = np.arange(len(words))
    unresolved_spans = [np.empty((3, 0), np.int64)]
    for size in range(max(tables), 0, -1):
        padding = size > 1
        word_starts = space_offsets[pending] + 1 - padding
        word_ends = space_offsets[pending + 1] + padding
        counts = np.maximum(word_ends - word_starts - size + 1, 0)
        ngram_starts = concat_ranges(word_starts, counts)
        ngram_costs, is_known = _look_up_costs(
            *tables[size], hashes.of(ngram_starts, ngram_starts + size)
        )
        sizes[pending], n_known[pending] = size, group_sums(is_known, counts)
        costs[pending] = group_sums(ngram_costs, counts)
        unresolved_spans.append(
            np.stack([np.repeat(pending, counts), ngram_starts, ngram_starts + size])[
                :, ~is_known
            ]
        )
        pending = pending[n_known[pending] == 0]
    word_indices, starts, ends = np.concatenate(unresolved_spans, axis=1)
    order = np.argsort(word_indices, kind="stable")
    n_unresolved = np.bincount(word_indices, minlength=len(words))
    unresolved = to_list_array(
        _decode_spans(code_points, starts[order], ends[order]), n_unresolved
    )
    return {
        "size": sizes,
        "n_known": n_known,
        "costs": _matrix_to_list_array(costs),
        "unsettled": unresolved,
    }


def _look_up_costs(
    hash_index: pd.Index, costs: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the costs for ``hashes`` and a mask of those found. Missing features cost zero."""
    row_indices = hash_index.get_indexer(hashes)
    return costs.take(row_indices, axis=0), row_indices >= 0


def _grams(size: int) -> Column:
    """Extract overlapping n-grams from ``word`` in linear time using a regex lookahead."""
    padding = F.lit(" " * (size > 1))
    return F.regexp_extract_all(
        F.concat(padding, "word", padding), F.lit(f"(?=(.{{{size}}})).")
    )


def _build_cost_tables(
    features: pa.Table, max_gram: int, n_languages: int
) -> CostTables:
    tables = {}
    for size in range(_WHOLE_WORD, max_gram + 1):
        subset = features.filter(pc.field("size") == size)
        feature_strings = subset["feature"].to_pylist()
        offsets = lengths_to_offsets(list(map(len, feature_strings)))
        span_hashes = SpanHashes(_to_code_points("".join(feature_strings)))
        hashes, row_indices = np.unique(
            span_hashes.of(offsets[:-1], offsets[1:]), return_index=True
        )
        costs = (
            pc.list_flatten(subset["costs"])
            .to_numpy()
            .reshape(len(subset), n_languages)
        )
        tables[size] = pd.Index(hashes), np.pad(costs[row_indices], ((0, 1), (0, 0)))
    return tables


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _decode_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Decode spans of code points into strings. Spans must not contain newlines."""
    lengths = ends - starts + 1
    lines = code_points.take(concat_ranges(starts, lengths), mode="clip")
    lines[np.cumsum(lengths) - 1] = ord("\n")
    return pc.split_pattern(
        pa.array([lines.tobytes().decode("utf-32-le")]), "\n"
    ).values[:-1]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_char_class_table() -> np.ndarray:
    char_classes = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array(
        [char_classes.get(category[0], _OTHER) for category in categories], np.uint8
    )
