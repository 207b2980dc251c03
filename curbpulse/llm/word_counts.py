"""Count the words in a corpus and score texts with a unigram model using add-one smoothing.

The vocabulary grows with the corpus, so it is never collected to the driver. Only frequent words are
broadcast. This lets most tokens be scored map-side and removes hot keys from the join between the
remaining rare words and their counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import group_sums, to_list_array
from curbpulse.llm.texts import ship_library, text_blocks, sanitized_text
from curbpulse.storage import materialize_with_metrics

# Larger blocks have more repeated words, which makes dictionary encoding more effective.
BLOCK_BYTES = 12_000_000
BASE_SCORES_SCHEMA = (
    "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, rare_words ARRAY<STRING>"
)
_SHORT_BYTES = 64


class TokenizedWords:
    """Dictionary-encoded words from a block of texts, split on ASCII whitespace with A-Z lowercased.

    ``numbers`` holds each word's index in ``distinct``, and ``counts`` the number of words per text.
    """

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.view(pa.string())))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.values.dictionary_encode()
        self.distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.counts = np.diff(words.offsets.to_numpy())
        # Otherwise Arrow retains this memory (several times the input size) until the worker exits.
        del trimmed, words
        pa.default_memory_pool().release_unused()


class UnigramModel:
    """A unigram model built from word counts. Every text, even a null one, has an end-of-text token.

    A token with count ``c`` has probability ``(c + 1) / (n_tokens + distinct tokens + 1)``. At most
    ``max_frequent`` short words are broadcast; this limit does not affect the scores.
    """

    def __init__(self, docs: DataFrame, max_frequent: int = 500_000) -> None:
        ship_library(docs.sparkSession)
        partial = docs.select(sanitized_text()).mapInArrow(
            _partial_counts, "word STRING, count BIGINT"
        )
        counts, metrics = materialize_with_metrics(
            partial.groupBy("word").agg(F.sum("count").alias("count")),
            n_ends=F.expr("zeroifnull(sum(IF(word = '', count, 0)))"),
        )
        # Safe to collect: distinct counts sum to at most n_tokens, so there are O(sqrt(n_tokens)) rows.
        count_histogram = sorted(
            counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        cumulative_words = accumulate(n_words for _, n_words in count_histogram)
        rare_counts = (
            count
            for (count, _), n in zip(count_histogram, cumulative_words)
            if n > max_frequent
        )
        is_frequent = F.expr(
            f"count > {next(rare_counts, 0)} AND octet_length(word) <= {_SHORT_BYTES}"
        )

        self.n_tokens = sum(count * n_words for count, n_words in count_histogram)
        self._size = self.n_tokens + sum(n_words for _, n_words in count_histogram) + 1
        self._n_ends = metrics["n_ends"]
        self._frequent = counts.filter(is_frequent)
        self._rare = counts.filter(~is_frequent)

    def frequent_words(self) -> pa.Table:
        """Collect the ``word`` and ``count`` of up to ``max_frequent`` short, frequent words."""
        return self._frequent.filter("word != ''").toArrow()

    def first_scorer(self) -> Callable[[TokenizedWords, pa.ChunkedArray], dict]:
        """Build an executor-side scorer that treats ``rare_words`` as out of vocabulary.

        The scorer takes each distinct word's count (null unless it is a frequent word) and returns
        the columns in ``BASE_SCORES_SCHEMA``.
        """
        n_ends = self._n_ends
        log_denominator = math.log10(self._size)

        def score(words: TokenizedWords, counts: pa.ChunkedArray) -> dict:
            log_counts = np.log10(counts.fill_null(0).to_numpy() + 1).take(
                words.numbers
            )
            n_frequent = group_sums(log_counts > 0, words.counts)
            n_tokens = words.counts + 1
            log_count_sums = group_sums(log_counts, words.counts) + math.log10(
                n_ends + 1
            )
            rare_words = words.distinct.take(words.numbers[log_counts == 0])
            return {
                "n_tokens": n_tokens,
                "n_known": n_frequent + (n_ends > 0),
                "base_score": log_count_sums - n_tokens * log_denominator,
                "rare_words": to_list_array(rare_words, words.counts - n_frequent),
            }

        return score

    def rare_gains(self, scored: DataFrame) -> DataFrame:
        """Compute the rare-word contributions to ``n_known`` and ``base_score`` for each ``row``."""
        return (
            scored.select("row", F.explode("rare_words").alias("word"))
            .join(self._rare, "word")
            .groupBy("row")
            .agg(
                F.expr("count(*) AS rare_known"),
                F.expr("sum(log10(count + 1)) AS rare_gain"),
            )
        )


def _partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, using the empty string as the end-of-text token."""
    for batch in batches:
        for texts in text_blocks(batch.column(0), BLOCK_BYTES):
            words = TokenizedWords(texts)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.numbers)}
            )
        yield pa.record_batch({"word": [""], "count": [len(batch)]})
