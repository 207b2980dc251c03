"""Find benchmark text in a corpus by winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is the smallest hash among its k-grams. Neighbouring windows
mostly share it, so a text has far fewer fingerprints than windows; but equal windows always have
the same one, so no shared span of a window's length is missed. Documents and benchmark items are
joined on fingerprints. Each hit is then extended to the windows around it, which are compared as
text, so no result rests on a hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import (
    SpanHashes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sliding_window_argmin,
)
from curbpulse.llm.texts import document_key, map_texts, unique_name
from curbpulse.operators.combine import join_skewed
from curbpulse.storage import stored, materialize_with_metrics

# Words are runs of ASCII letters, digits and all characters beyond ASCII. The rest become spaces.
_NORMALIZATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
# A fingerprint, and the words of the consecutive windows that have it, from word ``start`` on.
_SCHEMA = """
    n_words BIGINT,
    stretches ARRAY<STRUCT<fingerprint BIGINT, window_words INT, start INT, words STRING>>"""
# The size of the broadcast filter: 8 MB, whatever the benchmark. A fuller one only passes more.
_BLOOM_SLOTS = 2**20
# The parts of a fingerprint that choose its bits within its slot.
_BLOOM_SHIFTS = (20, 26, 32)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """For every row, the words that lie in a window of some ``benchmark`` item.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter one; case
    (of A-Z) and ASCII punctuation do not matter. ``gram_words`` affects only the cost.

    The result has ``doc_id``, ``n_words``, ``hit_words`` (places, from 0) and ``item_ids`` (sorted
    and distinct); other columns are ignored. A null text has no words, and an item without words
    hits nothing. An item with a null id hits words but is not listed. Repeated rows each get the
    result, and rows with null or repeated ids are judged by their own text.
    """
    scanned, hits = _find_matches(docs, benchmark, window_words, gram_words)
    return scanned.join(hits, "document", "left").select(
        "document.doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing, with all their columns."""
    _, hits = _find_matches(docs, benchmark, window_words, gram_words)
    key = unique_name("document")
    # Stored, the list has a known size: if it is short, no text is shuffled.
    contaminated = stored(hits.select(F.col("document").alias(key)))
    return (
        docs.withColumn(key, document_key())
        .join(contaminated, key, "left_anti")
        .drop(key)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """The scanned documents, and the ``hit_words`` and ``item_ids`` of those that have any."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    items, found = materialize_with_metrics(
        _winnow_benchmark(benchmark, window_words, gram_words),
        sizes=F.collect_set("window_words"),
    )
    scanned = stored(_scan(docs, items, found["sizes"] or [window_words], gram_words))
    stretches = scanned.select("document", F.inline("stretches"))
    shared = stretches.join(items, "fingerprint", "left_semi")
    item_windows = _expand_to_windows(items).select("window", "item_id").distinct()
    hits = (
        join_skewed(_expand_to_windows(shared), item_windows, "window")
        .groupBy("document")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("places")))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return scanned, hits


def _winnow_benchmark(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def winnow(texts: pa.Array) -> dict:
        words = _WordBlock(texts)
        sizes = np.minimum(words.counts, window_words)
        parts = [
            words.winnow(n, gram_words, sizes == n) for n in range(1, window_words + 1)
        ]
        return words.columns(np.concatenate(parts))

    winnowed = map_texts(benchmark.select("item_id", "text"), winnow, _SCHEMA)
    return winnowed.select("item_id", F.inline("stretches"))


def _scan(
    docs: DataFrame, items: DataFrame, sizes: Sequence[int], gram_words: int
) -> DataFrame:
    """Winnow the documents. Fingerprints that surely are in no item never leave their task."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def winnow(texts: pa.Array) -> dict:
        words = _WordBlock(texts)
        found = np.concatenate([words.winnow(size, gram_words) for size in sizes])
        fingerprints = found[:, 0]
        bits = np.bitwise_or.reduce(
            [1 << (fingerprints >> by & 63) for by in _BLOOM_SHIFTS]
        )
        return words.columns(
            found[bloom_filter.value[fingerprints % _BLOOM_SLOTS] & bits == bits]
        )

    keyed = docs.select(document_key().alias("document"), "text")
    return map_texts(keyed, winnow, _SCHEMA).drop("text")


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    bits = " | ".join(f"1L << int(fingerprint >> {by} & 63)" for by in _BLOOM_SHIFTS)
    slots = items.groupBy(F.pmod("fingerprint", _BLOOM_SLOTS)).agg(
        F.bit_or(F.expr(bits))
    )
    places, values = (column.to_numpy() for column in slots.toArrow().columns)
    bloom_filter = np.zeros(_BLOOM_SLOTS, np.int64)
    bloom_filter[places] = values
    return bloom_filter


def _expand_to_windows(stretches: DataFrame) -> DataFrame:
    """One row per window around a fingerprint: its text as ``window``, and its ``places``."""
    return (
        stretches.withColumn("words", F.split("words", " +"))
        .withColumn("shift", F.expr("explode(sequence(0, size(words) - window_words))"))
        .withColumn(
            "window", F.expr("array_join(slice(words, shift + 1, window_words), ' ')")
        )
        .withColumn(
            "places",
            F.expr("sequence(start + shift, start + shift + window_words - 1)"),
        )
    )


class _WordBlock:
    """The words of a block of texts, numbered through."""

    def __init__(self, block: pa.Array) -> None:
        texts = block.to_pylist()
        self._plain = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
        values = np.frombuffer(self._plain, np.uint8)
        edges = np.flatnonzero(np.diff(values == 0x20)) + 1
        self._starts, self._ends = edges[::2], edges[1::2]
        self._firsts = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self._grams = SpanHashes(SpanHashes(values).of(self._starts, self._ends))
        self.counts = np.diff(self._firsts)

    def winnow(
        self, size: int, gram_words: int, is_wanted: np.ndarray | bool = True
    ) -> np.ndarray:
        """Rows of fingerprint, ``size``, first word and last word, for windows of that size."""
        gram_words = min(gram_words, size)
        hashes = self._grams.rolling(gram_words)
        windows = concat_ranges(
            self._firsts[:-1], np.maximum(self.counts - size + 1, 0) * is_wanted
        )
        chosen = sliding_window_argmin(hashes, size - gram_words + 1)[windows]
        is_first = run_start_mask(chosen)
        firsts = windows[is_first]
        lasts = windows[np.roll(is_first, -1)] + size - 1
        fingerprints = hashes[chosen[is_first]].view(np.int64)
        return np.column_stack(
            [fingerprints, np.full_like(firsts, size), firsts, lasts]
        )

    def columns(self, found: np.ndarray) -> dict:
        fingerprints, sizes, firsts, lasts = found[
            np.argsort(found[:, 2], kind="stable")
        ].T
        texts = np.searchsorted(self._firsts, firsts, "right") - 1
        words = [
            self._plain[a:b] for a, b in zip(self._starts[firsts], self._ends[lasts])
        ]
        stretches = pa.StructArray.from_arrays(
            [
                fingerprints,
                sizes,
                firsts - self._firsts[texts],
                pa.array(words, pa.string()),
            ],
            ["fingerprint", "window_words", "start", "words"],
        )
        per_text = np.bincount(texts, minlength=len(self.counts))
        return {"n_words": self.counts, "stretches": to_list_array(stretches, per_text)}
