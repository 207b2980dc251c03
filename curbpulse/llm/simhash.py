"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from curbpulse.llm.anchors import find_near_duplicate_edges
from curbpulse.llm.linking import find_connected_components
from curbpulse.llm.texts import document_key, map_texts, quoted, unique_name
from curbpulse.operators.combine import salt_column
from curbpulse.storage import stored

_SEED = 42
# Largest batch that cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``: the bits that are set in over half the XXH64 hashes of the shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count every time.
    Text shorter than ``shingle_words`` words is one shingle. Null or blank text has fingerprint 0.
    """
    return map_texts(
        docs, partial(_compute_fingerprints, size=shingle_words), "fingerprint BIGINT"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Blank texts are grouped like any others. Duplicate rows get the same result.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    salted_df = _with_groups(fingerprints, max_distance).select(
        "*", salt_column("doc_id")
    )
    # Salt the aggregation to avoid skew: no single task gets all the rows of a large group.
    partial_mins = salted_df.groupBy("group", "salt").agg(
        F.min("doc_id").alias("component_id")
    )
    component_ids = partial_mins.withColumn(
        "component_id", F.min("component_id").over(Window.partitionBy("group"))
    )
    # Most groups are singletons, so the component id table is too large to broadcast.
    labelled_df = salted_df.join(component_ids.hint("merge"), ["group", "salt"])
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each group, preserving all columns.

    Null ids sort last. Ties on id are broken deterministically by row content.
    """
    key_col = unique_name("key")
    row_num_col = unique_name("copy")
    keyed_df = docs.withColumn(key_col, F.struct(F.isnull("doc_id"), document_key()))
    fingerprints = with_fingerprints(
        keyed_df.select(key_col, "text"), shingle_words
    ).drop("text")
    min_keys = (
        _with_groups(fingerprints, max_distance)
        .groupBy("group")
        .agg(F.min(key_col).alias(key_col))
    )
    tiebreaker = F.struct(*map(quoted, docs.drop("text").columns)).cast("string")
    return (
        keyed_df.withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(row_num_col) == 1)
        .join(min_keys.select(key_col), key_col)
        .drop(key_col, row_num_col)
    )


def _with_groups(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the component's smallest fingerprint, searching only distinct fingerprints."""
    df = stored(df)
    edges = find_near_duplicate_edges(df.select("fingerprint").distinct(), max_distance)
    components = find_connected_components(edges)
    labelled_df = df.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return labelled_df.withColumn("group", F.coalesce("group", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, size: int) -> dict[str, np.ndarray]:
    bits = np.array(
        [_majority_bits(text.lower().split(), size) for text in texts.to_pylist()]
    )
    return {"fingerprint": np.packbits(bits, axis=1).view(np.int64).ravel()}


def _majority_bits(words: list[bytes], size: int) -> np.ndarray:
    shifted = [words[shift:] for shift in range(min(size, len(words)))]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = len(shifted[-1]) if shifted else 0
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > n_shingles
