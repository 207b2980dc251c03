"""Link 64-bit fingerprints by Hamming distance using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code: every value is within the covering radius of an
anchor, called its *home* anchor. If two values are within ``t`` bits, each is within the radius
plus ``t`` of the other's home anchor. Each value is therefore replicated to all anchors within that
distance, and compared only with the values that have that home anchor.

A single code over all 64 bits would need over 10,000 replicas per value at distance 3. However, two
fingerprints within ``d`` bits differ by at most ``d // 2`` bits in one of their halves, so each
half has its own anchors: the Hamming(31, 26) code with a free last bit and covering radius 1. This
needs 34 replicas at distance 3, and two unrelated fingerprints are compared with a probability of
one in four million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)
from curbpulse.llm.linking import union_roots
from curbpulse.llm.texts import ship_library
from curbpulse.operators.combine import join_skewed

COVERING_RADIUS = 1
HALF_BITS = 32
# The code's five parity checks: check ``c`` covers bit ``b`` if ``b + 1`` has bit ``c`` set.
_PARITY_CHECK_MASKS = [
    sum(1 << bit for bit in range(31) if (bit + 1) >> check & 1) for check in range(5)
]
_PAIR_BATCH_SIZE = 1_000_000


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return ``source``/``target`` edges connecting all fingerprints within ``max_distance`` bits.

    The ``fingerprint`` column must be unique. Each anchor emits a spanning forest of its matching
    pairs, so its edges never outnumber its replicas. An anchor with more than ``tile_size``
    replicas is split into tiles, and each pair of tiles is compared in its own bucket (``cell``).
    """
    ship_library(fingerprints.sparkSession)
    replicas = replicate_to_anchors(fingerprints, max_distance)
    shared_anchors = (
        replicas.groupBy("anchor")
        .agg(F.count("*").alias("copies"), F.bool_or("is_home").alias("is_inhabited"))
        .filter("is_inhabited AND copies > 1")
        .select("anchor", F.ceil(F.col("copies") / tile_size).alias("tiles"))
    )
    tile_pair = F.sort_array(
        F.array(F.pmod(F.xxhash64("fingerprint"), "tiles"), "other_tile")
    )
    # Hint a sort-merge join: Spark estimates the replicas at input size and would broadcast them.
    return (
        join_skewed(replicas.hint("merge"), shared_anchors, "anchor")
        .withColumn("other_tile", F.expr("explode(sequence(0, tiles - 1))"))
        .select(F.xxhash64("anchor", tile_pair).alias("cell"), "is_home", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_link_buckets, max_distance=max_distance),
            "source BIGINT, target BIGINT",
        )
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a row per ``fingerprint`` and ``anchor`` in range of either half, with ``is_home``."""
    halves = fingerprints.selectExpr(
        "fingerprint",
        f"""posexplode(array(
            fingerprint & {2**HALF_BITS - 1}, shiftrightunsigned(fingerprint, {HALF_BITS})
        )) AS (side, half)""",
    )
    masks_by_syndrome = _build_flip_masks(COVERING_RADIUS + max_distance // 2)
    flip_masks = F.from_json(F.lit(str(masks_by_syndrome)), "ARRAY<ARRAY<BIGINT>>")[
        _syndrome("half")
    ]
    return halves.withColumn("step", F.explode(flip_masks)).selectExpr(
        "fingerprint",
        "(half ^ step) * 2 + side AS anchor",
        f"bit_count(step) <= {COVERING_RADIUS} AND step < {2 ** (HALF_BITS - 1)} AS is_home",
    )


def _syndrome(column: str) -> Column:
    parity_terms = [
        f"bit_count({column} & {mask}) % 2 * {1 << n}"
        for n, mask in enumerate(_PARITY_CHECK_MASKS)
    ]
    return F.expr(" + ".join(parity_terms))


def _build_flip_masks(max_flips: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of at most ``max_flips`` bits that yield a codeword."""
    masks_by_syndrome = [[] for _ in range(2 ** len(_PARITY_CHECK_MASKS))]
    for n_flips in range(max_flips + 1):
        for bits in combinations(range(HALF_BITS), n_flips):
            flip_mask = sum(1 << bit for bit in bits)
            syndrome = sum(
                (flip_mask & mask).bit_count() % 2 << n
                for n, mask in enumerate(_PARITY_CHECK_MASKS)
            )
            masks_by_syndrome[syndrome].append(flip_mask)
    return masks_by_syndrome


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's edges, buffering a batch's last bucket as it may continue in the next."""
    buffered = []
    for batch in batches:
        replicas = pa.concat_batches([*buffered, batch])
        bucket_ids = replicas["cell"].to_numpy()
        last_bucket_start = int(np.searchsorted(bucket_ids, bucket_ids[-1]))
        buffered = [replicas[last_bucket_start:]]
        yield _find_spanning_edges(replicas[:last_bucket_start], max_distance)
    for replicas in buffered:
        yield _find_spanning_edges(replicas, max_distance)


def _find_spanning_edges(replicas: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest by comparing each ``is_home`` replica with the rest of its bucket."""
    fingerprints = replicas["fingerprint"].to_numpy()
    bucket_index = np.cumsum(run_start_mask(replicas["cell"].to_numpy())) - 1
    bucket_sizes = np.bincount(bucket_index)
    home_rows = np.flatnonzero(replicas["is_home"].to_numpy(zero_copy_only=False))
    starts = lengths_to_offsets(bucket_sizes)[bucket_index[home_rows]]
    sizes = bucket_sizes[bucket_index[home_rows]]
    roots = np.arange(len(fingerprints))
    for chunk in slice_by_size(sizes, _PAIR_BATCH_SIZE):
        left = np.repeat(home_rows[chunk], sizes[chunk])
        right = concat_ranges(starts[chunk], sizes[chunk])
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = union_roots(roots, left[is_match], right[is_match])
    is_linked = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"source": fingerprints[is_linked], "target": fingerprints[roots][is_linked]}
    )
