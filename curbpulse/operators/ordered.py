"""Running aggregates and exact quantiles over groups that are too large for one task.

A plain window function sorts a whole group in one task. Here each group is split into blocks by
sort key range. Blocks are sorted independently, and only their totals are combined across the group.
The ordering column must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbpulse.operators.combine import join_null_safe, union_all
from curbpulse.storage import materialize_with_metrics

GROUP_SIZE = "group_size"
# Block levels covering all 64 bits, so no block exceeds 2 ** 17 rows, however sparse the ids.
BIGINT_BLOCK_BITS = (14, 17, 17)
# Upper bound on average rows per task, across all its blocks: about 200 MB of typed trips.
ROWS_PER_TASK = 1_500_000

_NUM_BUCKETS = 2**14
# A bucket is skewed if its row count exceeds twice the mean plus _SPARE_ROWS, or exceeds _MOST_ROWS.
_SPARE_ROWS, _MOST_ROWS = 2**10, 2**20

# Maps each column to the aggregate function that merges its values: sum, min or max.
Aggregations = Mapping[str, Callable[[str], Column]]


def merged(df: DataFrame, keys: Sequence[str], merges: Aggregations) -> DataFrame:
    """Group by ``keys`` and aggregate each column in ``merges``."""
    return df.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in merges.items())
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    merges: Aggregations,
    block_bits: Sequence[int] = BIGINT_BLOCK_BITS,
    in_ranges: bool = False,
) -> DataFrame:
    """Replace each column in ``merges`` with its aggregate over the group's preceding rows, or null.

    ``order`` is an integer column, unique within a group. A block spans ``2 ** block_bits[0]`` of
    its values. Additional entries recursively split the block totals into blocks if they do not fit
    in one. With multiple levels, rows are also counted and repartitioned if the session has too few
    shuffle partitions. In multi-level mode, ``in_ranges`` enables range partitioning, which gives
    each task adjacent blocks but requires Spark to sample the rows first.
    """
    if not block_bits:
        window = _cumulative_window(-1, keys, order)
        return df.withColumns(
            {name: agg_func(name).over(window) for name, agg_func in merges.items()}
        )
    block_col = f"{order}_block"
    blocked_df = df.withColumn(block_col, F.shiftright(order, block_bits[0]))
    if upper_bits := block_bits[1:]:
        # Materialize the totals: each level reads its input twice and would otherwise double the plan.
        totals, block_count, row_count = _materialize_totals(
            blocked_df, [*keys, block_col], merges
        )
        if block_count <= 2 ** upper_bits[0]:
            upper_bits = ()
    else:
        totals = merged(blocked_df, [*keys, block_col], merges)
        row_count = None
    # Seed each block with the aggregate of all preceding blocks. Its null sort key places it first.
    seeded_df = union_all(
        [blocked_df, aggregate_preceding(totals, keys, block_col, merges, upper_bits)]
    )
    if row_count:
        seeded_df = _repartition_for_window(
            seeded_df, [block_col, *keys], row_count, in_ranges
        )
    cumulative_df = aggregate_preceding(
        seeded_df, [block_col, *keys], order, merges, ()
    )
    return cumulative_df.filter(F.col(order).isNotNull()).drop(block_col)


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows of skewed groups, or ``None`` if there are none.

    Blocks cost several shuffles and do not help small groups, so the remaining rows should use a
    plain window. Rows are counted in a fixed number of hash buckets, so a small group that shares a
    bucket with a large one also matches the predicate.
    """
    bucket_sql = f"pmod(xxhash64({', '.join(keys)}), {_NUM_BUCKETS})"
    bucket_sizes = dict(df.groupBy(F.expr(bucket_sql)).count().collect())
    threshold = min(
        2 * sum(bucket_sizes.values()) // _NUM_BUCKETS + _SPARE_ROWS, _MOST_ROWS
    )
    skewed_buckets = [
        str(bucket_id) for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return (
        F.expr(f"{bucket_sql} IN ({', '.join(skewed_buckets)})")
        if skewed_buckets
        else None
    )


def get_values_at_positions(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    block: Column,
    positions: Mapping[str, Column],
) -> DataFrame:
    """Return each group's ``group_size`` and its values at the named positions in ascending order.

    ``counts`` has one row per group and distinct value, with its ``count``. ``block`` must be
    non-decreasing in ``value``. Positions are 1-based expressions over ``group_size``. Only blocks
    that contain a requested position are sorted.
    """
    blocked_df = counts.select(*keys, value, "count", block.alias("block"))
    offset = F.col("before_block")
    size = F.col("block_size")
    contains_position = [
        position.between(offset + 1, offset + size) for position in positions.values()
    ]
    target_blocks = (
        blocked_df.groupBy(*keys, "block")
        .agg(F.sum("count").alias("block_size"))
        .withColumn(
            "before_block",
            F.sum(size).over(_cumulative_window(0, keys, "block")) - size,
        )
        .withColumn(GROUP_SIZE, F.sum(size).over(Window.partitionBy(*keys)))
        .filter(F.array_contains(F.array(*contains_position), True))
    )
    value_aggs = [
        F.min(F.when(F.col("last_position") >= position, F.col(value))).alias(name)
        for name, position in positions.items()
    ]
    block_running_count = F.sum("count").over(
        _cumulative_window(0, [*keys, "block"], value)
    )
    return (
        join_null_safe(blocked_df, target_blocks, [*keys, "block"])
        .withColumn("last_position", offset + block_running_count)
        .groupBy(*keys, GROUP_SIZE)
        .agg(*value_aggs)
    )


def percentile_position(percent: int) -> Column:
    """Compute the nearest-rank position of a percentile using exact integer arithmetic."""
    return F.expr(f"({GROUP_SIZE} * {percent} + 99) DIV 100")


def _materialize_totals(
    df: DataFrame, keys: Sequence[str], merges: Aggregations
) -> tuple[DataFrame, int, int]:
    """Materialize the result of ``merged`` and return it with its output and input row counts."""
    aggregated_df = merged(
        df.withColumn("row_count", F.lit(1)), keys, {**merges, "row_count": F.sum}
    )
    totals, metrics = materialize_with_metrics(
        aggregated_df,
        block_count=F.count("*"),
        row_count=F.zeroifnull(F.sum("row_count")),
    )
    return totals.drop("row_count"), metrics["block_count"], metrics["row_count"]


def _repartition_for_window(
    df: DataFrame, keys: Sequence[str], row_count: int, in_ranges: bool
) -> DataFrame:
    """Repartition as needed, since AQE coalesces small window partitions but never splits large ones."""
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(*keys) if in_ranges else df
    return (
        df.repartitionByRange(num_partitions, *keys)
        if in_ranges
        else df.repartition(num_partitions, *keys)
    )


def _cumulative_window(last: int, keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, last)
    )
