"""Combine DataFrames with feed unions and skew-aware joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import Feed

_NUM_SALTS = 2048
# A Bloom filter holds at most 2 ** 20 64-bit words (8 MB).
_FILTER_WORD_BITS = 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_feed(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select(F.lit(feed.name).alias("feed"), "*")


def union_feeds(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union all feeds, adding the feed name as the first column."""
    return union_all(with_feed(df, feed) for feed, df in dfs_by_feed.items())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality.

    This adds no null filters, so two sides derived from the same shuffle can still reuse it.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_skewed(
    df: DataFrame,
    aggregated_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a
    shuffle. An aggregate on the join key would not, so it is rebalanced first.
    """
    return df.join(aggregated_df.hint("rebalance"), join_key, how)


def salt_column(*columns: Column | str) -> Column:
    """Build a ``salt`` column that splits a hot key by hashing columns that vary within the key.

    The salt is a hash rather than a random number, so a retried task partitions rows the same way.
    """
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS)).alias("salt")


def join_salted(
    df: DataFrame,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like ``join_skewed`` but with salting, as AQE misses hot keys whose rows compress well.

    Each row of ``aggregated_df`` is replicated only for the salts that occur with its key. This
    costs a second pass over a few columns of ``df``.
    """
    salted_df = df.select("*", salt_column(spread_by))
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(aggregated_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def build_bloom_filter(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Build a Bloom filter on ``keys`` as a bounded-size table. Null key components are ignored."""
    word_index, bit_index = _bloom_filter_position(keys)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    return df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )


def with_may_match(
    df: DataFrame, bloom_filter: DataFrame, *keys: Sequence[Column | str]
) -> DataFrame:
    """Add ``may_match``, which is false only if none of the row's ``keys`` is in the Bloom filter.

    This does not shuffle ``df``, so a subsequent exact join only shuffles the few candidate rows.
    Key types must match those used to build the filter.
    """
    df = df.withColumn("may_match", F.lit(False))
    for word_index, bit_index in map(_bloom_filter_position, keys):
        is_set = F.getbit("filter_bits", bit_index).eqNullSafe(1)
        df = (
            df.join(
                F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
            )
            .withColumn("may_match", F.col("may_match") | is_set)
            .drop(*bloom_filter.columns)
        )
    return df


def _bloom_filter_position(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    return F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS), key_hash.bitwiseAND(
        63
    ).cast("int")
