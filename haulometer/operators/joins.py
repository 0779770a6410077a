"""Joins that handle skewed or null keys, and helpers for combining aggregated sections."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftright

# A narrow table with this many rows uses tens of MB on each executor.
BROADCAST_ROWS = 2_000_000

# Skip the row count for tables estimated at up to a fifth of Spark's default broadcast threshold.
UNCOUNTED_BYTES = 2 << 20

# The secondary join key used by ``lookup_join``.
SALT_COLUMN = "_spread"

# IDs assigned around the same time are clustered, so dropping this many low bits maps many IDs to one block.
_BLOCK_BITS = 14

_row_count_cache: dict[tuple[int, int], int] = {}


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without scanning the table."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_single_partition(table: DataFrame) -> bool:
    """Return whether the table's size estimate alone shows that it fits in a single partition."""
    return estimated_bytes(table) <= UNCOUNTED_BYTES


def coalesce_if_tiny(summary: DataFrame) -> DataFrame:
    """Coalesce a stored summary if it ``fits_single_partition``, so later aggregates and windows avoid a shuffle."""
    return summary.coalesce(1) if fits_single_partition(summary) else summary


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a narrow table is safe to broadcast.

    Spark's estimate ignores filter selectivity, so tables with a large estimate are counted. Counts are
    cached by plan hash and estimated size, since a job checks the same few tables repeatedly.
    """
    if (size_bytes := estimated_bytes(table)) <= UNCOUNTED_BYTES:
        return True
    cache_key = (table.semanticHash(), size_bytes)
    if cache_key not in _row_count_cache:
        _row_count_cache[cache_key] = table.count()
    return _row_count_cache[cache_key] <= BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table ``is_broadcastable``; otherwise fall back to a shuffle join.

    Adaptive query execution also detects a small side, but only after shuffling the large one.
    """
    return broadcast(table) if is_broadcastable(table) else table


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Join ``df``, whose ``key`` may be skewed or null, to a lookup ``table`` aggregated by that key.

    The salt column serves two purposes. It distributes null keys, which never match, across tasks by ``row_id``.
    It also forces a shuffle directly below the join on both sides, which adaptive query execution requires to
    split a hot key; a plain join would reuse the table's partitioning and leave that key in one task.
    Spark still switches to a broadcast join if the table turns out to be small.

    Inputs from ``stage_bucketed_lookup`` already have the salt column and use a bucketed join.
    """
    if SALT_COLUMN in table.columns:
        return df.join(table, [key, SALT_COLUMN], how)
    left_salt = expr(f"if({key} IS NULL, {f'hash({row_id})' if row_id else 1}, 0)")
    right_salt = expr(f"if({key} IS NULL, -1, 0)")
    return (
        df.withColumn(SALT_COLUMN, left_salt)
        .join(table.withColumn(SALT_COLUMN, right_salt), [key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in ``other``. The key may be skewed on either side."""
    return lookup_join(
        df,
        other.select(key, *{SALT_COLUMN}.intersection(other.columns)).distinct(),
        key,
        "left_semi",
    )


def selective_semi_join(history: DataFrame, recent: DataFrame, key: str) -> DataFrame:
    """Run a ``semi_join`` that selects few rows from a large history table, without shuffling it where possible.

    The keys are broadcast if there are few enough. Otherwise, bigint keys are prefiltered by ID block.
    """
    keys = recent.select(key)
    if is_broadcastable(keys):
        return history.join(broadcast(keys), key, "left_semi")
    if keys.dtypes == [(key, "bigint")]:
        block_id = shiftright(key, _BLOCK_BITS)
        recent_blocks = keys.select(block_id.alias("_block")).distinct()
        if is_broadcastable(recent_blocks):
            history = history.join(
                broadcast(recent_blocks), block_id == col("_block"), "left_semi"
            )
    return semi_join(history, keys, key)


def join_sections(
    sections: Sequence[DataFrame], keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join sections that were aggregated by the same non-null ``keys``."""
    return reduce(lambda left, right: left.join(right, list(keys), how), sections)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
