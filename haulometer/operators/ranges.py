"""Partition ordered rows into ranges of similar size, so that a hot key can be split across tasks.

A window partitioned by key sends all of a key's rows to one task, and one key may account for a third of a table.
This module splits the sort order (key, then ``order``) at boundary rows sampled by hash. The ranges therefore
adapt to the data distribution and are deterministic across tasks and retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from haulometer.session import get_shuffle_partitions

# Ranges vary in size, so several per task balance the load. Bounds are capped because every task receives them.
RANGES_PER_TASK = 16
MAX_BOUNDS = 20_000

# One in this many rows is sampled as a candidate bound, so this is also the minimum average range size.
ROWS_PER_CANDIDATE = 128


def with_range_id(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_range``, an ID that increases with (``key``, ``order``), and ``_bound``, its inclusive upper bound.

    The last range is unbounded. Rows with equal sort keys share a range. Sampling the bounds requires an extra
    scan of just the sort columns, so ``df`` must be deterministic.
    """
    sort_key = struct(*key, *order)
    n_bounds = min(
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BOUNDS
    )
    bounds = (
        df.select(sort_key.alias("bound"), xxhash64(sort_key).alias("draw"))
        .where(f"draw % {ROWS_PER_CANDIDATE} = 0")
        .groupBy(expr(f"pmod(draw div {ROWS_PER_CANDIDATE}, {n_bounds})"))
        .agg(min_by("bound", "draw").alias("bound"))
        .agg(sort_array(collect_list("bound")))
    )
    strides = expr(
        f"array({', '.join(str(1 << bit) for bit in reversed(range(n_bounds.bit_length())))})"
    )

    def binary_search(bounds: Column, sort_key: Column) -> Column:
        def advance_index(index: Column, stride: Column) -> Column:
            return when(
                get(bounds, index + stride - 1) < sort_key, index + stride
            ).otherwise(index)

        def build_range_struct(index: Column) -> Column:
            return struct(index.alias("_range"), get(bounds, index).alias("_bound"))

        return aggregate(strides, lit(0), advance_index, build_range_struct)

    # The bounds column is referenced only once, so Spark collapses the projections and avoids copying it into each row.
    return (
        df.withColumn("_bounds", bounds.scalar())
        .select(
            *df.columns,
            zip_with(array("_bounds"), array(sort_key), binary_search).alias(
                "_located"
            ),
        )
        .select(*df.columns, inline_outer("_located"))
    )


def with_overlapping_ranges(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_range`` and duplicate the last row of each range as the first row of the next, so that ranges overlap.

    ``_is_bound`` flags both copies, and ``_is_carried`` flags the copy in the later range.
    """
    return (
        with_range_id(df, key, order)
        .withColumn("_is_bound", col("_bound").eqNullSafe(struct(*key, *order)))
        .withColumn(
            "_is_carried",
            explode(expr("if(_is_bound, array(false, true), array(false))")),
        )
        .withColumn("_range", expr("_range + int(_is_carried)"))
        .drop("_bound")
    )


def number_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each ``key``, sorted by ``order`` with nulls first.

    ``ties`` lists tiebreaker columns. They are excluded from the bounds, so they may hold large values such as text.
    """
    ranged_df = with_range_id(df, key, order)
    group_key = struct(lit(0), *key).alias("_group")
    bound_group_key = struct(
        lit(0), *(col("_bound")[col_name].alias(col_name) for col_name in key)
    )
    # Only the key at a range's upper bound can continue into the next range, so each bound has at most one offset.
    offsets = (
        ranged_df.where(isnotnull("_bound") & (group_key == bound_group_key))
        .groupBy(group_key, (col("_range") + 1).alias("_range"))
        .count()
        .selectExpr(
            "_group",
            "_range",
            "sum(count) OVER (PARTITION BY _group ORDER BY _range) AS _before",
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(*key, "_range").orderBy(*order, *ties)
    )
    return (
        ranged_df.repartition(*key, "_range")
        .select("*", group_key, local_row_number.alias("_place"))
        .join(broadcast(offsets), ["_group", "_range"], "left")
        .select(
            *df.columns, (zeroifnull("_before") + col("_place") - 1).alias(output_col)
        )
    )
