"""Lag, lead and chain aggregation per key, without sorting a key's full history in one task.

To handle skew, each key's rows are split into ranges of roughly equal size, even when one customer accounts for a
third of the table within one second. A boundary row copied from the previous range gives each range's first row its
predecessor. Chains (runs of consecutive linked rows) are aggregated within each range first. Only the first and last
chain of a range can cross a boundary, so only those are merged in a second pass.
Inputs of a megabyte or two are processed as a single range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, last, lead, struct, when

from haulometer.functions.expressions import SqlExpr, alias_columns
from haulometer.operators.joins import fits_single_partition
from haulometer.operators.ranges import with_overlapping_ranges, with_range_id


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the preceding row per key (null for the first row).

    ``order_cols`` is usually a timestamp followed by tie-breakers that make the ordering unique within a key.
    """
    return _with_adjacent_row(
        df,
        key_cols,
        order_cols,
        lag(struct(*value_cols)),
        "previous",
        keep="NOT _is_carried",
    )


def with_next(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``value_cols`` from the following row per key. See ``with_previous``."""
    return _with_adjacent_row(
        df,
        key_cols,
        order_cols,
        lead(struct(*value_cols)),
        "next",
        keep="_is_carried = _is_bound",
    )


def aggregate_chains(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    merge_condition: Column,
    **sum_exprs: SqlExpr,
) -> DataFrame:
    """Group each key's consecutive rows into chains of any length and return one row per chain.

    ``merge_condition`` determines whether a row belongs to the same chain as the preceding row. It references the
    preceding and current rows as the structs ``previous`` and ``head``, which contain ``order_cols`` and
    ``value_cols``. Null is treated as false.
    The output has the key, the chain's first row as ``head``, its last row as ``tail``, and the sums of ``sum_exprs``.
    """
    row_struct = struct(*order_cols, *value_cols)
    segment_cols = alias_columns(head=row_struct, tail=row_struct, **sum_exprs)
    if fits_single_partition(df):
        return merge_chain_segments(
            df.select(*key_cols, *segment_cols),
            key_cols,
            merge_condition,
            list(sum_exprs),
        ).select(*key_cols, "head", "tail", *sum_exprs)
    segments = _repartition_by_range_id(
        with_range_id(df, key_cols, order_cols), key_cols
    ).select(*key_cols, "_range", *segment_cols)
    partial_chains = merge_chain_segments(
        segments, [*key_cols, "_range"], merge_condition, list(sum_exprs)
    )
    # Null out the range ID of each range's first and last chain so that a key's boundary chains are grouped together.
    regrouped = partial_chains.withColumn(
        "_range", expr("if(is_first OR is_last, NULL, _range)")
    )
    merged_chains = merge_chain_segments(
        regrouped,
        [*key_cols, "_range"],
        col("is_first") & merge_condition,
        list(sum_exprs),
    )
    return merged_chains.select(*key_cols, "head", "tail", *sum_exprs)


def merge_chain_segments(
    segments: DataFrame,
    group_cols: Sequence[str],
    merge_condition: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge consecutive chain segments within each group. Each group must be small enough to sort in one task.

    Input and output segments have ``head``, ``tail`` and the ``sum_cols``, as in ``aggregate_chains``.
    The output also flags the first (``is_first``) and last (``is_last``) segment of each group.
    """
    window = Window.partitionBy(*group_cols).orderBy("head")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        f"_through_{name}": F.sum(name).over(cumulative_window) for name in sum_cols
    }
    preceding_totals = {name: f"_through_{name} - {name}" for name in sum_cols}
    is_chain_start = isnull("previous") | ~merge_condition.eqNullSafe(True)
    # Forward-fill each chain's start values, then keep only its last segment.
    return (
        segments.withColumns({"previous": lag("tail").over(window), **running_totals})
        .withColumn(
            "_start",
            when(
                is_chain_start,
                struct(
                    "head", *alias_columns(opens="previous IS NULL", **preceding_totals)
                ),
            ),
        )
        .withColumns(
            {
                "_chain": last("_start", ignorenulls=True).over(cumulative_window),
                "_goes_on": lead(isnull("_start")).over(window),
            }
        )
        .where("_goes_on IS NOT TRUE")
        .selectExpr(
            *group_cols,
            "_chain.head",
            "tail",
            *(f"_through_{name} - _chain.{name} AS {name}" for name in sum_cols),
            "_chain.opens AS is_first",
            "_goes_on IS NULL AS is_last",
        )
    )


def _repartition_by_range_id(
    ranged_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    # Repartition explicitly: Spark would skip the shuffle if an upstream join already partitioned by the key alone.
    return ranged_df.repartition(*key_cols, "_range")


def _with_adjacent_row(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    offset_expr: Column,
    output_col: str,
    keep: str,
) -> DataFrame:
    """Add the lag or lead expression ``offset_expr`` as ``output_col``.

    Boundary rows appear in two ranges. The ``keep`` predicate selects the copy in the same range as the adjacent row.
    """
    if fits_single_partition(df):
        return df.withColumn(
            output_col,
            offset_expr.over(Window.partitionBy(*key_cols).orderBy(*order_cols)),
        )
    ranged_df = _repartition_by_range_id(
        with_overlapping_ranges(df, key_cols, order_cols), key_cols
    )
    paired_df = ranged_df.withColumn(
        output_col,
        offset_expr.over(Window.partitionBy(*key_cols, "_range").orderBy(*order_cols)),
    )
    return paired_df.where(keep).drop("_range", "_is_bound", "_is_carried")
