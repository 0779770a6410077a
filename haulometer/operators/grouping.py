"""Grouping helpers: overlapping groups, totals, exact distinct counts and top rows per key."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from haulometer.functions.expressions import SqlExpr, column


def explode_by_conditions(
    df: DataFrame, name: str, conditions: Mapping[str, SqlExpr]
) -> DataFrame:
    """Explode each row into one row per matching condition, with the condition's label in column ``name``."""
    labels = array(
        *(when(column(condition), label) for label, condition in conditions.items())
    )
    return df.withColumn(name, explode(labels)).where(isnotnull(name))


def with_totals(df: DataFrame, **total_labels: str) -> DataFrame:
    """Duplicate each row under each given column's total label. Null values count only toward the total.

    Aggregating totals from the underlying rows keeps rates, percentiles and distinct counts correct.
    """
    for name, label in total_labels.items():
        df = df.withColumn(name, _explode_with_total(name, label))
    return df


def count_distinct_entities(
    df: DataFrame, group_cols: Sequence[str], entity_col: str, **conditions: SqlExpr
) -> DataFrame:
    """Count the distinct ``entity_col`` values per group among the rows matching each condition.

    Each entity is pre-aggregated to one row of flags before the shuffle, whereas multiple ``count_distinct``
    calls would each shuffle a copy of the row. Nulls count as one entity; filter them first to exclude them.
    """
    entity_flags = df.groupBy(*group_cols, entity_col).agg(
        *(
            bool_or(column(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return entity_flags.groupBy(*group_cols).agg(
        *(count_if(name).alias(name) for name in conditions)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, which should end with a tiebreaker.

    Spark also applies the limit map-side, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def first_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the distinct rows ranked first by ``order_by`` for each key, including ties.

    Rows are deduplicated first, because duplicates tie and would all be shuffled to a single task.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.distinct().withColumn("_place", rank).where("_place = 1").drop("_place")


@cache
def _explode_with_total(name: str, label: str) -> Column:
    value, total_label = col(name), lit(label)
    return explode(
        when(value != total_label, array(value, total_label)).otherwise(
            array(total_label)
        )
    )
