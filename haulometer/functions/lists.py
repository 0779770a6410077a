"""Helpers for querying arrays of structs without an explode or shuffle.

SQL expressions passed to these helpers refer to the current array element as ``it``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def filter_array(array_col: str, condition: str) -> Column:
    """Return the elements that match ``condition``. A null array is treated as empty."""
    return expr(f"filter(coalesce({array_col}, array()), it -> {condition})")


def array_any_match(array_col: str, condition: str) -> Column:
    """Return whether any element matches ``condition``; never null."""
    return expr(f"exists({array_col}, it -> {condition}) IS TRUE")


def array_max_where(array_col: str, field: str, condition: str) -> Column:
    """Return the maximum non-null ``field`` among the elements that match ``condition``."""
    return expr(
        f"array_max(transform({array_col}, it -> if({condition}, it.{field}, NULL)))"
    )


def array_min_where(array_col: str, field: str, condition: str) -> Column:
    """Return the minimum non-null ``field`` among the elements that match ``condition``."""
    return expr(
        f"array_min(transform({array_col}, it -> if({condition}, it.{field}, NULL)))"
    )


def array_sum_where(
    array_col: str, value_expr: str, condition: str, sum_type: str = "BIGINT"
) -> Column:
    """Sum ``value_expr`` over the elements that match ``condition``.

    As in SQL's ``sum``, nulls are ignored and the result is null if there are no values to sum.
    """
    updated_sum = f"CAST(coalesce(so_far, 0) + ({value_expr}) AS {sum_type})"
    return expr(
        f"aggregate({array_col}, CAST(NULL AS {sum_type}),"
        f" (so_far, it) -> if({condition}, coalesce({updated_sum}, so_far), so_far))"
    )
