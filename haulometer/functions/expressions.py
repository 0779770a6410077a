"""Helpers for combining business rules written as SQL conditions and converting them to Columns."""

from collections.abc import Hashable, Mapping
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

SqlExpr = Column | str

# Cache Columns because each takes several JVM calls to create, and jobs reuse the same few expressions.
_cached_expr = lru_cache(maxsize=4096)(expr)


def column(expression: SqlExpr) -> Column:
    """Convert a column name or SQL expression to a Column. Columns are returned unchanged."""
    return _cached_expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: SqlExpr) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [
        (
            _cached_expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


@lru_cache(maxsize=256, typed=True)
def label_array(*labels: Hashable) -> Column:
    """Return an array literal of the given labels."""
    return lit(list(labels))


@lru_cache(maxsize=256)
def is_one_of(name: str, *labels: str) -> Column:
    """Return whether the column's value is one of the given labels."""
    return col(name).isin(*labels)


def all_of(*conditions: str) -> str:
    """Combine SQL conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions)


def first_match(cases: Mapping[str, SqlExpr], default: str | None = None) -> Column:
    """Return the label of the first true condition, or ``default``. Null conditions are treated as false."""
    (label, condition), *remaining_cases = cases.items()
    result = when(column(condition), label)
    for label, condition in remaining_cases:
        result = result.when(column(condition), label)
    return result if default is None else result.otherwise(default)
