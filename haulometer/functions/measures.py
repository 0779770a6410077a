"""Column expressions for ratios, percentages and currency amounts.

Measures are aggregated before division. Division by zero returns null, and results are rounded only once,
half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from haulometer.functions.expressions import SqlExpr, all_of, column

MINOR_UNITS_PER_MAJOR = 100
GRAMS_PER_KG = 1000


def round_half_up(value: SqlExpr, digits: int | None) -> Column:
    """Return ``value`` as a double, rounded half up unless ``digits`` is None. Decimals are rounded exactly."""
    return (column(value) if digits is None else F.round(column(value), digits)).cast(
        "double"
    )


def ratio(
    numerator: SqlExpr, denominator: SqlExpr, digits: int | None = None
) -> Column:
    """Return ``numerator / denominator``."""
    return round_half_up(try_divide(column(numerator), column(denominator)), digits)


def percent(
    numerator: SqlExpr, denominator: SqlExpr, digits: int | None = None
) -> Column:
    """Return ``100 * numerator / denominator``. Scaling first avoids floating-point error on rounding ties."""
    return ratio(column(numerator) * 100.0, denominator, digits)


def count_where(*conditions: str) -> Column:
    """Aggregate function: count the rows that match all conditions."""
    return column(f"count_if({all_of(*conditions)})")


def percent_where(
    condition: str, among: str = "true", digits: int | None = None
) -> Column:
    """Aggregate function: return the percentage of rows matching ``among`` that also match ``condition``."""
    return percent(count_where(condition, among), count_where(among), digits)


def total(value: SqlExpr, condition: SqlExpr | None = None) -> Column:
    """Aggregate function: sum ``value``, optionally filtered by ``condition``, returning 0 instead of null."""
    if isinstance(value, str) and isinstance(condition, str):
        return column(f"coalesce(sum(if({condition}, {value}, NULL)), 0)")
    filtered_value = (
        column(value) if condition is None else when(column(condition), column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))


def to_whole_major_units(minor_units: SqlExpr) -> Column:
    """Convert minor currency units to major units, rounded to the nearest integer."""
    return F.round(column(minor_units) / MINOR_UNITS_PER_MAJOR).cast("bigint")


def percent_change(new: SqlExpr, old: SqlExpr) -> Column:
    """Return the percentage change relative to ``abs(old)``, so an increase is positive even from a negative base."""
    return percent(column(new) - column(old), F.abs(column(old)))


def round_for_comparison(value: SqlExpr) -> Column:
    """Round ``value`` to 9 decimal places so floating-point error does not affect comparisons at a threshold."""
    return F.round(column(value), 9)
