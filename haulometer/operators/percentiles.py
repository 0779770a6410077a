"""Exact, linearly interpolated percentiles that avoid collecting a large group's values in one task.

Spark's built-in ``percentile`` keeps a counter for each distinct value of a group in one task's memory. The jobs
use it for low-cardinality values such as whole minutes or days. Distances, monetary amounts and fractional
times can have as many distinct values as rows, so they use ``percentiles`` from this module instead.

Selection is iterative. Each group starts as a single *bin*. While a bin may be too large to sort in one task, it is
split into sub-bins. Their counts identify which contain a target rank, and only those enter the next iteration.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    percentile_approx,
    struct,
    zeroifnull,
)

from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import round_half_up
from haulometer.operators.joins import broadcast_if_small
from haulometer.sources.workspace import stage, stage_with_aggregate

# Output column -> (input column, fraction between 0 and 1 with at most four decimals).
PercentileSpecs = Mapping[str, tuple[str, float]]

# Maximum distinct values to sort in one task. Sorting this many takes about as long as another iteration.
BIN_VALUES = 1_000_000

# Number of quantiles used to split a bin in each iteration after the first.
_QUANTILES = 64

# Within a group and series, a bin is identified by ``before``, the cumulative weight of all preceding values.
_BIN_COLUMNS = ["cell", "series", "before"]

# Ranks are scaled by this factor so that integer arithmetic finds the adjacent values exactly.
_UNIT = 10_000


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    specs: PercentileSpecs,
    digits: int | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return one row of percentiles per group with a non-null value. Nulls are ignored, and decimals stay exact.

    ``count_as`` adds a column of that name with the group's largest non-null count across the input columns.
    The input is read once, eagerly, because the number of iterations depends on the data.
    """
    return percentiles_from_histogram(
        histogram(df, group_cols, specs), group_cols, specs, digits, count_as
    )


def histogram(
    df: DataFrame, group_cols: Sequence[str], specs: PercentileSpecs
) -> DataFrame:
    """Count occurrences (``weight``) of each ``value``, including null, per group and input column index (``series``).

    Histograms are additive, so their rows can be exploded into totals or periods before computing percentiles.
    """
    values = df.selectExpr(
        *group_cols,
        f"posexplode(array({', '.join(_source_columns(specs))})) AS (series, value)",
    )
    return values.groupBy(*group_cols, "series", "value").agg(
        *alias_columns(weight="count(*)")
    )


def percentiles_from_histogram(
    counts: DataFrame,
    group_cols: Sequence[str],
    specs: PercentileSpecs,
    digits: int | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Compute ``percentiles`` from a ``histogram``, which may have multiple rows per value."""
    ranks = {
        name: _rank_expr(_source_columns(specs).index(source_col), fraction)
        for name, (source_col, fraction) in specs.items()
    }
    agg_exprs = {count_as: F.max("size")} if count_as else {}
    agg_exprs |= {
        name: round_half_up(_interpolate_at_rank(rank), digits)
        for name, rank in ranks.items()
    }
    # Wrap the grouping columns in a struct to make joins on them null-safe.
    values = counts.where("value IS NOT NULL").select(
        struct(*group_cols).alias("cell"), "series", "value", "weight"
    )
    return (
        _get_values_near_ranks(values, list(ranks.values()))
        .groupBy("cell")
        .agg(*alias_columns(**agg_exprs))
        .select("cell.*", *agg_exprs)
    )


def integer_percentiles_from_histogram(
    counts: DataFrame,
    group_cols: Sequence[str],
    specs: PercentileSpecs,
    digits: int | None = None,
) -> DataFrame:
    """Compute percentiles from a low-cardinality histogram, such as whole minutes, using Spark's ``percentile``.

    Unlike ``percentiles_from_histogram``, this keeps groups whose values are all null.
    """
    source_cols = _source_columns(specs)
    agg_exprs = {
        name: round_half_up(
            f"percentile(value, {fraction}, weight) FILTER (WHERE series = {source_cols.index(source_col)})",
            digits,
        )
        for name, (source_col, fraction) in specs.items()
    }
    return counts.groupBy(*group_cols).agg(*alias_columns(**agg_exprs))


def _source_columns(specs: PercentileSpecs) -> list[str]:
    return list(dict.fromkeys(source_col for source_col, _ in specs.values()))


def _rank_expr(series: int, fraction: float) -> str:
    """Build the SQL for a percentile's scaled, zero-based rank among ``size`` values; null for other series."""
    if not 0 <= fraction <= 1 or round(fraction, 4) != fraction:
        raise ValueError(
            f"a percentile is a fraction from 0 to 1 with at most four decimals, not {fraction}"
        )
    return f"if(series = {series}, {round(fraction * _UNIT)} * (size - 1), NULL)"


def _get_values_near_ranks(counts: DataFrame, ranks: Sequence[str]) -> DataFrame:
    """Return the values in bins containing the ranks, with the series ``size`` and cumulative weight (``through``)."""
    values, max_bin_size = stage_with_aggregate(counts, "histogram", "count(*)")
    values = values.selectExpr("*", "0L AS before", "bigint(NULL) AS size")
    split_bins = _bin_by_magnitude
    while max_bin_size > BIN_VALUES:
        values, max_bin_size = _select_bins_containing_ranks(split_bins(values), ranks)
        split_bins = _bin_by_quantiles
    weight_sum = F.sum("weight")
    bin_window = Window.partitionBy(*_BIN_COLUMNS)
    cumulative_weight = col("before") + weight_sum.over(bin_window.orderBy("value"))
    return values.withColumns(
        {
            "size": coalesce("size", weight_sum.over(bin_window)),
            "through": cumulative_weight,
        }
    )


def _bin_by_magnitude(values: DataFrame) -> DataFrame:
    """Assign logarithmic sub-bins about 0.1% wide, without an extra scan of the data. NaN sorts last."""
    return values.withColumn(
        "part",
        expr("floor(nanvl(signum(value) * log1p(abs(value)), double('inf')) * 1024)"),
    )


def _bin_by_quantiles(values: DataFrame) -> DataFrame:
    """Assign sub-bins with roughly equal distinct counts, regardless of distribution. Small bins are not split."""
    value_counts = values.groupBy(
        *_BIN_COLUMNS, "size", "n_values", "low", "value"
    ).agg(*alias_columns(weight="sum(weight)"))
    # Subtract the bin minimum to distinguish values that would be equal at double precision.
    values = stage(
        value_counts.withColumn("above_low", expr("double(value - low)")),
        "percentile-bins",
    )
    fractions = [step / _QUANTILES for step in range(1, _QUANTILES)]
    split_points = values.where(col("n_values") > BIN_VALUES).groupBy(*_BIN_COLUMNS)
    split_points = stage(
        split_points.agg(percentile_approx("above_low", fractions).alias("cuts")),
        "percentile-cuts",
    )
    sub_bin_expr = "aggregate(cuts, 0, (passed, cut) -> passed + int(cut < above_low) + int(cut <= above_low))"
    return values.join(
        broadcast_if_small(split_points), _BIN_COLUMNS, "left"
    ).withColumn("part", zeroifnull(expr(sub_bin_expr)))


def _select_bins_containing_ranks(
    values: DataFrame, ranks: Sequence[str]
) -> tuple[DataFrame, int]:
    """Promote the sub-bins containing a target rank to bins. Return their values and the largest bin's row count."""
    weight_sum = F.sum("weight")
    bin_window = Window.partitionBy(*_BIN_COLUMNS)
    rank_conditions = (
        f"{rank} > (start - 1) * {_UNIT} AND {rank} < (start + weight) * {_UNIT}"
        for rank in ranks
    )
    sub_bins = (
        values.groupBy(*_BIN_COLUMNS, "size", "part")
        .agg(*alias_columns(weight=weight_sum, low="min(value)", n_values="count(*)"))
        .withColumn(
            "start",
            col("before") + weight_sum.over(bin_window.orderBy("part")) - col("weight"),
        )
        .withColumn("size", coalesce("size", weight_sum.over(bin_window)))
        .where(" OR ".join(rank_conditions))
    )
    sub_bins, max_bin_size = stage_with_aggregate(
        sub_bins.drop("weight"), "percentile-parts", "max(n_values)"
    )
    selected_values = values.select(*_BIN_COLUMNS, "part", "value", "weight").join(
        broadcast_if_small(sub_bins), [*_BIN_COLUMNS, "part"]
    )
    return (
        selected_values.drop("before", "part").withColumnRenamed("start", "before"),
        max_bin_size,
    )


def _interpolate_at_rank(rank: str) -> str:
    """Build a SQL aggregate that linearly interpolates the value at a rank from ``_get_values_near_ranks`` rows."""
    lower = f"min(if(through * {_UNIT} > {rank}, value, NULL))"
    upper = f"min(if((through - 1) * {_UNIT} >= {rank}, value, NULL))"
    fraction = f"CAST(max({rank}) % {_UNIT} / {_UNIT}BD AS DECIMAL(4, 4))"
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
