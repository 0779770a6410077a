"""Freight pacing: daily, week-to-date and month-to-date metrics compared with equivalent prior periods."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from haulometer.functions.expressions import first_match, alias_columns
from haulometer.functions.measures import percent, ratio, round_for_comparison, total
from haulometer.operators.grouping import explode_by_conditions
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import DateRange, add_months
from haulometer.operators.reshape import build_label_grid, unpivot_variants


@dataclass(frozen=True)
class PacingMetric:
    """A metric over summed daily history: a single component, or ``scale`` times the ratio of two.

    A ``provisional`` metric can change for several days, until the underlying orders have closed.
    """

    numerator: str
    denominator: str | None = None
    scale: int = 1
    provisional: bool = True

    def value(self, windows: str = "1") -> Column:
        """Return the metric expression: a ratio of sums, or a single sum averaged over ``windows``."""
        return ratio(f"{self.scale} * {self.numerator}", self.denominator or windows)


METRICS = {
    "orders": PacingMetric("orders", provisional=False),
    "net": PacingMetric("net", provisional=False),
    "gross": PacingMetric("gross", provisional=False),
    "unique_demand": PacingMetric("unique_demand"),
    "fulfilment": PacingMetric("completed", "placed", 100),
    "unique_fulfilment": PacingMetric("fulfilled", "unique_demand", 100),
    "aov": PacingMetric("est_rev", "completed"),
    "utilisation": PacingMetric("weight_kg", "capacity_kg", 100),
    "orders_per_trip": PacingMetric("trip_orders", "trips"),
    "return_share": PacingMetric("return_trips", "linked_trips", 100),
}

# Prior-period offset and the two baseline lookbacks for each period, in days, weeks and months respectively.
LOOKBACK = {
    "day": {"prior": 7, "short": 90, "long": 180},
    "wtd": {"prior": 4, "short": 13, "long": 26},
    "mtd": {"prior": 1, "short": 3, "long": 6},
}
MONTH_AGO_DAYS = 28

# Change thresholds for the good and critical bands: percentage points for percentage metrics, otherwise percent.
POINTS_BAND, PERCENT_BAND = 1, 2

SERIES_DAYS = 30


def get_pacing_date_range(report_day: date) -> DateRange:
    """Return the date range needed to build the scorecard for ``report_day``."""
    weekly_lookback = DateRange.ending(
        DateRange.week(report_day).first, 7 * LOOKBACK["wtd"]["long"] + 1
    )
    earliest_month = DateRange.month(add_months(report_day, -LOOKBACK["mtd"]["long"]))
    return DateRange(min(weekly_lookback.first, earliest_month.first), report_day)


def pacing_scorecard(
    history: DataFrame, report_day: date, metrics: Mapping[str, PacingMetric] = METRICS
) -> DataFrame:
    """Return one row per metric and period (day, wtd, mtd) with its value, prior, change, band and two baselines.

    Missing days contribute nothing to ``value`` and ``prior``. Baselines instead exclude any earlier window in which
    a day is missing a component; ``short_windows`` and ``long_windows`` count the windows included. The daily value
    is also compared with the same weekday four weeks earlier, as ``month_ago``.
    """
    components = sorted(
        {
            name
            for metric in metrics.values()
            for name in (metric.numerator, metric.denominator)
            if name
        }
    )
    component_totals = _aggregate_windows(_with_gross(history), report_day, components)
    metric_exprs = {
        name: {
            "result": metric.value("windows"),
            "in_points": lit(metric.scale == 100),
            "provisional": lit(metric.provisional),
        }
        for name, metric in metrics.items()
    }

    def pivot_role(role: str, col_name: str = "result") -> str:
        return f"max(if(role = '{role}', {col_name}, NULL))"

    scorecard = (
        unpivot_variants(
            component_totals, ["period", "role", "windows"], "metric", metric_exprs
        )
        .groupBy("metric", "period", "in_points", "provisional")
        .agg(
            *alias_columns(
                value=pivot_role("value"),
                prior=pivot_role("prior"),
                month_ago=f"if(period = 'day', {pivot_role('month_ago')}, NULL)",
                short_baseline=pivot_role("short"),
                long_baseline=pivot_role("long"),
                short_windows=pivot_role("short", "windows"),
                long_windows=pivot_role("long", "windows"),
            )
        )
    )
    return _with_changes(scorecard)


def build_daily_series(history: DataFrame, report_day: date) -> DataFrame:
    """Return each metric's value for every stored day in the last 30 days, for trend lines."""
    recent_history = _with_gross(history).where(
        DateRange.ending(report_day, SERIES_DAYS).holds("day")
    )
    return unpivot_variants(
        recent_history,
        ["day"],
        "metric",
        {name: {"value": metric.value()} for name, metric in METRICS.items()},
    )


def _with_changes(card: DataFrame) -> DataFrame:
    """Add ``change``, ``month_ago_change`` and the status ``band`` for ``change``.

    Changes are in percentage points for percentage metrics, otherwise in percent.
    """

    def compute_change(base_col: str) -> Column:
        difference = col("value") - col(base_col)
        return when(col("in_points"), difference).otherwise(
            percent(difference, base_col)
        )

    threshold = expr(f"if(in_points, {POINTS_BAND}, {PERCENT_BAND})")
    change = round_for_comparison("change")
    band_conditions = {
        "good": change > threshold,
        "crit": change < -threshold,
        "warn": change.isNotNull(),
    }
    return (
        card.withColumns(
            {
                "change": compute_change("prior"),
                "month_ago_change": compute_change("month_ago"),
            }
        )
        .withColumn("band", first_match(band_conditions))
        .drop("in_points")
    )


def _with_gross(history: DataFrame) -> DataFrame:
    """Fill null ``gross`` values with ``net``, treating unknown discounts as zero."""
    return (
        history.withColumn("gross", coalesce("gross", "net"))
        if "gross" in history.columns
        else history
    )


def _aggregate_windows(
    history: DataFrame, report_day: date, components: Sequence[str]
) -> DataFrame:
    """Sum the components and count the ``windows`` for each scorecard period and ``role``."""
    report_day_sql = f"DATE '{report_day.isoformat()}'"
    period_exprs = {
        "day": {
            "back": f"datediff({report_day_sql}, day)",
            "place": "1",
            "length": "1",
        },
        "wtd": {
            "back": f"int(datediff(trunc({report_day_sql}, 'week'), trunc(day, 'week')) / 7)",
            "place": "weekday(day) + 1",
            "length": f"weekday({report_day_sql}) + 1",
        },
        "mtd": {
            "back": f"(year({report_day_sql}) - year(day)) * 12 + month({report_day_sql}) - month(day)",
            "place": "day(day)",
            "length": f"least(day({report_day_sql}), day(last_day(day)))",
        },
    }
    for period, lookbacks in LOOKBACK.items():
        period_exprs[period] |= {
            f"{role}_back": str(offset) for role, offset in lookbacks.items()
        }

    sum_exprs = [total(name).alias(name) for name in components]
    window_totals = (
        unpivot_variants(
            history.where(get_pacing_date_range(report_day).holds("day")),
            components,
            "period",
            period_exprs,
        )
        .where("place <= length")
        .groupBy("period", "back", "length", "prior_back", "short_back", "long_back")
        .agg(
            *sum_exprs, *alias_columns(whole=f"count({', '.join(components)}) = length")
        )
    )
    role_conditions = {
        "value": "back = 0",
        "prior": "back = prior_back",
        "month_ago": f"back = {MONTH_AGO_DAYS}",
        "short": "whole AND back BETWEEN 1 AND short_back",
        "long": "whole AND back BETWEEN 1 AND long_back",
    }
    period_role_grid = build_label_grid(
        history.sparkSession, period=LOOKBACK, role=role_conditions
    )
    return (
        union_by_name(
            [
                explode_by_conditions(window_totals, "role", role_conditions),
                period_role_grid,
            ]
        )
        .groupBy("period", "role")
        .agg(
            *sum_exprs,
            *alias_columns(
                windows="if(role IN ('short', 'long'), int(count(back)), 1)"
            ),
        )
    )
