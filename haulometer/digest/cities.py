"""City-level digest views: city-by-size grids, weekly trends and the city funnel.

Tier-1 cities are reported individually and the rest are combined. Metrics are collected in long format as (segment,
city, size, period, metric, value), which is the input to both ``build_size_grid`` and ``weekly_trends``.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, expr, when

from haulometer.digest import measures
from haulometer.digest.layout import CITY, NETWORK, SIZE, Dimension, Layout
from haulometer.digest.scorecard import (
    improvement,
    mean_over_periods,
    months_present,
    relative_change,
)
from haulometer.digest.tallies import CITY_FUNNEL, OnDemandAggregates
from haulometer.digest.windows import (
    ONE_WEEK,
    SAME_DAYS_MONTHS,
    get_digest_periods,
    get_grid_periods,
    get_trend_weeks,
    get_trailing_weeks,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import (
    percent,
    percent_change,
    round_for_comparison,
    total,
)
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import Periods
from haulometer.operators.reshape import to_long, unpivot_variants

# A grid cell with fewer booked orders than this is too small a sample to be reliable.
LOW_VOLUME_THRESHOLD = 30
TRAILING_WEEKS = 26

# Order outcomes are reported as completion rate in the grid and as cancellation rate in the trends.
_GRID_ONLY = "completion_pct"
_TREND_ONLY = "cancel_pct"

_CELL_KEYS = ["segment", "city", "size"]
_ALL_SIZES = Dimension("size", f"'{SIZE.total}'")


def get_grid_and_trend_periods(report_date: date) -> Periods:
    """Combine the grid and trend periods so both views are computed in a single scan of the orders."""
    return Periods(
        {**get_grid_periods(report_date).ranges, **get_trend_weeks(report_date).ranges}
    )


def booking_measures(source: OnDemandAggregates, periods: Periods) -> DataFrame:
    """Count booked orders per city and size."""
    return _unpivot_metrics(
        measures.bookings(source, Layout(periods, (CITY, SIZE))), ["orders"]
    )


def funnel_measures(source: OnDemandAggregates, periods: Periods) -> DataFrame:
    """Return leads, orders and conversion where a city had both leads and orders. Only orders vary by segment."""
    counts = source.sums(CITY_FUNNEL, Layout(periods, (CITY, _ALL_SIZES))).where(
        "leads > 0 AND orders > 0"
    )
    counts = counts.withColumn("conversion_pct", percent("orders", "leads"))
    segments = {
        "all": {"orders": "orders"},
        "nn": {"orders": "orders - nano"},
        "nano": {"orders": "nano"},
    }
    wide_df = unpivot_variants(
        counts,
        ["period", "city", "size", "leads", "conversion_pct"],
        "segment",
        segments,
    )
    return _unpivot_metrics(wide_df, ["leads", "orders", "conversion_pct"])


def supply_measures(source: OnDemandAggregates, periods: Periods) -> DataFrame:
    """Compute completion, cancellation and deallocation rates per city and size."""
    rates = measures.compute_allocation_rates(source, Layout(periods, (CITY, SIZE)))
    return _unpivot_metrics(rates, ["completion_pct", "cancel_pct", "deallocation_pct"])


def service_measures(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute average order value, NPS, and surge, on-time and detractor rates for the grid and trend views."""
    layout = Layout(get_grid_and_trend_periods(report_date), (CITY, SIZE))
    return union_by_name(
        [
            _unpivot_metrics(measures.order_value(source, layout), ["aov"]),
            _unpivot_metrics(measures.surge(source, layout), ["surge_pct"]),
            _unpivot_metrics(measures.compute_punctuality(source, layout), ["ota_pct"]),
            _unpivot_metrics(
                measures.ratings(source, layout), ["nps", "detractor_pct"]
            ),
        ]
    )


def ticket_measures(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute tickets per order for the grid and trend views. Each counts tickets raised since its own start date."""
    layouts = [
        Layout(get_grid_periods(report_date), (CITY, SIZE)).without_totals(),
        Layout(get_trend_weeks(report_date), (CITY, _ALL_SIZES)),
    ]
    moves = source.completed_moves()
    tickets = source.tables.support_tickets
    return union_by_name(
        [
            _unpivot_metrics(
                measures.compute_tickets_per_order(moves, tickets, layout, report_date),
                ["tpo"],
            )
            for layout in layouts
        ]
    )


def build_size_grid(long: DataFrame) -> DataFrame:
    """Compare the month-to-date ``value`` with its ``baseline`` per city and size, and flag whether it is ``worse``.

    The baseline is the mean over the same days of the last six months, excluding months without orders.
    """
    cells = long.where(
        f"city != '{NETWORK}' AND size != '{SIZE.total}' AND metric != '{_TREND_ONLY}'"
    )
    mtd_value = coalesce(
        mean_over_periods(["mtd_this"]), expr("if(metric = 'orders', 0D, NULL)")
    )
    return (
        cells.where(col("period").isin("mtd_this", *SAME_DAYS_MONTHS))
        .groupBy(*_CELL_KEYS, "metric")
        .agg(
            *alias_columns(
                value=mtd_value,
                baseline=mean_over_periods(SAME_DAYS_MONTHS),
                months_present=months_present(),
            )
        )
        .withColumn(
            "worse",
            when(
                round_for_comparison("baseline") != 0,
                improvement("value - baseline") < 0,
            ),
        )
    )


def flag_low_volume_cells(grid: DataFrame) -> DataFrame:
    """Set ``thin`` on every metric of a grid cell whose month-to-date bookings are below ``LOW_VOLUME_THRESHOLD``."""
    order_count = expr("max(if(metric = 'orders', value, 0))").over(
        Window.partitionBy(*_CELL_KEYS)
    )
    return grid.withColumn("thin", order_count < LOW_VOLUME_THRESHOLD)


def grid_health(grid: DataFrame) -> DataFrame:
    """Count the worse-than-baseline, remaining and low-volume cells per segment and metric."""
    return grid.groupBy("segment", "metric").agg(
        *alias_columns(
            worse_cells="count_if(worse)",
            other_cells="count_if(worse IS NOT TRUE)",
            thin_cells="count_if(thin)",
        )
    )


def weekly_trends(long: DataFrame) -> DataFrame:
    """Return each city's weekly ``value``, its ``mean`` across weeks, and the relative deviation from that mean."""
    return (
        long.selectExpr("*", "try_cast(period AS DATE) AS week")
        .where(
            f"week IS NOT NULL AND size = '{SIZE.total}' AND metric != '{_GRID_ONLY}'"
        )
        .withColumn(
            "mean", avg("value").over(Window.partitionBy("segment", "city", "metric"))
        )
        .withColumn("versus_mean", relative_change("value", "mean"))
        .select("segment", "city", "week", "metric", "value", "mean", "versus_mean")
    )


def build_grid_and_trends(long: DataFrame) -> DataFrame:
    """Union ``build_size_grid`` and ``weekly_trends``, with a ``baseline`` and relative ``change`` for each value."""
    grid = build_size_grid(long).selectExpr("'grid' AS view", "*")
    trends = weekly_trends(long).selectExpr(
        "'trend' AS view", f"'{SIZE.total}' AS size", "mean AS baseline", "*"
    )
    return (
        union_by_name([grid, trends])
        .select("view", *_CELL_KEYS, "week", "metric", "value", "baseline")
        .withColumn("change", relative_change("value", "baseline"))
    )


def compute_funnel_movement(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compare each city's month-to-date funnel with last month's, flagging if leads and conversion moved together."""
    city_dimension = replace(CITY, member=f"coalesce({CITY.member}, '(No city yet)')")
    is_current = "period = 'mtd_this'"
    is_previous = "period = 'mtd_last'"
    counts = (
        source.sums(
            CITY_FUNNEL,
            Layout(
                get_digest_periods(report_date).only("mtd_this", "mtd_last"),
                (city_dimension,),
            ),
        )
        .groupBy("city")
        .agg(
            *alias_columns(
                leads=total("leads", is_current),
                orders=total("orders", is_current),
                old_leads=total("leads", is_previous),
                old_orders=total("orders", is_previous),
            )
        )
    )
    change_columns = alias_columns(
        conversion_pct=percent("orders", "leads"),
        leads_change_pct=percent_change("leads", "old_leads"),
        orders_change_pct=percent_change("orders", "old_orders"),
        conversion_change=percent("orders", "leads")
        - percent("old_orders", "old_leads"),
    )
    return (
        counts.where("leads > 0")
        .select("city", "leads", "orders", *change_columns)
        .withColumn("same_direction", expr("leads_change_pct * conversion_change >= 0"))
    )


def compute_trailing_week_baseline(
    source: OnDemandAggregates, report_date: date
) -> DataFrame:
    """Compare month-to-date orders and allocation rate per city with the 26 weeks before the last full week.

    The orders baseline is the total prorated to the days elapsed; the rate baseline is the median of weeks with orders.
    """
    weeks = get_trailing_weeks(report_date - 2 * ONE_WEEK, TRAILING_WEEKS)
    periods = Periods(
        {**get_digest_periods(report_date).only("mtd_this").ranges, **weeks.ranges}
    )
    rates = measures.compute_allocation_rates(source, Layout(periods, (CITY,))).where(
        "segment = 'all'"
    )
    return rates.groupBy("city").agg(
        *alias_columns(
            orders=total("orders", "period = 'mtd_this'"),
            orders_baseline=total("orders", "period != 'mtd_this'")
            * report_date.day
            / (TRAILING_WEEKS * 7),
            allocation_pct="max(if(period = 'mtd_this', allocation_pct, NULL))",
            allocation_baseline="median(if(period != 'mtd_this', allocation_pct, NULL))",
        )
    )


def _unpivot_metrics(wide_df: DataFrame, metrics: Iterable[str]) -> DataFrame:
    return to_long(wide_df, [*_CELL_KEYS, "period"], metrics).where("value IS NOT NULL")
