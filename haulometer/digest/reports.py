"""Entry points that build individual digest tables from a data directory. All periods derive from ``report_date``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulometer.digest import cities, measures, sections
from haulometer.digest.layout import Layout
from haulometer.digest.scorecard import build_full_scorecard, with_bands
from haulometer.digest.tallies import OnDemandAggregates
from haulometer.digest.windows import (
    get_digest_periods,
    get_grid_periods,
    get_trend_weeks,
)
from haulometer.operators.reshape import to_long
from haulometer.settings import REPORT_DATE
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from haulometer.sources.workspace import stage

_ALL_SEGMENTS_FILTER = "segment = 'all'"


def digest_funnel(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report leads, orders, conversion and channel mix per comparison period and segment."""
    return sections.funnel(_create_aggregate_source(spark, data_dir), report_date)


def digest_allocation(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report allocation, cancellations and deviations per comparison period, segment and booking bucket."""
    return sections.allocation(_create_aggregate_source(spark, data_dir), report_date)


def digest_pricing(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report order value, fare increases and surge per comparison period and segment."""
    return sections.pricing(_create_aggregate_source(spark, data_dir), report_date)


def digest_trip_edits(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report stage durations, edits and add-ons of completed moves per comparison period and segment."""
    return sections.trip_edits(_create_aggregate_source(spark, data_dir), report_date)


def digest_experience(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report completion and customer ratings per comparison period and segment, overall and by vendor tier."""
    return sections.experience(_create_aggregate_source(spark, data_dir), report_date)


def digest_on_time(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report on-time starts and long delays per comparison period and segment."""
    return sections.on_time(_create_aggregate_source(spark, data_dir), report_date)


def digest_tickets(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report tickets per move, attributing each ticket to its order's comparison period and segment."""
    return sections.tickets(_create_aggregate_source(spark, data_dir), report_date)


def digest_escalations(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report escalations and damage claims per completed move for each comparison period and segment."""
    return sections.escalations(_create_aggregate_source(spark, data_dir), report_date)


def comparison_scorecard(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report orders, allocation and deallocation pivoted by period, with baselines and bands."""
    metrics = ["orders", "allocation_pct", "deallocation_pct"]
    rates = measures.compute_allocation_rates(
        _create_aggregate_source(spark, data_dir),
        Layout(get_digest_periods(report_date)),
    )
    return with_bands(
        build_full_scorecard(to_long(rates, ["segment", "period"], metrics), metrics),
        report_date,
    )


def city_size_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compare orders, completion and deallocation per city and move size with their six-month baselines.

    Publishes ``grid`` and ``grid_health``, which counts the worse-than-baseline cells per metric.
    """
    with Store(spark, output_dir).release() as release:
        grid = release.write(
            "grid",
            _build_supply_grid(_create_aggregate_source(spark, data_dir), report_date),
        )
        release.write("grid_health", cities.grid_health(grid))
    return grid.select(
        "city", "size", "metric", "value", "baseline", "months_present", "thin", "worse"
    )


def grid_health(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count worse, remaining and low-volume city-by-size cells per metric to show how widespread a decline is."""
    return cities.grid_health(
        _build_supply_grid(_create_aggregate_source(spark, data_dir), report_date)
    ).drop("segment")


def city_weekly_trends(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare 13 weeks of funnel and cancellation measures with their means, per city and network-wide."""
    source = _create_aggregate_source(spark, data_dir)
    weeks = get_trend_weeks(report_date)
    long_df = cities.funnel_measures(source, weeks).unionByName(
        cities.supply_measures(source, weeks)
    )
    return cities.weekly_trends(long_df.where(_ALL_SEGMENTS_FILTER)).drop(
        "segment", "mean"
    )


def city_service_breakdowns(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report order value, surge, punctuality, tickets and ratings by city, for three segments and two views.

    ``grid`` rows hold month-to-date values per move size, with the six-month mean as ``baseline``. ``trend`` rows
    hold one of 13 weeks, with the mean across weeks as ``baseline``. ``change`` is relative to the baseline.
    """
    source = _create_aggregate_source(spark, data_dir)
    long_df = cities.service_measures(source, report_date).unionByName(
        cities.ticket_measures(source, report_date)
    )
    return cities.build_grid_and_trends(stage(long_df, "city-measures"))


def city_funnel_movement(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report whether leads, conversion or both drove each city's month-over-month change in orders."""
    return cities.compute_funnel_movement(
        _create_aggregate_source(spark, data_dir), report_date
    )


def trailing_week_baseline(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare month-to-date orders and allocation rate per city with a trailing 26-week baseline."""
    return cities.compute_trailing_week_baseline(
        _create_aggregate_source(spark, data_dir), report_date
    )


def _create_aggregate_source(spark: SparkSession, data_dir: str) -> OnDemandAggregates:
    return OnDemandAggregates(Tables(spark, data_dir))


def _build_supply_grid(source: OnDemandAggregates, report_date: date) -> DataFrame:
    periods = get_grid_periods(report_date)
    long_df = cities.booking_measures(source, periods).unionByName(
        cities.supply_measures(source, periods)
    )
    return cities.flag_low_volume_cells(
        cities.build_size_grid(long_df.where(_ALL_SEGMENTS_FILTER))
    )
