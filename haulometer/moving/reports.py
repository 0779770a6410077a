"""House-move reports over a data directory. ``cut`` sets the grain and date range (default: monthly, all time)."""

from pyspark.sql import DataFrame, SparkSession

from haulometer.moving import (
    allocation,
    arrival,
    durations,
    edits,
    fares,
    first_orders,
    funnel,
    outcomes,
    tickets,
    vendors,
)
from haulometer.operators.periods import ALL_TIME, DAILY, MONTHLY, PeriodSpec, DateRange
from haulometer.sources.tables import Tables


def funnel_conversion(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = MONTHLY,
    city: str | None = None,
) -> DataFrame:
    """Report leads, booked orders, conversion and order mix by acquisition channel."""
    tables = Tables(spark, data_dir)
    return funnel.funnel_conversion(
        tables.move_leads, tables.move_orders, tables.accounts, cut, city
    )


def funnel_trends(
    spark: SparkSession, data_dir: str, span: DateRange = ALL_TIME
) -> DataFrame:
    """Report daily and weekly leads, orders and conversion within each month, per city and overall."""
    tables = Tables(spark, data_dir)
    return funnel.funnel_trends(
        tables.move_leads, tables.move_orders, tables.accounts, span
    )


def callback_rate(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the number and share of leads that requested a callback."""
    return funnel.callback_rate(Tables(spark, data_dir).move_leads, cut)


def tickets_per_order(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report support tickets per completed move, by order stage and by who raised the ticket."""
    tables = Tables(spark, data_dir)
    return tickets.tickets_per_order(tables.move_orders, tables.support_tickets, cut)


def vendor_ticket_issues(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the vendor ticket rate and its breakdown across the five tracked issue types."""
    tables = Tables(spark, data_dir)
    return tickets.vendor_ticket_issues(tables.move_orders, tables.support_tickets, cut)


def stage_durations(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = MONTHLY,
    city: str | None = None,
) -> DataFrame:
    """Report exact stage duration percentiles for completed moves, in minutes."""
    return durations.stage_durations(Tables(spark, data_dir).move_orders, cut, city)


def approx_move_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip duration percentiles for dashboards by city and month, with totals, from one bounded histogram."""
    return durations.trip_duration_cube(Tables(spark, data_dir).move_orders)


def on_time_arrival(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the number and share of moves that started on time at the pickup address."""
    tables = Tables(spark, data_dir)
    return arrival.on_time_arrival(tables.move_orders, tables.supervisor_actions, cut)


def on_time_by_slot(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = DAILY
) -> DataFrame:
    """Report on-time starts by city, day and time slot, with and without the 500 m distance threshold."""
    tables = Tables(spark, data_dir)
    return arrival.on_time_by_slot(tables.move_orders, tables.supervisor_actions, cut)


def edit_adoption(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = MONTHLY,
    city: str | None = None,
) -> DataFrame:
    """Report post-booking edit rates for completed moves, by edit category, source and timing."""
    return edits.edit_adoption(Tables(spark, data_dir).move_orders, cut, city)


def addon_adoption(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the share of bookings with add-ons, overall and for each of the six categories."""
    return edits.addon_adoption(Tables(spark, data_dir).move_orders, cut)


def move_outcomes(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report weekend share, completion score, NPS, detractor rate and post-start cancellation rate."""
    return outcomes.move_outcomes(Tables(spark, data_dir).move_orders, cut).drop(
        "intra_city_orders"
    )


def allocation_quality(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report vendor allocation, deallocation, completion and cancellation rates for spot and scheduled moves."""
    rates = allocation.allocation_quality(Tables(spark, data_dir).move_orders, cut)
    return rates.drop("allocated", "over_two_deallocations")


def allocation_times(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report allocation time, dry-run distance, pickup and drop deviation, and supervisor change rates."""
    return allocation.allocation_times(Tables(spark, data_dir).move_orders, cut)


def fare_movement(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report surge and fare changes by booking time, and order value and coupon usage by settlement time."""
    return fares.fare_movement(Tables(spark, data_dir).move_orders, cut).select(
        cut.key,
        "orders",
        "surge_pct",
        "surge_up_pct",
        "surge_down_pct",
        "increased_pct",
        "decreased_pct",
        "changed_pct",
        "median_increase",
        "median_decrease",
        "edited_changed_pct",
        "aov",
        "coupon_pct",
    )


def vendor_earnings(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the active vendor count and p50 and p80 earnings per vendor."""
    return vendors.vendor_earnings(Tables(spark, data_dir).move_orders, cut)


def revenue_by_vendor_tier(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report revenue share by vendor tier."""
    return vendors.revenue_by_vendor_tier(Tables(spark, data_dir).move_orders, cut)


def wallet_activity(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the frequency, median amount and failure rate of vendor wallet withdrawals and recharges."""
    return vendors.wallet_activity(Tables(spark, data_dir).partners, cut)


def first_order_funnel(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the original review's funnel, which counts one order per request and allows channels to overlap."""
    tables = Tables(spark, data_dir)
    return first_orders.first_order_funnel(
        first_orders.filter_review_leads(tables.move_leads), _first_orders(tables), cut
    )


def same_month_tickets(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report tickets per first order, counting only tickets raised in the order's allocation month."""
    tables = Tables(spark, data_dir)
    return first_orders.same_month_tickets(
        _first_orders(tables), tables.support_tickets, cut
    )


def arrival_and_durations_by_completion(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report on-time arrival and stage durations for first orders, using the original review's thresholds."""
    tables = Tables(spark, data_dir)
    return first_orders.arrival_and_durations(
        _first_orders(tables), tables.supervisor_actions, cut
    )


def edits_from_log(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report edit rates for completed first orders, using the original review's definitions."""
    return first_orders.first_order_edits(_first_orders(Tables(spark, data_dir)), cut)


def _first_orders(tables: Tables) -> DataFrame:
    return first_orders.get_first_non_cancelled_orders(
        tables.move_orders, tables.accounts
    )
