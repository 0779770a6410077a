"""Heavy-vehicle reports over a data directory. ``cut`` sets the grain and date range (default: monthly, all time)."""

from pyspark.sql import DataFrame, SparkSession

from haulometer.heavy import dispatch, fulfilment, supply
from haulometer.heavy.demand import (
    get_reported_requests,
    get_requests_with_distance,
    extend_range_for_rebookings,
)
from haulometer.operators.periods import ALL_TIME, MONTHLY, PeriodSpec, DateRange
from haulometer.sources.tables import Tables


def demand_distance(
    spark: SparkSession, data_dir: str, span: DateRange = ALL_TIME
) -> DataFrame:
    """Report each request's estimated trip distance from its fare, falling back to its quotation."""
    return fulfilment.demand_distance(
        _load_requests_with_distance(spark, data_dir, span, every_quotation=True)
    )


def revenue_by_distance(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report revenue by distance bucket."""
    return fulfilment.revenue_by_distance(
        _load_requests_with_distance(spark, data_dir, cut.span), cut
    )


def fulfilment_summary(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report allocation, fulfilment and unique fulfilment rates by vehicle category and distance."""
    return fulfilment.build_fulfilment_summary(
        _load_requests_with_distance(
            spark, data_dir, extend_range_for_rebookings(cut.span)
        ),
        cut,
    )


def unique_fulfilment(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the fulfilment rate, excluding cancelled requests that the customer rebooked within an hour."""
    return fulfilment.unique_fulfilment(fulfilment_summary(spark, data_dir, cut))


def time_to_accept(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the wait time for driver acceptance by vehicle category and distance."""
    return fulfilment.time_to_accept(
        _load_requests_with_distance(spark, data_dir, cut.span), cut
    )


def active_partners(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the number of partners with at least one working day in each period."""
    return supply.active_partners(Tables(spark, data_dir).partners, cut)


def partner_engagement(
    spark: SparkSession, data_dir: str, span: DateRange = ALL_TIME
) -> DataFrame:
    """Report the monthly engagement of active partners, including the share who work regularly."""
    return supply.partner_engagement(Tables(spark, data_dir).partners, span)


def heavy_supply_balance(
    spark: SparkSession, data_dir: str, span: DateRange = ALL_TIME
) -> DataFrame:
    """Compare daily requests with active partners per region to identify supply shortages."""
    tables = Tables(spark, data_dir)
    return supply.supply_balance(
        get_reported_requests(tables.heavy_demand, tables.accounts),
        tables.partners,
        span,
    )


def heavy_cancellations(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report cancellation rates before and after allocation, and their attribution, by category."""
    tables = Tables(spark, data_dir)
    return dispatch.compute_cancellation_rates(
        get_reported_requests(tables.heavy_demand, tables.accounts), cut
    )


def unserved_demand(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report unserved requests by booking type and cause: no driver was available, or none accepted."""
    tables = Tables(spark, data_dir)
    return dispatch.compute_unserved_demand(
        get_reported_requests(tables.heavy_demand, tables.accounts), cut
    )


def dispatch_profile(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report dispatch performance by hour of day."""
    tables = Tables(spark, data_dir)
    return dispatch.compute_dispatch_profile(
        get_reported_requests(tables.heavy_demand, tables.accounts), cut
    )


def _load_requests_with_distance(
    spark: SparkSession, data_dir: str, span: DateRange, every_quotation: bool = False
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return get_requests_with_distance(
        tables.heavy_demand, tables.accounts, span, every_quotation
    )
