"""App reports that run against a data directory. Events with no customer or from internal accounts are excluded."""

from pyspark.sql import DataFrame, SparkSession

from haulometer.customers.accounts import (
    filter_business_tables,
    filter_business_customers,
    filter_external_customers,
)
from haulometer.operators.periods import ALL_TIME, MONTHLY, PeriodSpec, DateRange
from haulometer.sessions import audience, funnel, listing
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables


def session_conversion(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report session-to-order conversion for business customers."""
    tables = Tables(spark, data_dir)
    return funnel.session_conversion(
        filter_business_customers(tables.app_events, tables.accounts), cut
    )


def serviceable_reach(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report how many business customer sessions are offered freight, and how often those sessions convert."""
    tables = Tables(spark, data_dir)
    return listing.serviceable_reach(
        filter_business_customers(tables.app_events, tables.accounts), cut
    )


def session_funnel(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = MONTHLY,
    business_only: bool = False,
) -> DataFrame:
    """Report funnel drop-off from freight view to booking, by customer type and variant."""
    tables = (
        filter_business_tables(Tables(spark, data_dir))
        if business_only
        else Tables(spark, data_dir)
    )
    return funnel.session_funnel(
        tables.app_events, tables.freight_orders, tables.accounts, cut
    )


def sessions_before_first_order(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = MONTHLY,
    business_only: bool = False,
) -> DataFrame:
    """Report the number of sessions in which customers view freight before their first completed order."""
    tables = (
        filter_business_tables(Tables(spark, data_dir))
        if business_only
        else Tables(spark, data_dir)
    )
    return funnel.sessions_before_first_order(
        tables.app_events, tables.freight_orders, tables.accounts, cut
    )


def time_to_book(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the median time to book for sessions with a booking click."""
    tables = Tables(spark, data_dir)
    return funnel.time_to_book(tables.app_events, tables.accounts, cut)


def listing_engagement(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the freight option's selection rate by its position in the vehicle list."""
    tables = Tables(spark, data_dir)
    return listing.listing_engagement(tables.app_events, tables.accounts, cut)


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    span: DateRange = ALL_TIME,
) -> DataFrame:
    """Publish compact daily event summaries and use them to estimate daily, weekly and monthly active users.

    Only the days in ``span`` are recomputed; other days keep their stored summaries.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    summaries = audience.daily_summaries(
        filter_external_customers(tables.app_events, tables.accounts), span
    )
    if (stored_summaries := store.read(audience.SUMMARY_TABLE)) is not None:
        summaries = summaries.unionByName(
            stored_summaries.where(f"NOT ({span.holds('day')})")
        )
    with store.release() as release:
        return audience.active_users(release.write(audience.SUMMARY_TABLE, summaries))
