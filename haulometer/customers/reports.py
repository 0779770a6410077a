"""Customer and supplier reports over a data directory. Active means having at least one completed freight order."""

from calendar import MONDAY
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulometer.customers import experiments, growth, retention, suppliers
from haulometer.customers.accounts import (
    filter_business_tables,
    filter_business_customers,
    filter_external_customers,
)
from haulometer.freight.rules import get_customer_orders
from haulometer.operators.periods import MONTHLY, PeriodSpec
from haulometer.settings import TODAY
from haulometer.sources import sheets
from haulometer.sources.tables import Tables


def customer_lifecycle(
    spark: SparkSession, data_dir: str, week_start: int = MONDAY
) -> DataFrame:
    """Count new, retained, reactivated and lapsing customers by month and by week."""
    tables = Tables(spark, data_dir)
    return retention.compute_lifecycle(
        tables.freight_orders, tables.accounts, week_start
    )


def next_month_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly active and new business customers, with next-month retention of active customers."""
    tables = Tables(spark, data_dir)
    active_months = filter_business_customers(
        retention.get_active_months(tables.freight_orders), tables.accounts
    )
    return retention.compute_monthly_retention(active_months)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new customers over the following twelve months."""
    tables = Tables(spark, data_dir)
    active_months = filter_external_customers(
        retention.get_active_months(tables.freight_orders), tables.accounts
    )
    return retention.build_cohort_matrix(active_months, "customer_id")


def vendor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new truck vendors over the following twelve months."""
    tables = Tables(spark, data_dir)
    vendor_plates = sheets.vendor_plates(tables.sheet_rows)
    active_months = suppliers.get_active_vendor_months(
        get_customer_orders(tables), tables.batch_links, vendor_plates
    )
    return retention.build_cohort_matrix(active_months, "vendor")


def owner_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly onboarding, activity and retention for truck owners."""
    tables = Tables(spark, data_dir)
    return suppliers.compute_owner_supply(tables.freight_orders, tables.partners)


def new_owner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new truck owners active in their onboarding month and those active in the following month."""
    tables = Tables(spark, data_dir)
    return suppliers.compute_new_owner_retention(tables.freight_orders, tables.partners)


def pooled_retention(
    spark: SparkSession, data_dir: str, open_month: date = TODAY
) -> DataFrame:
    """Report pooled retention by customer type at 1, 3, 6 and 12 months, excluding the open month."""
    tables = Tables(spark, data_dir)
    return retention.compute_pooled_retention(
        tables.freight_orders, tables.accounts, open_month
    )


def reactivation_rate(
    spark: SparkSession, data_dir: str, idle_days: int = 60, business_only: bool = False
) -> DataFrame:
    """Report the monthly reactivation rate of dormant customers."""
    tables = (
        filter_business_tables(Tables(spark, data_dir))
        if business_only
        else Tables(spark, data_dir)
    )
    return retention.compute_reactivation_rate(
        tables.freight_orders, tables.accounts, idle_days
    )


def repeat_and_frequency(
    spark: SparkSession, data_dir: str, business_only: bool = False
) -> DataFrame:
    """Report monthly repeat customer and repeat order rates, and the order frequency distribution."""
    tables = (
        filter_business_tables(Tables(spark, data_dir))
        if business_only
        else Tables(spark, data_dir)
    )
    return retention.compute_repeat_and_frequency(
        tables.freight_orders, tables.accounts
    )


def customer_mix(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Break down customers, orders and revenue by customer type and by route."""
    tables = Tables(spark, data_dir)
    return growth.compute_customer_mix(
        tables.freight_orders, tables.accounts, tables.routes, cut
    )


def acquisition_source(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Count new freight customers by their first business line: freight, house moves or heavy vehicles."""
    tables = Tables(spark, data_dir)
    return growth.compute_acquisition_source(
        tables.freight_orders,
        tables.move_orders,
        tables.heavy_demand,
        tables.accounts,
        cut,
    )


def activation_and_gaps(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = MONTHLY,
    viewer_days: int = growth.VIEWER_ACTIVATION_DAYS,
) -> DataFrame:
    """Report days to a viewer's first order, days to a truck owner's first trip, and days between repeat orders."""
    tables = Tables(spark, data_dir)
    return growth.compute_activation_and_gaps(
        tables.freight_orders,
        tables.app_events,
        tables.partners,
        tables.accounts,
        cut,
        viewer_days,
    )


def experiment_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order metrics for the test and control arms of each route experiment, across all order states."""
    tables = Tables(spark, data_dir)
    return experiments.compute_experiment_arm_metrics(
        tables.freight_orders, tables.routes, tables.accounts, tables.app_events
    )
