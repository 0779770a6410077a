"""Retention metrics for freight customers.

Orders are aggregated to one row per customer and period before any join or window function. This limits skew,
because each customer's row count is bounded by the number of calendar periods.
"""

from calendar import MONDAY
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    explode,
    expr,
    lag,
    lead,
    lit,
)

from haulometer.customers.accounts import (
    CUSTOMER_TYPES,
    filter_external_customers,
    with_customer_type,
)
from haulometer.freight.rules import COMPLETED
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import (
    count_where,
    percent,
    ratio,
    percent_where,
    total,
)
from haulometer.functions.times import local_day, truncate_to_month, truncate_to_week
from haulometer.operators.joins import union_by_name
from haulometer.operators.reshape import build_label_grid, unpivot_variants

# Buckets for customers by monthly order count.
FREQUENCY_BANDS = {
    "one_pct": "orders = 1",
    "two_three_pct": "orders BETWEEN 2 AND 3",
    "four_five_pct": "orders BETWEEN 4 AND 5",
    "six_ten_pct": "orders BETWEEN 6 AND 10",
    "over_ten_pct": "orders > 10",
}


def get_active_months(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders by customer and month, returning (customer_id, month, orders, last_day)."""
    return (
        orders.where(COMPLETED)
        .withColumn("day", local_day("created_at"))
        .groupBy("customer_id", truncate_to_month("day").alias("month"))
        .agg(*alias_columns(orders="count(*)", last_day="max(day)"))
    )


def compute_lifecycle(
    orders: DataFrame, accounts: DataFrame, week_start: int = MONDAY
) -> DataFrame:
    """Count monthly and weekly active customers as new, retained or reactivated, with inflow and churn rates.

    ``arrived_pct`` is the share not active in the previous period; ``lapsing`` counts those not active in the next.
    """
    day = local_day("created_at")
    period_columns = alias_columns(
        month=truncate_to_month(day), week=truncate_to_week(day, week_start)
    )
    grains = {
        "month": {"period_start": "month", "following": "add_months(month, 1)"},
        "week": {"period_start": "week", "following": "date_add(week, 7)"},
    }
    customer_periods = with_customer_type(
        orders.where(COMPLETED).select("customer_id", *period_columns).distinct(),
        accounts,
    )
    customer_window = Window.partitionBy("customer_id", "grain").orderBy("period_start")
    return (
        unpivot_variants(
            customer_periods, ["customer_id", "customer_type"], "grain", grains
        )
        .distinct()
        .withColumn("was_due", lag("following").over(customer_window))
        .withColumn("next_active", lead("period_start").over(customer_window))
        .groupBy("grain", "period_start", "customer_type")
        .agg(
            *alias_columns(
                active="count(*)",
                new_customers=count_where("was_due IS NULL"),
                retained=count_where("was_due = period_start"),
                reactivated=count_where("was_due < period_start"),
                lapsing=count_where("next_active IS DISTINCT FROM following"),
            )
        )
        .withColumn("arrived_pct", percent("new_customers + reactivated", "active"))
        .withColumn("lapsing_pct", percent("lapsing", "active"))
    )


def compute_monthly_retention(active_months: DataFrame) -> DataFrame:
    """Compute monthly active customers, new customers and next-month retention from ``get_active_months`` output."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        active_months.withColumn("last_active", lag("month").over(customer_window))
        .withColumn("next_active", lead("month").over(customer_window))
        .groupBy("month")
        .agg(
            *alias_columns(
                customers="count(*)",
                new_customers=count_where("last_active IS NULL"),
                retained=count_where("next_active = add_months(month, 1)"),
            )
        )
        .withColumn("retention_pct", percent("retained", "customers", 2))
    )


def build_cohort_matrix(
    active_months: DataFrame, id_column: str, max_month_offset: int = 12
) -> DataFrame:
    """Compute retention by cohort (first active month) and month offset.

    The input must have one row per ``id_column`` value and active month.
    """
    return (
        _with_cohort(active_months, id_column)
        .where(col("month_offset") <= max_month_offset)
        .groupBy("cohort", "month_offset")
        .agg(*alias_columns(active="count(*)"))
        .withColumn("cohort_size", F.max("active").over(Window.partitionBy("cohort")))
        .select("cohort", "month_offset", "cohort_size", "active")
        .withColumn("retention_pct", percent("active", "cohort_size"))
    )


def compute_pooled_retention(
    orders: DataFrame,
    accounts: DataFrame,
    open_month: date,
    month_offsets: Sequence[int] = (1, 3, 6, 12),
) -> DataFrame:
    """Compute retention exactly N months after the first order, pooled over cohorts whose month N has closed."""
    activity = _with_cohort(
        with_customer_type(get_active_months(orders), accounts), "customer_id"
    )
    cohort_counts = (
        activity.groupBy(
            "customer_type", "cohort", col("month_offset").alias("active_after")
        )
        .agg(*alias_columns(customers="count(*)"))
        .withColumn("month_offset", explode(lit(list(month_offsets))))
        .where(add_months("cohort", "month_offset") < open_month.replace(day=1))
    )
    return (
        union_by_name(
            [
                cohort_counts,
                build_label_grid(
                    orders.sparkSession,
                    customer_type=CUSTOMER_TYPES,
                    month_offset=month_offsets,
                ),
            ]
        )
        .groupBy("customer_type", "month_offset")
        .agg(
            *alias_columns(
                eligible=total("customers", "active_after = 0"),
                retained=total("customers", "active_after = month_offset"),
            )
        )
        .withColumn("retention_pct", percent("retained", "eligible"))
    )


def compute_reactivation_rate(
    orders: DataFrame, accounts: DataFrame, idle_days: int = 60
) -> DataFrame:
    """Compute the fraction of customers idle for ``idle_days`` at month start who complete an order that month."""
    next_active = lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    idle_from = add_months(truncate_to_month(date_add("last_day", idle_days - 1)), 1)
    idle_intervals = (
        filter_external_customers(get_active_months(orders), accounts)
        .select("month", *alias_columns(idle_from=idle_from, next_active=next_active))
        .groupBy("month", "idle_from", "next_active")
        .agg(*alias_columns(customers="count(*)"))
    )
    # Intervals are grouped by three month columns, so the date range bounds the size of these unpartitioned windows.
    intervals_with_months = idle_intervals.selectExpr(
        "*",
        "sequence(min(month) OVER (), max(month) OVER (), INTERVAL 1 MONTH) AS months",
    )
    is_idle = "idle_from <= month AND (next_active >= month OR next_active IS NULL)"
    is_reactivated = "idle_from <= month AND next_active = month"
    return (
        intervals_with_months.withColumn("month", explode("months"))
        .groupBy("month")
        .agg(
            *alias_columns(
                idle=total("customers", is_idle),
                reactivated=total("customers", is_reactivated),
            )
        )
        .withColumn("reactivation_rate", ratio("reactivated", "idle", 4))
    )


def count_repeat_customers(orders: DataFrame) -> DataFrame:
    """Count monthly active ``customers`` and ``repeat_customers`` (more than one lifetime order by month end)."""
    aggregations = alias_columns(
        customers="count(*)", repeat_customers="count_if(lifetime > 1)"
    )
    return (
        _with_lifetime_orders(get_active_months(orders))
        .groupBy("month")
        .agg(*aggregations)
    )


def compute_repeat_and_frequency(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly repeat customer and repeat order rates, and the share of customers in each frequency band.

    Repeat status is based on lifetime orders.
    """
    return (
        _with_lifetime_orders(
            filter_external_customers(get_active_months(orders), accounts)
        )
        .groupBy("month")
        .agg(
            *alias_columns(
                orders="sum(orders)",
                customers="count(*)",
                repeat_customer_pct=percent_where("lifetime > 1"),
                repeat_order_pct=percent(
                    "sum(orders) - count_if(lifetime = orders)", "sum(orders)"
                ),
            ),
            *(
                percent_where(condition).alias(band)
                for band, condition in FREQUENCY_BANDS.items()
            ),
        )
    )


def _with_lifetime_orders(active_months: DataFrame) -> DataFrame:
    return active_months.withColumn(
        "lifetime",
        F.sum("orders").over(Window.partitionBy("customer_id").orderBy("month")),
    )


def _with_cohort(active_months: DataFrame, id_column: str) -> DataFrame:
    cohort_activity = active_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy(id_column))
    )
    month_offset = expr(
        "(year(month) - year(cohort)) * 12 + month(month) - month(cohort)"
    )
    return cohort_activity.withColumn("month_offset", month_offset)
