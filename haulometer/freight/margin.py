"""Freight gross margin: revenue minus trip costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from haulometer.freight.rules import (
    COMPLETED,
    billed_fare,
    sum_current_fares,
    get_latest_links,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import MINOR_UNITS_PER_MAJOR, percent, total
from haulometer.functions.times import local_day
from haulometer.operators.periods import MONTHLY, PeriodSpec


def compute_gross_margin(
    orders: DataFrame,
    batch_links: DataFrame,
    trip_log: DataFrame,
    period: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Compute revenue, cost, discounts, margin and the share of revenue from reweighing for completed orders.

    The trip log repeats the full trip cost on each order, so the maximum cost per trip is counted once and
    attributed to the period of the trip's first order.
    """
    order_costs = (
        trip_log.where("external_id IS NOT NULL")
        .groupBy("external_id")
        .agg(*alias_columns(cost="max(cost)"))
    )
    billed_orders = orders.where(COMPLETED).select(
        "order_id",
        "external_id",
        "estimated_fare",
        *alias_columns(
            day=local_day("created_at"),
            fare=billed_fare(),
            off=sum_current_fares("it.discount_amount_minor_units"),
        ),
    )
    trip_window = Window.partitionBy("batch_id")
    is_first_trip_day = isnotnull("batch_id") & (
        col("day") == F.min("day").over(trip_window)
    )
    daily_trip_totals = (
        billed_orders.join(order_costs, "external_id", "left")
        .join(get_latest_links(batch_links), "order_id", "left")
        .groupBy("batch_id", "day")
        .agg(
            *alias_columns(
                orders="count(*)",
                fare="sum(fare)",
                quote="sum(estimated_fare)",
                off="sum(off)",
                cost="max(cost)",
            )
        )
        .withColumn("cost", when(is_first_trip_day, F.max("cost").over(trip_window)))
    )
    return (
        period.label(daily_trip_totals, "day")
        .groupBy(period.key)
        .agg(
            *alias_columns(
                orders="sum(orders)",
                revenue=total("fare") / MINOR_UNITS_PER_MAJOR,
                cost=total("cost").cast("double"),
                discount=total("off") / MINOR_UNITS_PER_MAJOR,
                quoted=total("quote") / MINOR_UNITS_PER_MAJOR,
            )
        )
        .withColumns(
            {
                "margin_pct": percent("revenue - cost", "revenue"),
                "revision_pct": percent("revenue - quoted", "revenue"),
            }
        )
        .drop("quoted")
    )
