"""Freight order fulfilment rates under the different definitions used by the business."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, lead, substring

from haulometer.freight.rules import (
    ACTIVE_ROUTE,
    CANCELLED,
    CLOSED,
    COMPLETED,
    IN_PROCESS,
    UNDER_WAY,
    cancelled_quickly,
    driver_found,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import (
    MINOR_UNITS_PER_MAJOR,
    count_where,
    percent,
    ratio,
    percent_where,
    total,
)
from haulometer.functions.times import to_local
from haulometer.operators.grouping import (
    explode_by_conditions,
    top_n_per_key,
    with_totals,
)
from haulometer.operators.periods import MONTHLY, PeriodSpec


def compute_business_fulfilment(
    orders: DataFrame, offline_orders: DataFrame, period: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute fulfilment, cancellation rates and average order value, excluding and including offline orders.

    ``cbdf`` and ``cadf`` are cancellations before and after any vehicle was assigned; all offline cancellations
    count as ``cbdf``. ``effective_pct`` excludes ``cbdf`` from the denominator. ``offline_orders`` come from a
    spreadsheet and are deduplicated by reference for every metric except ``revenue``.
    """
    source_totals = _aggregate_online_orders(orders, period).unionByName(
        _aggregate_offline_orders(offline_orders, period)
    )
    counts = (
        explode_by_conditions(
            source_totals,
            "basis",
            {"excl_offline": "is_online", "incl_offline": "true"},
        )
        .groupBy(period.key, "basis")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("placed", "completed", "cbdf", "cadf", "revenue")
            )
        )
        # Summing widens the decimal precision, so without this cast division would leave too little scale for rounding.
        .withColumn("revenue", col("revenue").cast("decimal(24, 6)"))
    )
    return counts.withColumns(
        {
            "fulfilment_pct": percent("completed", "placed", 2),
            "effective_pct": percent("completed", "placed - cbdf", 2),
            "cbdf_pct": percent("cbdf", "placed", 2),
            "cadf_pct": percent("cadf", "placed", 2),
            "aov": ratio("revenue", "completed", 2),
        }
    )


def with_delivery_type(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``delivery_type`` of each order's slot: same_day, next_day or unknown.

    Recent orders reference their slot version by ID. Older orders are matched on local start and end time to the
    version in effect when they were booked.
    """
    slots = routes.select("route_id", inline("slots"))
    buffer_desc = desc("edd_buffer_in_days")
    version_keys = ["route_id", "route_configuration_id"]
    slots_by_id = top_n_per_key(
        slots, version_keys, [desc("created_at"), buffer_desc]
    ).selectExpr(
        *version_keys, "true AS is_named", "edd_buffer_in_days AS named_buffer"
    )

    slot_keys = ["route_id", "start_time", "end_time"]
    valid_to = lead("created_at").over(
        Window.partitionBy(*slot_keys).orderBy("created_at")
    )
    slots_by_time = top_n_per_key(
        slots.where("created_at IS NOT NULL"), [*slot_keys, "created_at"], [buffer_desc]
    ).select(
        "start_time",
        "end_time",
        *alias_columns(
            slot_route="route_id",
            valid_from="created_at",
            valid_to=valid_to,
            timed_buffer="edd_buffer_in_days",
        ),
    )
    as_of_condition = (
        expr(
            "route_id = slot_route AND created_at >= valid_from AND (created_at < valid_to OR valid_to IS NULL)"
        )
        & (_format_local_time("pickup_slot_start") == col("start_time"))
        & (_format_local_time("pickup_slot_end") == col("end_time"))
    )
    delivery_type = expr(
        "CASE if(is_named, named_buffer, timed_buffer) WHEN 0 THEN 'same_day' WHEN 1 THEN 'next_day' ELSE 'unknown' END"
    )
    return (
        orders.join(slots_by_id, version_keys, "left")
        .join(slots_by_time, as_of_condition, "left")
        .select(*orders.columns, delivery_type.alias("delivery_type"))
    )


def compute_fulfilment_variants(
    orders: DataFrame,
    routes: DataFrame,
    period: PeriodSpec = MONTHLY,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute order status shares and fulfilment rates per period, delivery type and ``group_cols``.

    ``excl_quick_pct`` excludes quick cancellations from the denominator; ``terminal_pct`` excludes open orders.
    """
    completed_count = count_where(COMPLETED)
    return (
        with_delivery_type(
            period.label(orders, "created_at", utc=True).withColumn(
                "quick", cancelled_quickly()
            ),
            routes,
        )
        .groupBy(period.key, *group_cols, "delivery_type")
        .agg(
            *alias_columns(
                placed="count(*)",
                completed_pct=percent_where(COMPLETED),
                cancelled_pct=percent_where(CANCELLED),
                in_process_pct=percent_where(IN_PROCESS),
                excl_quick_pct=percent(completed_count, count_where("NOT quick")),
                terminal_pct=percent(completed_count, count_where(CLOSED)),
            )
        )
    )


def compute_closed_order_rates(
    orders: DataFrame, routes: DataFrame, period: PeriodSpec
) -> DataFrame:
    """Compute closed-order fulfilment, cancellation rates and order value per pickup city, with a ``Network`` total.

    Quick cancellations are excluded from the fulfilment denominator, but only from the numerator of the cancellation
    rates. Orders on inactive or unknown routes count only towards the network total.
    """
    route_cities = routes.where(ACTIVE_ROUTE).selectExpr(
        "route_id", "pickup_city AS city"
    )
    flagged_orders = period.label(orders, "created_at", utc=True).withColumns(
        {
            "lost": expr(CANCELLED) & ~cancelled_quickly(),
            "had_driver": expr(CANCELLED) & driver_found(),
        }
    )
    return (
        with_totals(
            flagged_orders.join(route_cities, "route_id", "left"), city="Network"
        )
        .groupBy(period.key, "city")
        .agg(
            *alias_columns(
                closed=count_where(CLOSED),
                completed=count_where(COMPLETED),
                open_orders=count_where(UNDER_WAY),
                fulfilment_pct=percent_where(COMPLETED, f"{COMPLETED} OR lost"),
                cancel_pct=percent_where("lost", CLOSED),
                cadf_pct=percent_where("lost AND had_driver", CLOSED),
                cbdf_pct=percent_where("lost AND NOT had_driver", CLOSED),
                aov=ratio(
                    total("estimated_fare", COMPLETED) / MINOR_UNITS_PER_MAJOR,
                    count_where(COMPLETED),
                ),
            )
        )
    )


def _aggregate_online_orders(orders: DataFrame, period: PeriodSpec) -> DataFrame:
    has_assignment = "array_size(assignments) > 0"
    period_aggs = alias_columns(
        placed="count(*)",
        completed=count_where(COMPLETED),
        cbdf=count_where(CANCELLED, f"({has_assignment}) IS NOT TRUE"),
        cadf=count_where(CANCELLED, has_assignment),
        revenue=total("estimated_fare", COMPLETED).cast("decimal(20)")
        / MINOR_UNITS_PER_MAJOR,
        is_online="true",
    )
    return (
        period.label(orders, "created_at", utc=True)
        .groupBy(period.key)
        .agg(*period_aggs)
    )


def _aggregate_offline_orders(
    offline_orders: DataFrame, period: PeriodSpec
) -> DataFrame:
    order_aggs = alias_columns(
        delivered="bool_or(status = 'completed')",
        called_off="bool_or(status = 'cancelled')",
        fares=total("fare", "status = 'completed'"),
    )
    period_aggs = alias_columns(
        placed="count(reference)",
        completed="count(reference) FILTER (WHERE delivered)",
        cbdf="count(reference) FILTER (WHERE called_off)",
        cadf="0L",
        revenue="sum(fares)",
        is_online="false",
    )
    return (
        period.label(offline_orders, "month")
        .groupBy(period.key, "reference")
        .agg(*order_aggs)
        .groupBy(period.key)
        .agg(*period_aggs)
    )


def _format_local_time(utc_col: str) -> Column:
    """Format a UTC timestamp column as local time of day (HH:mm)."""
    return substring(to_local(utc_col).cast("string"), 12, 5)
