"""Freight demand, with and without deduplicating repeat bookings of the same shipment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct, when

from haulometer.freight.rules import (
    CANCELLED,
    COMPLETED,
    QUICK_CANCEL_SECONDS,
    sum_current_fares,
    gross_fare,
    net_fare,
    seconds_to_cancel,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.geo import grid_line, point, is_same_location
from haulometer.functions.measures import (
    count_where,
    percent,
    total,
    to_whole_major_units,
)
from haulometer.functions.times import time_bucket_index, local_day
from haulometer.operators.periods import DAILY, MONTHLY, ONE_DAY, PeriodSpec, DateRange
from haulometer.operators.sequences import aggregate_chains

COORDINATES = ("pickup_lat", "pickup_lng", "drop_lat", "drop_lng")
CHAIN_SORT_KEYS = ("created_at", "external_id", "order_id")
CHAIN_VALUE_COLUMNS = ("day", "completed", "pickup", "dropoff")


def daily_demand(orders: DataFrame, cut: PeriodSpec = DAILY) -> DataFrame:
    """Count placed and completed orders and sum completed orders' estimated fares (``est_rev``), by booking date.

    ``orders`` may be a streaming DataFrame.
    """
    estimated_revenue = to_whole_major_units(total("estimated_fare", COMPLETED))
    return (
        cut.label(orders, "created_at", utc=True)
        .groupBy(cut.key)
        .agg(
            *alias_columns(
                placed="count(*)",
                completed=count_where(COMPLETED),
                est_rev=estimated_revenue,
            )
        )
    )


def daily_revenue(orders: DataFrame, cut: PeriodSpec = DAILY) -> DataFrame:
    """Count the current fares of completed orders and sum their net and gross amounts, by last update date."""
    fares = cut.label(orders.where(COMPLETED), "updated_at", utc=True).select(
        cut.key,
        *alias_columns(
            fares=sum_current_fares("1"), net=net_fare(), gross=gross_fare()
        ),
    )
    return (
        fares.groupBy(cut.key)
        .agg(
            *alias_columns(
                orders="sum(fares)",
                net=to_whole_major_units("sum(net)"),
                gross=to_whole_major_units("sum(gross)"),
            )
        )
        .where("orders > 0")
    )


def get_chain_steps(orders: DataFrame, keep_unrecorded: bool = False) -> DataFrame:
    """Return the orders eligible for demand chains, with only the columns needed for chaining.

    A cancelled order is eligible if it was cancelled more than a minute after booking. Without a cancellation record
    that duration is unknown, and ``keep_unrecorded`` controls whether the order is included.
    """
    is_eligible_cancellation = coalesce(
        seconds_to_cancel() > QUICK_CANCEL_SECONDS, lit(keep_unrecorded)
    )
    return orders.where(~expr(CANCELLED) | is_eligible_cancellation).select(
        "customer_id",
        *CHAIN_SORT_KEYS,
        *alias_columns(
            day=local_day("created_at"),
            completed=COMPLETED,
            pickup=point("pickup_lat", "pickup_lng"),
            dropoff=point("drop_lat", "drop_lng"),
        ),
    )


def is_shipment_retry() -> Column:
    """Check whether the order ``head`` is a retry of the preceding order, ``previous``.

    True when ``previous`` did not complete, was placed on the same day or the day before, and has the same pickup
    and drop-off locations.
    """
    return (
        expr("NOT previous.completed AND datediff(head.day, previous.day) <= 1")
        & is_same_location("previous.pickup", "head.pickup")
        & is_same_location("previous.dropoff", "head.dropoff")
    )


def build_demand_chains(steps: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_chain_steps`` into one row per shipment that a customer tried to send."""
    return format_chains(
        aggregate_chains(
            steps,
            ["customer_id"],
            CHAIN_SORT_KEYS,
            CHAIN_VALUE_COLUMNS,
            is_shipment_retry(),
            orders="1",
        )
    )


def format_chains(chains: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the report columns from aggregated chains, dating each chain by its first order."""
    # A completed order ends its chain, so a chain is fulfilled if and only if its last order completed.
    first_order_columns = (
        "head.order_id AS first_order_id",
        "customer_id",
        "head.day AS day",
    )
    return chains.selectExpr(
        *first_order_columns, "orders", "tail.completed AS fulfilled", *extra_columns
    )


def unique_demand(
    orders: DataFrame, cut: PeriodSpec = DAILY, keep_unrecorded: bool = False
) -> DataFrame:
    """Count total and fulfilled demand chains by start date."""
    # A one-day lookback is enough to determine whether an order starts a chain.
    lookback_range = DateRange(cut.span.first and cut.span.first - ONE_DAY)
    chains = build_demand_chains(
        get_chain_steps(
            lookback_range.keep(orders, "created_at", utc=True), keep_unrecorded
        )
    )
    return (
        cut.label(chains, "day")
        .groupBy(cut.key)
        .agg(*alias_columns(unique_demand="count(*)", fulfilled="count_if(fulfilled)"))
        .withColumn("fulfilment_pct", percent("fulfilled", "unique_demand"))
    )


def shipment_grid_cell() -> Column:
    """Snap pickup and drop-off coordinates to a grid of about 110 m. Return null if any coordinate is null."""
    has_coordinates = expr(" AND ".join(f"{name} IS NOT NULL" for name in COORDINATES))
    return when(
        has_coordinates, struct(*(grid_line(name).alias(name) for name in COORDINATES))
    )


def compute_clustered_demand(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute fulfilment with demand deduplicated by customer, UTC clock hour and ``shipment_grid_cell``.

    ``as_written_pct`` divides completed orders by clusters and can exceed 100; ``corrected_pct`` divides fulfilled
    clusters by all clusters.
    """
    # Group by a single struct key; otherwise Spark would reuse an upstream join's partitioning by customer alone.
    cluster_key = struct("customer_id", time_bucket_index("created_at", "hour"), "cell")
    clusters = (
        orders.withColumn("cell", shipment_grid_cell())
        .where("cell IS NOT NULL")
        .groupBy(cluster_key.alias("cluster"))
        .agg(
            *alias_columns(
                first_at="min(created_at)",
                orders="count(*)",
                completed=count_where(COMPLETED),
            )
        )
    )
    agg_exprs = alias_columns(
        clusters="count(*)",
        orders="sum(orders)",
        completed="sum(completed)",
        fulfilled="count_if(completed > 0)",
    )
    return (
        cut.label(clusters, "first_at", utc=True)
        .groupBy(cut.key)
        .agg(*agg_exprs)
        .withColumns(
            {
                "as_written_pct": percent("completed", "clusters"),
                "corrected_pct": percent("fulfilled", "clusters"),
            }
        )
    )
