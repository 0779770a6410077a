"""Business rules for freight order states, nested arrays and batch links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, coalesce, desc, expr, lit

from haulometer.customers.accounts import filter_external_customers
from haulometer.functions.lists import array_any_match, array_max_where, array_sum_where
from haulometer.functions.times import seconds_between
from haulometer.operators.grouping import top_n_per_key
from haulometer.sources.tables import Tables

# Order states: 0 open, 1 assigned, 2 picked up, 3 completed, 4 cancelled.
IN_PROCESS = "state IN (0, 1, 2)"
UNDER_WAY = "state IN (1, 2)"
COMPLETED = "state = 3"
CANCELLED = "state = 4"
CLOSED = "state IN (3, 4)"

DELIVERED = "link_status = 3"
TRUCK_OWNER = "business_line = 'freight'"
ACTIVE_ROUTE = "is_active = 'True'"

# Orders cancelled within this threshold are treated as accidental bookings rather than lost demand.
QUICK_CANCEL_SECONDS = 60


def get_customer_orders(tables: Tables) -> DataFrame:
    """Return freight orders from known customers, excluding staff and test accounts."""
    return filter_external_customers(tables.freight_orders, tables.accounts)


def with_pickup_city(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the pickup ``city`` of each order's route, defaulting to ``Unknown``."""
    cities = routes.selectExpr("route_id", "pickup_city AS city")
    return orders.join(cities, "route_id", "left").fillna({"city": "Unknown"})


def with_route_label(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``route`` label, dropping rows with no matching route."""
    return df.join(routes.selectExpr("route_id", "route_label AS route"), "route_id")


def get_latest_links(links: DataFrame) -> DataFrame:
    """Return each order's latest batch link: order_id, batch_id, link_status, linked_at, batch_status and jobs."""
    latest = top_n_per_key(links, ["order_id"], [desc("updated_at"), desc("link_id")])
    return latest.selectExpr(
        "order_id",
        "batch_id",
        "status AS link_status",
        "created_at AS linked_at",
        "batch_status",
        "jobs",
    )


def get_delivered_links(links: DataFrame) -> DataFrame:
    """Return each order's latest link if its status is delivered. Superseded links are ignored."""
    return get_latest_links(links).where(DELIVERED)


def get_owner_plates(partners: DataFrame) -> DataFrame:
    """Return each truck owner's distinct ``plate`` values. A plate may be listed under several owners."""
    owners = partners.where(TRUCK_OWNER)
    return owners.selectExpr(
        "partner_id", "explode(array_distinct(vehicles.registration_number)) AS plate"
    )


def cancelled_at() -> Column:
    """Return the order's earliest cancellation timestamp."""
    return array_min("cancellations.created_at")


def seconds_to_cancel() -> Column:
    """Return the seconds from booking to ``cancelled_at``, or null if there is no cancellation record."""
    return seconds_between("created_at", cancelled_at())


def cancelled_quickly() -> Column:
    """Return whether a cancellation was recorded within a minute of booking; never null."""
    return coalesce(seconds_to_cancel() <= QUICK_CANCEL_SECONDS, lit(False))


def ended_quickly() -> Column:
    """Return whether an uncompleted order was last updated within a minute of booking, cancelled or not."""
    return ~expr(COMPLETED) & (
        seconds_between("created_at", "updated_at") <= QUICK_CANCEL_SECONDS
    )


def driver_found() -> Column:
    """Return whether the order has an active assignment with a non-null vehicle name."""
    return array_any_match(
        "assignments", "it.is_active AND it.vehicle_name IS NOT NULL"
    )


def active_plates() -> Column:
    """Return the registration numbers of the order's active assignments."""
    return expr(
        "filter(assignments, it -> it.is_active AND it.registration_number IS NOT NULL).registration_number"
    )


def sum_current_fares(value_expr: str) -> Column:
    """Sum ``value_expr`` over the order's current fares, each bound to ``it``; null if there are none."""
    return array_sum_where("fares", value_expr, "it.is_current_fare")


def net_fare() -> Column:
    """Return the fare the customer paid, in minor currency units."""
    return sum_current_fares("it.total_fare")


def gross_fare() -> Column:
    """Return the fare before discounts, in minor currency units."""
    return sum_current_fares("it.total_fare + it.discount_amount_minor_units")


def billed_fare() -> Column:
    """Return the weight-revised fare in minor currency units, falling back to the estimated fare, then 0."""
    revised_fare = array_max_where(
        "fares",
        "total_fare",
        "it.is_current_fare AND it.fare_reason_code = 'WEIGHT_REVISION_CHANGE'",
    )
    return coalesce(revised_fare, "estimated_fare", lit(0))


def declared_grams() -> Column:
    """Return the maximum weight declared by the customer."""
    return array_max_where(
        "loads", "chargeable_weight", "it.entry_type = 'CUSTOMER_DECLARED'"
    )


def measured_grams() -> Column:
    """Return the maximum active weight measurement recorded by operations."""
    return array_max_where(
        "loads", "chargeable_weight", "it.entry_type = 'OPS_DECLARED' AND it.is_active"
    )
