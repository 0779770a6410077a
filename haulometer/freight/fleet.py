"""Fleet utilisation: clubbing efficiency, trips and earnings per vehicle, and vehicle reallocation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from haulometer.digest.layout import NETWORK
from haulometer.freight.rules import (
    ACTIVE_ROUTE,
    COMPLETED,
    DELIVERED,
    get_latest_links,
    get_owner_plates,
)
from haulometer.freight.trips import filter_trips_in_range, get_trip_orders
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import percent, ratio, percent_where, total
from haulometer.functions.times import local_day
from haulometer.operators.grouping import with_totals
from haulometer.operators.joins import lookup_join
from haulometer.operators.periods import MONTHLY, PeriodSpec
from haulometer.sources.workspace import stage


def get_fleet_trip_orders(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Return delivered ``get_trip_orders`` rows with the columns needed for clubbing efficiency and fleet activity."""
    return get_trip_orders(orders, links, "external_id", "pickup_slot_end").where(
        DELIVERED
    )


def compute_clubbing_efficiency(
    orders: DataFrame, trip_orders: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute orders per trip and utilisation for trips that could have been shared, including single-order trips.

    An order is clubbable if another completed order, on a trip or not, has the same route and local pickup date.
    A trip with a clubbable order is included with all its orders, and dated by its earliest clubbable pickup date.
    """

    def with_slot_key(df: DataFrame) -> DataFrame:
        slot_key = expr(
            "if(route_id IS NULL OR slot_day IS NULL, NULL, struct(route_id, slot_day))"
        )
        return df.withColumn("slot_day", local_day("pickup_slot_end")).withColumn(
            "slot", slot_key
        )

    slots = (
        with_slot_key(orders.where(COMPLETED))
        .groupBy("slot")
        .agg(*alias_columns(could_share="count(*) > 1"))
    )
    trip_orders = with_slot_key(
        filter_trips_in_range(trip_orders, period_spec.span, "pickup_slot_end")
    )
    trips = (
        lookup_join(trip_orders, slots.where("could_share"), "slot", row_id="order_id")
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                first_chance="min(if(could_share, slot_day, NULL))",
                orders="count(*)",
                kg="sum(kg)",
                capacity="if(bool_or(batch_status = 2), max(capacity), NULL)",
            )
        )
    )
    agg_exprs = alias_columns(
        trips="count(*)",
        solo_trips="count_if(orders = 1)",
        orders="sum(orders)",
        orders_per_trip="avg(orders)",
        utilisation_pct=percent(total("kg", "capacity IS NOT NULL"), "sum(capacity)"),
    )
    return (
        period_spec.label(trips, "first_chance")
        .groupBy(period_spec.key)
        .agg(*agg_exprs)
    )


def compute_fleet_activity(
    trip_orders: DataFrame, trip_log: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute trip counts, distinct active vehicles and owner earnings, dating each trip by its first booking.

    The trip log repeats a trip's total cost on its order rows, so the maximum is taken once per trip.
    """
    payouts = trip_log.groupBy("external_id").agg(*alias_columns(payout="max(cost)"))
    trip_orders = filter_trips_in_range(
        trip_orders, period_spec.span, "created_at"
    ).join(payouts, "external_id", "left")
    trip_orders = stage(
        trip_orders.select("batch_id", "created_at", "plates", "payout"), "paid-riders"
    )
    trips = trip_orders.groupBy("batch_id").agg(
        *alias_columns(first_booked="min(created_at)", payout="max(payout)")
    )

    batch_vehicles = trip_orders.select(
        "batch_id", explode("plates").alias("plate")
    ).distinct()
    vehicle_counts = (
        period_spec.label(
            lookup_join(batch_vehicles, trips, "batch_id", "inner"),
            "first_booked",
            utc=True,
        )
        .groupBy(period_spec.key)
        .agg(*alias_columns(active_vehicles="count(DISTINCT plate)"))
    )
    totals = (
        period_spec.label(trips, "first_booked", utc=True)
        .groupBy(period_spec.key)
        .agg(
            *alias_columns(
                trips="count(*)",
                paid_trips="count(payout)",
                earnings=total("payout").cast("double"),
            )
        )
        .join(vehicle_counts, period_spec.key, "left")
        .fillna({"active_vehicles": 0})
    )
    return totals.select(
        *(period_spec.key, "trips", "paid_trips", "active_vehicles", "earnings"),
        *alias_columns(
            trips_per_vehicle=ratio("trips", "active_vehicles"),
            earnings_per_trip=ratio("earnings", "paid_trips"),
            earnings_per_vehicle=ratio("earnings", "active_vehicles"),
        ),
    )


def compute_owner_batch_completion(
    orders: DataFrame,
    links: DataFrame,
    partners: DataFrame,
    period_spec: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Count accepted and completed batches per truck owner, dating each batch by its first booking.

    Acceptance is not recorded, so any assignment of an owner's truck to an order currently in the batch is a proxy.
    The owner completed the batch if such an assignment is still active on a delivered order of a finished batch.
    """
    delivered_condition = f"{COMPLETED} AND {DELIVERED} AND batch_status = 2"
    assignments_expr = "transform(assignments, it -> struct(it.registration_number AS plate, it.is_active AND carried AS kept))"
    batched_orders = orders.join(get_latest_links(links), "order_id").withColumn(
        "carried", expr(delivered_condition)
    )
    # Use inline_outer so that orders without an assignment still contribute to the batch's first booking time.
    batch_assignments = (
        batched_orders.selectExpr(
            "batch_id", "created_at", f"inline_outer({assignments_expr})"
        )
        .groupBy("batch_id", "plate")
        .agg(*alias_columns(first_booked="min(created_at)", kept="bool_or(kept)"))
    )
    batch_assignments = stage(batch_assignments, "batch-trucks")
    batches = period_spec.label(
        batch_assignments.groupBy("batch_id").agg(
            *alias_columns(began="min(first_booked)")
        ),
        "began",
        utc=True,
    )
    accepted_batches = (
        lookup_join(batch_assignments, batches, "batch_id", "inner")
        .join(get_owner_plates(partners), "plate")
        .groupBy(period_spec.key, "partner_id", "batch_id")
        .agg(*alias_columns(kept="bool_or(kept)"))
    )
    agg_exprs = alias_columns(
        accepted="count(*)",
        completed="count_if(kept)",
        completion_pct=percent_where("kept"),
    )
    return accepted_batches.groupBy(period_spec.key, "partner_id").agg(*agg_exprs)


def compute_reallocation_rate(
    orders: DataFrame, routes: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute the share of ever-assigned orders that had two or more distinct vehicles, per city and overall."""
    route_cities = routes.where(ACTIVE_ROUTE).selectExpr(
        "route_id", "pickup_city AS city"
    )
    assigned_orders = (
        period_spec.label(orders, "created_at", utc=True)
        .withColumn(
            "vehicles",
            expr(
                "array_size(array_compact(array_distinct(assignments.registration_number)))"
            ),
        )
        .where("vehicles > 0")
        .join(route_cities, "route_id", "left")
    )
    return (
        with_totals(assigned_orders, city=NETWORK)
        .groupBy(period_spec.key, "city")
        .agg(*alias_columns(assigned="count(*)", reallocated="count_if(vehicles > 1)"))
        .withColumn("reallocation_pct", percent("reallocated", "assigned"))
    )
