"""Metrics for truck trips (batches): utilisation, orders per trip and return trips.

The ``riders`` parameter takes the output of ``get_trip_orders``: one row per completed order linked to a trip.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode_outer, expr, inline, lit, when

from haulometer.freight.rules import (
    ACTIVE_ROUTE,
    CANCELLED,
    COMPLETED,
    DELIVERED,
    active_plates,
    declared_grams,
    get_delivered_links,
    get_latest_links,
    measured_grams,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.lists import array_max_where
from haulometer.functions.measures import GRAMS_PER_KG, percent, ratio, percent_where
from haulometer.functions.times import local_day
from haulometer.operators.joins import selective_semi_join, lookup_join, union_by_name
from haulometer.operators.periods import DAILY, MONTHLY, ONE_DAY, PeriodSpec, DateRange
from haulometer.operators.sequences import with_previous
from haulometer.sources.workspace import stage

NO_ROUTE = -1

# Most trucks have a trip within this lookback before a report's first day. The rest need a full-history lookup.
_PRIOR_TRIP_LOOKBACK = timedelta(days=7)


def get_completed_loads(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return completed orders with the columns needed for trip metrics, plus ``extra_cols``.

    ``kg`` is the measured weight, falling back to the declared weight, rounded to whole kg. ``plates`` holds the
    registration numbers of the order's active assignments.
    """
    weight_kg = F.round(
        coalesce(measured_grams(), declared_grams(), lit(0)) / GRAMS_PER_KG
    ).cast("bigint")
    return orders.where(COMPLETED).select(
        "order_id",
        "route_id",
        "created_at",
        "pickup_slot_start",
        *extra_cols,
        *alias_columns(kg=weight_kg, plates=active_plates()),
    )


def get_trip_orders(orders: DataFrame, links: DataFrame, *extra_cols: str) -> DataFrame:
    """Join ``get_completed_loads`` output to each order's latest link, dropping orders without a trip.

    ``capacity`` is the maximum weight capacity among that link's finished jobs.
    """
    latest_links = get_latest_links(links).withColumn(
        "capacity", array_max_where("jobs", "weight_capacity", "it.job_status = 6")
    )
    return get_completed_loads(orders, *extra_cols).join(
        latest_links.drop("jobs"), "order_id"
    )


def filter_trips_in_range(
    riders: DataFrame, date_range: DateRange, timestamp_col: str
) -> DataFrame:
    """Keep all orders of any trip that has at least one order with ``timestamp_col`` in ``date_range``."""
    return (
        selective_semi_join(
            riders, date_range.keep(riders, timestamp_col, utc=True), "batch_id"
        )
        if date_range.first
        else riders
    )


def truck_utilisation(riders: DataFrame, cut: PeriodSpec = DAILY) -> DataFrame:
    """Compute the weight capacity utilisation of finished trips, by period of the last pickup and main route."""
    per_route = (
        filter_trips_in_range(riders.where(DELIVERED), cut.span, "pickup_slot_start")
        .groupBy("batch_id", "route_id")
        .agg(
            *alias_columns(
                orders="count(*)",
                kg="sum(kg)",
                capacity="max(capacity)",
                finished="bool_or(batch_status = 2)",
                last_pickup="max(pickup_slot_start)",
            )
        )
    )
    batches = per_route.groupBy("batch_id").agg(
        *alias_columns(
            route_id=_main_route(),
            kg="sum(kg)",
            capacity="max(capacity)",
            finished="bool_or(finished)",
            last_pickup="max(last_pickup)",
        )
    )
    return (
        cut.label(
            batches.where("finished AND capacity IS NOT NULL"), "last_pickup", utc=True
        )
        .groupBy(cut.key, "route_id")
        .agg(
            *alias_columns(
                trips="count(*)", weight_kg="sum(kg)", capacity_kg="sum(capacity)"
            )
        )
        .withColumn("utilisation_pct", percent("weight_kg", "capacity_kg"))
    )


def orders_per_trip(riders: DataFrame, cut: PeriodSpec = DAILY) -> DataFrame:
    """Compute delivered orders per trip, including solo trips, by period of the first booking and main route."""
    batches = (
        filter_trips_in_range(riders.where(DELIVERED), cut.span, "created_at")
        .groupBy("batch_id", "route_id")
        .agg(*alias_columns(orders="count(*)", first_booked="min(created_at)"))
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                route_id=_main_route(),
                orders="sum(orders)",
                first_booked="min(first_booked)",
            )
        )
    )
    return (
        cut.label(batches, "first_booked", utc=True)
        .groupBy(cut.key, "route_id")
        .agg(*alias_columns(trips="count(*)", orders="sum(orders)"))
        .withColumn("orders_per_trip", ratio("orders", "trips"))
    )


def compute_clubbed_orders_per_trip(
    orders: DataFrame, links: DataFrame, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute completed orders per shared trip, defined as a batch ever linked to two or more of a period's orders."""
    completed = cut.label(orders.where(COMPLETED), "created_at", utc=True)
    return (
        completed.join(links.select("order_id", "batch_id").distinct(), "order_id")
        .groupBy(cut.key, "batch_id")
        .agg(*alias_columns(orders="count(*)"))
        .where("orders >= 2")
        .groupBy(cut.key)
        .agg(*alias_columns(trips="count(*)", orders="sum(orders)"))
        .withColumn("orders_per_trip", ratio("orders", "trips", 2))
    )


def compute_batch_size_distribution(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the count and percentage of trips by number of currently linked, uncancelled orders."""
    size_counts = (
        orders.where(f"NOT {CANCELLED}")
        .join(get_latest_links(links), "order_id")
        .groupBy("batch_id")
        .agg(*alias_columns(batch_size="count(*)"))
        .groupBy("batch_size")
        .agg(*alias_columns(trips="count(*)"))
    )
    # The unpartitioned window is cheap because there is only one row per batch size.
    return size_counts.withColumn(
        "trip_share_pct", percent("trips", "sum(trips) OVER ()")
    )


def compute_corridor_clubbing(
    orders: DataFrame, links: DataFrame, routes: DataFrame, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute orders per trip and the percentage of next-day trips, rolling routes up to corridors.

    A trip is dated by its first booking, counts in every corridor it serves, and is next-day when that booking
    was made before the day of its first slot.
    """
    corridors = routes.selectExpr(
        "route_id", "coalesce(corridor, trim(route_name)) AS corridor"
    )
    trip_window = Window.partitionBy("batch_id")
    legs = (
        orders.where(COMPLETED)
        .join(get_delivered_links(links), "order_id")
        .join(corridors, "route_id", "left")
        .groupBy("batch_id", expr("coalesce(corridor, 'Unknown') AS corridor"))
        .agg(
            *alias_columns(
                orders="count(*)",
                first_booked="min(created_at)",
                first_slot="min(pickup_slot_start)",
            )
        )
        .withColumns(
            {
                name: F.min(name).over(trip_window)
                for name in ("first_booked", "first_slot")
            }
        )
        .withColumn("next_day", _booked_a_day_ahead())
    )
    return (
        cut.label(legs, "first_booked", utc=True)
        .groupBy(cut.key, "corridor")
        .agg(
            *alias_columns(
                orders="sum(orders)", trips="count(*)", orders_per_trip="avg(orders)"
            ),
            percent_where("next_day").alias("next_day_pct"),
        )
    )


def compute_batch_delivery_mix(
    orders: DataFrame, links: DataFrame, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute trip share and orders per trip for same-day and next-day trips (see ``compute_corridor_clubbing``)."""
    batches = (
        orders.where(COMPLETED)
        .join(get_delivered_links(links), "order_id")
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                orders="count(*)",
                first_booked="min(created_at)",
                first_slot="min(pickup_slot_start)",
            )
        )
    )
    return (
        cut.label(batches, "first_booked", utc=True)
        .groupBy(
            cut.key,
            when(_booked_a_day_ahead(), "next_day")
            .otherwise("same_day")
            .alias("delivery_type"),
        )
        .agg(
            *alias_columns(
                trips="count(*)", orders="sum(orders)", orders_per_trip="avg(orders)"
            )
        )
        .withColumn(
            "trip_share_pct",
            percent("trips", F.sum("trips").over(Window.partitionBy(cut.key))),
        )
    )


def return_trip_share(
    riders: DataFrame, routes: DataFrame, partners: DataFrame, cut: PeriodSpec = DAILY
) -> DataFrame:
    """Compute the percentage of trips that return a truck to its pickup zone after an earlier trip.

    A trip is a return when, for one of its trucks, an order drops in that truck's zone and was linked strictly
    after the truck's previous trip began. Previous trips come from the full history, regardless of ``cut``. A trip
    counts in each period in which an order was linked to it.
    """
    assignments = stage(
        _get_truck_assignments(
            _get_candidate_trip_orders(riders, cut.span), routes, partners
        ),
        "truck-stints",
    )
    truck_history = assignments.where("plate IS NOT NULL")
    if cut.span.first:
        truck_history = union_by_name(
            [
                truck_history,
                stage(
                    _find_prior_trips(riders, truck_history, cut.span.first),
                    "earlier-trips",
                ),
            ]
        )
    truck_trips = truck_history.groupBy("plate", "batch_id").agg(
        *alias_columns(began="min(began)", headed_home="max(headed_home)")
    )
    return_trips = (
        with_previous(truck_trips, ["plate"], ["began", "batch_id"], ["began"])
        .where("headed_home > previous.began")
        .selectExpr("batch_id", "true AS is_return")
        .distinct()
    )
    return (
        cut.label(assignments, "day")
        .select(cut.key, "batch_id")
        .distinct()
        .join(return_trips, "batch_id", "left")
        .groupBy(cut.key)
        .agg(
            *alias_columns(
                trips="count(*)",
                return_trips="count(is_return)",
                return_pct=percent_where("is_return"),
            )
        )
    )


def _get_candidate_trip_orders(riders: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the orders of trips linked in ``date_range``, and of any trips that may tie with them on start time."""
    if date_range.first is None:
        return riders
    trip_orders = filter_trips_in_range(riders, date_range, "linked_at")
    earlier_orders = DateRange(last=date_range.first - ONE_DAY).keep(
        trip_orders, "linked_at", utc=True
    )
    candidates = union_by_name(
        [
            date_range.keep(riders, "linked_at", utc=True),
            selective_semi_join(riders, earlier_orders, "linked_at"),
        ]
    )
    return selective_semi_join(riders, candidates, "batch_id")


def _find_prior_trips(
    riders: DataFrame, assignments: DataFrame, first_day: date
) -> DataFrame:
    """Find a trip for each truck that predates all its ``assignments``, if any. It need not be the most recent."""

    def get_earliest_trips(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("plate")
            .agg(*alias_columns(trip="min(struct(began, batch_id))"))
            .select("plate", "trip.*")
        )

    loads = riders.selectExpr(
        "explode(plates) AS plate", "linked_at AS began", "batch_id"
    )
    lookback_trips = get_earliest_trips(
        DateRange(first_day - _PRIOR_TRIP_LOOKBACK, first_day).keep(
            loads, "began", utc=True
        )
    )
    first_trips = get_earliest_trips(assignments).join(
        lookback_trips.selectExpr("plate", "began AS known"), "plate", "left"
    )
    return lookback_trips.union(
        get_earliest_trips(
            selective_semi_join(
                loads, first_trips.where("(known < began) IS NOT TRUE"), "plate"
            )
        )
    )


def _get_truck_assignments(
    riders: DataFrame, routes: DataFrame, partners: DataFrame
) -> DataFrame:
    """Aggregate order link times per batch, plate and day.

    ``began`` is the earliest link time. ``headed_home`` is the latest among orders dropped in the truck's pickup zone.
    """
    loads = riders.withColumn("plate", explode_outer("plates"))
    drop_cities = routes.where(ACTIVE_ROUTE).select("route_id", "drop_city")
    pickup_zones = (
        partners.select(inline("vehicles"))
        .where("service_zone_type = 'PICKUP' AND registration_number IS NOT NULL")
        .selectExpr(
            "struct(registration_number AS plate, service_zone_name AS drop_city) AS leg",
            "true AS homeward",
        )
        .distinct()
    )
    join_key = expr(
        "if(plate IS NULL OR drop_city IS NULL, NULL, struct(plate, drop_city))"
    )
    return (
        lookup_join(
            loads.join(drop_cities, "route_id", "left").withColumn("leg", join_key),
            pickup_zones,
            "leg",
            row_id="order_id",
        )
        .groupBy("batch_id", "plate", local_day("linked_at").alias("day"))
        .agg(
            *alias_columns(
                began="min(linked_at)", headed_home="max(if(homeward, linked_at, NULL))"
            )
        )
    )


def _main_route() -> Column:
    """Aggregate a batch's (route_id, orders) rows to the route with the most orders, breaking ties by lowest ID."""
    return expr(
        f"coalesce(min_by(route_id, if(route_id IS NULL, NULL, struct(-orders, route_id))), {NO_ROUTE})"
    )


def _booked_a_day_ahead() -> Column:
    return local_day("first_booked") < local_day("first_slot")
