"""Service-level metrics for completed freight orders: allocation latency, SLA compliance and load weight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    when,
)

from haulometer.freight.rules import (
    COMPLETED,
    active_plates,
    declared_grams,
    get_delivered_links,
    measured_grams,
    get_owner_plates,
    with_pickup_city,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.lists import array_max_where, array_min_where
from haulometer.functions.measures import (
    GRAMS_PER_KG,
    count_where,
    percent,
    percent_where,
)
from haulometer.functions.times import elapsed_seconds, local_day, to_local, utc_time_on
from haulometer.operators.grouping import top_n_per_key
from haulometer.operators.joins import lookup_join
from haulometer.operators.percentiles import percentiles
from haulometer.operators.periods import MONTHLY, PeriodSpec
from haulometer.operators.reshape import unpivot_variants
from haulometer.sources.workspace import stage

# Vehicle allocation starts at this local hour on the day of the pickup slot.
DISPATCH_OPENS_HOUR = 8

# A perfect order is delivered within this many hours of the start of its pickup day.
DELIVERY_HOURS = 36

# Loads above this weight are outliers that would skew a city's mean.
VERY_HEAVY_KG = 2500


def compute_allocation_latency(
    orders: DataFrame, period: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute p50 and p80 vehicle allocation latency in minutes for completed orders, under three definitions.

    ``raw`` measures from booking to the first assignment. ``first`` ends at the first assignment and ``final`` at
    the last active one, or at the first if both have the same plate. These two exclude overnight waiting: they are
    0 for assignments up to 08:00 on the slot's day, and start from that time for orders booked on another day.
    Ties between simultaneous assignments are broken by the lowest plate.
    """

    def adjusted_latency_seconds(assigned_at_col: str) -> Column:
        return when(expr(f"{assigned_at_col} <= opens"), 0).otherwise(
            elapsed_seconds("clock_starts", assigned_at_col)
        )

    slot_day = local_day("pickup_slot_start")
    first_plate = array_min_where(
        "assignments", "registration_number", "it.created_at = first_at"
    )
    last_plate = array_min_where(
        "assignments", "registration_number", "it.created_at = last_at AND it.is_active"
    )
    assignment_times = (
        period.label(orders.where(COMPLETED), "created_at", utc=True)
        .withColumns(
            {
                "first_at": array_min("assignments.created_at"),
                "last_at": array_max_where("assignments", "created_at", "it.is_active"),
                "opens": utc_time_on(slot_day, DISPATCH_OPENS_HOUR),
                "booked_that_day": local_day("created_at") == slot_day,
            }
        )
        .withColumns(
            {
                "final_at": when(first_plate == last_plate, col("first_at")).otherwise(
                    col("last_at")
                ),
                "clock_starts": expr("if(booked_that_day, created_at, opens)"),
            }
        )
    )
    latency_variants = {
        "raw": {"seconds": elapsed_seconds("created_at", "first_at")},
        "first": {"seconds": adjusted_latency_seconds("first_at")},
        "final": {"seconds": adjusted_latency_seconds("final_at")},
    }
    latencies = unpivot_variants(
        assignment_times, [period.key], "clock", latency_variants
    ).selectExpr("*", "double(seconds) / 60 AS minutes")
    percentile_specs = {
        "p50_minutes": ("minutes", 0.5),
        "p80_minutes": ("minutes", 0.8),
    }
    return percentiles(
        latencies, [period.key, "clock"], percentile_specs, count_as="orders"
    )


def compute_pickup_drop_sla(
    orders: DataFrame, trip_log: DataFrame, period: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute on-time pickup and drop rates per period.

    Pickups are compared with the slot's end, with and without a one-hour grace period, and drops with the estimated
    delivery time. The denominator, ``logged``, counts only orders with a drop time in the trip log.
    """
    completed = period.label(orders.where(COMPLETED), "created_at", utc=True)
    return (
        _with_last_trip_log_entry(completed, trip_log)
        .groupBy(period.key)
        .agg(*_build_punctuality_aggregates())
    )


def compute_owner_service_levels(
    orders: DataFrame,
    partners: DataFrame,
    trip_log: DataFrame,
    claims: DataFrame,
    period: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Compute SLA rates (see ``compute_pickup_drop_sla``) and the partner-liable damage rate per truck owner.

    An order counts once for every owner of a truck that is assigned to it.
    """
    completed = orders.where(COMPLETED)
    carriers = completed.select("order_id", explode(active_plates()).alias("plate"))
    carriers = (
        carriers.join(get_owner_plates(partners), "plate")
        .select("order_id", "partner_id")
        .distinct()
    )
    enriched = _with_damage(
        _with_last_trip_log_entry(
            period.label(completed, "created_at", utc=True), trip_log
        ),
        claims,
    )
    return (
        enriched.join(carriers, "order_id")
        .groupBy(period.key, "partner_id")
        .agg(
            *_build_punctuality_aggregates(),
            percent_where("partner_is_liable").alias("partner_damage_pct"),
        )
        .drop("pickup_pct")
    )


def compute_batching_sla_breaches(
    orders: DataFrame,
    links: DataFrame,
    trip_log: DataFrame,
    period: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Compare pickup, drop and ``either`` breach rates on shared and solo trips, with the gap in percentage points.

    A trip is shared if it delivered more than one of the input orders, regardless of their period or trip log
    coverage. Pickups have a one-hour grace period. Each leg excludes orders with missing timestamps or deadlines.
    """
    delivered = orders.where(COMPLETED).join(get_delivered_links(links), "order_id")
    columns = (
        "external_id",
        "batch_id",
        "created_at",
        "pickup_slot_end",
        "estimated_delivery_ts",
    )
    delivered = stage(delivered.select(*columns), "delivered-orders")
    trips = delivered.groupBy("batch_id").agg(*alias_columns(is_shared="count(*) > 1"))
    enriched = _with_last_trip_log_entry(
        lookup_join(period.label(delivered, "created_at", utc=True), trips, "batch_id"),
        trip_log,
    )
    late_pickup = ~_picked_up_within_grace_period()
    late_drop = ~_dropped_on_time()
    breaches = {
        "pickup": late_pickup,
        "drop": late_drop,
        "either": when(
            late_pickup.isNotNull() & late_drop.isNotNull(), late_pickup | late_drop
        ),
    }
    return (
        unpivot_variants(
            enriched,
            [period.key, "is_shared"],
            "leg",
            {leg: {"breached": is_late} for leg, is_late in breaches.items()},
        )
        .where("breached IS NOT NULL")
        .groupBy(period.key, "leg")
        .agg(
            *alias_columns(
                shared_orders="count_if(is_shared)",
                solo_orders="count_if(NOT is_shared)",
                shared_breach_pct=percent_where("breached", "is_shared"),
                solo_breach_pct=percent_where("breached", "NOT is_shared"),
            )
        )
        .withColumn("excess_points", expr("shared_breach_pct - solo_breach_pct"))
    )


def compute_perfect_order_metrics(
    orders: DataFrame,
    trip_log: DataFrame,
    claims: DataFrame,
    period: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Compute the perfect order rate and the number of completed orders that failed each criterion.

    A perfect order is picked up by the end of its slot, is dropped by noon on the day after the slot, and has no
    measured weight discrepancy or damage claim. Only orders ``logged`` with both timestamps are evaluated, so
    missing trip log data does not count as a failure.
    """
    completed = period.label(orders.where(COMPLETED), "created_at", utc=True)
    delivery_deadline = to_local(
        utc_time_on(local_day("pickup_slot_start"), DELIVERY_HOURS)
    )
    enriched = _with_last_trip_log_entry(
        completed.withColumn("reweighed", measured_grams() != declared_grams()),
        trip_log,
    )
    enriched = _with_damage(enriched, claims).withColumns(
        {
            "picked_up": col("reached_pickup") <= to_local("pickup_slot_end"),
            "dropped": col("reached_drop") <= delivery_deadline,
        }
    )
    is_logged = "reached_pickup IS NOT NULL AND reached_drop IS NOT NULL"
    counts = alias_columns(
        completed="count(*)",
        logged=count_where(is_logged),
        late_pickups=count_where(is_logged, "picked_up IS NOT TRUE"),
        late_drops=count_where(is_logged, "dropped IS NOT TRUE"),
        reweighed=count_where(is_logged, "reweighed"),
        damaged=count_where(is_logged, "damaged"),
        perfect=count_where(
            is_logged,
            "picked_up",
            "dropped",
            "reweighed IS NOT TRUE",
            "damaged IS NOT TRUE",
        ),
    )
    return (
        enriched.groupBy(period.key)
        .agg(*counts)
        .withColumn("perfect_pct", percent("perfect", "logged"))
    )


def compute_weight_profile(
    orders: DataFrame, routes: DataFrame, period: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compare measured and declared weights and compute the mean weight in kg per pickup city."""
    weights = period.label(orders.where(COMPLETED), "created_at", utc=True).select(
        period.key,
        "route_id",
        *alias_columns(
            declared=declared_grams() / GRAMS_PER_KG,
            measured=measured_grams() / GRAMS_PER_KG,
        ),
    )
    return (
        with_pickup_city(weights, routes)
        .withColumn("kg", coalesce("measured", "declared"))
        .groupBy(period.key, "city")
        .agg(
            *alias_columns(
                orders="count(kg)",
                compared="count(measured, declared)",
                heavier=count_where("measured > declared"),
                lighter=count_where("measured < declared"),
                mean_kg="avg(kg)",
                mean_regular_kg=f"avg(if(kg <= {VERY_HEAVY_KG}, kg, NULL))",
            )
        )
        .where("orders > 0")
    )


def _with_last_trip_log_entry(orders: DataFrame, trip_log: DataFrame) -> DataFrame:
    """Left join each order to its trip log entry, deduplicating by keeping the highest ``row_id``."""
    last_entries = top_n_per_key(
        trip_log.where("external_id IS NOT NULL"), ["external_id"], [desc("row_id")]
    )
    return orders.join(last_entries, "external_id", "left")


def _with_damage(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Add the flags ``damaged`` (any damage claim, regardless of outcome) and ``partner_is_liable``."""
    damage_claims = claims.where("lower(claim_type) = 'damage'").groupBy("external_id")
    damage_flags = alias_columns(
        damaged="true",
        partner_is_liable="bool_or(lower(assessment.liable_party) = 'partner')",
    )
    return orders.join(damage_claims.agg(*damage_flags), "external_id", "left")


def _picked_up_within_grace_period() -> Column:
    return col("reached_pickup") <= to_local("pickup_slot_end + INTERVAL 1 HOUR")


def _dropped_on_time() -> Column:
    return col("reached_drop") <= to_local("estimated_delivery_ts")


def _build_punctuality_aggregates() -> list[Column]:
    """Build count and on-time rate aggregates for completed orders joined to the trip log."""
    is_logged = isnotnull("reached_drop")
    pickup_within_grace = _picked_up_within_grace_period()
    drop_on_time = _dropped_on_time()
    sla_conditions = {
        "pickup_pct": col("reached_pickup") <= to_local("pickup_slot_end"),
        "pickup_grace_pct": pickup_within_grace,
        "drop_pct": drop_on_time,
        "both_pct": pickup_within_grace & drop_on_time,
    }
    rates = {
        name: percent(count_if(is_logged & sla_met), count_if(is_logged))
        for name, sla_met in sla_conditions.items()
    }
    return alias_columns(completed="count(*)", logged=count_if(is_logged), **rates)
