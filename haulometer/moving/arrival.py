"""On-time arrival metrics, based on the time and location of start events from the crew app."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, coalesce, col, count_if, desc, expr, lit

from haulometer.functions.expressions import all_of, first_match, alias_columns
from haulometer.functions.geo import distance_km
from haulometer.functions.lists import filter_array
from haulometer.functions.measures import count_where, percent, ratio
from haulometer.functions.times import seconds_between
from haulometer.moving.rules import COMPLETED, FINISHED_MOVE, INTRA_CITY
from haulometer.operators.grouping import first_per_key_with_ties
from haulometer.operators.periods import DAILY, MONTHLY, PeriodSpec

START_EVENT = "action = 'ShiftingStarted' AND order_id IS NOT NULL"

# Conditions on ``with_arrival_metrics`` output. Tied starts at different locations can match both ON_TIME and DELAYED.
ON_TIME = "minutes_late < 30 AND nearest_km < 2"
DELAYED = (
    "started_at IS NOT NULL AND (minutes_late < 30 AND farthest_km < 2) IS NOT TRUE"
)
LONG_DELAY = "minutes_late >= 60"

# Order columns required by ``on_time_arrival``.
ARRIVAL_COLUMNS = (
    *("order_id", "shifting_type", "order_status", "package_name"),
    *("shifting_ts", "completed_ts", "locations"),
)


def get_latest_start_events(actions: DataFrame) -> DataFrame:
    """Return the latest start event for each move, keeping timestamp ties that have different locations."""
    start_events = actions.where(START_EVENT).select(
        "order_id", "action", "event_ts", "location"
    )
    return first_per_key_with_ties(start_events, ["order_id"], [desc("event_ts")])


def pickup_point() -> Column:
    """Return the current version of an order's pickup address."""
    return array_max(filter_array("locations", "it.location_type = 0"))


def with_arrival_metrics(
    moves: DataFrame, actions: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Return one row per move, with its ``extra_columns`` and arrival metrics from its latest start event.

    Adds ``started_at``, ``minutes_late``, ``nearest_km`` and ``farthest_km``. The last two are the min and max
    distance from the pickup across tied events. A null distance is treated as infinite, so it fails any threshold.
    """
    pickup_distance_km = coalesce(distance_km("pickup", "location"), lit(float("inf")))
    return (
        moves.select(
            "order_id", "shifting_ts", *extra_columns, pickup_point().alias("pickup")
        )
        .join(get_latest_start_events(actions), "order_id", "left")
        .withColumn("km", pickup_distance_km)
        .groupBy("order_id", "shifting_ts", *extra_columns)
        .agg(
            *alias_columns(
                started_at="max(event_ts)", nearest_km="min(km)", farthest_km="max(km)"
            )
        )
        .withColumn("minutes_late", seconds_between("shifting_ts", "started_at") / 60)
    )


def on_time_arrival(
    orders: DataFrame, actions: DataFrame, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute the rate of completed moves that started under 30 minutes late and under 2 km away, by completion period.

    Moves without a start event count as ``unset`` and stay in the denominator. ``long_delay_share`` is a fraction.
    """
    moves = cut.span.keep(orders.where(FINISHED_MOVE), "completed_ts")
    return (
        cut.label(
            with_arrival_metrics(moves, actions, ["completed_ts"]), "completed_ts"
        )
        .groupBy(cut.key)
        .agg(
            *alias_columns(
                orders="count(*)",
                on_time=count_where(ON_TIME),
                delayed=count_where(DELAYED),
                unset=count_where("started_at IS NULL"),
                long_delay=count_where(LONG_DELAY),
            )
        )
        .withColumns(
            {
                "ota_pct": percent("on_time", "orders", 2),
                "long_delay_share": ratio("long_delay", "orders", 3),
            }
        )
    )


def on_time_by_slot(
    orders: DataFrame, actions: DataFrame, cut: PeriodSpec = DAILY, max_km: float = 0.5
) -> DataFrame:
    """Count starts at most 30 minutes late per city, scheduled day and time slot, with and without a distance check."""
    moves = cut.span.keep(
        orders.where(all_of(INTRA_CITY, COMPLETED, "pickup_city_name IS NOT NULL")),
        "shifting_ts",
    )
    slot = first_match(
        {
            "morning": "hour(shifting_ts) BETWEEN 4 AND 10",
            "afternoon": "hour(shifting_ts) BETWEEN 11 AND 15",
        },
        "evening",
    )
    is_on_time = expr("started_at <= shifting_ts + INTERVAL 30 MINUTES")
    return (
        cut.label(
            with_arrival_metrics(moves, actions, ["pickup_city_name"]), "shifting_ts"
        )
        .groupBy(col("pickup_city_name").alias("city"), cut.key, slot.alias("slot"))
        .agg(
            *alias_columns(
                orders="count(*)",
                on_time=count_if(is_on_time),
                on_time_near=count_if(is_on_time & (col("nearest_km") <= max_km)),
            )
        )
        .withColumns(
            {
                f"{metric}_pct": percent(metric, "orders")
                for metric in ("on_time", "on_time_near")
            }
        )
    )
