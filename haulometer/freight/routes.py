"""Route and corridor metrics.

Orders are aggregated to one row per route before ranking, so the unpartitioned windows in this module never
process more rows than the route table contains.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    percent_rank,
    row_number,
    sequence,
    struct,
    when,
)

from haulometer.freight.rules import (
    ACTIVE_ROUTE,
    COMPLETED,
    ended_quickly,
    gross_fare,
    net_fare,
    with_route_label,
)
from haulometer.functions.expressions import all_of, first_match, alias_columns
from haulometer.functions.measures import (
    count_where,
    percent,
    ratio,
    percent_where,
    total,
    to_whole_major_units,
)
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import MONTHLY, Calendar, PeriodSpec, DateRange
from haulometer.operators.reshape import build_label_grid
from haulometer.settings import HUB_CITIES

RECENT_DAYS = 7

# Inclusive upper bound of each tier, as a percent rank by descending order volume.
VOLUME_TIERS = {"TOP_10": 0.1, "TOP_25": 0.25, "TOP_50": 0.5}


def compute_route_totals(
    orders: DataFrame, routes: DataFrame, report_day: date
) -> DataFrame:
    """Compute additive measures and a ``rank`` for each route with bookings in the last seven days.

    Counts and ``quoted`` are filtered by booking time; ``net`` and ``gross`` by the completed orders' last update.
    """
    date_range = DateRange.ending(report_day, RECENT_DAYS)
    booked = date_range.holds("created_at", utc=True)
    paid = all_of(COMPLETED, date_range.holds("updated_at", utc=True))
    date_filter = f"{date_range.finds(orders, 'created_at', utc=True)} OR {date_range.finds(orders, 'updated_at', utc=True)}"
    totals = (
        with_route_label(orders.where(date_filter), routes)
        .groupBy("route")
        .agg(
            *alias_columns(
                placed=count_where(booked),
                completed=count_where(booked, COMPLETED),
                quick=count_if(expr(booked) & ended_quickly()),
                quoted=to_whole_major_units(
                    total("estimated_fare", all_of(booked, COMPLETED))
                ),
                net=to_whole_major_units(total(net_fare(), paid)),
                gross=to_whole_major_units(total(gross_fare(), paid)),
            )
        )
    )
    rank_window = Window.orderBy(desc("completed"), desc("net"), "route")
    return totals.where("placed > 0").withColumn("rank", row_number().over(rank_window))


def with_trip_totals(
    totals: DataFrame,
    daily_orders_per_trip: DataFrame,
    daily_utilisation: DataFrame,
    routes: DataFrame,
    report_day: date,
) -> DataFrame:
    """Join seven-day sums of daily ``orders_per_trip`` and ``truck_utilisation`` to ``compute_route_totals`` output."""
    daily_metrics = union_by_name(
        [
            daily_orders_per_trip.selectExpr(
                "day", "route_id", "orders AS trip_orders", "trips"
            ),
            daily_utilisation.select("day", "route_id", "weight_kg", "capacity_kg"),
        ]
    )
    trip_totals = (
        with_route_label(
            daily_metrics.where(DateRange.ending(report_day, RECENT_DAYS).holds("day")),
            routes,
        )
        .groupBy("route")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trip_orders", "trips", "weight_kg", "capacity_kg")
            )
        )
    )
    return totals.join(trip_totals, "route", "left")


def build_route_scorecard(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes from ``compute_route_totals``, plus ``Other routes`` and ``All routes`` rollups.

    Ratios are computed from the summed measures.
    """
    other_position = top_n + 1
    total_position = top_n + 2
    measures = [name for name in totals.columns if name not in ("route", "rank")]
    exploded = totals.withColumn(
        "position",
        explode(expr(f"array(least(rank, {other_position}), {total_position})")),
    )
    route_label = f"CASE position WHEN {other_position} THEN 'Other routes' WHEN {total_position} THEN 'All routes' ELSE max(route) END"
    ratios = {
        "fulfilment_pct": percent("completed", "placed"),
        "fulfilment_excl_quick_pct": percent("completed", "placed - quick"),
        "aov": ratio("quoted", "completed"),
    }
    if "trips" in measures:
        ratios["orders_per_trip"] = ratio("trip_orders", "trips")
        ratios["utilisation_pct"] = percent("weight_kg", "capacity_kg")
    return (
        union_by_name(
            [
                exploded,
                build_label_grid(
                    totals.sparkSession, position=[other_position, total_position]
                ),
            ]
        )
        .groupBy("position")
        .agg(
            *alias_columns(route=route_label),
            *(total(measure).alias(measure) for measure in measures),
        )
        .select(
            "position",
            "route",
            "placed",
            "completed",
            "net",
            "gross",
            *alias_columns(**ratios),
        )
    )


def compute_corridor_balance(
    totals: DataFrame,
    hubs: Sequence[str] = HUB_CITIES,
    top_n: int = 30,
    max_two_way: int = 8,
    max_one_way: int = 3,
) -> DataFrame:
    """Pair the ``top_n`` busiest routes with their reverse routes and keep the largest one-way and two-way corridors.

    A two-way corridor's origin is the city listed first in ``hubs``, falling back to alphabetical order, so its
    direction is stable from day to day. ``return_pct`` is the percentage of completed orders in the reverse direction.
    """

    def city_sort_key(city_col: str) -> Column:
        hub_position = array_position(
            lit(list(hubs)).cast("array<string>"), col(city_col)
        )
        return struct(
            (hub_position == 0).alias("not_a_hub"),
            hub_position.alias("place"),
            col(city_col).alias("city"),
        )

    legs = totals.where("contains(route, '-')").selectExpr(
        "*",
        "substring_index(route, '-', 1) AS start",
        "substr(route, instr(route, '-') + 1) AS finish",
    )
    sort_keys = city_sort_key("start"), city_sort_key("finish")
    city_pairs = legs.groupBy(
        *alias_columns(
            hub=least(*sort_keys)["city"], spoke=greatest(*sort_keys)["city"]
        )
    ).agg(
        *alias_columns(
            outbound=F.sum(when(sort_keys[0] <= sort_keys[1], col("completed"))),
            inbound=F.sum(when(sort_keys[0] >= sort_keys[1], col("completed"))),
            rank="min(rank)",
            net="sum(net)",
            gross="sum(gross)",
            fulfilment_pct=percent("sum(completed)", "sum(placed)"),
        )
    )
    corridors = city_pairs.where(col("rank") <= top_n).selectExpr(
        "if(outbound IS NULL, spoke, hub) AS origin",
        "if(outbound IS NULL, hub, spoke) AS destination",
        "if(outbound + inbound IS NULL, 'one_way', 'two_way') AS kind",
        "coalesce(outbound, inbound) AS forward",
        "if(outbound IS NULL, NULL, inbound) AS backward",
        "* EXCEPT (hub, spoke, outbound, inbound)",
    )
    rank_window = Window.partitionBy("kind").orderBy(
        expr("forward + coalesce(backward, 0)").desc(), "rank"
    )
    return (
        corridors.withColumn("rank", row_number().over(rank_window))
        .where(
            col("rank")
            <= when(col("kind") == "two_way", max_two_way).otherwise(max_one_way)
        )
        .withColumn("return_pct", percent("backward", "forward + backward"))
        .drop("rank")
    )


def route_weekly_trend(
    orders: DataFrame,
    routes: DataFrame,
    report_day: date,
    top_n: int = 12,
    weeks: int = 13,
) -> DataFrame:
    """Compute weekly order counts and fulfilment for the routes with the most completions in the last seven days.

    The last week ends on ``report_day``. Weeks without orders are zero-filled.
    """
    first_monday = DateRange.week(report_day).first - timedelta(weeks=weeks - 1)
    recent_range = DateRange.ending(report_day, RECENT_DAYS)
    weekly_calendar = Calendar(
        "week", DateRange(min(first_monday, recent_range.first), report_day)
    )
    series = (
        with_route_label(weekly_calendar.label(orders, "created_at", utc=True), routes)
        .groupBy("route", "week")
        .agg(
            *alias_columns(
                placed="count(*)",
                completed=count_where(COMPLETED),
                recent=count_where(
                    COMPLETED, recent_range.holds("created_at", utc=True)
                ),
            )
        )
        .groupBy("route")
        .agg(
            *alias_columns(
                recent="sum(recent)",
                by_week="map_from_entries(collect_list((week, struct(placed, completed))))",
            )
        )
    )
    week_starts = sequence(lit(first_monday), lit(report_day), expr("INTERVAL 7 DAYS"))
    return (
        series.where("recent > 0")
        .orderBy(desc("recent"), "route")
        .limit(top_n)
        .withColumn("week", explode(week_starts))
        .selectExpr(
            "route",
            "week",
            "by_week[week].placed AS placed",
            "by_week[week].completed AS completed",
        )
        .withColumn("fulfilment_pct", percent("completed", "placed", 2))
        .fillna(0)
    )


def compute_route_volume_tiers(
    orders: DataFrame, routes: DataFrame, period: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute each route's order count, fulfilment rate and volume tier per period.

    ``standing`` is the percent rank by order volume, from 0 for the highest volume to 1 for the lowest.
    """
    route_names = routes.where("route_name IS NOT NULL").selectExpr(
        "route_id", "trim(route_name) AS route"
    )
    tier_conditions = {
        tier: col("standing") <= bound for tier, bound in VOLUME_TIERS.items()
    }
    return (
        period.label(orders, "created_at", utc=True)
        .join(route_names, "route_id")
        .groupBy(period.key, "route")
        .agg(*alias_columns(placed="count(*)", fulfilment_pct=percent_where(COMPLETED)))
        .withColumn(
            "standing",
            percent_rank().over(Window.partitionBy(period.key).orderBy(desc("placed"))),
        )
        .withColumn("tier", first_match(tier_conditions, "BOTTOM_50"))
    )


def filter_two_way_routes(routes: DataFrame) -> DataFrame:
    """Keep active routes whose reverse route is also active, so a truck can carry a return load."""
    active_routes = routes.where(ACTIVE_ROUTE)
    origin, destination = (
        expr(f"trim(split_part(route_name, ' - ', {part}))") for part in (1, 2)
    )
    reverse_routes = active_routes.select(
        *alias_columns(reverse_start=destination, reverse_finish=origin)
    )
    return active_routes.join(
        reverse_routes,
        (origin == col("reverse_start")) & (destination == col("reverse_finish")),
        "left_semi",
    )
