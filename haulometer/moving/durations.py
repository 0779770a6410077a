"""Stage durations of completed moves, in clock minutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_format

from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.times import minutes_between
from haulometer.moving.rules import FINISHED_MOVE, filter_by_city
from haulometer.operators.grouping import with_totals
from haulometer.operators.percentiles import (
    histogram,
    integer_percentiles_from_histogram,
)
from haulometer.operators.periods import MONTHLY, PeriodSpec

STAGES = ("accept", "prepare", "travel", "pickup", "deliver", "trip")
TIMED_MOVE = all_of(
    FINISHED_MOVE, "shifting_started_ts IS NOT NULL", "completed_ts IS NOT NULL"
)


def trip_minutes() -> Column:
    """Return the minutes from the start of shifting to order completion."""
    return minutes_between("shifting_started_ts", "completed_ts")


def stage_minutes(handover: str = "supervisor_accepted_ts") -> dict[str, Column]:
    """Map each stage and the whole ``trip`` to its minutes; ``handover`` names the supervisor handover timestamp."""
    return {
        "accept": minutes_between("vendor_accepted_ts", handover),
        "prepare": minutes_between(handover, "trip_started_ts"),
        "travel": minutes_between("trip_started_ts", "shifting_started_ts"),
        "pickup": minutes_between("shifting_started_ts", "pickup_completed_ts"),
        "deliver": minutes_between("pickup_completed_ts", "completed_ts"),
        "trip": trip_minutes(),
    }


def stage_durations(
    orders: DataFrame, cut: PeriodSpec = MONTHLY, city: str | None = None
) -> DataFrame:
    """Compute the exact p80 duration of each stage and the median trip duration, by scheduled start.

    Negative durations are kept. A null milestone timestamp excludes a move only from the stages that use it.
    """
    duration_cols = stage_minutes()
    percentile_specs = {
        f"p80_{stage}": (stage, 0.8) for stage in duration_cols if stage != "trip"
    }
    percentile_specs |= {"p50_trip": ("trip", 0.5), "p80_trip": ("trip", 0.8)}
    moves = cut.label(
        filter_by_city(orders, city).where(FINISHED_MOVE), "shifting_ts"
    ).withColumns(duration_cols)
    return integer_percentiles_from_histogram(
        histogram(moves, [cut.key], percentile_specs), [cut.key], percentile_specs, 1
    )


def trip_duration_cube(orders: DataFrame) -> DataFrame:
    """Compute p50 and p80 trip minutes by city and month, with subtotals and a grand total.

    Orders are aggregated once into a histogram of counts per city, month and minute. Like a quantile sketch, the
    histogram is bounded in size and can be merged for the totals, but it is exact.
    """
    duration_histogram = (
        MONTHLY.label(orders.where(TIMED_MOVE), "shifting_ts")
        .groupBy(
            "month",
            *alias_columns(
                city="coalesce(pickup_city_name, 'Unknown')", minutes=trip_minutes()
            ),
        )
        .agg(*alias_columns(moves="count(*)"))
        .withColumn("period", date_format("month", "yyyy-MM"))
    )
    return (
        with_totals(duration_histogram, city="(all)", period="(all)")
        .groupBy("city", "period")
        .agg(
            *alias_columns(
                orders="sum(moves)", marks="percentile(minutes, array(0.5, 0.8), moves)"
            )
        )
        .selectExpr(
            "city",
            "period",
            "orders",
            "marks[0] AS p50_minutes",
            "marks[1] AS p80_minutes",
        )
    )
