"""Estimate active customers and sessions for any date range from daily sketches instead of raw events.

Distinct counts are not additive across days, but sketches can be merged. Theta sketches retain the smallest
hashes seen, so the estimate is exact at low cardinality and is unaffected by row order or duplicates.
"""

from calendar import MONDAY

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from haulometer.functions.times import GRAINS, period_start
from haulometer.operators.periods import ALL_TIME, Calendar, DateRange
from haulometer.operators.reshape import unpivot_variants

SUMMARY_TABLE = "daily_summaries"

# 2^14 hashes per sketch: at most 128 KiB, for a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14

# Prefix session IDs because sketches ignore empty strings.
_DISTINCT_COUNT_EXPRS = {
    "customers": "customer_id",
    "sessions": "'#' || app_session_id",
}


def daily_summaries(events: DataFrame, date_range: DateRange = ALL_TIME) -> DataFrame:
    """Return one bounded-size row per local day with the event count and sketches of customers and sessions."""
    sketches = (
        theta_sketch_agg(F.expr(expr), SKETCH_SIZE_LOG2).alias(name)
        for name, expr in _DISTINCT_COUNT_EXPRS.items()
    )
    labeled_df = Calendar("day", date_range).label(events, "event_timestamp", utc=True)
    return labeled_df.groupBy("day").agg(count("*").alias("event_rows"), *sketches)


def active_users(summaries: DataFrame, week_start: int = MONDAY) -> DataFrame:
    """Roll up daily summaries into event counts and estimated distinct customers and sessions by day, week and month."""
    grains = {
        grain: {"period_start": period_start("day", grain, week_start)}
        for grain in GRAINS
    }
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(name)
        for name in _DISTINCT_COUNT_EXPRS
    )
    return (
        unpivot_variants(summaries, summaries.columns, "grain", grains)
        .groupBy("grain", "period_start")
        .agg(F.sum("event_rows").alias("event_rows"), *estimates)
    )
