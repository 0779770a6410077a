"""Availability, position and selection metrics for the freight option in the app's vehicle list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, expr, lit, when

from haulometer.customers.accounts import filter_external_customers
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import percent, percent_where, total
from haulometer.operators.periods import MONTHLY, PeriodSpec
from haulometer.sessions.events import (
    CONFIRMED,
    FREIGHT_OPTION_IDS,
    HAS_SESSION_ID,
    LIST_SHOWN,
    ORDER_PLACED,
    PRESELECTED,
    freight_position,
    may_contain_freight,
    with_attributes,
)

# Positions from this index onward are not visible on the first screen and are reported as one group.
LAST_POSITION = 4

_LIST_FLAGS = ("saw_list", "preselected", "chosen")


def serviceable_reach(events: DataFrame, period: PeriodSpec = MONTHLY) -> DataFrame:
    """Count sessions shown a vehicle list and those offered freight (``serviceable``), with the latter's conversion rates."""
    sessions = (
        _get_listing_events(events, period, also=ORDER_PLACED)
        .groupBy(period.key, "app_session_id")
        .agg(
            *alias_columns(
                offered="count(place) > 0", ordered=f"bool_or({ORDER_PLACED})"
            ),
            *(bool_or(flag).alias(flag) for flag in _LIST_FLAGS),
        )
    )
    return (
        sessions.where("saw_list")
        .groupBy(period.key)
        .agg(
            *alias_columns(
                sessions="count(*)",
                serviceable="count_if(offered)",
                serviceable_pct=percent_where("offered"),
            ),
            *(
                percent_where(step, among="offered").alias(f"{step}_pct")
                for step in ("preselected", "chosen", "ordered")
            ),
        )
    )


def listing_engagement(
    events: DataFrame, accounts: DataFrame, period: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute session counts and freight preselection and selection rates by position in the vehicle list.

    ``user_share_pct`` is the percentage of customers shown any list who saw freight in that position.
    """
    position_bitmask = expr(
        f"bit_or(if(place IS NULL, 0, shiftleft(1, int(least(place, {LAST_POSITION})))))"
    )
    # Aggregate per session and per customer in one pass, then count each combination of positions and flags.
    combination_counts = (
        filter_external_customers(_get_listing_events(events, period), accounts)
        .groupingSets(
            [[period.key, "app_session_id"], [period.key, "customer_id"]],
            period.key,
            "app_session_id",
            "customer_id",
        )
        .agg(
            position_bitmask.alias("places"),
            *(bool_or(flag).alias(flag) for flag in _LIST_FLAGS),
        )
        .groupBy(
            period.key, expr(HAS_SESSION_ID).alias("is_session"), "places", *_LIST_FLAGS
        )
        .agg(*alias_columns(members="count(*)"))
    )
    at_position = "getbit(places, position) = 1"
    session_count = total("members", f"is_session AND {at_position}")
    return (
        combination_counts.withColumn(
            "position", explode(lit(list(range(LAST_POSITION + 1))))
        )
        .groupBy(period.key, "position")
        .agg(
            *alias_columns(
                sessions=session_count,
                default_pct=percent(
                    total("members", f"is_session AND {at_position} AND preselected"),
                    session_count,
                ),
                chosen_pct=percent(
                    total("members", f"is_session AND {at_position} AND chosen"),
                    session_count,
                ),
                user_share_pct=percent(
                    total("members", f"NOT is_session AND {at_position}"),
                    total("members", "NOT is_session AND saw_list"),
                ),
            )
        )
        .where("sessions > 0")
    )


def _get_listing_events(
    events: DataFrame, period: PeriodSpec, also: str = "false"
) -> DataFrame:
    """Return vehicle list events and any matching ``also``, with the freight position (``place``) and list flags."""
    listing_events = events.where(HAS_SESSION_ID).where(
        expr(f"{LIST_SHOWN} OR {also}")
        | (expr(f"{PRESELECTED} OR {CONFIRMED}") & may_contain_freight())
    )
    listing_events = listing_events.withColumn(
        "variable_attr", when(may_contain_freight(), col("variable_attr"))
    )
    is_freight = col("vehicle_id").isin(*map(str, FREIGHT_OPTION_IDS))
    labeled_df = period.label(listing_events, "event_timestamp", utc=True)
    return with_attributes(labeled_df, "vehicle_ids_seq", "vehicle_id").withColumns(
        {
            "place": when(expr(LIST_SHOWN), freight_position()),
            "saw_list": expr(LIST_SHOWN),
            "preselected": expr(PRESELECTED) & is_freight,
            "chosen": expr(CONFIRMED) & is_freight,
        }
    )
