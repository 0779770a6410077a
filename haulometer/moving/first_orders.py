"""Metrics for the original monthly review, which counts only the first non-cancelled order of each request.

Its thresholds and timestamp columns differ slightly from those of the catalog sections with the same names.
Stored history was computed with these definitions, so they are maintained separately.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    desc,
    expr,
    inline,
    isnotnull,
    percentile,
    struct,
    when,
)

from haulometer.customers.accounts import filter_known_customers
from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.geo import distance_km
from haulometer.functions.measures import percent, percent_where
from haulometer.functions.times import minutes_between
from haulometer.moving.arrival import START_EVENT, pickup_point
from haulometer.moving.durations import stage_minutes
from haulometer.moving.edits import edit_rates
from haulometer.moving.funnel import (
    CHANNEL_CONDITIONS,
    FUNNEL_COUNTS,
    build_funnel_events,
)
from haulometer.moving.rules import COMPLETED, FLAGGED_NOT_NANO, INTRA_CITY
from haulometer.moving.tickets import RAISED_BY_CREW, count_by_stage, rates_by_stage
from haulometer.operators.grouping import explode_by_conditions, top_n_per_key
from haulometer.operators.joins import semi_join
from haulometer.operators.periods import MONTHLY, PeriodSpec

# The sections read only these columns, so no others need to be staged.
LEAD_COLUMNS = ("opp_id", "sr_id", "opp_created_ts", "source", "source_details")
ORDER_COLUMNS = (
    "order_id",
    "sr_id",
    "crn",
    "order_status",
    "is_nano_order",
    "created_ts",
    "shifting_ts",
    "vendor_accepted_ts",
    "supervisor_assigned_ts",
    "trip_started_ts",
    "shifting_started_ts",
    "pickup_completed_ts",
    "completed_ts",
    "locations",
    "attempts",
    "modifications",
)

_REVIEW_FILTER = all_of("user_flag = 'normal'", INTRA_CITY)
_COMPLETED_NON_NANO = all_of(COMPLETED, FLAGGED_NOT_NANO)


def filter_review_leads(leads: DataFrame) -> DataFrame:
    """Return intra-city leads from users flagged ``normal`` (case-sensitive)."""
    return leads.where(_REVIEW_FILTER).select(*LEAD_COLUMNS)


def get_first_non_cancelled_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the earliest non-cancelled order per request. Orders with a null ``sr_id`` form a single group."""
    eligible_orders = filter_known_customers(
        orders.where(all_of(_REVIEW_FILTER, "order_status != 'cancelled'")), accounts
    )
    return top_n_per_key(eligible_orders, ["sr_id"], ["created_ts", "order_id"]).select(
        *ORDER_COLUMNS
    )


def get_lead_sources(leads: DataFrame) -> DataFrame:
    """Return the source columns of the lead with the highest ``opp_id`` for each request."""
    latest_leads = top_n_per_key(
        leads.where("sr_id IS NOT NULL"), ["sr_id"], [desc("opp_id")]
    )
    return latest_leads.select("sr_id", "source", "source_details")


def first_order_funnel(
    leads: DataFrame,
    first_orders: DataFrame,
    cut: PeriodSpec = MONTHLY,
    lead_sources: DataFrame | None = None,
) -> DataFrame:
    """Compute conversion from ``filter_review_leads`` output to first orders. Rows count in every matching channel.

    Pass ``lead_sources`` to reuse staged ``get_lead_sources`` output. Both sides of the join have one row per request.
    """
    orders = first_orders.join(
        get_lead_sources(leads) if lead_sources is None else lead_sources,
        "sr_id",
        "left",
    )
    events = cut.label(
        build_funnel_events(leads, orders, "source", "source_details"), "created_ts"
    )
    counts = (
        explode_by_conditions(events, "channel", {**CHANNEL_CONDITIONS, "all": "true"})
        .groupBy(cut.key, "channel")
        .agg(*alias_columns(**FUNNEL_COUNTS))
    )
    total_orders = expr("max(if(channel = 'all', orders, NULL))").over(
        Window.partitionBy(cut.key)
    )
    return counts.withColumns(
        {
            "conversion_pct": percent("orders", "leads", 2),
            "order_share_pct": percent("orders", total_orders, 2),
        }
    )


def same_month_tickets(
    first_orders: DataFrame, tickets: DataFrame, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute tickets per order, counting tickets raised in a period in which an allocation of the order completed.

    Periods are derived from the stored UTC timestamps, without time zone conversion.
    """
    attempts = first_orders.where(FLAGGED_NOT_NANO).select(
        "order_id", "crn", inline("attempts")
    )
    allocated_orders = (
        cut.label(attempts, "completed_at")
        .select(cut.key, "crn", "order_id")
        .distinct()
    )
    order_counts = allocated_orders.groupBy(cut.key).agg(
        *alias_columns(orders_base="count(*)")
    )
    eligible_tickets = cut.label(
        tickets.where("raised_by NOT ILIKE '%detractor%'"), "created_at"
    )
    join_key = struct(cut.key, "crn").alias("crn_in_period")
    matched_tickets = semi_join(
        eligible_tickets.where("crn IS NOT NULL").select("*", join_key),
        allocated_orders.select(join_key),
        "crn_in_period",
    )
    ticket_counts = count_by_stage(matched_tickets, cut.key, RAISED_BY_CREW)
    return rates_by_stage(
        order_counts.join(ticket_counts, cut.key, "left").fillna(0), cut.key, 4
    )


def arrival_and_durations(
    first_orders: DataFrame, actions: DataFrame, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute on-time arrival rates and stage duration percentiles for completed first orders, by completion time.

    The on-time thresholds (30 minutes and 2 km) are inclusive, and a long delay is strictly over 60 minutes.
    Stage durations use supervisor assignment as the handover timestamp.
    """
    latest_start_events = top_n_per_key(
        actions.where(START_EVENT), ["order_id"], [desc("event_ts"), desc("id")]
    )
    moves = (
        cut.label(first_orders.where(_COMPLETED_NON_NANO), "completed_ts")
        .withColumn("pickup", pickup_point())
        .join(latest_start_events, "order_id", "left")
        .withColumns(
            {
                "late": minutes_between("shifting_ts", "event_ts"),
                "km": distance_km("pickup", "location"),
            }
        )
    )
    duration_cols = stage_minutes(handover="supervisor_assigned_ts")
    duration_cols = {"assign": duration_cols.pop("accept"), **duration_cols}
    has_started = isnotnull("shifting_started_ts")
    return moves.groupBy(cut.key).agg(
        *alias_columns(
            orders="count(*)",
            ota_pct=percent_where("late <= 30 AND km <= 2", digits=2),
            long_delay_pct=percent_where("late > 60", digits=4),
        ),
        *(
            percentile(when(has_started, col), 0.8).alias(f"p80_{stage}")
            for stage, col in duration_cols.items()
        ),
    )


def first_order_edits(first_orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute ``edit_rates`` for completed first orders, by booking time."""
    return edit_rates(first_orders.where(_COMPLETED_NON_NANO), cut)
