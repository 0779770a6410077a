"""Session funnel metrics, from the first vehicle list view to booking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from haulometer.customers.accounts import filter_external_customers
from haulometer.freight.rules import COMPLETED
from haulometer.functions.expressions import first_match, alias_columns
from haulometer.functions.measures import percent, ratio
from haulometer.functions.times import seconds_between
from haulometer.operators.grouping import count_distinct_entities
from haulometer.operators.joins import lookup_join, union_by_name
from haulometer.operators.percentiles import percentiles
from haulometer.operators.periods import MONTHLY, PeriodSpec
from haulometer.sessions.events import (
    VARIANT_ALIASES,
    BOOKING_CLICK,
    HAS_SESSION_ID,
    LIST_SHOWN,
    ORDER_PLACED,
    QUOTE_SHOWN,
    freight_position,
    filter_freight_views,
    may_contain_freight,
    with_attributes,
)


def session_conversion(events: DataFrame, period: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute session-to-order conversion. Events with a null session ID count as one session per period."""
    labeled_df = period.label(events, "event_timestamp", utc=True)
    counts = count_distinct_entities(
        labeled_df,
        [period.key],
        "app_session_id",
        sessions="true",
        ordering_sessions=ORDER_PLACED,
    )
    return counts.withColumn(
        "conversion_pct", percent("ordering_sessions", "sessions", 2)
    )


def session_funnel(
    events: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    period: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Count sessions with a freight view, quote view or booking click, by new or repeat customer and by variant.

    Steps are counted independently, so a conversion rate can exceed 1. A customer counts as repeat from the
    creation time of their first completed order.
    """
    funnel_events = events.where(HAS_SESSION_ID).where(
        expr(f"{QUOTE_SHOWN} OR {BOOKING_CLICK}")
        | (expr(LIST_SHOWN) & may_contain_freight())
    )
    variant_conditions = {
        arm: col("variant_name").isin(*aliases)
        for arm, aliases in VARIANT_ALIASES.items()
    }
    funnel_events = (
        with_attributes(
            period.label(funnel_events, "event_timestamp", utc=True),
            "vehicle_ids_seq",
            "variant_name",
        )
        .where(~expr(LIST_SHOWN) | freight_position().isNotNull())
        .withColumn("variant", first_match(variant_conditions, "none"))
    )
    # Combine the first order time and internal flag into one lookup table so the events are joined only once.
    customers = _first_orders(orders).join(
        accounts.where("is_internal"), "customer_id", "full"
    )
    tagged_events = (
        lookup_join(
            funnel_events.where("customer_id IS NOT NULL"), customers, "customer_id"
        )
        .where("is_internal IS NULL")
        .withColumn(
            "customer_tag",
            expr("if(first_order_at <= event_timestamp, 'repeat', 'new')"),
        )
    )
    counts = count_distinct_entities(
        tagged_events,
        [period.key, "customer_tag", "variant"],
        "app_session_id",
        view_sessions=LIST_SHOWN,
        quote_sessions=QUOTE_SHOWN,
        book_sessions=BOOKING_CLICK,
    )
    return counts.withColumns(
        {
            "view_to_quote": ratio("quote_sessions", "view_sessions"),
            "quote_to_book": ratio("book_sessions", "quote_sessions"),
            "view_to_book": ratio("book_sessions", "view_sessions"),
        }
    )


def count_sessions_per_step(
    events: DataFrame, period: PeriodSpec = MONTHLY
) -> DataFrame:
    """Count distinct sessions independently for each step: ``viewed`` freight, ``quoted`` and ``clicked`` to book."""
    events = events.where(HAS_SESSION_ID)
    funnel_events = union_by_name(
        [
            filter_freight_views(events),
            events.where(f"{QUOTE_SHOWN} OR {BOOKING_CLICK}"),
        ]
    )
    funnel_events = period.label(funnel_events, "event_timestamp", utc=True)
    return count_distinct_entities(
        funnel_events,
        [period.key],
        "app_session_id",
        viewed=LIST_SHOWN,
        quoted=QUOTE_SHOWN,
        clicked=BOOKING_CLICK,
    )


def sessions_before_first_order(
    events: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    period: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Count new customers by the period of their first completed order, and their prior sessions with a freight view."""
    new_customers = filter_external_customers(_first_orders(orders), accounts)
    prior_views = lookup_join(
        filter_freight_views(events.where(HAS_SESSION_ID)),
        new_customers,
        "customer_id",
        "inner",
    ).where("event_timestamp < first_order_at")
    session_counts = (
        period.label(prior_views, "first_order_at", utc=True)
        .groupBy(period.key)
        .agg(*alias_columns(sessions="count(DISTINCT customer_id, app_session_id)"))
    )
    return (
        period.label(new_customers, "first_order_at", utc=True)
        .groupBy(period.key)
        .agg(*alias_columns(customers="count(*)"))
        .join(session_counts, period.key, "left")
        .fillna(0)
        .withColumn("mean_sessions", ratio("sessions", "customers", 2))
    )


def time_to_book(
    events: DataFrame, accounts: DataFrame, period: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute the median minutes from a session's first vehicle list view to its first subsequent booking click."""
    session_events = filter_external_customers(events.where(HAS_SESSION_ID), accounts)
    first_views = (
        session_events.where(LIST_SHOWN)
        .groupBy("app_session_id")
        .agg(*alias_columns(began="min(event_timestamp)"))
    )
    booking_durations = (
        lookup_join(
            session_events.where(BOOKING_CLICK), first_views, "app_session_id", "inner"
        )
        .where("event_timestamp > began")
        .groupBy("app_session_id", "began")
        .agg((seconds_between("began", "min(event_timestamp)") / 60).alias("minutes"))
    )
    labeled_df = period.label(booking_durations, "began", utc=True)
    return percentiles(
        labeled_df,
        [period.key],
        {"median_minutes": ("minutes", 0.5)},
        count_as="sessions",
    )


def _first_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.where(COMPLETED)
        .groupBy("customer_id")
        .agg(*alias_columns(first_order_at="min(created_at)"))
    )
