"""Lead-to-order funnel. Leads and orders are dated by their own creation times, so conversion is not a cohort rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from haulometer.customers.accounts import filter_known_customers
from haulometer.functions.expressions import all_of, first_match, alias_columns
from haulometer.functions.measures import count_where, percent
from haulometer.functions.times import truncate_to_month, truncate_to_week
from haulometer.moving.rules import (
    INTRA_CITY,
    HAS_MOVE_REFERENCE,
    NANO_PREFIX,
    NORMAL_USER,
    filter_by_city,
)
from haulometer.operators.grouping import top_n_per_key, with_totals
from haulometer.operators.joins import lookup_join
from haulometer.operators.periods import ALL_TIME, DAILY, MONTHLY, PeriodSpec, DateRange
from haulometer.operators.reshape import unpivot_variants

# A lead is assigned to the first matching channel; unmatched leads default to the mobile website.
CHANNEL_CONDITIONS = {
    "desktop": "source_details = 'Desktop Website'",
    "mobile": "source_details = 'Mobile Website'",
    "app": "source IN (1, 2, 3)",
    "others": "source = 4",
}
DEFAULT_CHANNEL = "mobile"

# Sentinel score for leads that requested a callback.
CALLBACK_SCORE = 999

FUNNEL_COUNTS = {"leads": "count_if(NOT is_order)", "orders": "count_if(is_order)"}

_NOT_KNOWN_NANO = f"({NANO_PREFIX}) IS NOT TRUE"


def filter_funnel_leads(leads: DataFrame, span: DateRange = ALL_TIME) -> DataFrame:
    """Return leads from normal users where the shifting type is intra-city or null."""
    return span.keep(leads, "opp_created_ts").where(
        all_of(NORMAL_USER, f"{INTRA_CITY} OR shifting_type IS NULL")
    )


def filter_booked_orders(
    orders: DataFrame, accounts: DataFrame, span: DateRange = ALL_TIME
) -> DataFrame:
    """Return intra-city orders from normal users, regardless of order status."""
    booked = span.keep(orders, "created_ts").where(
        all_of(NORMAL_USER, INTRA_CITY, HAS_MOVE_REFERENCE)
    )
    return filter_known_customers(booked, accounts)


def filter_funnel_orders(
    orders: DataFrame, accounts: DataFrame, span: DateRange = ALL_TIME
) -> DataFrame:
    """Apply ``filter_booked_orders`` and exclude Nano orders. Orders with a null package name are kept."""
    return filter_booked_orders(orders, accounts, span).where(_NOT_KNOWN_NANO)


def with_channel(leads: DataFrame) -> DataFrame:
    """Add each lead's ``channel``."""
    return leads.withColumn("channel", first_match(CHANNEL_CONDITIONS, DEFAULT_CHANNEL))


def get_lead_channels(
    leads: DataFrame, order_by: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select ``channel`` and ``extra_exprs`` from the latest lead per request, ranked by ``order_by`` descending."""
    request_leads = with_channel(leads.where("sr_id IS NOT NULL"))
    return top_n_per_key(
        request_leads, ["sr_id"], [desc(name) for name in order_by]
    ).selectExpr("sr_id", "channel", *extra_exprs)


def with_lead_channel(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``channel`` to each order by looking up its request in the ``get_lead_channels`` output."""
    return lookup_join(orders, channels, "sr_id", row_id="order_id").fillna(
        {"channel": DEFAULT_CHANNEL}
    )


def build_funnel_events(
    leads: DataFrame, orders: DataFrame, *columns: str
) -> DataFrame:
    """Union leads and orders into (created_ts, is_order, ``columns``) rows to aggregate with ``FUNNEL_COUNTS``."""
    return leads.selectExpr(
        "opp_created_ts AS created_ts", "false AS is_order", *columns
    ).unionByName(orders.selectExpr("created_ts", "true AS is_order", *columns))


def channel_funnel(
    leads: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    cut: PeriodSpec = MONTHLY,
    city: str | None = None,
    booked: DataFrame | None = None,
) -> DataFrame:
    """Compute leads, non-Nano orders, conversion and mix for every channel in each period with activity.

    The output has the four channels plus the ``website`` (desktop and mobile) and ``all`` rollups. An order is
    attributed to the lead with the highest ``opp_id`` on its request, even if that lead is excluded from the counts.
    Pass ``booked`` to reuse ``filter_funnel_orders`` output that already has a ``channel`` column.
    """
    if booked is None:
        booked = filter_funnel_orders(filter_by_city(orders, city), accounts, cut.span)
        booked = with_lead_channel(booked, get_lead_channels(leads, ["opp_id"]))
    events = build_funnel_events(
        with_channel(filter_funnel_leads(filter_by_city(leads, city), cut.span)),
        booked,
        "channel",
    )
    conditions = {name: f"channel = '{name}'" for name in CHANNEL_CONDITIONS}
    conditions |= {"website": "channel IN ('desktop', 'mobile')", "all": "true"}
    wide_df = (
        cut.label(events, "created_ts")
        .groupBy(cut.key)
        .agg(
            *(
                count_where(condition, "NOT is_order").alias(f"{name}_leads")
                for name, condition in conditions.items()
            ),
            *(
                count_where(condition, "is_order").alias(f"{name}_orders")
                for name, condition in conditions.items()
            ),
        )
    )
    variants = {
        name: {"leads": f"{name}_leads", "orders": f"{name}_orders"}
        for name in conditions
    }
    return unpivot_variants(
        wide_df, [cut.key, "all_leads", "all_orders"], "channel", variants
    ).withColumns(
        {
            "conversion_pct": percent("orders", "leads", 2),
            "order_share_pct": percent("orders", "all_orders", 2),
            "lead_share_pct": percent("leads", "all_leads", 2),
        }
    )


def funnel_conversion(
    leads: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    cut: PeriodSpec = MONTHLY,
    city: str | None = None,
) -> DataFrame:
    """Return the ``channel_funnel`` rows for channels with at least one lead or order, plus the total."""
    return (
        channel_funnel(leads, orders, accounts, cut, city)
        .where("channel != 'website' AND leads + orders > 0")
        .select(
            cut.key, "channel", "leads", "orders", "conversion_pct", "order_share_pct"
        )
    )


def funnel_trends(
    leads: DataFrame, orders: DataFrame, accounts: DataFrame, span: DateRange = ALL_TIME
) -> DataFrame:
    """Compute daily and weekly leads, non-Nano orders and conversion within each month, per city and overall.

    A week that spans two months is split between them, and both rows have the same Monday as ``period_start``.
    """
    booked = filter_funnel_orders(orders, accounts, span)
    events = build_funnel_events(
        filter_funnel_leads(leads, span), booked, "pickup_city_name AS city"
    )
    daily_counts = (
        DAILY.label(events, "created_ts")
        .groupBy("day", "city")
        .agg(*alias_columns(**FUNNEL_COUNTS))
    )
    grains = {
        "day": {"period_start": "day"},
        "week": {"period_start": truncate_to_week("day")},
    }
    return (
        with_totals(
            unpivot_variants(daily_counts, daily_counts.columns, "grain", grains),
            city="(all)",
        )
        .groupBy(
            truncate_to_month("day").alias("month"), "grain", "period_start", "city"
        )
        .agg(*alias_columns(leads="sum(leads)", orders="sum(orders)"))
        .withColumn("conversion_pct", percent("orders", "leads", 2))
    )


def callback_rate(leads: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute the share of intra-city leads that requested a callback, across all user types."""
    return (
        cut.label(leads.where(INTRA_CITY), "opp_created_ts")
        .groupBy(cut.key)
        .agg(
            *alias_columns(
                leads="count(*)",
                callbacks=count_where(f"opportunity_latest_score = {CALLBACK_SCORE}"),
            )
        )
        .withColumn("callback_pct", percent("callbacks", "leads", 2))
    )
