"""The eight digest sections. Each has one row per period and segment; three have an additional dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, when

from haulometer.digest import measures
from haulometer.digest.layout import SEGMENTS, Dimension, Layout
from haulometer.digest.tallies import CHANNEL_FUNNEL, OnDemandAggregates
from haulometer.digest.windows import get_digest_periods
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import percent, ratio, total
from haulometer.moving.allocation import BUCKET_EXPR
from haulometer.moving.funnel import CHANNEL_CONDITIONS
from haulometer.operators.joins import join_sections
from haulometer.operators.reshape import build_label_grid
from haulometer.sources import sheets

_KEYS = ["period", "segment"]


def funnel(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute leads, orders, conversion and order mix per channel, for periods with both leads and orders.

    A lead has no package, so leads and conversion are the same in every segment. An order is attributed to the
    channel of the latest lead created on its request.
    """
    layout = _build_layout(report_date).by(
        Dimension("came_by", "channel"), Dimension("package", "package")
    )
    in_channel = "channel IN ('all', came_by)"
    in_segment = "segment IN ('all', package)"
    funnel_counts = (
        source.sums(CHANNEL_FUNNEL, layout)
        .withColumn("segment", explode(lit(list(SEGMENTS))))
        .withColumn("channel", explode(lit(["all", *CHANNEL_CONDITIONS])))
        .groupBy(*_KEYS, "channel")
        .agg(
            *alias_columns(
                leads=total("leads", in_channel),
                orders=total("orders", f"{in_channel} AND {in_segment}"),
                channel_orders=total("orders", in_channel),
                segment_orders=total("orders", in_segment),
                has_both="sum(leads) > 0 AND sum(orders) > 0",
            )
        )
    )
    return funnel_counts.where("has_both").select(
        *_KEYS,
        "channel",
        "leads",
        "orders",
        *alias_columns(
            conversion_pct=percent("channel_orders", "leads"),
            order_share_pct=percent("orders", "segment_orders"),
        ),
    )


def allocation(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute allocation, cancellation and deviation measures for spot, scheduled and all moves."""
    layout = _build_layout(report_date).by(Dimension("bucket", BUCKET_EXPR, "all"))
    keys = [*_KEYS, "bucket"]
    rates = measures.compute_allocation_rates(source, layout)
    return rates.join(
        measures.compute_allocation_percentiles(source, layout), keys, "left"
    ).select(
        *keys,
        "allocation_pct",
        "deallocation_pct",
        "completion_pct",
        "cac_pct",
        "pac_pct",
        "poac_pct",
        "cancel_pct",
        "no_vendor_pct",
        "reschedule_pct",
        "over_two_deallocations_pct",
        "p75_dry_run",
        "p80_allocation",
        "p80_pickup_deviation",
        "p80_drop_deviation",
        "supervisor_changed_pct",
    )


def pricing(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute order value, fare increases and surge for every period and segment, each by its own date column."""
    layout = _build_layout(report_date)
    period_segment_grid = build_label_grid(
        source.tables.spark, period=layout.periods.ranges, segment=SEGMENTS
    )
    measure_dfs = (
        measure(source, layout)
        for measure in (measures.order_value, measures.fare_increases, measures.surge)
    )
    return join_sections([period_segment_grid, *measure_dfs], _KEYS, "left")


def trip_edits(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Inner-join stage durations (by move date) with edit rates (by booking date) for completed moves."""
    layout = _build_layout(report_date)
    return measures.compute_stage_durations(source, layout).join(
        measures.compute_booking_change_rates(source, layout), _KEYS
    )


def experience(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute completion score, promoter score and detractors, per vendor tier and ``Overall``."""
    layout = _build_layout(report_date).by(
        Dimension("vendor_tier", "coalesce(vendor_bucket_type, 'Unknown')", "Overall")
    )
    measure_dfs = [
        measures.compute_completion_score(source, layout),
        measures.ratings(source, layout),
    ]
    return join_sections(measure_dfs, [*_KEYS, "vendor_tier"])


def on_time(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute on-time and long-delay rates for completed moves."""
    return measures.compute_punctuality(source, _build_layout(report_date))


def tickets(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute tickets per order. ``headline_tpo``, for this month and last, excludes tickets from before last month."""
    layout = _build_layout(report_date)
    last_month_start = layout.periods.ranges["mtd_last"].first
    moves = source.completed_moves()
    support_tickets = source.tables.support_tickets
    ticket_rates = measures.compute_tickets_per_order(
        moves, support_tickets, layout, report_date, last_month_start
    )
    headline_tpo = when(
        expr("period IN ('mtd_this', 'mtd_last')"), ratio("recent_tickets", "orders")
    )
    return ticket_rates.withColumn("headline_tpo", headline_tpo).drop("recent_tickets")


def escalations(source: OnDemandAggregates, report_date: date) -> DataFrame:
    """Compute escalations (from the two manually maintained sheets) and damage claims per completed move."""
    return measures.compute_incident_rates(
        source,
        sheets.parse_escalations(source.tables.sheet_rows),
        _build_layout(report_date),
    )


def _build_layout(report_date: date) -> Layout:
    return Layout(get_digest_periods(report_date))
