"""Digest measures. Each accepts any layout, breaks it down by the three segments and returns unrounded values.

The period sections, the city grids and the weekly trends all use these definitions.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr

from haulometer.digest import tallies
from haulometer.digest.layout import (
    SEGMENT_BY_FLAG,
    SEGMENT_BY_PREFIX,
    BOOKING_SEGMENT,
    TICKET_SEGMENT,
    Layout,
)
from haulometer.digest.tallies import OnDemandAggregates
from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.measures import MINOR_UNITS_PER_MAJOR, percent, ratio, total
from haulometer.moving.rules import COMPLETED, INTRA_CITY, HAS_MOVE_REFERENCE
from haulometer.moving.tickets import (
    IS_SUPPORT_REQUEST,
    HAS_TICKET_NUMBER,
    RAISED_BY_CUSTOMER,
)
from haulometer.operators.joins import lookup_join, union_by_name
from haulometer.operators.percentiles import (
    percentiles_from_histogram,
    integer_percentiles_from_histogram,
)
from haulometer.operators.periods import DateRange


def bookings(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Count booked ``orders`` by booking time."""
    return source.sums(tallies.BOOKINGS, layout.by(BOOKING_SEGMENT))


def compute_allocation_rates(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Compute ``orders`` and supply, outcome and supervisor-change rates by scheduled start, excluding test users."""
    layout = layout.by(SEGMENT_BY_FLAG)
    rate_columns = [
        *_build_percent_columns(tallies.ALLOCATION_RATES),
        percent("handed_over", "completed").alias("supervisor_changed_pct"),
    ]
    return source.sums(tallies.ALLOCATIONS, layout).select(
        *layout.keys, "orders", *rate_columns
    )


def compute_allocation_percentiles(
    source: OnDemandAggregates, layout: Layout
) -> DataFrame:
    """Compute percentiles of dry-run distance, allocation minutes and, for completed moves, address deviation."""
    layout = layout.by(SEGMENT_BY_FLAG)
    return percentiles_from_histogram(
        source.histogram(tallies.DISTANCES, layout),
        layout.keys,
        tallies.DISTANCES.histogram,
    )


def order_value(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Compute the average fare (``aov``) of completed moves by last update time, excluding test users."""
    layout = layout.by(SEGMENT_BY_PREFIX)
    return source.sums(tallies.ORDER_VALUES, layout).select(
        *layout.keys, ratio("double(fares)", "orders").alias("aov")
    )


def surge(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Compute the percentage of bookings priced differently from, above and below base fare, including test users."""
    layout = layout.by(SEGMENT_BY_FLAG)
    return source.sums(tallies.SURGES, layout).select(
        *layout.keys, *_build_percent_columns(tallies.SURGE_RATES)
    )


def fare_increases(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Compute the rate and median size of fare increases after work started, by start time, excluding test users."""
    layout = layout.by(SEGMENT_BY_PREFIX)
    medians = percentiles_from_histogram(
        source.histogram(tallies.FARE_INCREASES, layout),
        layout.keys,
        tallies.FARE_INCREASES.histogram,
    )
    median_increase = (col("median_hundredths") / MINOR_UNITS_PER_MAJOR).alias(
        "median_increase"
    )
    counts = source.sums(tallies.FARE_CHANGES, layout).join(
        medians, layout.keys, "left"
    )
    return counts.select(
        *layout.keys, *_build_percent_columns(["increased_pct"]), median_increase
    )


def compute_stage_durations(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Compute the p80 duration of each stage of completed moves, in whole minutes, by scheduled start."""
    layout = layout.by(SEGMENT_BY_PREFIX)
    spec = tallies.STAGE_MINUTES
    return integer_percentiles_from_histogram(
        source.histogram(spec, layout), layout.keys, spec.histogram
    )


def compute_booking_change_rates(
    source: OnDemandAggregates, layout: Layout
) -> DataFrame:
    """Compute edit and add-on rates of completed moves by booking time."""
    layout = layout.by(SEGMENT_BY_PREFIX)
    return source.sums(tallies.EDITS, layout).select(
        *layout.keys,
        *(
            percent(change_type, "orders").alias(f"{change_type}_pct")
            for change_type in ("edited", "location", "support", "addon")
        ),
        percent("late_edits", "edits").alias("late_edit_pct"),
    )


def compute_completion_score(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Compute completed moves as a percentage of vendor-assigned moves, by scheduled start."""
    layout = layout.by(SEGMENT_BY_PREFIX)
    score = percent("completed", "assigned").alias("completion_score_pct")
    return source.sums(tallies.COMPLETIONS, layout).select(*layout.keys, score)


def ratings(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Compute NPS over rated moves and the detractor rate over all completed moves, by completion time."""
    layout = layout.by(SEGMENT_BY_PREFIX)
    return source.sums(tallies.RATINGS, layout).select(
        *layout.keys,
        *alias_columns(
            nps=percent("promoters - detractors", "rated"),
            detractor_pct=percent("detractors", "orders"),
        ),
    )


def compute_punctuality(source: OnDemandAggregates, layout: Layout) -> DataFrame:
    """Compute completed ``orders`` and their on-time and long-delay rates by completion time."""
    layout = layout.by(SEGMENT_BY_PREFIX)
    return source.sums(tallies.STARTS, layout).select(
        *layout.keys, "orders", *_build_percent_columns(tallies.START_RATES)
    )


def compute_tickets_per_order(
    orders: DataFrame,
    tickets: DataFrame,
    layout: Layout,
    as_of: date,
    recent_from: date | None = None,
) -> DataFrame:
    """Compute distinct ``orders`` by completion time, their ``tickets``, and the ratio ``tpo``.

    Tickets raised between the layout's first day and ``as_of`` are attributed to their order's cells.
    If ``recent_from`` is set, tickets raised on or after that date are also counted as ``recent_tickets``.
    """
    layout = layout.by(TICKET_SEGMENT)
    tagged_orders = layout.mark(
        orders.where(all_of(INTRA_CITY, "crn IS NOT NULL")), "completed_ts"
    )
    tickets_in_range = DateRange(layout.periods.span.first, as_of).keep(
        tickets, "created_at", utc=True
    )
    conditions = {"tickets": "true"}
    if recent_from:
        conditions["recent_tickets"] = DateRange(recent_from).holds(
            "created_at", utc=True
        )
    ticket_order_pairs = _get_ticket_order_pairs(tickets_in_range, conditions)

    # A CRN can appear in every cell and have any number of tickets, so pre-aggregate its tickets before the join.
    # Only tickets linked to multiple CRNs, which could be double-counted in a cell, are joined at row level.
    single_order_counts = (
        ticket_order_pairs.where("is_shared IS NULL")
        .groupBy("crn")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )
    orders_with_counts = layout.once_per(layout.with_totals(tagged_orders), "crn").join(
        single_order_counts, "crn", "left"
    )
    shared_tickets = ticket_order_pairs.where("is_shared").join(
        layout.once_per(tagged_orders, "crn"), "crn"
    )
    sum_exprs = {name: total(name) for name in conditions}
    partial_counts = [
        layout.without_totals().sums(
            orders_with_counts, orders="count(*)", **sum_exprs
        ),
        layout.distinct_counts(
            shared_tickets, "ticket_number", **{name: name for name in conditions}
        ),
    ]
    cell_counts = (
        union_by_name(partial_counts)
        .groupBy(*layout.keys)
        .agg(*alias_columns(orders="sum(orders)", **sum_exprs))
    )
    return cell_counts.withColumn("tpo", ratio("tickets", "orders"))


def _get_ticket_order_pairs(
    tickets: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Return distinct (ticket_number, crn) pairs for support requests, with a flag per condition and ``is_shared``."""
    pairs = (
        tickets.where(all_of(HAS_TICKET_NUMBER, IS_SUPPORT_REQUEST, "crn IS NOT NULL"))
        .groupBy("ticket_number", "crn")
        .agg(
            *(
                bool_or(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    shared_tickets = (
        pairs.groupBy("ticket_number")
        .agg(*alias_columns(is_shared="count(*) > 1"))
        .where("is_shared")
    )
    return lookup_join(pairs, shared_tickets, "ticket_number")


def compute_incident_rates(
    source: OnDemandAggregates, escalations: DataFrame, layout: Layout
) -> DataFrame:
    """Compute distinct escalations and damage claims, by incident date, as percentages of ``completed`` moves.

    ``escalations`` holds parsed sheet rows, which can match orders of any status. Claims require a completed order.
    """
    layout = layout.by(TICKET_SEGMENT)
    periods = layout.periods
    tickets = source.tables.support_tickets
    is_eligible = all_of(INTRA_CITY, "package_name IS NOT NULL", "crn IS NOT NULL")
    eligible_moves = source.tables.move_orders.where(is_eligible)
    completed_moves = source.completed_moves().where(is_eligible)
    moves = (
        layout.classify(eligible_moves)
        .groupBy("crn", *layout.names)
        .agg(*alias_columns(was_completed=f"bool_or({COMPLETED})"))
    )

    escalation_incidents = periods.span.keep(
        escalations.where("escalation_key IS NOT NULL"), "received_on"
    ).select(
        "crn",
        *alias_columns(
            incident="escalation_key",
            is_damage="false",
            period_bits=periods.bits("received_on"),
        ),
    )
    is_damage_claim = all_of(
        HAS_TICKET_NUMBER,
        HAS_MOVE_REFERENCE,
        RAISED_BY_CUSTOMER,
        "action_taken = 'Damage form sent'",
    )
    damage_incidents = periods.span.keep(
        tickets.where(is_damage_claim), "created_at", utc=True
    ).select(
        "crn",
        *alias_columns(
            incident="ticket_number",
            is_damage="true",
            period_bits=periods.bits("created_at", utc=True),
        ),
    )
    matched_incidents = escalation_incidents.unionByName(damage_incidents).join(
        moves, "crn"
    )
    incident_counts = layout.distinct_counts(
        matched_incidents,
        "incident",
        escalations="NOT is_damage",
        damages="is_damage AND was_completed",
    )
    return (
        layout.distinct_counts(
            layout.mark(completed_moves.where(COMPLETED), "completed_ts"),
            "crn",
            completed="true",
        )
        .join(incident_counts, layout.keys, "left")
        .fillna(0)
        .withColumns(
            {
                "escalation_pct": percent("escalations", "completed"),
                "damage_pct": percent("damages", "completed"),
            }
        )
    )


def _build_percent_columns(counts: Iterable[str]) -> list[Column]:
    """Express each count column as a percentage of the cell's orders, keeping its name."""
    return [percent(name, "orders").alias(name) for name in counts]
