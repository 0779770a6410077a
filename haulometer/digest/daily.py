"""Materialized daily aggregates for the digest. Each run recomputes only the days whose input has changed.

Daily rows retain the columns that layouts group by, so periods, totals and percentiles can be rolled up from
them. Distinct ticket and escalation counts are not additive across days and are not stored here.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, to_date

from haulometer.digest import tallies
from haulometer.digest.layout import Layout
from haulometer.digest.tallies import (
    CHANNEL_FUNNEL,
    STARTS,
    OnDemandAggregates,
    AggregateSpec,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import total
from haulometer.moving.arrival import START_EVENT
from haulometer.moving.funnel import filter_booked_orders
from haulometer.moving.rules import INTRA_CITY
from haulometer.operators.joins import (
    coalesce_if_tiny,
    selective_semi_join,
    union_by_name,
)
from haulometer.operators.percentiles import histogram
from haulometer.operators.periods import (
    Calendar,
    DateRange,
    falls_on_days,
    filter_by_days,
)
from haulometer.session import memoize_step, run_concurrently
from haulometer.sources.checksums import (
    Checksums,
    collect_distinct_days,
    hash_rows_by_day,
)
from haulometer.sources.monthly import MonthlyTable
from haulometer.sources.schemas import declared_columns
from haulometer.sources.store import Release, Store
from haulometer.sources.tables import Tables
from haulometer.sources.workspace import stage

# Maps each materialized table to the aggregates it stores.
TABLES = {
    MonthlyTable("funnel", "day"): (
        tallies.BOOKINGS,
        tallies.CITY_FUNNEL,
        CHANNEL_FUNNEL,
    ),
    MonthlyTable("prices", "day"): (
        tallies.ORDER_VALUES,
        tallies.SURGES,
        tallies.FARE_CHANGES,
    ),
    MonthlyTable("service", "day"): (
        tallies.ALLOCATIONS,
        tallies.EDITS,
        tallies.COMPLETIONS,
        tallies.RATINGS,
    ),
    MonthlyTable("starts", "day"): (STARTS,),
    MonthlyTable("histograms", "day"): (
        tallies.DISTANCES,
        tallies.FARE_INCREASES,
        tallies.STAGE_MINUTES,
    ),
}

_TABLE_BY_AGGREGATE = {spec: table for table, specs in TABLES.items() for spec in specs}
_TIME_COLUMNS = tuple(dict.fromkeys(spec.time for spec in _TABLE_BY_AGGREGATE))

# Columns that no aggregate reads, followed by the columns needed for distinct counts of completed moves.
_UNUSED_MOVE_COLUMNS = (
    *(
        "attempts",
        "cancelled_by",
        "discount_coupon",
        "vendor_order_fare",
        "allocation_channel",
    ),
    *("is_supervisor_changed_post_trip", "is_edited_post_start"),
)
_UNUSED_LEAD_COLUMNS = ("opportunity_latest_score",)
_REFERENCE_COLUMNS = (
    *("crn", "shifting_type", "order_status", "completed_ts"),
    *("package_name", "pickup_city_name", "tier"),
)


class MaterializedAggregates(OnDemandAggregates):
    """Aggregates rolled up from stored daily rows for a date range, refreshed from ``tables`` on first use."""

    def __init__(self, tables: Tables, store: Store, span: DateRange) -> None:
        completed_moves = span.keep(
            tables.move_orders.where(INTRA_CITY), "completed_ts"
        ).select(*_REFERENCE_COLUMNS)
        super().__init__(tables)
        self._completed = memoize_step(
            partial(stage, completed_moves, "completed-moves")
        )
        self._days = memoize_step(partial(refresh_days, tables, store, span))

    def completed_moves(self) -> DataFrame:
        return self._completed()

    def sums(self, spec: AggregateSpec, layout: Layout) -> DataFrame:
        return layout.sums(
            self._marked(spec, layout), **{name: f"sum({name})" for name in spec.sums()}
        )

    def histogram(self, spec: AggregateSpec, layout: Layout) -> DataFrame:
        return layout.merged_histogram(self._marked(spec, layout))

    def _marked(self, spec: AggregateSpec, layout: Layout) -> DataFrame:
        daily_df = coalesce_if_tiny(self._days()[_TABLE_BY_AGGREGATE[spec].name])
        return layout.mark(daily_df.where(f"tally = '{spec.name}'"), "day")


def refresh_days(tables: Tables, store: Store, span: DateRange) -> dict[str, DataFrame]:
    """Refresh the daily tables to cover exactly ``span``, computing only new and changed days, and return them.

    A day is stale if a move, booking or lead dated on it changed, or if a lead or start event that its moves
    reference or previously referenced changed. The release records the recomputed days. A full refresh runs if
    the stored tables are missing or incomplete, or an aggregate definition has changed.
    """
    get_checksums = memoize_step(partial(_compute_checksums, tables, span))
    with store.release() as release:
        previous_release = store.latest()
        previous_checksums = (
            get_checksums().stored_in(previous_release)
            if all(table.is_whole(previous_release) for table in TABLES)
            else None
        )
        stale_days = (
            _find_stale_days(
                tables, span, previous_release, previous_checksums, get_checksums()
            )
            if previous_checksums
            else span.days()
        )
        days_to_recompute = sorted(filter(span.includes, stale_days))
        get_inputs = memoize_step(
            partial(
                _stage_inputs_for_days,
                tables,
                days_to_recompute,
                is_few=previous_checksums is not None,
            )
        )

        def refresh_table(table: MonthlyTable) -> DataFrame:
            updates_df = union_by_name(
                [_aggregate_by_day(spec, get_inputs(), span) for spec in TABLES[table]]
            )
            return table.replace_days(
                release,
                previous_checksums and previous_release,
                updates_df.where(falls_on_days(days_to_recompute, "day")),
                stale_days,
            )

        steps = {table.name: partial(refresh_table, table) for table in TABLES}
        results = run_concurrently(tables.spark, steps | {"checksums": get_checksums})
        results.pop("checksums").write(release, days_to_recompute)
    return results


def compute_daily_totals(daily_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the main business-wide counts per day, each dated by its own time column. Omit days with no activity."""
    metric_sources = {
        "leads": (tallies.CITY_FUNNEL, "leads"),
        "booked": (tallies.BOOKINGS, "orders"),
        "scheduled": (tallies.COMPLETIONS, "orders"),
        "completed": (tallies.RATINGS, "orders"),
        "started_on_time": (STARTS, "ota_pct"),
        "fare_rises": (tallies.FARE_INCREASES, "weight"),
    }
    sum_exprs = {
        name: total(column, f"tally = '{spec.name}'")
        for name, (spec, column) in metric_sources.items()
    }
    return (
        union_by_name(list(daily_tables.values()))
        .groupBy("day")
        .agg(*alias_columns(**sum_exprs))
        .where(greatest(*metric_sources) > 0)
    )


def _compute_checksums(tables: Tables, span: DateRange) -> Checksums:
    moves = tables.move_orders.where(INTRA_CITY)
    moves = moves.where(
        " OR ".join(span.finds(moves, time_column) for time_column in _TIME_COLUMNS)
    )
    moves = moves.select(*declared_columns("move_orders", without=_UNUSED_MOVE_COLUMNS))
    # Whether an order counts as booked also depends on its customer having an account.
    bookings = filter_booked_orders(tables.move_orders, tables.accounts, span).select(
        "order_id", "created_ts"
    )
    leads = tables.move_leads.select(
        *declared_columns("move_leads", without=_UNUSED_LEAD_COLUMNS)
    )
    start_events = tables.supervisor_actions.where(START_EVENT).select(
        "order_id", "event_ts", "location.*"
    )
    checksums = Checksums.take(
        moves=hash_rows_by_day(moves, *map(to_date, _TIME_COLUMNS)).where(
            span.holds("day")
        ),
        bookings=hash_rows_by_day(bookings, to_date("created_ts")),
        leads=hash_rows_by_day(leads, to_date("opp_created_ts")),
        taps=hash_rows_by_day(start_events, to_date("event_ts")),
    )
    lead_checksums_in_span = {
        day: checksum
        for day, checksum in checksums.inputs["leads"].items()
        if span.includes(date.fromisoformat(day))
    }
    return Checksums(
        {**checksums.inputs, "dated_leads": lead_checksums_in_span},
        "\n".join([checksums.recipe, *map(str, _TABLE_BY_AGGREGATE)]),
    )


def _find_stale_days(
    tables: Tables,
    span: DateRange,
    previous_release: Release,
    previous_checksums: Checksums,
    current_checksums: Checksums,
) -> set[date]:
    """Return changed days, plus days whose moves use or previously used a lead or start event from a changed day."""
    changed_days = set().union(
        *(
            current_checksums.changed_since(previous_checksums, name)
            for name in ("moves", "bookings", "dated_leads")
        )
    )
    changed_dependency_days = {
        CHANNEL_FUNNEL: current_checksums.changed_since(previous_checksums, "leads"),
        STARTS: current_checksums.changed_since(previous_checksums, "taps"),
    }
    daily_calendar = Calendar("day", span)
    moves = tables.move_orders.where(INTRA_CITY)
    leads = filter_by_days(
        tables.move_leads, changed_dependency_days[CHANNEL_FUNNEL], "opp_created_ts"
    )
    start_events = filter_by_days(
        tables.supervisor_actions.where(START_EVENT),
        changed_dependency_days[STARTS],
        "event_ts",
    )
    return changed_days | collect_distinct_days(
        selective_semi_join(
            daily_calendar.label(moves, CHANNEL_FUNNEL.time), leads, "sr_id"
        ),
        selective_semi_join(
            daily_calendar.label(moves, STARTS.time), start_events, "order_id"
        ),
        *(
            _TABLE_BY_AGGREGATE[spec]
            .read(previous_release)
            .where(falls_on_days(days, "used_day"))
            for spec, days in changed_dependency_days.items()
        ),
    )


def _stage_inputs_for_days(tables: Tables, days: list[date], is_few: bool) -> Tables:
    """Return ``tables`` with moves filtered to ``days`` and staged. If ``is_few``, prune leads and actions too."""
    moves = filter_by_days(tables.move_orders.where(INTRA_CITY), days, *_TIME_COLUMNS)
    moves = stage(
        moves.select(*declared_columns("move_orders", without=_UNUSED_MOVE_COLUMNS)),
        "recounted-moves",
    )
    if not is_few:
        return tables.replacing(move_orders=moves)
    other_day_leads = tables.move_leads.where(
        f"NOT {falls_on_days(days, 'opp_created_ts')}"
    )
    leads = filter_by_days(tables.move_leads, days, "opp_created_ts").unionByName(
        selective_semi_join(other_day_leads, moves, "sr_id")
    )
    actions = selective_semi_join(tables.supervisor_actions, moves, "order_id")
    return tables.replacing(
        move_orders=moves, move_leads=leads, supervisor_actions=actions
    )


def _aggregate_by_day(
    spec: AggregateSpec, tables: Tables, span: DateRange
) -> DataFrame:
    df = Calendar("day", span).label(spec.rows(tables, span), spec.time)
    group_keys = ["day", *spec.members]
    if spec.histogram:
        aggregated_df = histogram(df, group_keys, spec.histogram).withColumn(
            "value", col("value").cast("double")
        )
    else:
        aggregated_df = df.groupBy(*group_keys).agg(*alias_columns(**spec.sums()))
    return aggregated_df.withColumn("tally", lit(spec.name))
