"""Base aggregates for the digest's rates: sums and histograms that are additive across days.

A measure requests an aggregate from a source at the grain of a layout. ``OnDemandAggregates`` computes it from the
input rows. ``daily.MaterializedAggregates`` merges stored daily aggregates instead, and returns the same results.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_date

from haulometer.digest.layout import BOOKING_SEGMENT, Layout
from haulometer.functions.expressions import SqlExpr, all_of
from haulometer.functions.measures import count_where, total
from haulometer.moving import funnel
from haulometer.moving.allocation import OUTCOME_RATES, SUPERVISOR_CHANGED, SUPPLY_RATES
from haulometer.moving.arrival import LONG_DELAY, ON_TIME, with_arrival_metrics
from haulometer.moving.durations import STAGES, stage_minutes
from haulometer.moving.edits import HAS_ADD_ON, edit_counts, with_edits
from haulometer.moving.rules import (
    ALLOCATED,
    CANCELLED_BY_ANYONE,
    COMPLETED,
    DETRACTOR,
    HAS_VENDOR,
    INTRA_CITY,
    PROMOTER,
    RATED,
    NON_TEST_USER,
    SURGE_DOWN,
    SURGE_UP,
    SURGED,
)
from haulometer.operators.percentiles import PercentileSpecs
from haulometer.operators.periods import DateRange
from haulometer.sources.tables import Tables

ALLOCATION_RATES = {**SUPPLY_RATES, **OUTCOME_RATES, "cancel_pct": CANCELLED_BY_ANYONE}
SURGE_RATES = {
    "surge_pct": SURGED,
    "surge_up_pct": SURGE_UP,
    "surge_down_pct": SURGE_DOWN,
}
START_RATES = {"ota_pct": ON_TIME, "long_delay_pct": LONG_DELAY}

_REAL_USER_MOVE = all_of(INTRA_CITY, NON_TEST_USER)
_COMPLETED_MOVE = all_of(INTRA_CITY, COMPLETED)

# Source columns for the city, size and package segment dimensions.
_CITY_PACKAGE_COLUMNS = ("pickup_city_name", "tier", "package_name")


@dataclass(frozen=True, eq=False)
class AggregateSpec:
    """An aggregate (``sums`` or a ``histogram``) of the moves matching ``population``, dated by the ``time`` column.

    ``members`` are the dimension columns that a layout may group by. ``prepare`` can add columns or rows to the
    moves. If it looks up a value in another table, it exposes the source row's date as the ``used_day`` dimension.
    """

    name: str
    population: str
    time: str
    members: tuple[str, ...]
    sums: Callable[[], Mapping[str, SqlExpr]] | None = None
    histogram: PercentileSpecs | None = None
    prepare: Callable[[DataFrame, Tables, DateRange], DataFrame] = (
        lambda moves, tables, span: moves
    )

    def __str__(self) -> str:
        return f"{self.name}: {self.histogram or self.sums()} of {self.population} by {self.time} and {self.members}"

    def rows(self, tables: Tables, span: DateRange) -> DataFrame:
        """Return the filtered and prepared input rows for a date range."""
        return self.prepare(
            span.keep(tables.move_orders.where(self.population), self.time),
            tables,
            span,
        )


class OnDemandAggregates:
    """Aggregates computed directly from the rows of ``tables``."""

    def __init__(self, tables: Tables) -> None:
        self.tables = tables

    def completed_moves(self) -> DataFrame:
        """Return a superset of the completed moves, for distinct counts that additive aggregates cannot provide."""
        return self.tables.move_orders

    def sums(self, spec: AggregateSpec, layout: Layout) -> DataFrame:
        """Compute the spec's sums for each non-empty layout cell."""
        return layout.sums(self._marked(spec, layout), **spec.sums())

    def histogram(self, spec: AggregateSpec, layout: Layout) -> DataFrame:
        """Compute the spec's histogram for each non-empty layout cell."""
        return layout.histogram(self._marked(spec, layout), spec.histogram)

    def _marked(self, spec: AggregateSpec, layout: Layout) -> DataFrame:
        return layout.mark(spec.rows(self.tables, layout.periods.span), spec.time)


def _build_count_aggregates(**conditions: str) -> Callable[[], dict[str, SqlExpr]]:
    return lambda: {
        "orders": "count(*)",
        **{name: count_where(condition) for name, condition in conditions.items()},
    }


def _get_booked_orders(moves: DataFrame, tables: Tables, _span: DateRange) -> DataFrame:
    return funnel.filter_booked_orders(moves, tables.accounts)


def _build_city_events(moves: DataFrame, tables: Tables, span: DateRange) -> DataFrame:
    leads = funnel.filter_funnel_leads(tables.move_leads, span).withColumn(
        "package_name", lit(None)
    )
    return funnel.build_funnel_events(
        leads, _get_booked_orders(moves, tables, span), *_CITY_PACKAGE_COLUMNS
    )


def _build_channel_events(
    moves: DataFrame, tables: Tables, span: DateRange
) -> DataFrame:
    """Build funnel events, attributing each order to the channel of its request's latest lead. Leads have no package."""
    leads = funnel.with_channel(funnel.filter_funnel_leads(tables.move_leads, span))
    lead_channels = funnel.get_lead_channels(
        tables.move_leads,
        ["opp_created_ts", "opp_id"],
        "date(opp_created_ts) AS used_day",
    )
    orders = funnel.with_lead_channel(
        _get_booked_orders(moves, tables, span), lead_channels
    )
    return funnel.build_funnel_events(
        leads.selectExpr("*", "'none' AS package", "NULL AS used_day"),
        orders.withColumn("package", expr(BOOKING_SEGMENT.member)),
        *CHANNEL_FUNNEL.members,
    )


def _with_start_times(moves: DataFrame, tables: Tables, _span: DateRange) -> DataFrame:
    arrivals = with_arrival_metrics(
        moves, tables.supervisor_actions, ["completed_ts", *_CITY_PACKAGE_COLUMNS]
    )
    return arrivals.withColumn("used_day", to_date("started_at"))


def _with_distances(moves: DataFrame, *_) -> DataFrame:
    return moves.selectExpr(
        "*",
        f"if({ALLOCATED}, allocation_tat_minutes, NULL) AS wait",
        f"if({COMPLETED}, pickup_km_deviation, NULL) AS pickup_km",
        f"if({COMPLETED}, drop_km_deviation, NULL) AS drop_km",
    )


BOOKINGS = AggregateSpec(
    "bookings",
    INTRA_CITY,
    "created_ts",
    _CITY_PACKAGE_COLUMNS,
    _build_count_aggregates(),
    prepare=_get_booked_orders,
)
CITY_FUNNEL = AggregateSpec(
    "city_funnel",
    population=INTRA_CITY,
    time="created_ts",
    members=_CITY_PACKAGE_COLUMNS,
    sums=lambda: {
        **funnel.FUNNEL_COUNTS,
        "nano": f"count_if({BOOKING_SEGMENT.member} = 'nano')",
    },
    prepare=_build_city_events,
)
CHANNEL_FUNNEL = AggregateSpec(
    "channel_funnel",
    population=INTRA_CITY,
    time="created_ts",
    members=("channel", "package", "used_day"),
    sums=lambda: funnel.FUNNEL_COUNTS,
    prepare=_build_channel_events,
)
ALLOCATIONS = AggregateSpec(
    "allocations",
    population=_REAL_USER_MOVE,
    time="shifting_ts",
    members=(*_CITY_PACKAGE_COLUMNS, "is_nano_order", "order_bucket"),
    sums=_build_count_aggregates(
        **ALLOCATION_RATES,
        completed=COMPLETED,
        handed_over=all_of(COMPLETED, SUPERVISOR_CHANGED),
    ),
)
ORDER_VALUES = AggregateSpec(
    "order_values",
    population=all_of(_COMPLETED_MOVE, NON_TEST_USER),
    time="updated_ts",
    members=_CITY_PACKAGE_COLUMNS,
    sums=lambda: {"orders": "count(*)", "fares": total("total_order_fare")},
)
SURGES = AggregateSpec(
    "surges",
    INTRA_CITY,
    "created_ts",
    (*_CITY_PACKAGE_COLUMNS, "is_nano_order"),
    _build_count_aggregates(**SURGE_RATES),
)
FARE_CHANGES = AggregateSpec(
    "fare_changes",
    _REAL_USER_MOVE,
    "shifting_started_ts",
    ("package_name",),
    _build_count_aggregates(increased_pct="fare_delta > 0"),
)
EDITS = AggregateSpec(
    "edits",
    population=_COMPLETED_MOVE,
    time="created_ts",
    members=("package_name",),
    sums=lambda: {**edit_counts(), "addon": count_where(HAS_ADD_ON)},
    prepare=lambda moves, *_: with_edits(moves),
)
COMPLETIONS = AggregateSpec(
    "completions",
    population=INTRA_CITY,
    time="shifting_ts",
    members=("package_name", "vendor_bucket_type"),
    sums=_build_count_aggregates(completed=COMPLETED, assigned=HAS_VENDOR),
)
RATINGS = AggregateSpec(
    "ratings",
    population=_COMPLETED_MOVE,
    time="completed_ts",
    members=(*_CITY_PACKAGE_COLUMNS, "vendor_bucket_type"),
    sums=_build_count_aggregates(rated=RATED, promoters=PROMOTER, detractors=DETRACTOR),
)
STARTS = AggregateSpec(
    "starts",
    _COMPLETED_MOVE,
    "completed_ts",
    (*_CITY_PACKAGE_COLUMNS, "used_day"),
    _build_count_aggregates(**START_RATES),
    prepare=_with_start_times,
)

DISTANCES = AggregateSpec(
    "distances",
    population=_REAL_USER_MOVE,
    time="shifting_ts",
    members=("is_nano_order", "order_bucket"),
    histogram={
        "p75_dry_run": ("dry_run_distance_kms", 0.75),
        "p80_allocation": ("wait", 0.8),
        "p80_pickup_deviation": ("pickup_km", 0.8),
        "p80_drop_deviation": ("drop_km", 0.8),
    },
    prepare=_with_distances,
)
# Use minor currency units so that amounts stay exact when stored as doubles, like the other histograms.
FARE_INCREASES = AggregateSpec(
    "fare_rises",
    population=all_of(_REAL_USER_MOVE, "fare_delta > 0"),
    time="shifting_started_ts",
    members=("package_name",),
    histogram={"median_hundredths": ("double(fare_delta * 100)", 0.5)},
)
STAGE_MINUTES = AggregateSpec(
    "stage_minutes",
    population=_COMPLETED_MOVE,
    time="shifting_ts",
    members=("package_name",),
    histogram={f"p80_{stage}": (stage, 0.8) for stage in STAGES},
    prepare=lambda moves, *_: moves.withColumns(stage_minutes()),
)
