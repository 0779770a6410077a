"""Persisted daily freight history: additive components per day, from which all ratios are derived downstream.

Orders keep changing for days after booking, so each refresh recomputes a trailing week. A null cannot distinguish a
day with no data from one that was never computed, so the history is stored with its *coverage*: a watermark per
component, marking the last day up to which it has been computed without gaps.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from haulometer.freight import demand, trips
from haulometer.freight.riders import refresh_riders
from haulometer.freight.rules import get_customer_orders
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import Calendar, DateRange
from haulometer.operators.reshape import empty_table, build_label_grid, to_long
from haulometer.session import memoize_step
from haulometer.sources.checksums import Checksums
from haulometer.sources.store import Release, Store
from haulometer.sources.tables import Tables

HISTORY_TABLE = "history"
HISTORY_SCHEMA = """
    day DATE, orders BIGINT, net BIGINT, gross BIGINT, placed BIGINT, completed BIGINT, est_rev BIGINT,
    weight_kg BIGINT, capacity_kg DOUBLE, trip_orders BIGINT, trips BIGINT,
    linked_trips BIGINT, return_trips BIGINT, unique_demand BIGINT, fulfilled BIGINT
"""
COVERAGE_TABLE = "coverage"
TRIP_ORDERS_STORE = "riders"
RESTATEMENT_WINDOW = timedelta(days=6)


class FeedInputs:
    """Input data for the feeds. The trip orders (``riders``) in ``store`` are refreshed lazily on first access."""

    def __init__(
        self,
        tables: Tables,
        store: Store | None = None,
        checksums: Checksums | None = None,
    ) -> None:
        self.tables = tables
        self.orders = get_customer_orders(tables)
        self._riders = memoize_step(
            partial(refresh_riders, tables, store or Store(tables.spark), checksums)
        )

    @property
    def riders(self) -> DataFrame:
        return self._riders()


@dataclass(frozen=True)
class Feed:
    """A daily report over the named ``FeedInputs``; ``components`` maps history columns to report columns."""

    report: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    components: Mapping[str, str]

    def compute(self, inputs: FeedInputs, days: DateRange) -> DataFrame:
        """Compute the report for the given date range."""
        return self.report(
            *(attrgetter(name)(inputs) for name in self.inputs), Calendar("day", days)
        )

    def by_day(self, report: DataFrame) -> DataFrame:
        """Aggregate a computed report to one row of history components per day."""
        return report.groupBy("day").agg(
            *(
                F.sum(source_col).alias(name)
                for name, source_col in self.components.items()
            )
        )


FEEDS = {
    "revenue": Feed(
        demand.daily_revenue,
        ("orders",),
        {"orders": "orders", "net": "net", "gross": "gross"},
    ),
    "demand": Feed(
        demand.daily_demand,
        ("orders",),
        {"placed": "placed", "completed": "completed", "est_rev": "est_rev"},
    ),
    "utilisation": Feed(
        trips.truck_utilisation,
        ("riders",),
        {"weight_kg": "weight_kg", "capacity_kg": "capacity_kg"},
    ),
    "orders_per_trip": Feed(
        trips.orders_per_trip, ("riders",), {"trip_orders": "orders", "trips": "trips"}
    ),
    "return_trips": Feed(
        trips.return_trip_share,
        ("riders", "tables.routes", "tables.partners"),
        {"linked_trips": "trips", "return_trips": "return_trips"},
    ),
    "unique_demand": Feed(
        demand.unique_demand,
        ("orders",),
        {"unique_demand": "unique_demand", "fulfilled": "fulfilled"},
    ),
}
COMPONENTS = tuple(
    component for feed in FEEDS.values() for component in feed.components
)


def read_history(store: Store) -> DataFrame:
    """Read the stored history with the full schema, or return an empty DataFrame if none exists."""
    history_df = store.read(HISTORY_TABLE, HISTORY_SCHEMA)
    return (
        empty_table(store.spark, HISTORY_SCHEMA) if history_df is None else history_df
    )


def read_coverage(store: Store) -> dict[str, date]:
    """Read each component's coverage watermark. If there is no coverage table, no component is covered."""
    coverage_df = store.read(
        COVERAGE_TABLE, ", ".join(f"{name} DATE" for name in COMPONENTS)
    )
    return (
        {}
        if coverage_df is None
        else {name: day for name, day in coverage_df.first().asDict().items() if day}
    )


def write_history(
    release: Release, history: DataFrame, coverage: Mapping[str, date]
) -> DataFrame:
    """Write the history and its coverage, and return the history read back from storage."""
    table_builders = {HISTORY_TABLE: lambda: history}
    if coverage_exprs := [f"DATE '{day}' AS {name}" for name, day in coverage.items()]:
        table_builders[COVERAGE_TABLE] = lambda: release.spark.range(
            1, numPartitions=1
        ).selectExpr(*coverage_exprs)
    return release.write_all(table_builders)[HISTORY_TABLE]


def merge_daily_history(history: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Upsert feeds into the history by day. Each feed overwrites only its own columns, even with nulls."""
    sources = [history, *feeds]
    unioned_df = union_by_name(
        [
            source.withColumn("_source", lit(index))
            for index, source in enumerate(sources)
        ]
    )

    def build_latest_value_expr(name: str) -> str:
        source_indices = ", ".join(
            str(index) for index, source in enumerate(sources) if name in source.columns
        )
        return f"max_by({name}, if(_source IN ({source_indices}), _source, NULL)) AS {name}"

    return unioned_df.groupBy("day").agg(
        *(
            expr(build_latest_value_expr(name))
            for name in unioned_df.columns
            if name not in ("day", "_source")
        )
    )


def get_restatement_ranges(
    history: DataFrame, coverage: Mapping[str, date], report_day: date
) -> dict[str, DateRange]:
    """Return the date range each feed must recompute, ending on ``report_day``.

    A range starts six days before the earliest of the report day, the last stored day and the feed's coverage
    watermarks. A feed is fully backfilled if any of its components has no coverage.
    """
    last_stored_day = history.agg(F.max("day")).first()[0] if coverage else None

    def get_start_date(feed: Feed) -> date | None:
        end_dates = [report_day, last_stored_day, *map(coverage.get, feed.components)]
        return None if None in end_dates else min(end_dates) - RESTATEMENT_WINDOW

    return {
        name: DateRange(get_start_date(feed), report_day)
        for name, feed in FEEDS.items()
    }


def refresh_history(
    tables: Tables,
    store: Store,
    report_day: date,
    feeds: Sequence[str] = tuple(FEEDS),
    checksums: Checksums | None = None,
) -> dict[str, DataFrame]:
    """Restate recent days for the named feeds, backfill uncovered days, and publish the merged history.

    Input orders are not filtered by age, because a recent day can depend on any older order, such as one settled
    late or one on a truck's previous trip. Returns the written tables: ``history`` and each feed's report for the
    recomputed days. Pass ``checksums`` to reuse freshly computed trip order checksums.
    """
    inputs = FeedInputs(tables, store.part(TRIP_ORDERS_STORE), checksums)
    with store.release() as release:
        history = read_history(store)
        coverage = read_coverage(store)
        date_ranges = get_restatement_ranges(history, coverage, report_day)
        reports = release.write_all(
            {
                name: partial(FEEDS[name].compute, inputs, date_ranges[name])
                for name in feeds
            }
        )
        merged_history = merge_daily_history(
            history, [FEEDS[name].by_day(report) for name, report in reports.items()]
        )
        for component in (
            component for name in feeds for component in FEEDS[name].components
        ):
            coverage[component] = max(coverage.get(component, report_day), report_day)
        return {
            **reports,
            HISTORY_TABLE: write_history(release, merged_history, coverage),
        }


def missing_components(history: DataFrame, day: date) -> DataFrame:
    """Return the components that are null or missing for ``day``."""
    present_df = to_long(history.where(col("day") == day), ["day"], COMPONENTS).where(
        "value IS NOT NULL"
    )
    expected_df = build_label_grid(history.sparkSession, day=[day], metric=COMPONENTS)
    return expected_df.join(present_df, "metric", "left_anti").selectExpr(
        "day", "metric AS component"
    )
