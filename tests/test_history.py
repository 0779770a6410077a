"""Test the full freight history against each feed's SQL and the pacing scorecard against a day-by-day computation."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from haulometer.freight import pacing
from haulometer.freight.history import COMPONENTS, FEEDS, FeedInputs, refresh_history
from haulometer.operators.periods import DateRange, add_months
from haulometer.plans.freight_digest import freight_daily_history, pacing_scorecard
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from tests.rows import make_batch_link, make_route, shipment
from tests.support import (
    SQL_FILES,
    assert_same_rows,
    collect_single_row,
    rows_of,
    run_sql,
)

# A Tuesday late enough in a long month that the previous month's window is clamped to its last day.
REPORT_DAY = date(2026, 3, 31)

FEED_STATEMENTS = {
    "revenue": "daily_revenue",
    "demand": "daily_demand",
    "utilisation": "truck_utilisation",
    "orders_per_trip": "orders_per_trip",
    "return_trips": "return_trip_share",
    "unique_demand": "unique_demand_chains",
}


@pytest.fixture(scope="module")
def refreshed(spark, data_root, tmp_path_factory):
    """Return the scorecard and history after refreshing for three weeks before REPORT_DAY, then for REPORT_DAY."""
    data_dir = str(data_root / "sf0.1")
    store = Store(spark, str(tmp_path_factory.mktemp("history")))
    freight_daily_history(
        spark, data_dir, store.folder, REPORT_DAY - timedelta(weeks=3)
    )
    return pacing_scorecard(spark, data_dir, store.folder, REPORT_DAY), store.read(
        "history"
    )


def test_history_matches_feed_sql_after_two_refreshes(refreshed, data_root):
    expected_by_day = {}
    for name, query_name in FEED_STATEMENTS.items():
        sum_exprs = ", ".join(
            f"sum({source})" for source in FEEDS[name].components.values()
        )
        sql = f"SELECT day, {sum_exprs} FROM ({SQL_FILES[query_name].read_text()}) WHERE day <= '{REPORT_DAY}' GROUP BY day"
        for day, *values in run_sql(sql, str(data_root / "sf0.1")).fetchall():
            expected_by_day.setdefault(day, {}).update(
                zip(FEEDS[name].components, values)
            )
    _, history_df = refreshed
    assert_same_rows(
        rows_of(history_df),
        [
            (day, *map(values.get, COMPONENTS))
            for day, values in expected_by_day.items()
        ],
    )


def test_first_refresh_backfills_gaps_and_second_restates_one_week(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    store = Store(spark)
    rebuilt_df = refresh_history(tables, Store(spark), REPORT_DAY)["history"]
    # Simulate a feed that starts late, a component that ends early and a missing month in between.
    gap_conditions = {
        "unique_demand": "day < '2026-02-01'",
        "fulfilled": "day < '2026-02-01'",
        "gross": "day >= '2026-01-01'",
    }
    incomplete_df = rebuilt_df.withColumns(
        {
            name: expr(f"if({condition}, NULL, {name})")
            for name, condition in gap_conditions.items()
        }
    )
    with store.release() as release:
        release.write("history", incomplete_df.where("month(day) != 11"))

    assert_same_rows(
        rows_of(refresh_history(tables, store, REPORT_DAY)["history"]),
        rows_of(rebuilt_df),
    )
    second_refresh = refresh_history(tables, store, REPORT_DAY)
    assert_same_rows(rows_of(second_refresh["history"]), rows_of(rebuilt_df))
    assert min(
        day for name in FEEDS for (day,) in rows_of(second_refresh[name], "day")
    ) == REPORT_DAY - timedelta(days=6)


def test_feeds_for_one_week_use_unbounded_order_and_trip_lookback(spark, make_tables):
    old_ts = f"{REPORT_DAY - timedelta(days=200)} 06:00"
    report_ts = f"{REPORT_DAY} 06:00"
    truck = {"registration_number": "T1"}
    home_zone = {"service_zone_name": "B", "service_zone_type": "PICKUP"}
    truck_assignment = {"assignments": [{**truck, "is_active": True}]}
    data_dir = make_tables(
        freight_orders=[
            shipment(
                old_ts,
                order_id=1,
                updated_at=report_ts,
                fares=[{"is_current_fare": True}],
                **truck_assignment,
            ),
            shipment(report_ts, order_id=2, **truck_assignment),
            shipment(old_ts, order_id=3),
            shipment(report_ts, order_id=4),
        ],
        batch_links=[
            make_batch_link(1, 1, old_ts),
            make_batch_link(2, 2, report_ts),
            make_batch_link(3, 3, old_ts),
            make_batch_link(4, 3, report_ts),
        ],
        routes=[make_route(1, "A-B")],
        partners=[{"partner_id": 1, "vehicles": [{**truck, **home_zone}]}],
    )
    inputs = FeedInputs(Tables(spark, data_dir))
    week = DateRange.ending(REPORT_DAY, 7)
    assert collect_single_row(FEEDS["revenue"].compute(inputs, week))["orders"] == 1
    assert rows_of(
        FEEDS["return_trips"].compute(inputs, week), "trips", "return_trips"
    ) == [(2, 1)]
    # Trip 3 is attributed to the date of its first booking.
    assert rows_of(
        FEEDS["orders_per_trip"].compute(inputs, week), "trips", "orders"
    ) == [(1, 1)]


def window_dates(period: str, lag: int) -> list[date]:
    if period == "day":
        return [REPORT_DAY - timedelta(days=lag)]
    end_date = (
        REPORT_DAY - timedelta(weeks=lag)
        if period == "wtd"
        else add_months(REPORT_DAY, -lag)
    )
    return [
        end_date - timedelta(days=offset)
        for offset in range(end_date.isoweekday() if period == "wtd" else end_date.day)
    ]


def test_scorecard_matches_day_by_day_computation(refreshed):
    scorecard_df, history_df = refreshed
    history_by_day = {row.day: row.asDict() for row in history_df.collect()}
    for row in history_by_day.values():
        row["gross"] = row["net"] if row["gross"] is None else row["gross"]
    complete_days = {
        day for day, row in history_by_day.items() if None not in row.values()
    }

    def compute_pooled_metric(
        spec: pacing.PacingMetric, windows: list[list[date]]
    ) -> float | None:
        def sum_component(component: str) -> float:
            return sum(
                history_by_day.get(day, {}).get(component) or 0
                for days in windows
                for day in days
            )

        denominator = (
            sum_component(spec.denominator) if spec.denominator else len(windows)
        )
        return (
            spec.scale * sum_component(spec.numerator) / denominator
            if denominator
            else None
        )

    expected = []
    for period, (prior_lag, *lookbacks) in {
        "day": (7, 90, 180),
        "wtd": (4, 13, 26),
        "mtd": (1, 3, 6),
    }.items():
        baseline_windows = (
            [window_dates(period, lag) for lag in range(1, lookback + 1)]
            for lookback in lookbacks
        )
        complete_windows = [
            [days for days in windows if complete_days.issuperset(days)]
            for windows in baseline_windows
        ]
        for metric, spec in pacing.METRICS.items():
            values = (
                compute_pooled_metric(spec, windows)
                for windows in (
                    [window_dates(period, 0)],
                    [window_dates(period, prior_lag)],
                    *complete_windows,
                )
            )
            expected.append((metric, period, *values, *map(len, complete_windows)))
    columns = (
        "value",
        "prior",
        "short_baseline",
        "long_baseline",
        "short_windows",
        "long_windows",
    )
    assert_same_rows(rows_of(scorecard_df, "metric", "period", *columns), expected)
