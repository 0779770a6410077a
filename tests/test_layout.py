"""Test that reports on date-partitioned tables return the same results and prune partitions outside their range."""

from datetime import date
from pathlib import Path

import pytest

from haulometer.cli import discover_commands
from haulometer.freight.reports import route_scorecard
from haulometer.plans.table_layout import (
    FEEDS_METADATA_KEY,
    publish_layout,
    table_layout,
)
from haulometer.quality.reports import feed_freshness
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from tests.rows import make_route, shipment
from tests.support import SQL_FILES, assert_matches_sql, plan_of, rows_of


@pytest.fixture(scope="module")
def by_month(spark, rough_dir):
    store = Store(spark)
    publish_layout(Tables(spark, rough_dir), store, "month")
    return store.latest()


@pytest.mark.parametrize(
    "name",
    [
        "digest_pricing",
        "digest_tickets",
        "route_weekly_trend",
        "freight_daily_digest",
        "stream_route_week",
    ],
)
def test_reports_on_partitioned_tables_match_reference_sql(
    spark, rough_dir, by_month, name
):
    assert_matches_sql(
        discover_commands()[name](spark, by_month.folder), SQL_FILES[name], rough_dir
    )


def test_feed_freshness_metadata_is_recorded_on_write(spark, rough_dir, by_month):
    latest_by_feed = {
        feed: latest[:19]
        for feed, latest in by_month.read_note(FEEDS_METADATA_KEY).items()
    }
    assert latest_by_feed == {
        row.feed: str(row.latest_local)[:19]
        for row in feed_freshness(spark, rough_dir).collect()
    }


def test_seven_day_report_prunes_partitions_by_created_and_updated_dates(
    spark, make_tables
):
    def make_order(created_at: str, updated_at: str, fare: int) -> dict:
        return shipment(
            created_at,
            updated_at=updated_at,
            fares=[{"is_current_fare": True, "total_fare": fare * 100}],
        )

    in_range_orders = [
        make_order("2026-07-23 18:30", "2026-08-20", 1),
        make_order("2026-01-01", "2026-07-30 18:29", 20),
    ]
    out_of_range_orders = [
        make_order("2026-01-01", "2026-07-19", 300),
        make_order("2026-08-03", "2026-08-03", 4000),
    ]
    store = Store(spark)
    partitions_df = table_layout(
        spark,
        make_tables(
            freight_orders=in_range_orders + out_of_range_orders,
            routes=[make_route(1, "A-B")],
        ),
        store.folder,
    )
    assert rows_of(partitions_df, "active_from", "active_to", "n_rows") == [
        (date(2025, 12, 29), date(2026, 7, 19), 1),
        (date(2025, 12, 29), date(2026, 8, 2), 1),
        (date(2026, 7, 20), date(2026, 8, 23), 1),
        (date(2026, 8, 3), date(2026, 8, 9), 1),
    ]
    # Intentionally corrupt the out-of-range partitions so that scanning them would fail the test.
    for end_date in ("2026-07-19", "2026-08-09"):
        next(
            Path(store.latest().folder).glob(
                f"freight_orders.parquet/*/*={end_date}/part*"
            )
        ).write_text("not Parquet")
    scorecard_df = route_scorecard(spark, store.latest().folder, date(2026, 7, 30))
    assert rows_of(scorecard_df.where("route = 'A-B'"), "placed", "net") == [(1, 20)]
    assert "GreaterThanOrEqual(updated_at_date,2026-07-23)" in plan_of(scorecard_df)
