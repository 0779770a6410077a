"""Boundary tests for house-move metric definitions, with hand-computed expected values."""

from datetime import date

import pytest

from haulometer.digest.reports import digest_tickets
from haulometer.moving import reports
from haulometer.moving.catalog import SECTION_BY_METRIC, SECTIONS
from haulometer.operators.periods import Calendar, DateRange, Periods
from haulometer.sources.tables import Tables
from tests.rows import (
    account,
    make_lead,
    make_move_order,
    make_start_action,
    make_ticket,
)
from tests.support import assert_same_rows, collect_single_row, rows_of


def test_order_uses_channel_of_lead_with_highest_id(spark, make_tables):
    data_dir = make_tables(
        accounts=[account(1)],
        move_leads=[
            make_lead(opp_id=1, sr_id=7, source=4, opp_created_ts="2026-05-09"),
            make_lead(
                opp_id=2, sr_id=7, source_details="Desktop Website", user_flag="test"
            ),
        ],
        move_orders=[
            make_move_order(sr_id=7),
            make_move_order(package_name=None),
            make_move_order(customer_id=99),
            make_move_order(package_name="NANO Shifting"),
        ],
    )
    assert rows_of(
        reports.funnel_conversion(spark, data_dir),
        "channel",
        "leads",
        "orders",
        "conversion_pct",
    ) == [
        ("all", 1, 2, 200.0),
        ("desktop", 0, 1, None),
        ("mobile", 0, 1, None),
        ("others", 1, 0, 0.0),
    ]


@pytest.fixture
def late_starts(make_tables):
    """Create moves scheduled for 10:00 that start exactly 30 and exactly 60 minutes late."""
    return make_tables(
        accounts=[account(1)],
        move_orders=[make_move_order(order_id=1), make_move_order(order_id=2)],
        supervisor_actions=[
            make_start_action(1, "2026-05-10 10:30"),
            make_start_action(2, "2026-05-10 11:00"),
        ],
    )


def test_catalog_counts_exact_thresholds_as_late(spark, late_starts):
    row = collect_single_row(reports.on_time_arrival(spark, late_starts))
    assert (
        row["on_time"],
        row["delayed"],
        row["long_delay"],
        row["long_delay_share"],
    ) == (0, 2, 1, 0.5)


def test_original_review_counts_exact_thresholds_as_within_limit(spark, late_starts):
    row = collect_single_row(
        reports.arrival_and_durations_by_completion(spark, late_starts)
    )
    assert (row["ota_pct"], row["long_delay_pct"]) == (50.0, 0.0)


def test_on_time_arrival_handles_ties_missing_starts_and_missing_locations(
    spark, make_tables
):
    distant_location = {"lat": 0.0, "lng": 0.0}
    data_dir = make_tables(
        move_orders=[
            make_move_order(order_id=1),
            make_move_order(order_id=2),
            make_move_order(order_id=3, locations=None),
        ],
        supervisor_actions=[
            make_start_action(1, "2026-05-10 10:05"),
            make_start_action(1, "2026-05-10 10:05", distant_location),
            make_start_action(3, "2026-05-10 10:05"),
        ],
    )
    row = collect_single_row(reports.on_time_arrival(spark, data_dir))
    assert (row["orders"], row["on_time"], row["delayed"], row["unset"]) == (3, 1, 2, 1)


def test_tickets_count_by_ticket_month_in_report_and_by_move_month_in_digest(
    spark, make_tables
):
    june_move = make_move_order(
        completed_ts="2026-06-09",
        attempts=[{"is_active": True, "completed_at": "2026-06-09"}],
    )
    june_ticket = make_ticket("MOV1", "2026-06-02")
    data_dir = make_tables(
        move_orders=[make_move_order(crn="MOV1"), june_move],
        support_tickets=[june_ticket, june_ticket],
    )
    monthly_df = reports.tickets_per_order(spark, data_dir).where("stage = 'all'")
    assert rows_of(monthly_df, "month", "tpo") == [
        (date(2026, 5, 1), None),
        (date(2026, 6, 1), 1.0),
    ]
    digest_df = digest_tickets(spark, data_dir, date(2026, 7, 15)).where(
        "segment = 'all' AND period IN ('f1', 'f2')"
    )
    assert rows_of(digest_df, "period", "tpo") == [("f1", 0.0), ("f2", 1.0)]


def test_vendor_revenue_is_attributed_to_latest_tier(spark, make_tables):
    orders = [
        make_move_order(vendor_bucket_type="Silver", total_order_fare=200),
        make_move_order(
            vendor_bucket_type="Gold", total_order_fare=100, completed_ts="2026-05-20"
        ),
        make_move_order(vendor_id=2, total_order_fare=100),
    ]
    row = collect_single_row(
        reports.revenue_by_vendor_tier(spark, make_tables(move_orders=orders))
    )
    assert (row["gold_pct"], row["silver_pct"], row["new_pct"]) == (75.0, None, 25.0)


def test_stage_percentiles_interpolate_and_keep_months_without_milestones(
    spark, make_tables
):
    orders = [
        make_move_order(shifting_started_ts=f"2026-05-10 {start}")
        for start in ("15:00", "14:59", "14:58", "14:57")
    ]
    orders += [
        make_move_order(),
        make_move_order(shifting_ts="2026-06-01", completed_ts=None),
    ]
    result = reports.stage_durations(spark, make_tables(move_orders=orders))
    assert rows_of(result, "month", "p50_trip", "p80_trip") == [
        (date(2026, 5, 1), 1.5, 2.4),
        (date(2026, 6, 1), None, None),
    ]


def test_metric_ids_are_unique():
    assert len(SECTION_BY_METRIC) == sum(
        len(section.metrics) for section in SECTIONS.values()
    )


@pytest.mark.parametrize("name", ["funnel", "tickets", "arrival", "earnings"])
def test_named_week_period_matches_weekly_aggregation(spark, sample_dir, name):
    tables = Tables(spark, sample_dir)
    week = DateRange.week(date(2026, 7, 8))
    overlapping_periods = Periods({"week": week, "month": DateRange.month(week.first)})
    named_week_df = (
        SECTIONS[name].values(tables, overlapping_periods).where("period = 'week'")
    )
    calendar_week_df = (
        SECTIONS[name]
        .values(tables, Calendar("week"))
        .where(f"week = DATE '{week.first}'")
    )
    expected = rows_of(calendar_week_df, "metric", "value")
    assert len(expected) == len(SECTIONS[name].metrics)
    assert_same_rows(rows_of(named_week_df, "metric", "value"), expected)
