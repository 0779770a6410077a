"""Tests for the freight order lifecycle from session to trip or cancellation, with hand-computed expected values."""

from datetime import date, timedelta

import pytest

from haulometer.freight import pacing, reports, routes
from haulometer.freight.history import HISTORY_SCHEMA
from haulometer.operators.joins import union_by_name
from haulometer.operators.reshape import empty_table
from haulometer.sessions.reports import session_funnel
from tests.rows import (
    account,
    cancelled_shipment,
    make_event,
    make_batch_link,
    shipment,
)
from tests.support import rows_of

MAY = date(2026, 5, 1)
BOOKED_AT = "2026-05-10 01:00:00"


def make_combo(*order_ids: int, km: float | None = 1.0) -> dict:
    order_ids_csv = " , ".join(f"FR{order_id}" for order_id in order_ids)
    return {
        "order_ids": order_ids_csv,
        "order_count": len(order_ids),
        "total_distance_km": km,
    }


def test_funnel_counts_steps_independently_and_marks_repeat_from_first_order(
    spark, make_tables
):
    listing_json = '{"vehicle_ids_seq": [3, -1], "variant_name": "TG"}'
    events = [
        make_event(
            "vehicles_loaded",
            "2026-05-10 00:59:59",
            session,
            variable_attr=listing_json,
        )
        for session in ("a", "a", "b", None)
    ]
    events += [
        make_event(
            "vehicles_loaded", "2026-05-09", "c", variable_attr=listing_json[:-1]
        ),
        make_event("quote_viewed", "2026-05-09", "d", variable_attr=listing_json),
        make_event(
            "booknow_clicked", BOOKED_AT, "a", variable_attr='{"variant_name": "tg"}'
        ),
        make_event("booknow_clicked", BOOKED_AT, "e", customer_id=2),
    ]
    data_dir = make_tables(
        app_events=events, freight_orders=[shipment(BOOKED_AT)], accounts=[account()]
    )
    business_rows = [
        (MAY, "new", "test", 2, 1, 0, 0.5, 0.0, 0.0),
        (MAY, "repeat", "none", 0, 0, 1, None, None, None),
    ]
    assert rows_of(session_funnel(spark, data_dir, business_only=True)) == business_rows
    assert rows_of(session_funnel(spark, data_dir)) == [
        (MAY, "new", "none", 0, 0, 1, None, None, None),
        *business_rows,
    ]


def test_allocation_latency_is_measured_from_dispatch_opening(spark, make_tables):
    def make_assignment(time: str, registration_number: str, is_active: bool) -> dict:
        return {
            "created_at": f"2026-05-11 {time}",
            "registration_number": registration_number,
            "is_active": is_active,
        }

    # Dispatch opens at 02:30 UTC. The first order is reassigned to its original truck; the second to a different one.
    slot = {"pickup_slot_start": "2026-05-11 06:00"}
    orders = [
        shipment(
            "2026-05-11 02:00",
            **slot,
            assignments=[
                make_assignment("02:30", "A", False),
                make_assignment("05:00", "A", True),
            ],
        ),
        shipment(
            "2026-05-10 02:40",
            **slot,
            assignments=[
                make_assignment("02:40", "A", False),
                make_assignment("03:30", "B", True),
            ],
        ),
        shipment(BOOKED_AT, **slot, assignments=[{"registration_number": "A"}]),
    ]
    assert rows_of(
        reports.allocation_clock(spark, make_tables(freight_orders=orders))
    ) == [
        (MAY, "final", 2, 30, pytest.approx(48)),
        (MAY, "first", 2, 5, pytest.approx(8)),
        (MAY, "raw", 2, 735, pytest.approx(1158)),
    ]


def test_cancellation_metrics_at_pickup_slot_boundaries(spark, make_tables):
    slot = {
        "pickup_slot_start": "2026-05-10 06:00",
        "pickup_slot_end": "2026-05-10 08:00",
    }
    cancellation_times = ("01:01:00", "01:01:01", "06:00:00", "08:00:00", "09:59:59")
    orders = [
        cancelled_shipment(BOOKED_AT, f"2026-05-10 {time}", **slot)
        for time in cancellation_times
    ]
    orders += [
        cancelled_shipment(
            BOOKED_AT, None, assignments=[{"vehicle_name": "Van", "is_active": True}]
        )
    ]
    orders += [shipment(BOOKED_AT), shipment(BOOKED_AT, route_id=2, state=1)]
    data_dir = make_tables(freight_orders=orders)
    assert rows_of(reports.cancellation_stage(spark, data_dir).drop("month")) == [
        ("after_driver", "unknown", 0, 1, 12.5),
        ("before_driver", "after_slot", 1, 1, 12.5),
        ("before_driver", "before_slot", 3, 1, 12.5),
        ("before_driver", "in_slot", 0, 2, 25.0),
    ]
    by_route_df = reports.fulfilment_variants(spark, data_dir, by_route=True)
    assert rows_of(
        by_route_df,
        "route_id",
        "placed",
        "in_process_pct",
        "excl_quick_pct",
        "terminal_pct",
    ) == [
        (1, 7, 0.0, 100 / 6, 100 / 7),
        (2, 1, 100.0, 0.0, None),
    ]


def test_rebookings_are_ordered_by_time_then_order_id(spark, make_tables):
    orders = [
        shipment(BOOKED_AT, order_id=1),
        cancelled_shipment(BOOKED_AT, "2026-05-10 02:00", order_id=2),
        cancelled_shipment(BOOKED_AT, "2026-05-10 12:30", order_id=3),
        cancelled_shipment("2026-05-10 18:30", None, order_id=4),
        cancelled_shipment("2026-05-10 19:00", order_id=5, drop_lat=None),
        shipment("2026-05-11 18:29", order_id=6, drop_lat=13.0004),
    ]
    assert rows_of(
        reports.rebooking_after_cancel(spark, make_tables(freight_orders=orders))
    ) == [
        (2, True, False, 3, "1h"),
        (3, False, False, 4, "6h"),
        (4, True, True, 6, "unknown"),
        (5, True, True, None, "never"),
    ]


def test_batch_is_matched_against_two_shortest_suggestions(spark, make_tables):
    suggestions = [
        make_combo(2, 1),
        make_combo(3, 4, 9),
        make_combo(5, 8),
        make_combo(5, 9),
        make_combo(3, 4, 5, km=None),
    ]
    orders = [shipment(BOOKED_AT, order_id=order_id) for order_id in range(1, 8)] + [
        cancelled_shipment(BOOKED_AT, combos=suggestions)
    ]
    links = [
        make_batch_link(order_id, batch_id)
        for order_id, batch_id in {1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2}.items()
    ]
    result = reports.batch_match_quality(
        spark, make_tables(freight_orders=orders, batch_links=links)
    )
    expected_classes = (
        ["FULL_MATCH"] * 2
        + ["PARTIAL_MATCH"] * 2
        + ["NO_MATCH", "NO_SUGGESTION", "NO_BATCH"]
    )
    assert rows_of(result, "order_id", "match_class") == list(
        enumerate(expected_classes, 1)
    )


def test_clubbing_eligibility_uses_largest_suggestion_per_order(spark, make_tables):
    # Order 1 is assigned to a suggestion whose other orders never completed, even though order 2's suggestion includes it.
    slot_ends = {
        1: "2026-05-10 18:29",
        2: "2026-05-10 06:00",
        3: "2026-05-10 06:00",
        4: "2026-05-10 18:30",
    }
    orders = [
        shipment(BOOKED_AT, order_id=order_id, pickup_slot_end=slot_end)
        for order_id, slot_end in slot_ends.items()
    ]
    orders += [
        cancelled_shipment(
            BOOKED_AT,
            order_id=8,
            combos=[make_combo(1, 8, 9), make_combo(1, 2), make_combo(2, 3)],
        )
    ]
    data_dir = make_tables(
        freight_orders=orders,
        batch_links=[
            make_batch_link(1, 1),
            make_batch_link(2, 1),
            make_batch_link(3, 2),
            make_batch_link(8, 2),
        ],
    )
    assert rows_of(reports.clubbing_opportunity(spark, data_dir)) == [
        (MAY, 4, 2, 1, 3, 50.0, 25.0, 75.0, 50.0)
    ]


def test_daily_series_covers_thirty_days_and_month_ago_lags_four_weeks(spark):
    today = date(2026, 5, 31)
    daily_df = spark.range(31).selectExpr(
        f"date_sub('{today}', int(id)) AS day", "100 + id AS net"
    )
    history_df = union_by_name([empty_table(spark, HISTORY_SCHEMA), daily_df])
    series_df = pacing.build_daily_series(history_df, today).where("metric = 'gross'")
    assert rows_of(series_df, "day", "value") == [
        (today - timedelta(days=days_ago), 100 + days_ago)
        for days_ago in range(29, -1, -1)
    ]
    scorecard_df = pacing.pacing_scorecard(history_df, today).where(
        "metric = 'net' AND month_ago IS NOT NULL"
    )
    assert rows_of(scorecard_df, "period", "month_ago", "month_ago_change") == [
        ("day", 128, -21.875)
    ]


def test_route_trip_totals_cover_last_seven_days(spark):
    trips_df = spark.sql(
        """SELECT date(day) AS day, 1 AS route_id, 3 AS orders, 2 AS trips, 5 AS weight_kg, 7 AS capacity_kg
           FROM VALUES '2026-05-03', '2026-05-04', '2026-05-10', '2026-05-11' AS t(day)"""
    )
    routes_df = spark.sql("VALUES (1, 'A-B'), (2, 'B-A') AS t(route_id, route_label)")
    totals_df = routes.with_trip_totals(
        routes_df.selectExpr("route_label AS route"),
        trips_df,
        trips_df,
        routes_df,
        date(2026, 5, 10),
    )
    assert rows_of(totals_df) == [
        ("A-B", 6, 4, 10, 14),
        ("B-A", None, None, None, None),
    ]
