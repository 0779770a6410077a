"""Edge-case tests for customer and app metrics, with hand-computed expected values."""

from calendar import MONDAY, SUNDAY
from datetime import date

import pytest

from haulometer.customers import reports as customers
from haulometer.sessions import reports as app
from tests.rows import account, make_event, make_route, shipment
from tests.support import collect_single_row, rows_of


@pytest.mark.parametrize(
    ("week_start", "weeks"), [(MONDAY, [(4, 1, 0)]), (SUNDAY, [(3, 1, 0), (10, 0, 1)])]
)
def test_weekly_retention_depends_on_week_start(spark, make_tables, week_start, weeks):
    input_dir = make_tables(
        freight_orders=[shipment("2026-05-09"), shipment("2026-05-10")]
    )
    result_df = customers.customer_lifecycle(spark, input_dir, week_start).where(
        "grain = 'week'"
    )
    expected = [(date(2026, 5, day), *counts) for day, *counts in weeks]
    assert rows_of(result_df, "period_start", "new_customers", "retained") == expected


def test_customer_is_inactive_from_day_60_until_next_order(spark, make_tables):
    orders = [
        shipment("2026-03-02"),
        shipment("2026-03-03", customer_id=2),
        shipment("2026-06-15"),
    ]
    result_df = customers.reactivation_rate(spark, make_tables(freight_orders=orders))
    assert [row[1:] for row in rows_of(result_df)] == [
        (0, 0, None),
        (0, 0, None),
        (1, 0, 0.0),
        (2, 1, 0.5),
    ]


def test_order_is_attributed_to_arm_only_after_go_live_and_exposure(spark, make_tables):
    arm_assignments = [
        {"experiment_key": "badge", "arm": arm} for arm in ("control", "TG1")
    ]
    input_dir = make_tables(
        accounts=[
            account(1, experiments=arm_assignments),
            account(2, experiments=arm_assignments),
        ],
        routes=[make_route(1, "A-B", experiment_key="badge", go_live="2026-05-10")],
        app_events=[make_event("quote_viewed", "2026-05-01")],
        freight_orders=[
            shipment("2026-05-09"),
            shipment("2026-05-10"),
            shipment("2026-05-11", customer_id=2),
        ],
    )
    result_df = customers.experiment_arms(spark, input_dir)
    assert rows_of(result_df, "arm", "orders", "users") == [
        ("outside", 2, 2),
        ("test", 1, 1),
    ]


def test_time_to_book_ignores_clicks_at_or_before_first_listing(spark, make_tables):
    clicks = [
        make_event("booknow_clicked", f"2026-05-01 {time}")
        for time in ("09:00", "10:00", "10:03", "10:09")
    ]
    input_dir = make_tables(
        app_events=[make_event("vehicles_loaded", "2026-05-01 10:00"), *clicks]
    )
    assert (
        collect_single_row(app.time_to_book(spark, input_dir))["median_minutes"] == 3.0
    )


def test_listing_engagement_caps_positions_and_counts_viewers_with_malformed_json(
    spark, make_tables
):
    event_ts = "2026-05-01"
    events = [
        make_event(
            "vehicles_loaded",
            event_ts,
            variable_attr='{"vehicle_ids_seq": [1, 2, null, 4, 5, 1159, -1]}',
        ),
        make_event("confirm_clicked", event_ts, variable_attr='{"vehicle_id": "1159"}'),
        make_event(
            "vehicle_auto_selected", event_ts, variable_attr='{"vehicle_id": 11590}'
        ),
        # Synthetic payload with deliberately truncated JSON.
        make_event(
            "vehicles_loaded",
            event_ts,
            "s2",
            customer_id=2,
            variable_attr='{"vehicle_ids_seq": [1159], "var',
        ),
    ]
    result_df = app.listing_engagement(spark, make_tables(app_events=events))
    assert rows_of(result_df) == [(date(2026, 5, 1), 4, 1, 0.0, 100.0, 50.0)]
