"""Edge-case tests for freight metrics, with hand-computed expected values."""

from datetime import date

import pytest

from haulometer.freight import pacing, reports
from haulometer.freight.history import get_restatement_ranges, merge_daily_history
from haulometer.operators.periods import Calendar, DateRange
from tests.rows import (
    cancelled_shipment,
    make_batch_link,
    make_route,
    make_sheet_row,
    shipment,
)
from tests.support import collect_single_row, rows_of


def test_booking_after_completed_order_starts_new_demand_chain(spark, make_tables):
    cancelled_orders = [
        cancelled_shipment("2026-05-10 05:00"),
        cancelled_shipment("2026-05-10 06:00"),
    ]
    orders = [
        *cancelled_orders,
        shipment("2026-05-11 07:00"),
        shipment("2026-05-11 08:00", state=1),
    ]
    assert rows_of(
        reports.unique_demand_chains(spark, make_tables(freight_orders=orders))
    ) == [
        (date(2026, 5, 10), 1, 1, 100.0),
        (date(2026, 5, 11), 1, 0, 0.0),
    ]


def test_cancellations_count_as_demand_only_if_recorded_after_one_minute(
    spark, make_tables
):
    cancellation_times = ["2026-05-10 05:01:00.9", "2026-05-10 05:01:01", None]
    orders = [
        cancelled_shipment("2026-05-10 05:00", cancelled_at, customer_id=i)
        for i, cancelled_at in enumerate(cancellation_times)
    ]
    input_dir = make_tables(freight_orders=orders)
    assert (
        collect_single_row(reports.unique_demand_chains(spark, input_dir))[
            "unique_demand"
        ]
        == 1
    )
    assert (
        collect_single_row(
            reports.unique_demand_chains(spark, input_dir, keep_unrecorded=True)
        )["unique_demand"]
        == 2
    )


def test_demand_chain_starting_before_date_range_is_excluded(spark, make_tables):
    long_chain = [cancelled_shipment(f"2026-05-{day:02} 05:00") for day in range(1, 12)]
    input_dir = make_tables(
        freight_orders=[*long_chain, shipment("2026-05-10 05:00", customer_id=2)]
    )
    single_day_calendar = Calendar(
        "day", DateRange(date(2026, 5, 10), date(2026, 5, 10))
    )
    assert (
        collect_single_row(
            reports.unique_demand_chains(spark, input_dir, single_day_calendar)
        )["unique_demand"]
        == 1
    )


def test_latest_batch_link_is_selected_before_status_filter(spark, make_tables):
    route_by_order = {1: 5, 2: 4, 3: None, 4: None, 5: 5}
    orders = [
        shipment("2026-05-10", order_id=order_id, route_id=route_id)
        for order_id, route_id in route_by_order.items()
    ]
    links = [make_batch_link(order_id, 1) for order_id in route_by_order] + [
        make_batch_link(5, 1, "2026-05-11", status=4)
    ]
    row = collect_single_row(
        reports.orders_per_trip(
            spark, make_tables(freight_orders=orders, batch_links=links)
        )
    )
    assert (row["route_id"], row["trips"], row["orders"]) == (4, 1, 4)


@pytest.mark.parametrize(("two_way_only", "trips"), [(False, 4), (True, 3)])
def test_return_trip_requires_prior_trip_and_drop_in_home_zone(
    spark, make_tables, two_way_only, trips
):
    assignments = [{"registration_number": "AB1", "is_active": True}]
    vehicle = {
        "registration_number": "AB1",
        "service_zone_name": "Home",
        "service_zone_type": "PICKUP",
    }
    route_by_order = {1: 2, 2: 1, 3: 2, 4: 3}
    orders = [
        shipment(
            "2026-05-10", order_id=order_id, route_id=route_id, assignments=assignments
        )
        for order_id, route_id in route_by_order.items()
    ]
    input_dir = make_tables(
        routes=[
            make_route(1, "Home-Away"),
            make_route(2, "Away-Home"),
            make_route(3, "Home-Beyond"),
        ],
        partners=[{"partner_id": 1, "vehicles": [vehicle, vehicle]}],
        freight_orders=orders,
        batch_links=[
            make_batch_link(order_id, order_id, f"2026-05-10 0{order_id}:00")
            for order_id in route_by_order
        ],
    )
    row = collect_single_row(
        reports.return_trip_share(spark, input_dir, two_way_only=two_way_only)
    )
    assert (row["trips"], row["return_trips"]) == (trips, 1)


def test_trip_cost_is_counted_once_in_month_of_first_order(spark, make_tables):
    order_dates = {1: "2026-05-31", 2: "2026-06-01", 3: "2026-06-02"}
    input_dir = make_tables(
        freight_orders=[
            shipment(day, order_id=order_id) for order_id, day in order_dates.items()
        ],
        batch_links=[make_batch_link(1, 1), make_batch_link(2, 1)],
        sheet_rows=[
            make_sheet_row("trip_log", f"FR{order_id}", "", "", f"{order_id}0")
            for order_id in order_dates
        ],
    )
    assert rows_of(
        reports.gross_margin(spark, input_dir), "month", "revenue", "cost"
    ) == [
        (date(2026, 5, 1), 100.0, 20.0),
        (date(2026, 6, 1), 200.0, 0.0),
    ]


def test_explicit_slot_version_overrides_version_effective_at_booking(
    spark, make_tables
):
    slot_hours = {"start_time": "09:00", "end_time": "12:00"}
    slots = [
        {
            **slot_hours,
            "route_configuration_id": "old",
            "edd_buffer_in_days": 0,
            "created_at": "2026-02-01",
        },
        {
            **slot_hours,
            "route_configuration_id": "new",
            "edd_buffer_in_days": 1,
            "created_at": "2026-03-01",
        },
    ]
    pickup_slot = {
        "pickup_slot_start": "2026-06-01 03:30",
        "pickup_slot_end": "2026-06-01 06:30",
    }
    orders = [shipment(f"2026-0{month}-01", **pickup_slot) for month in (1, 2, 3)]
    orders.append(shipment("2026-04-01", route_configuration_id="old", **pickup_slot))
    input_dir = make_tables(
        routes=[make_route(1, "A-B", slots=slots)], freight_orders=orders
    )
    delivery_types = [
        delivery_type
        for _, delivery_type in rows_of(
            reports.fulfilment_variants(spark, input_dir), "month", "delivery_type"
        )
    ]
    assert delivery_types == ["unknown", "same_day", "next_day", "same_day"]


def test_clubbing_pools_connect_only_through_shared_known_orders(spark, make_tables):
    combos = [
        {"order_ids": order_ids}
        for order_ids in ("FR2, FR1", " FR3 ,FR2", "FR3,ghost", "FR4,ghost", "FR5,FR5")
    ]
    orders = [
        shipment(
            "2026-05-10", order_id=order_id, combos=combos if order_id == 6 else []
        )
        for order_id in range(1, 7)
    ]
    input_dir = make_tables(
        freight_orders=orders,
        batch_links=[make_batch_link(1, 8), make_batch_link(2, 8)],
    )
    assert rows_of(reports.clubbing_pools(spark, input_dir)) == [(1, 3, 3, 1)]


def test_two_way_corridors_use_hub_as_origin(spark, make_tables):
    order_counts = {
        "Abad-Mirapol": 3,
        "Mirapol-Abad": 1,
        "Zed-Varnika": 2,
        "Nowhere": 9,
    }
    routes = [
        make_route(route_id, label) for route_id, label in enumerate(order_counts)
    ]
    orders = [
        shipment("2026-07-28", route_id=route_id)
        for route_id, count in enumerate(order_counts.values())
        for _ in range(count)
    ]
    assert rows_of(
        reports.corridor_balance(
            spark, make_tables(routes=routes, freight_orders=orders)
        )
    ) == [
        ("Mirapol", "Abad", "two_way", 1, 3, 75.0),
        ("Zed", "Varnika", "one_way", 2, None, None),
    ]


def test_route_scorecard_includes_total_rows_for_empty_input(spark, make_tables):
    scorecard_df = reports.route_scorecard(spark, make_tables())
    assert rows_of(scorecard_df, "position", "route", "placed") == [
        (11, "Other routes", 0),
        (12, "All routes", 0),
    ]


def test_pacing_uses_ratio_of_sums_and_skips_incomplete_windows(spark):
    daily_counts = {
        (7, 1): (4, 4),
        (6, 1): (1, 1),
        (6, 2): (1, 0),
        (5, 1): (5, 5),
        (5, 2): (5, 4),
        (4, 2): (50, 0),
    }
    rows = [
        (date(2026, *month_day), *counts) for month_day, counts in daily_counts.items()
    ]
    history_df = spark.createDataFrame(
        rows, "day date, placed bigint, completed bigint"
    )
    scorecard_df = pacing.pacing_scorecard(
        history_df, date(2026, 7, 2), {"fulfilment": pacing.METRICS["fulfilment"]}
    )
    row = collect_single_row(scorecard_df.where("period = 'mtd'"))
    assert (row["value"], row["prior"], row["change"], row["band"]) == (
        100.0,
        50.0,
        50.0,
        "good",
    )
    assert (row["short_baseline"], row["short_windows"]) == (
        pytest.approx(100 * 10 / 12),
        2,
    )


def test_merge_overwrites_feed_columns_even_with_null(spark):
    history_df = spark.sql("VALUES (1, 10, 20), (2, 11, 21) AS t(day, a, b)")
    feed_df = spark.sql("VALUES (2, NULL), (3, 12) AS t(day, a)")
    assert rows_of(merge_daily_history(history_df, [feed_df])) == [
        (1, 10, 20),
        (2, None, 21),
        (3, 12, None),
    ]


def test_restatement_uses_per_feed_watermark_and_backfills_if_missing(spark):
    history_df = spark.sql("SELECT DATE '2026-07-19' AS day")
    watermarks = dict.fromkeys(
        ["placed", "completed", "est_rev", "orders", "net", "trips"], date(2026, 7, 25)
    )
    ranges_by_feed = get_restatement_ranges(
        history_df, watermarks | {"trip_orders": date(2026, 7, 10)}, date(2026, 7, 30)
    )
    assert ranges_by_feed["demand"] == DateRange(date(2026, 7, 13), date(2026, 7, 30))
    assert ranges_by_feed["orders_per_trip"] == DateRange(
        date(2026, 7, 4), date(2026, 7, 30)
    )
    assert (
        ranges_by_feed["revenue"]
        == ranges_by_feed["unique_demand"]
        == DateRange(None, date(2026, 7, 30))
    )


def test_feed_lagging_behind_stream_is_restated_without_gaps(spark):
    watermarks = dict.fromkeys(["orders", "net", "gross"], date(2026, 7, 10))
    watermarks |= dict.fromkeys(["placed", "completed", "est_rev"], date(2026, 8, 1))
    ranges_by_feed = get_restatement_ranges(
        spark.sql("SELECT DATE '2026-08-01' AS day"), watermarks, date(2026, 7, 30)
    )
    assert (ranges_by_feed["revenue"].first, ranges_by_feed["demand"].first) == (
        date(2026, 7, 4),
        date(2026, 7, 24),
    )
