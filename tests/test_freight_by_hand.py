"""Test freight, retention and supply reports against hand-computed results for nulls, ties and boundary values."""

from datetime import date
from functools import partial

from haulometer.customers import reports as customers
from haulometer.freight import reports as freight
from haulometer.quality.reports import stale_open_orders
from tests.rows import (
    account,
    make_event,
    make_batch_link,
    make_route,
    make_sheet_row,
    shipment,
)
from tests.support import assert_same_rows, collect_single_row, rows_of

JANUARY, FEBRUARY, APRIL, MAY = (date(2026, month, 1) for month in (1, 2, 4, 5))


def make_truck_assignment(plate: str | None, is_active: bool = True) -> dict:
    return {"assignments": [{"registration_number": plate, "is_active": is_active}]}


def test_offline_orders_are_counted_by_reference_and_fares_by_row(spark, make_tables):
    make_may_order = partial(shipment, "2026-04-30 18:30")
    orders = [
        make_may_order(),
        make_may_order(estimated_fare=None),
        make_may_order(state=1),
    ]
    orders += [
        make_may_order(state=4, assignments=[]),
        make_may_order(state=4, **make_truck_assignment(None, False)),
    ]
    orders += [
        make_may_order(customer_id=customer_id) for customer_id in (2, 3, 4, None)
    ]
    offline_orders = [("X", "completed", "50.50")] * 2 + [
        ("Y", "cancelled", "9"),
        ("Z", "Completed", "9"),
    ]
    sheet_rows = [
        make_sheet_row("offline_orders", *cells, "2026-05-01")
        for cells in offline_orders
    ]
    data_dir = make_tables(
        freight_orders=orders,
        accounts=[account(1), account(2, frequency=5), account(3, is_internal=True)],
        sheet_rows=[
            *sheet_rows,
            make_sheet_row("offline_orders", "W", "completed", "9", "2026-05-02"),
        ],
    )
    assert rows_of(freight.freight_fulfilment(spark, data_dir)) == [
        (MAY, "excl_offline", 5, 2, 1, 1, 40.0, 50.0, 20.0, 20.0, 50.0),
        (MAY, "incl_offline", 8, 3, 2, 1, 37.5, 50.0, 25.0, 12.5, 67.0),
    ]


def test_cohort_pooled_and_next_month_retention(spark, make_tables):
    order_times = {
        1: ["2025-12-31 18:30", "2026-01-20", "2026-02-01", "2026-07-31 18:29"],
        2: ["2026-01-05", "2026-04-05"],
        3: ["2026-02-05", "2026-08-01"],
        4: ["2025-05-05", "2026-06-05"],
    }
    orders = [
        shipment(ts, customer_id=customer_id)
        for customer_id, times in order_times.items()
        for ts in times
    ]
    data_dir = make_tables(
        freight_orders=[*orders, shipment("2025-11-05", customer_id=2, state=4)],
        accounts=[*map(account, (1, 2, 3))],
    )
    assert rows_of(customers.cohort_retention(spark, data_dir)) == [
        (date(2025, 5, 1), 0, 1, 1, 100.0),
        (JANUARY, 0, 2, 2, 100.0),
        *((JANUARY, offset, 2, 1, 50.0) for offset in (1, 3, 6)),
        *((FEBRUARY, offset, 1, 1, 100.0) for offset in (0, 6)),
    ]
    # Customer 3 is excluded from month-6 retention because that month is still open.
    expected_business = [
        (1, 3, 1, 100 / 3),
        (3, 3, 1, 100 / 3),
        (6, 2, 1, 50.0),
        (12, 0, 0, None),
    ]
    expected_pooled = [("Business", *row) for row in expected_business] + [
        ("Personal", offset, 1, 0, 0.0) for offset in (1, 3, 6, 12)
    ]
    assert_same_rows(
        rows_of(customers.pooled_retention(spark, data_dir)), expected_pooled
    )
    next_month_rows = rows_of(customers.next_month_retention(spark, data_dir))
    assert next_month_rows[:2] == [(JANUARY, 2, 2, 1, 50), (FEBRUARY, 2, 1, 0, 0)]


def test_vendors_are_joined_on_normalised_plates(spark, make_tables):
    trips = [
        ("2026-01-05", "ab12", True),
        ("2026-02-05", "CD-3", True),
        ("2026-03-05", "AB12", False),
    ]
    trips += [("2026-04-05", " ", True), ("2026-05-05", "AB12", True)]
    plates = [
        ("AB 12", "Ash"),
        ("ab-12", "Ash"),
        ("AB12", "Birch"),
        ("cd3", "Ash"),
        ("-", "Cedar"),
        ("CD3", None),
    ]
    data_dir = make_tables(
        freight_orders=[
            shipment(ts, order_id=n, **make_truck_assignment(*truck))
            for n, (ts, *truck) in enumerate(trips, 1)
        ],
        batch_links=[
            make_batch_link(order_id, 1, status=4) for order_id in (1, 2, 3, 4)
        ],
        sheet_rows=[make_sheet_row("vendor_plates", *cells) for cells in plates],
    )
    cohorts = rows_of(customers.vendor_cohort_retention(spark, data_dir))
    assert cohorts == [(JANUARY, 0, 2, 2, 100), (JANUARY, 1, 2, 1, 50)]


def test_customer_mix_counts_customers_per_route_and_prefers_revised_fare(
    spark, make_tables
):
    revised_fare = {
        "total_fare": 30_000,
        "is_current_fare": True,
        "fare_reason_code": "WEIGHT_REVISION_CHANGE",
    }
    orders = [
        shipment("2026-05-02", fares=[revised_fare]),
        shipment("2026-05-02", route_id=None),
    ]
    orders += [
        shipment("2026-05-02", customer_id=2, estimated_fare=None),
        shipment("2026-05-02", route_id=9),
    ]
    data_dir = make_tables(
        freight_orders=orders, accounts=[account(1)], routes=[make_route(1, "A-B")]
    )
    assert rows_of(
        customers.customer_mix(spark, data_dir),
        "member",
        "customers",
        "revenue",
        "customer_share_pct",
    ) == [
        ("A-B", 2, 300.0, 100.0),
        ("Business", 1, 500.0, 50.0),
        ("Personal", 1, 0.0, 50.0),
        ("Unknown", 1, 200.0, 50.0),
        ("all", 2, 500.0, 100.0),
    ]


def test_activation_window_is_inclusive_and_excludes_customers_with_prior_orders(
    spark, make_tables
):
    offer = {"variable_attr": '{"vehicle_ids_seq": [3, -1]}'}
    first_order_dates = {1: "2026-05-08", 2: "2026-05-09", 3: "2026-04-30"}
    orders = [
        shipment(ts, customer_id=customer_id)
        for customer_id, ts in first_order_dates.items()
    ]
    owner = {
        "business_line": "freight",
        "onboarded_on": "2026-04-11",
        "vehicles": [{"registration_number": "T"}],
    }
    data_dir = make_tables(
        accounts=[*map(account, (1, 2, 3, 4))],
        app_events=[
            make_event("vehicles_loaded", "2026-05-01", customer_id=n, **offer)
            for n in (1, 2, 3, 4)
        ],
        freight_orders=[*orders, shipment("2026-05-11", **make_truck_assignment("T"))],
        partners=[
            {"partner_id": 1, **owner},
            {"partner_id": 2, **owner, "vehicles": None},
        ],
    )
    assert rows_of(customers.activation_and_gaps(spark, data_dir)) == [
        ("owner", APRIL, 2, 1, 30.0),
        ("repeat", MAY, 1, None, 3.0),
        ("viewer", MAY, 3, 1, 7.5),
    ]


def test_demand_is_clustered_by_utc_hour_and_grid_cell(spark, make_tables):
    attempts = [
        ("18:29", 12.0005, 3),
        ("18:59", 12.0014, 3),
        ("18:59", 12.0004, 4),
        ("19:00", 12.001, 3),
    ]
    orders = [
        shipment(f"2026-04-30 {time}", pickup_lat=lat, state=state)
        for time, lat, state in attempts
    ]
    data_dir = make_tables(
        freight_orders=[*orders, shipment("2026-05-02", drop_lng=None)]
    )
    clusters = rows_of(freight.clustered_demand(spark, data_dir))
    assert clusters == [(APRIL, 1, 2, 2, 1, 200, 100), (MAY, 2, 2, 1, 1, 50, 50)]


def test_cancellation_is_counted_once_per_reason(spark, make_tables):
    def make_cancelled_order(time: str, *records: tuple) -> dict:
        cancellations = [
            {"reason": reason, "cancellation_source": source}
            for reason, source in records
        ]
        return shipment(
            "2026-05-02 10:00:00.9",
            state=4,
            updated_at=f"2026-05-02 {time}",
            cancellations=cancellations,
        )

    orders = [
        make_cancelled_order("10:05", ("OTHER: x", 1), ("other", 1)),
        make_cancelled_order("10:15", (None, 1), ("Late", None)),
    ]
    profile_df = freight.cancellation_profile(
        spark, make_tables(freight_orders=[*orders, make_cancelled_order("10:40")])
    )
    assert rows_of(profile_df.drop("month")) == [
        ("all", "all", 3, 20.0, 15.0, 35.0, 1, 1, 0, 1),
        ("reason", "Late", 1, 15.0, 15.0, 15.0, 0, 1, 0, 0),
        ("reason", "Text Box", 1, 5.0, 5.0, 5.0, 1, 0, 0, 0),
        ("reason", "Unknown", 1, 15.0, 15.0, 15.0, 0, 1, 0, 0),
        ("source", "1", 2, 10.0, 10.0, 14.0, 1, 1, 0, 0),
        ("source", "Unknown", 1, 15.0, 15.0, 15.0, 0, 1, 0, 0),
    ]


def test_batching_reports_on_shared_trip_data(spark, make_tables):
    slot = {"pickup_slot_start": "2026-05-10 04:00"}
    suggested_combos = [{"order_ids": "FR1, FR2", "total_distance_km": 5.0}]
    orders = [shipment("2026-05-09 18:29", order_id=1, combos=suggested_combos, **slot)]
    orders += [
        shipment("2026-05-09 18:30", order_id=n, route_id=2, **slot)
        for n in (2, 3, 4, 6)
    ]
    orders += [
        shipment("2026-05-09", order_id=5, state=1),
        shipment("2026-05-09", order_id=7, state=4),
    ]
    # Order 3 was reassigned from trip 1 to trip 2, order 4 was removed from trip 2, and order 6 never had a trip.
    links = [
        make_batch_link(1, 1),
        make_batch_link(2, 1),
        make_batch_link(3, 1),
        make_batch_link(3, 2),
        make_batch_link(4, 2, status=4),
        make_batch_link(5, 2),
    ]
    data_dir = make_tables(
        freight_orders=orders,
        batch_links=[*links, make_batch_link(7, 3)],
        routes=[
            make_route(1, "A-B", corridor="North"),
            make_route(2, "C-D", route_name=" C - D "),
        ],
    )
    assert rows_of(freight.batch_size_distribution(spark, data_dir)) == [
        (2, 1, 50.0),
        (3, 1, 50.0),
    ]
    assert rows_of(freight.clubbed_orders_per_trip(spark, data_dir)) == [
        (MAY, 2, 5, 2.5)
    ]
    expected_mix = [
        (MAY, "next_day", 1, 2, 2.0, 50.0),
        (MAY, "same_day", 1, 1, 1.0, 50.0),
    ]
    assert rows_of(freight.batch_delivery_mix(spark, data_dir)) == expected_mix
    expected_corridors = [
        (MAY, "C - D", 2, 2, 1.0, 50.0),
        (MAY, "North", 1, 1, 1.0, 100.0),
    ]
    assert rows_of(freight.corridor_clubbing(spark, data_dir)) == expected_corridors
    rates = collect_single_row(freight.batch_match_rates(spark, data_dir))
    assert [
        rates[name]
        for name in ("completed", "match_pct", "no_suggestion_pct", "no_batch_pct")
    ] == [5, 40, 40, 20]


def test_sla_uses_last_trip_log_row_and_inclusive_deadlines(spark, make_tables):
    deadlines = {
        "pickup_slot_end": "2026-05-10 04:30",
        "estimated_delivery_ts": "2026-05-10 12:30",
    }
    arrivals = [
        (1, "23:00:00", "23:00:00"),
        (1, "10:00:00", "18:00:00"),
        (2, "11:00:00", "18:00:01"),
    ]
    arrivals += [
        (3, "10:00", "17:00:00"),
        (4, "11:00:01", "17:00:00"),
        (5, "09:00:00", "#N/A"),
    ]
    data_dir = make_tables(
        freight_orders=[
            shipment("2026-05-09", order_id=n, **deadlines) for n in range(1, 7)
        ],
        sheet_rows=[
            make_sheet_row(
                "trip_log", f"FR{n}", *(f"2026-05-10 {time}" for time in times)
            )
            for n, *times in arrivals
        ],
    )
    assert rows_of(freight.pickup_drop_sla(spark, data_dir)) == [
        (MAY, 6, 4, 25.0, 50.0, 75.0, 25.0)
    ]


def test_only_active_measurement_overrides_declared_weight(spark, make_tables):
    def make_order_with_weights(
        declared: int | None, measured: int | None, is_active: bool = True, **columns
    ) -> dict:
        weights = {"CUSTOMER_DECLARED": declared, "OPS_DECLARED": measured}
        loads = [
            {"entry_type": entry_type, "chargeable_weight": grams}
            for entry_type, grams in weights.items()
        ]
        return shipment(
            "2026-05-02",
            loads=[load | {"is_active": is_active} for load in loads],
            **columns,
        )

    orders = [
        make_order_with_weights(100_000, 2_500_000),
        make_order_with_weights(300_000, 9, False),
        make_order_with_weights(200_000, 200_000),
    ]
    orders += [
        make_order_with_weights(None, None),
        make_order_with_weights(3_000_000, 2_500_500, route_id=9),
    ]
    data_dir = make_tables(freight_orders=orders, routes=[make_route(1, "A-B")])
    expected = [
        (MAY, "A", 3, 2, 1, 0, 1000.0, 1000.0),
        (MAY, "Unknown", 1, 1, 0, 1, 2500.5, None),
    ]
    assert rows_of(freight.weight_profile(spark, data_dir)) == expected


def test_routes_of_equal_volume_share_a_tier(spark, make_tables):
    volumes = {1: 4, 2: 2, 3: 2, 4: 1, 5: 1, 6: 9}
    orders = [
        shipment("2026-05-02", route_id=route_id, state=3 + n % 2)
        for route_id in volumes
        for n in range(volumes[route_id])
    ]
    routes = [
        make_route(route_id, "A-B", route_name=f"{route_id} " if route_id < 6 else None)
        for route_id in volumes
    ]
    tiers_df = freight.route_volume_tiers(
        spark, make_tables(freight_orders=orders, routes=routes)
    )
    assert rows_of(tiers_df.drop("month")) == [
        ("1", 4, 50.0, 0.0, "TOP_10"),
        *((name, 2, 50.0, 0.25, "TOP_25") for name in "23"),
        *((name, 1, 100.0, 0.75, "BOTTOM_50") for name in "45"),
    ]


def test_open_order_becomes_stale_on_day_seven(spark, make_tables):
    times = (
        "2026-06-01",
        "2026-07-23 18:29",
        "2026-07-23 18:30",
        "2026-07-30 18:29",
        "2026-07-30 18:30",
    )
    orders = [shipment(ts, state=1 + n % 2) for n, ts in enumerate(times)] + [
        shipment("2026-01-01", state=0)
    ]
    assert rows_of(stale_open_orders(spark, make_tables(freight_orders=orders))) == [
        ("Unknown", "beyond", 1, date(2026, 7, 31), True),
        ("Unknown", "expected", 1, date(2026, 7, 30), False),
        ("Unknown", "recent", 1, date(2026, 7, 24), False),
        ("Unknown", "stale", 2, date(2026, 6, 1), True),
    ]
