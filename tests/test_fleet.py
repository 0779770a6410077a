"""Tests for fleet reports, owner reports and the freight product review, with hand-computed expected values."""

from datetime import date

from haulometer.customers import reports as customers
from haulometer.freight import reports
from haulometer.plans.freight_review import freight_product_review
from haulometer.sources.store import Store
from tests.rows import (
    account,
    make_event,
    make_batch_link,
    make_route,
    make_sheet_row,
    shipment,
)
from tests.support import rows_of

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))
BOOKED_AT = "2026-05-10 03:00"


def make_assignments(*plates: str | None, is_active: bool = True) -> list[dict]:
    return [{"registration_number": plate, "is_active": is_active} for plate in plates]


def make_owner(partner_id: int, *plates: str, **columns) -> dict:
    vehicles = [{"registration_number": plate} for plate in plates]
    return {
        "partner_id": partner_id,
        "business_line": "freight",
        "vehicles": vehicles,
        **columns,
    }


def make_claim(order_id: int, claim_type: str, liable_party: str | None) -> dict:
    return {
        "external_id": f"FR{order_id}",
        "claim_type": claim_type,
        "assessment": {"liable_party": liable_party},
    }


def test_single_order_trip_counts_only_if_eligible_for_clubbing(spark, make_tables):
    def make_order(order_id: int, slot_end: str, weight_grams: int) -> dict:
        loads = [{"entry_type": "CUSTOMER_DECLARED", "chargeable_weight": weight_grams}]
        return shipment(
            BOOKED_AT, order_id=order_id, pickup_slot_end=slot_end, loads=loads
        )

    # Orders 1-3 share a local pickup date. Order 4 is a day later but batched with 1; order 5 is alone on its date.
    orders = [
        make_order(1, "2026-05-10 18:29", 100_500),
        make_order(2, "2026-05-09 18:30", 1),
        make_order(3, "2026-05-10 06:00", 1),
    ]
    orders += [
        make_order(4, "2026-05-10 18:30", 149_000),
        make_order(5, "2026-05-20 06:00", 1),
    ]
    batch_fields = {
        "batch_status": 2,
        "jobs": [{"job_status": 6, "weight_capacity": 1000.0}],
    }
    links = [
        make_batch_link(1, 1, **batch_fields),
        make_batch_link(4, 1),
        make_batch_link(2, 2),
        make_batch_link(5, 3, **batch_fields),
    ]
    result_df = reports.clubbing_efficiency(
        spark, make_tables(freight_orders=orders, batch_links=links)
    )
    assert rows_of(result_df) == [(MAY, 2, 1, 3, 1.5, 25.0)]


def test_fleet_activity_deduplicates_trip_costs_and_vehicles(spark, make_tables):
    assignments_by_order = {
        1: make_assignments("A", "A"),
        2: make_assignments("B") + make_assignments("C", is_active=False),
        3: make_assignments("A"),
        4: None,
    }
    input_dir = make_tables(
        freight_orders=[
            shipment(BOOKED_AT, order_id=order_id, assignments=assignments)
            for order_id, assignments in assignments_by_order.items()
        ],
        batch_links=[
            make_batch_link(1, 1),
            make_batch_link(2, 1),
            make_batch_link(3, 2),
            make_batch_link(4, 3),
        ],
        sheet_rows=[
            make_sheet_row("trip_log", f"FR{order_id}", "", "", cost)
            for order_id, cost in ((1, "900"), (2, "1000.50"), (3, "1e4"))
        ],
    )
    assert rows_of(reports.fleet_activity(spark, input_dir)) == [
        (MAY, 3, 1, 2, 1000.5, 1.5, 1000.5, 500.25)
    ]


def test_reallocation_requires_different_vehicle(spark, make_tables):
    orders = [
        shipment(BOOKED_AT, assignments=assignments)
        for assignments in (
            make_assignments("A", "A", None),
            make_assignments("A", "a"),
            make_assignments(None),
            None,
        )
    ]
    orders += [
        shipment(
            BOOKED_AT,
            route_id=route_id,
            assignments=make_assignments("A", is_active=False),
        )
        for route_id in (2, 9)
    ]
    input_dir = make_tables(
        freight_orders=orders,
        routes=[make_route(1, "X-Y"), make_route(2, "Y-X", is_active="False")],
    )
    assert rows_of(reports.reallocation_rate(spark, input_dir)) == [
        (MAY, "Network", 4, 1, 25.0),
        (MAY, "X", 2, 1, 50.0),
    ]


def test_owner_service_levels_and_perfect_order_metrics(spark, make_tables):
    # The slot ends at 12:00 local time, and delivery is promised for 18:00.
    sla_fields = {
        "pickup_slot_start": BOOKED_AT,
        "pickup_slot_end": "2026-05-10 06:30",
        "estimated_delivery_ts": "2026-05-10 12:30",
    }
    assignments_by_order = {
        1: make_assignments("A", "B"),
        2: make_assignments("A"),
        3: make_assignments("A"),
        4: make_assignments("A"),
        5: make_assignments("A"),
    }
    arrival_times = {
        1: ("12:00:00", "18:00:00"),
        2: ("12:00:00", "18:00:01"),
        3: ("13:00:00", "17:00:00"),
        4: ("13:00:01", "17:00:00"),
    }
    input_dir = make_tables(
        freight_orders=[
            shipment(
                BOOKED_AT, order_id=order_id, assignments=assignments, **sla_fields
            )
            for order_id, assignments in assignments_by_order.items()
        ],
        sheet_rows=[
            make_sheet_row(
                "trip_log", f"FR{order_id}", *(f"2026-05-10 {t}" for t in times)
            )
            for order_id, times in arrival_times.items()
        ],
        partners=[
            make_owner(1, "A", "B"),
            make_owner(2, "B"),
            make_owner(3, "A", business_line="heavy"),
        ],
        freight_claims=[
            *[make_claim(1, "DAMAGE", "Partner")] * 2,
            make_claim(2, "delay", "partner"),
            make_claim(3, "damage", None),
        ],
    )
    assert rows_of(reports.owner_service_levels(spark, input_dir)) == [
        (MAY, 1, 5, 4, 75.0, 75.0, 50.0, 20.0),
        (MAY, 2, 1, 1, 100.0, 100.0, 100.0, 100.0),
    ]
    assert rows_of(reports.perfect_orders(spark, input_dir)) == [
        (MAY, 5, 4, 2, 0, 0, 2, 1, 25.0)
    ]


def test_owner_retention_and_supply_across_month_boundary(spark, make_tables):
    bookings = [
        ("2026-04-10", "A"),
        ("2026-04-30 18:30", "A"),
        ("2026-04-30 18:29", "B"),
        ("2026-05-10", "C"),
    ]
    input_dir = make_tables(
        freight_orders=[
            shipment(booked_at, assignments=make_assignments(plate))
            for booked_at, plate in bookings
        ],
        partners=[
            make_owner(partner_id, plate, onboarded_on="2026-04-02")
            for partner_id, plate in enumerate("ABCD")
        ],
    )
    assert rows_of(customers.new_owner_retention(spark, input_dir)) == [
        (APRIL, 4, 2, 2, 50.0)
    ]
    assert rows_of(customers.owner_supply(spark, input_dir)) == [
        (APRIL, 4, 2, 1.0, 1, 4, 50.0),
        (MAY, 0, 2, 1.0, 0, 4, 0.0),
    ]


def test_single_month_review_uses_history_from_prior_months(spark, make_tables):
    bookings = [
        (1, "2026-01-10"),
        (1, BOOKED_AT),
        (2, "2026-04-10"),
        (3, BOOKED_AT),
        (4, BOOKED_AT),
    ]
    listing_fields = {
        "customer_id": 3,
        "variable_attr": '{"vehicle_ids_seq": [5, 1159]}',
    }
    input_dir = make_tables(
        accounts=[account(1), account(2), account(3), account(4, frequency=9)],
        freight_orders=[
            shipment(
                booked_at,
                customer_id=customer_id,
                assignments=make_assignments("A", "B"),
            )
            for customer_id, booked_at in bookings
        ],
        app_events=[
            make_event("vehicles_loaded", "2026-03-01", "s1", **listing_fields),
            make_event("vehicles_loaded", "2026-05-01", "s2", **listing_fields),
            make_event("vehicles_loaded", BOOKED_AT, "s3", **listing_fields),
            make_event("quote_viewed", BOOKED_AT, "s4"),
        ],
    )
    store = Store(spark)
    assert rows_of(
        freight_product_review(spark, input_dir, store.folder, MAY, JUNE)
    ) == [
        (MAY, "quote_to_book", 0, 1, 0.0, None),
        (MAY, "reactivation", 1, 1, 1.0, 1.0),
        (MAY, "repeat_share", 1, 2, 0.5, 0.5),
        (MAY, "sessions_before_order", 2, 1, 2.0, 2.0),
        (MAY, "view_to_quote", 1, 2, 0.5, None),
    ]
    assert rows_of(store.read("review").where("metric = 'reallocated'")) == [
        ("marketplace", MAY, "reallocated", 3.0, 2.0)
    ]
    assert store.read("out_of_range").isEmpty()

    all_customers_df, business_customers_df = (
        customers.repeat_and_frequency(spark, input_dir, business_only).where(
            "month(month) = 5"
        )
        for business_only in (False, True)
    )
    assert rows_of(all_customers_df, "customers") + rows_of(
        business_customers_df, "customers"
    ) == [(3,), (2,)]
