"""Hand-calculated test cases for cancellation attribution, SLA breaches, batch completion and supply balance."""

from datetime import date

import pytest

from haulometer.freight import reports as freight
from haulometer.heavy.reports import heavy_supply_balance
from tests.rows import (
    account,
    make_heavy_request,
    make_batch_link,
    make_sheet_row,
    shipment,
)
from tests.support import assert_same_rows, rows_of

APRIL, MAY = date(2026, 4, 1), date(2026, 5, 1)


def test_cancellation_is_attributed_to_highest_priority_matching_party(
    spark, make_tables
):
    def make_cancelled_order(
        *reasons: str | None, cancel_time: str = "10:01:01", **columns
    ) -> dict:
        cancellations = [
            {"created_at": f"2026-05-04 {cancel_time}", "reason": reason}
            for reason in reasons
        ]
        return shipment(
            "2026-05-04 10:00:00.9", state=4, cancellations=cancellations, **columns
        )

    driver_fields = {"assignments": [{"is_active": True, "vehicle_name": "Truck"}]}
    orders = [
        make_cancelled_order("Found it cheaper", "DRIVER was rude", **driver_fields),
        make_cancelled_order("Took too long", "My mistake", **driver_fields),
        make_cancelled_order(
            "No driver",
            assignments=[
                {"is_active": False, "vehicle_name": "Truck"},
                {"is_active": True},
            ],
        ),
        make_cancelled_order(None, "Wrong weight"),
        make_cancelled_order(),
        make_cancelled_order("Other"),
        make_cancelled_order("My mistake", cancel_time="10:01:00.9"),
        shipment("2026-04-30 18:30"),
        make_cancelled_order("No driver", customer_id=2),
    ]
    data_dir = make_tables(
        freight_orders=orders, accounts=[account(2, is_internal=True)]
    )
    assert_same_rows(
        rows_of(
            freight.cancellation_attribution(spark, data_dir)
            .where("month = '2026-05-01'")
            .drop("month")
        ),
        [
            ("after_driver", "partner", 1, 50.0, 12.5),
            ("after_driver", "platform", 1, 50.0, 12.5),
            ("before_driver", "platform", 1, 25.0, 12.5),
            ("before_driver", "customer", 1, 25.0, 12.5),
            ("before_driver", "unknown", 2, 50.0, 25.0),
            *(("all", party, 1, 100 / 6, 12.5) for party in ("partner", "customer")),
            *(("all", party, 2, 100 / 3, 25.0) for party in ("platform", "unknown")),
        ],
    )


def test_sla_breach_rates_use_per_leg_denominators_for_batched_and_solo_trips(
    spark, make_tables
):
    # In local time, the pickup slot ends at 10:00 and delivery is due at 18:00.
    deadlines = {
        "pickup_slot_end": "2026-05-10 04:30",
        "estimated_delivery_ts": "2026-05-10 12:30",
    }
    orders = [shipment("2026-05-09", order_id=n, **deadlines) for n in (1, 2, 3, 4)]
    orders += [
        shipment("2026-04-09", order_id=5),
        shipment("2026-05-09", order_id=6, state=4),
    ]
    links = [
        make_batch_link(order_id, batch_id)
        for order_id, batch_id in {1: 1, 2: 1, 3: 2, 5: 2, 4: 3, 6: 3}.items()
    ]
    arrival_times = {
        1: ("11:00:00", "18:00:00"),
        2: ("11:00:01", "17:00:00"),
        3: (None, "18:00:01"),
        4: ("12:00:00", "6pm"),
    }
    sheet_rows = [
        make_sheet_row("trip_log", f"FR{n}", *(f"2026-05-10 {time}" for time in times))
        for n, times in arrival_times.items()
    ]
    data_dir = make_tables(
        freight_orders=orders, batch_links=links, sheet_rows=sheet_rows
    )
    assert rows_of(freight.batching_sla_breaches(spark, data_dir)) == [
        (MAY, "drop", 3, 0, pytest.approx(100 / 3), None, None),
        (MAY, "either", 2, 0, 50.0, None, None),
        (MAY, "pickup", 2, 1, 50.0, 100.0, -50.0),
    ]


def test_owner_batch_completion_requires_active_vehicle_assignment(spark, make_tables):
    def make_order(
        order_id: int,
        created_at: str = "2026-05-04",
        state: int = 3,
        **active_by_plate: bool | None,
    ) -> dict:
        assignments = [
            {"registration_number": plate, "is_active": is_active}
            for plate, is_active in active_by_plate.items()
        ]
        return shipment(
            created_at, order_id=order_id, state=state, assignments=assignments * 2
        )

    def make_owner(
        partner_id: int, *plates: str, business_line: str = "freight"
    ) -> dict:
        vehicles = [{"registration_number": plate} for plate in plates]
        return {
            "partner_id": partner_id,
            "business_line": business_line,
            "vehicles": vehicles,
        }

    orders = [
        make_order(1, A=True, B=False),
        make_order(2, A2=True),
        make_order(3, A=True),
        make_order(4, state=4, A=True),
    ]
    orders += [
        make_order(5, B=True, A=None),
        make_order(6, "2026-04-30 18:29", state=0),
        make_order(7, B=True),
    ]
    batch_by_order = {1: (1, 2), 2: (1, 2), 3: (2, 1), 4: (3, 2), 5: (4, 2), 6: (4, 2)}
    data_dir = make_tables(
        freight_orders=orders,
        batch_links=[
            make_batch_link(order_id, batch_id, batch_status=status)
            for order_id, (batch_id, status) in batch_by_order.items()
        ],
        partners=[
            make_owner(1, "A", "A2", "A"),
            make_owner(2, "B"),
            make_owner(3, "A", business_line="heavy"),
        ],
    )
    assert rows_of(freight.owner_batch_completion(spark, data_dir)) == [
        (APRIL, 1, 1, 0, 0.0),
        (APRIL, 2, 1, 1, 100.0),
        (MAY, 1, 3, 1, pytest.approx(100 / 3)),
        (MAY, 2, 1, 0, 0.0),
    ]


def test_supply_balance_includes_region_days_with_demand_or_supply(spark, make_tables):
    def make_driver(partner_id: int, *logins: tuple[int, float | None]) -> dict:
        login_defaults = {
            "day": "2026-05-01",
            "tier": "Tier 1",
            "vehicle_mapping": "9ft",
        }
        login_days = [
            {**login_defaults, "geo_region_id": region, "business_login_hours": hours}
            for region, hours in logins
        ]
        return {"partner_id": partner_id, "login_days": login_days}

    region_statuses = [(1, 4), (1, 5), (1, None), (1, 4), (1, 2), (3, 4), (None, 4)]
    data_dir = make_tables(
        heavy_demand=[
            make_heavy_request(
                "2026-05-01 23:59", geo_region_id=region, order_status=status
            )
            for region, status in region_statuses
        ],
        partners=[
            make_driver(1, (1, 0.3), (1, 0.3), (1, None), (2, 4.0)),
            make_driver(2, (1, 0.5), (4, 0.4)),
        ],
    )
    assert rows_of(heavy_supply_balance(spark, data_dir)) == [
        (MAY, 1, 4, 2, 1, 0.25, 2.0),
        (MAY, 2, 0, 0, 1, None, 0.0),
        (MAY, 3, 1, 1, 0, 0.0, None),
    ]
