"""Test row factories with sensible defaults, so each test specifies only the columns it needs."""

from itertools import count

_ids = count(1_000)

DEFAULT_LOCATION = {"lat": 12.0, "lng": 77.0}
DEFAULT_ROUTE_COORDS = {
    "pickup_lat": 12.0,
    "pickup_lng": 77.0,
    "drop_lat": 13.0,
    "drop_lng": 78.0,
}


def make_lead(**columns) -> dict:
    return {
        "opp_id": next(_ids),
        "opp_created_ts": "2026-05-04 09:00",
        "user_flag": "normal",
        "shifting_type": "intra_city",
        "source": 1,
        **columns,
    }


def make_move_order(**columns) -> dict:
    """Build a move order, by default a completed full-service move for customer 1 in May 2026."""
    order_id = next(_ids)
    return {
        "order_id": order_id,
        "sr_id": order_id,
        "crn": f"MOV{order_id}",
        "customer_id": 1,
        "vendor_id": 1,
        "user_flag": "normal",
        "shifting_type": "intra_city",
        "package_name": "2 BHK",
        "order_status": "completed",
        "pickup_city_name": "Varnika",
        "tier": "Tier 1",
        "created_ts": "2026-05-05 09:00",
        "shifting_ts": "2026-05-10 10:00",
        "completed_ts": "2026-05-10 15:00",
        "updated_ts": "2026-05-10 16:00",
        "is_nano_order": 0,
        "is_test_user": 0,
        "locations": [{"id": 1, "location_type": 0, **DEFAULT_LOCATION}],
        "attempts": [{"is_active": True, "completed_at": "2026-05-10 09:30"}],
        **columns,
    }


def make_start_action(
    order_id: int, event_ts: str, location: dict | None = DEFAULT_LOCATION
) -> dict:
    action = {"id": next(_ids), "action": "ShiftingStarted"}
    return {**action, "order_id": order_id, "event_ts": event_ts, "location": location}


def make_ticket(crn: str, created_at: str, **columns) -> dict:
    return {
        "ticket_number": f"T{next(_ids)}",
        "crn": crn,
        "created_at": created_at,
        "raised_by": "Customer",
        "hs_package": "2 BHK",
        "shifting_type": "intra_city",
        **columns,
    }


def account(customer_id: int = 1, **columns) -> dict:
    return {"customer_id": customer_id, "frequency": 2, "is_internal": False, **columns}


def shipment(created_at: str, **columns) -> dict:
    """Build a freight order, by default a completed order for customer 1 on route 1."""
    order_id = columns.get("order_id") or next(_ids)
    return {
        "order_id": order_id,
        "external_id": f"FR{order_id}",
        "customer_id": 1,
        "route_id": 1,
        "state": 3,
        "created_at": created_at,
        "updated_at": created_at,
        "estimated_fare": 10_000,
        **DEFAULT_ROUTE_COORDS,
        **columns,
    }


def cancelled_shipment(
    created_at: str, cancelled_at: str | None = "2026-12-31", **columns
) -> dict:
    cancellations = [{"created_at": cancelled_at}] if cancelled_at else []
    return shipment(created_at, state=4, cancellations=cancellations, **columns)


def make_batch_link(
    order_id: int, batch_id: int, timestamp: str = "2026-05-10 06:00", **columns
) -> dict:
    return {
        "link_id": next(_ids),
        "order_id": order_id,
        "batch_id": batch_id,
        "status": 3,
        "created_at": timestamp,
        "updated_at": timestamp,
        **columns,
    }


def make_route(route_id: int, label: str, **columns) -> dict:
    pickup_city, _, drop_city = label.partition("-")
    return {
        "route_id": route_id,
        "route_label": label,
        "route_name": f"{pickup_city} - {drop_city}",
        "pickup_city": pickup_city,
        "drop_city": drop_city,
        "is_active": "True",
        **columns,
    }


def make_sheet_row(sheet: str, *cells: str | None) -> dict:
    return {"row_id": next(_ids), "sheet": sheet, "cells": list(cells)}


def make_event(
    name: str, timestamp: str, session_id: str | None = "s1", **columns
) -> dict:
    return {
        "event_id": next(_ids),
        "app_session_id": session_id,
        "customer_id": 1,
        "event_name": name,
        "event_timestamp": timestamp,
        "arrival_timestamp": timestamp,
        **columns,
    }


def make_heavy_request(order_time: str, **columns) -> dict:
    """Build a heavy-vehicle request, by default a completed request from customer 1 for a 14ft vehicle."""
    return {
        "unique_id": f"H{next(_ids)}",
        "customer_id": 1,
        "tier": "Tier 1",
        "vehicle_mapping": "14ft",
        "order_status": 4,
        "order_type": 0,
        "order_time": order_time,
        "from_address_lat": 12.0,
        "from_address_long": 77.0,
        "to_address_lat": 13.0,
        "to_address_long": 78.0,
        **columns,
    }
