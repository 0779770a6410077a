"""Tests for the move experience mart: hand-computed metrics and refresh behaviour."""

from datetime import date

import pytest

from haulometer.operators.periods import DateRange
from haulometer.plans import move_mart as mart
from haulometer.sources.store import Release, Store
from tests.rows import make_move_order, make_start_action, make_ticket
from tests.support import rows_of

MAY = date(2026, 5, 1)


def test_start_edit_and_ticket_metrics_at_boundaries(spark, make_tables):
    near = {"lat": 12.0044, "lng": 77.0}
    far = {"lat": 12.0046, "lng": 77.0}
    edits = [
        {"category": name}
        for name in ("Items", "Items", "ShiftingTime", "items", "Notes", None)
    ]
    moves = [
        make_move_order(order_id=1, crn="A", modifications=edits),
        make_move_order(order_id=2, crn="A"),
        make_move_order(order_id=3, crn=None),
    ]
    moves += [
        make_move_order(order_id=4),
        make_move_order(order_id=5, order_status="cancelled"),
        make_move_order(order_id=6, shifting_ts=None),
    ]
    start_actions = [
        make_start_action(1, "2026-05-10 10:30", location)
        for location in (near, far, None)
    ]
    start_actions += [
        make_start_action(2, "2026-05-10 10:00"),
        make_start_action(2, "2026-05-10 10:30:01"),
    ]
    start_actions += [make_start_action(3, "2026-05-10 10:00", far)]
    start_actions += [
        make_start_action(order_id, "2026-05-10 11:15:59") for order_id in (4, 5, 6)
    ]
    tickets = [
        make_ticket("A", "2026-05-11", ticket_number=number)
        for number in ("T1", "T1", "T2")
    ]
    tickets += [make_ticket(crn, "2026-05-11") for crn in ("a", None)]
    data_dir = make_tables(
        move_orders=moves, supervisor_actions=start_actions, support_tickets=tickets
    )
    assert rows_of(mart.move_mart(spark, data_dir, MAY).drop("month", "run")) == [
        (1, 3, 2, True, None),
        (2, 0, 2, False, 0),
        (3, 0, 0, False, None),
        (4, 0, 0, False, 45),
        (5, 0, 0, None, None),
        (6, 0, 0, False, None),
    ]


def test_refresh_overwrites_three_months_atomically(spark, make_tables, monkeypatch):
    store = Store(spark)

    def run_refresh(months: tuple[int, ...], n_tickets: int) -> list[tuple]:
        moves = [
            make_move_order(order_id=month, crn="A", created_ts=f"2026-0{month}-01")
            for month in months
        ]
        data_dir = make_tables(
            move_orders=moves,
            support_tickets=[make_ticket("A", "2026-01-01") for _ in range(n_tickets)],
        )
        return rows_of(
            mart.move_mart(spark, data_dir, date(2026, 5, 20), store.folder),
            "order_id",
            "run",
            "tickets",
        )

    assert run_refresh((), 0) == []
    assert run_refresh((1, 2, 3, 4), 1) == [(month, 2, 1) for month in (1, 2, 3, 4)]
    expected = [(1, 2, 1), (2, 2, 1), (4, 3, 2), (5, 3, 2)]
    assert run_refresh((2, 4, 5), 2) == expected

    def raise_connection_error(*_args):
        raise ConnectionError("the cluster went away")

    monkeypatch.setattr(Release, "write_note", raise_connection_error)
    with pytest.raises(ConnectionError):
        run_refresh((5,), 3)
    assert rows_of(mart.read_mart(store), "order_id", "run", "tickets") == expected
    assert len(mart.read_mart(store, DateRange.month(MAY)).inputFiles()) == 1
