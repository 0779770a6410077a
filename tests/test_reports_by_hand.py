"""Tests for the house-move, heavy-vehicle, app and quality reports against hand-calculated results."""

from datetime import date

from haulometer.digest import reports as digest
from haulometer.heavy import reports as heavy
from haulometer.moving import reports as moving
from haulometer.quality import reports as quality
from haulometer.sessions import reports as app
from tests.rows import (
    account,
    make_event,
    make_heavy_request,
    make_lead,
    make_move_order,
    make_start_action,
    make_ticket,
)
from tests.support import assert_same_rows, collect_single_row, rows_of

APRIL, MAY = date(2026, 4, 1), date(2026, 5, 1)
IN_VARNIKA = {"pickup_city_name": "Varnika", "tier": "Tier 1"}


def test_funnel_trends_split_week_at_month_boundary(spark, make_tables):
    leads = [
        make_lead(opp_created_ts="2026-04-30 23:59", **IN_VARNIKA),
        *(make_lead(opp_created_ts="2026-05-01") for _ in "abc"),
    ]
    orders = [
        make_move_order(created_ts="2026-05-03", package_name=package)
        for package in (None, "NANO Shifting")
    ]
    trends_df = moving.funnel_trends(
        spark, make_tables(accounts=[account(1)], move_leads=leads, move_orders=orders)
    )
    assert rows_of(
        trends_df.where("grain = 'week' AND period_start = '2026-04-27'").drop(
            "grain", "period_start"
        )
    ) == [
        (APRIL, "(all)", 1, 0, 0.0),
        (APRIL, "Varnika", 1, 0, 0.0),
        (MAY, "(all)", 3, 1, 33.33),
        (MAY, "Varnika", 0, 1, None),
    ]


def test_slots_end_on_the_hour_and_30_minute_delay_is_on_time(spark, make_tables):
    scheduled_times = ("03:59", "04:00", "10:59", "11:00", "15:59", "16:00")
    start_actions = [
        make_start_action(2, "2026-05-10 04:30"),
        make_start_action(3, "2026-05-10 11:29:01"),
        make_start_action(5, "2026-05-10", None),
    ]
    data_dir = make_tables(
        move_orders=[
            make_move_order(order_id=n, shifting_ts=f"2026-05-10 {time}")
            for n, time in enumerate(scheduled_times, 1)
        ],
        supervisor_actions=[
            *start_actions,
            make_start_action(4, "2026-05-10", {"lat": 12.005, "lng": 77.0}),
        ],
    )
    by_slot = rows_of(
        moving.on_time_by_slot(spark, data_dir),
        "slot",
        "orders",
        "on_time_pct",
        "on_time_near_pct",
    )
    assert by_slot == [
        ("afternoon", 2, 100.0, 0.0),
        ("evening", 2, 0.0, 0.0),
        ("morning", 2, 50.0, 50.0),
    ]


def test_ticket_and_edit_rates_count_only_first_orders(spark, make_tables):
    edits = [
        {
            "category": "Items",
            "source": "agent",
            "order_phase": "after_shifting_started",
        },
        {"category": "AddOns"},
    ]
    orders = [
        make_move_order(order_id=n, sr_id=1, crn=f"MOV{n}", modifications=edits * n)
        for n in (1, 2)
    ] + [make_move_order()]
    tickets = [
        make_ticket("MOV1", "2026-05-31 23:00", order_status_when_ticket_created="open")
    ] * 2
    tickets += [
        make_ticket("MOV1", "2026-05-02", raised_by=raised_by)
        for raised_by in ("Vendor-Owner", "DETRACTOR call", None)
    ]
    tickets += [
        make_ticket("MOV1", "2026-04-30 23:00"),
        make_ticket("MOV2", "2026-05-02"),
    ]
    data_dir = make_tables(
        accounts=[account(1)], move_orders=orders, support_tickets=tickets
    )
    rates = rows_of(moving.same_month_tickets(spark, data_dir))
    assert len(rates) == 6
    assert [row for row in rates if row[3]] == [
        (MAY, "all", 2, 1.0, 0.5, 0.5),
        (MAY, "pre_trip", 2, 0.5, 0.5, 0.0),
    ]
    edits_df = moving.edits_from_log(spark, data_dir)
    assert rows_of(
        edits_df, "orders", "edits", "support_pct", "slot_pct", "late_edit_pct"
    ) == [(2, 2, 50, 0, 50)]


def test_city_funnel_reports_rising_leads_with_falling_conversion(spark, make_tables):
    days = ("2026-06-30 23:59", "2026-07-01", "2026-07-30 23:59", "2026-07-31")
    data_dir = make_tables(
        accounts=[account(1)],
        move_leads=[
            *(make_lead(opp_created_ts=day, **IN_VARNIKA) for day in days),
            make_lead(opp_created_ts="2026-07-02"),
        ],
        move_orders=[
            make_move_order(created_ts="2026-06-01"),
            make_move_order(created_ts="2026-07-01", package_name="Nano Shifting"),
        ],
    )
    assert_same_rows(
        rows_of(digest.city_funnel_movement(spark, data_dir)),
        [
            ("(No city yet)", 1, 0, 0.0, None, None, None, None),
            ("Network", 3, 1, 100 / 3, 200.0, 0.0, -200 / 3, False),
            ("Varnika", 2, 1, 50.0, 100.0, 0.0, -50.0, False),
        ],
    )


def test_trailing_week_baseline_uses_pooled_count_and_median_rate(spark, make_tables):
    allocations = [
        ("01-18", 0),
        ("01-19", 1),
        ("01-25", 0),
        ("03-02", 1),
        ("07-20", None),
        ("07-31", 1),
    ]
    orders = [
        make_move_order(shifting_ts=f"2026-{day}", is_allocated=flag, tier="Tier 2")
        for day, flag in allocations
    ]
    baselines_df = digest.trailing_week_baseline(spark, make_tables(move_orders=orders))
    assert_same_rows(
        rows_of(baselines_df),
        [(city, 1, 90 / 182, 0.0, 75.0) for city in ("Network", "Tier 2 (combined)")],
    )


def test_grid_baseline_uses_same_days_and_trend_baseline_uses_weekly_mean(
    spark, make_tables
):
    fares = {
        "2026-07-21": 300,
        "2026-05-12": 100,
        "2026-03-31": 9000,
        "2026-02-03": 200,
    }
    orders = [
        make_move_order(updated_ts=day, total_order_fare=fare)
        for day, fare in fares.items()
    ]
    breakdowns_df = digest.city_service_breakdowns(
        spark, make_tables(move_orders=orders)
    )
    breakdowns_df = breakdowns_df.where(
        "metric = 'aov' AND segment = 'nn' AND city = 'Varnika'"
    )
    assert rows_of(
        breakdowns_df, "view", "size", "week", "value", "baseline", "change"
    ) == [
        ("grid", "2BHK", None, 300.0, 150.0, 1.0),
        ("trend", "all", date(2026, 5, 11), 100.0, 200.0, -0.5),
        ("trend", "all", date(2026, 7, 20), 300.0, 200.0, 0.5),
    ]


def test_segment_consistency_flags_missing_package_and_city(spark, make_tables):
    orders = [
        make_move_order(),
        make_move_order(package_name="nano"),
        make_move_order(package_name=None, pickup_city_name=None),
    ]
    data_dir = make_tables(move_orders=[*orders, make_move_order(completed_ts=None)])
    assert rows_of(quality.segment_consistency(spark, data_dir)) == [
        (date(2026, 5, 4), "Network", 3, 1, 1, 1, 1, False),
        (date(2026, 5, 4), "Varnika", 2, 1, 1, 0, None, True),
    ]


def test_join_health_counts_match_left_join_semantics(spark, make_tables):
    orders = [make_move_order(sr_id=n) for n in (1, 1, 2, 3, None)]
    leads = [make_lead(sr_id=n) for n in (1, 1, 1, 2, 4, None)]
    data_dir = make_tables(move_orders=orders, move_leads=leads)
    stats_by_join = {
        row[0]: row[1:] for row in rows_of(quality.join_health(spark, data_dir))
    }
    assert len(stats_by_join) == 5 and stats_by_join["order_leads"] == (
        5,
        1,
        1,
        2,
        9,
        3,
        80.0,
    )
    assert stats_by_join["order_links"] == (0, 0, 0, 0, 0, 0, None)


def test_heavy_unserved_demand_dispatch_and_cancellation_metrics(spark, make_tables):
    def make_request(status: int | None, rounds: int | None = None, **columns) -> dict:
        dispatch = {
            "num_batches_created": rounds,
            "fetched": rounds,
            "accepted": int(status == 4),
            "rejected": rounds,
        }
        return make_heavy_request(
            "2026-05-01 05:30", order_status=status, dispatch=dispatch, **columns
        )

    # The driver accepted at midnight UTC, which is when the request was made.
    driver_fields = {"fo_driver_id": 1, "fo_trip_accepted_time": 1_777_593_600}
    express_fields = {"so_is_express_booking": True}
    requests = [
        make_request(
            4,
            1,
            **driver_fields,
            arrived_at="2026-05-01 05:42:30",
            so_is_express_booking=False,
        ),
        make_request(
            5,
            1,
            **driver_fields,
            arrived_at="2026-05-01 05:00",
            cancel_attribution="Partner",
        ),
        make_request(None, 0, **express_fields),
        make_request(5, 1, **express_fields, so_driver_assignment_type=4),
        make_request(
            5,
            None,
            **express_fields,
            so_driver_assignment_type=1,
            cancel_attribution="customer",
        ),
        make_request(2, 7),
    ]
    data_dir = make_tables(heavy_demand=requests)
    assert rows_of(heavy.unserved_demand(spark, data_dir).drop("month")) == [
        ("express", 1, 0, 0, 1, 0.0, 0.0),
        ("scheduled", 1, 0, 0, 0, 0.0, 0.0),
        ("spot", 2, 1, 0, 0, 50.0, 0.0),
        ("tray", 1, 0, 1, 0, 0.0, 100.0),
    ]
    assert rows_of(heavy.dispatch_profile(spark, data_dir)) == [
        (MAY, 5, 5, 3, 0, 0, 20.0, 25.0, 12.5)
    ]
    cancellation_rates = collect_single_row(
        heavy.heavy_cancellations(spark, data_dir).where("category = 'all'")
    )
    assert [
        cancellation_rates[f"{name}_pct"]
        for name in ("cbdf", "cadf", "cac", "pac", "poac")
    ] == [60, 20, 0, 20, 0]


def test_engagement_deduplicates_days_across_regions_and_counts_20_days_as_regular(
    spark, make_tables
):
    def make_driver(partner_id: int, *logins: tuple[int, int, float]) -> dict:
        login_defaults = {"tier": "Tier 1", "vehicle_mapping": "9ft"}
        login_days = [
            {
                **login_defaults,
                "day": f"2026-05-{day:02}",
                "geo_region_id": region,
                "business_login_hours": hours,
            }
            for day, region, hours in logins
        ]
        return {"partner_id": partner_id, "login_days": login_days}

    partners = [
        make_driver(1, *((day, 1, 2.0) for day in range(12, 32))),
        make_driver(2, (1, 1, 1.0), (1, 2, 1.0), (2, 1, 0.5)),
    ]
    engagement_df = heavy.partner_engagement(spark, make_tables(partners=partners))
    assert_same_rows(rows_of(engagement_df), [(MAY, 2, 21, 10.5, 18.1, 50.0, 2.0)])


def test_conversion_counts_all_sessions_and_reach_counts_sessions_with_vehicle_list(
    spark, make_tables
):
    def make_vehicles_loaded_event(session_id: str, json_suffix: str) -> dict:
        return make_event(
            "vehicles_loaded",
            "2026-05-02",
            session_id,
            variable_attr=f'{{"vehicle_ids_seq": {json_suffix}',
        )

    events = [
        make_vehicles_loaded_event("a", "[1159]}"),
        make_vehicles_loaded_event("b", "[3, -1]}"),
        make_vehicles_loaded_event("c", "[11590]}"),
        make_vehicles_loaded_event("d", "[-1"),
    ]
    events += [
        make_event("order_placed", "2026-05-02", session_id)
        for session_id in ("a", "a", "c", None)
    ]
    events += [make_event("order_placed", "2026-05-02", customer_id=2)]
    data_dir = make_tables(accounts=[account(1)], app_events=events)
    assert rows_of(app.session_conversion(spark, data_dir)) == [(MAY, 5, 3, 60.0)]
    assert rows_of(app.serviceable_reach(spark, data_dir)) == [
        (MAY, 4, 2, 50.0, 0.0, 0.0, 50.0)
    ]
