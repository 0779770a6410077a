"""Tests for published house-move metrics in the monthly review and digest, with hand-computed expected values."""

from datetime import date

import pytest

from haulometer.digest import reports as digest
from haulometer.moving.catalog import SECTIONS
from haulometer.operators.periods import MONTHLY
from haulometer.sources.tables import Tables
from tests.rows import (
    account,
    make_lead,
    make_move_order,
    make_sheet_row,
    make_start_action,
    make_ticket,
)
from tests.support import collect_single_row


@pytest.fixture
def figures(spark, make_tables):
    """Return a helper class that builds tables and checks May 2026 metrics in a review section or digest report."""

    class MetricChecker:
        def __init__(self, **rows_by_table) -> None:
            self.folder = make_tables(accounts=[account()], **rows_by_table)

        def review(self, section: str, **expected) -> None:
            metrics_df = (
                SECTIONS[section]
                .values(Tables(spark, self.folder), MONTHLY)
                .where("month = '2026-05-01'")
            )
            self._compare(
                dict(metrics_df.select("metric", "value").collect()), expected
            )

        def digest(
            self, report, condition: str = "segment = 'all'", **expected
        ) -> None:
            metrics_df = (
                report(spark, self.folder, date(2026, 5, 31))
                .where("period = 'mtd_this'")
                .where(condition)
            )
            self._compare(collect_single_row(metrics_df), expected)

        def _compare(self, actual: dict, expected: dict) -> None:
            assert {name: actual[name] for name in expected} == pytest.approx(expected)

    return MetricChecker


def test_funnel_and_callbacks(figures):
    leads = [
        make_lead(sr_id=1, source_details="Desktop Website"),
        make_lead(sr_id=2),
        make_lead(),
        make_lead(opportunity_latest_score=999),
    ]
    leads += [make_lead(source=4, shifting_type=None), make_lead(user_flag="test")]
    checker = figures(
        move_leads=leads,
        move_orders=[
            make_move_order(sr_id=1),
            make_move_order(sr_id=2),
            make_move_order(sr_id=2),
            make_move_order(package_name="nano"),
        ],
    )
    checker.review(
        "funnel",
        leads_overall_intra_city=5,
        leads_desktop=1,
        leads_mobile=0,
        leads_app=3,
        pct_leads_others=20,
    )
    checker.review(
        "funnel",
        orders_overall=3,
        orders_app=2,
        pct_orders_website=33.33,
        conversion_overall=60,
    )
    checker.review(
        "funnel",
        conversion_desktop=100,
        conversion_mobile=None,
        conversion_app=66.67,
        conversion_others=0,
    )
    checker.review("callbacks", gac_callbacks=1)
    checker.digest(
        digest.digest_funnel,
        "segment = 'nano' AND channel = 'all'",
        leads=5,
        orders=1,
        conversion_pct=80,
    )


def test_allocation_rates_use_metric_specific_denominators(figures):
    cancelled_fields = {"order_status": "cancelled", "order_bucket": "SCHEDULED"}
    moves = [
        make_move_order(**cancelled_fields, cancellation_type=kind)
        for kind in ("CAC", "CAC", "CAC", "PAC", "PAC", "PoAC", "cac")
    ]
    moves += [
        make_move_order(
            order_bucket="SPOT",
            is_allocated=1,
            allocation_channel="Engine",
            deallocation_count=3,
        ),
        make_move_order(
            order_bucket="SPOT",
            is_allocated=1,
            allocation_channel="Open Pool",
            deallocation_count=2,
            is_nano_order=1,
        ),
        make_move_order(
            is_allocated=1,
            is_test_user=1,
            no_vendor_before_slot=1,
            rescheduled_ts="2026-05-06",
            deallocation_count=9,
        ),
    ]
    checker = figures(move_orders=moves)
    checker.review(
        "allocation",
        alloc_total_orders=10,
        total_spot_orders=2,
        total_scheduled_orders=7,
        allocation_pct=30,
        allocation_pct_spot=100,
        cac_pct=37.5,
        pac_pct=25,
        poac_pct=12.5,
        cac_pct_scheduled=42.86,
        completion_pct_spot=100,
        allocation_share_via_engine_pct=100,
        allocation_share_via_open_pool_pct=0,
        allocation_share_via_engine_pct_scheduled=None,
        pct_no_vendor_before_slot=10,
        pct_orders_with_more_than_2_deallocations=20,
        reschedule_pct=0,
    )
    totals_filter = "segment = 'all' AND bucket = 'all'"
    checker.digest(
        digest.digest_allocation,
        totals_filter,
        allocation_pct=200 / 9,
        cac_pct=300 / 9,
        no_vendor_pct=0,
    )


def test_allocation_times(figures):
    within_two_days = {"created_ts": "2026-05-08 00:00", "is_allocated": 1}
    beyond_two_days = {"created_ts": "2026-05-07 23:59", "is_allocated": 1}
    moves = [
        make_move_order(
            **within_two_days,
            allocation_tat_minutes=10.0,
            dry_run_distance_kms=0.0,
            pickup_km_deviation=1.0,
            order_bucket="SPOT",
        ),
        make_move_order(
            **beyond_two_days,
            allocation_tat_minutes=20.0,
            dry_run_distance_kms=4.0,
            drop_km_deviation=2.0,
            is_supervisor_changed=1,
        ),
        make_move_order(
            allocation_tat_minutes=99.0,
            pickup_km_deviation=9.0,
            order_status="open",
            is_supervisor_changed=1,
        ),
    ]
    figures(move_orders=moves).review(
        "allocation_times",
        allocation_time_p80_minutes=18,
        allocation_time_p80_within_2days_minutes=10,
        dry_run_p75_kms=3,
        dry_run_p75_kms_spot=0,
        p80_pickup_km_deviation=1,
        p80_drop_km_deviation=2,
        p80_drop_km_deviation_spot=None,
        pct_supervisor_changed=50,
        pct_supervisor_changed_post_trip=0,
    )


def test_fares(figures):
    started_fields = {"shifting_started_ts": "2026-05-10 10:00"}
    checker = figures(
        move_orders=[
            make_move_order(
                **started_fields,
                booking_surge_multiplier=1.2,
                fare_delta=10,
                total_order_fare=1000,
                is_edited_post_start=1,
            ),
            make_move_order(
                **started_fields,
                booking_surge_multiplier=1.1,
                fare_delta=15,
                total_order_fare=2,
                discount_coupon="SAVE",
            ),
            make_move_order(
                **started_fields,
                booking_surge_multiplier=0.9,
                fare_delta=-7,
                discount_coupon="",
            ),
            make_move_order(
                **started_fields, booking_surge_multiplier=1.0, fare_delta=0
            ),
            make_move_order(
                package_name="Nano Shifting",
                total_order_fare=9999,
                discount_coupon="SAVE",
            ),
        ]
    )
    checker.review(
        "fares",
        total_orders=5,
        no_of_orders_with_surge=3,
        pct_orders_with_surge=60,
        pct_orders_positive_surge=40,
        pct_orders_negative_surge=20,
        orders_with_shifting_started=4,
        pct_cases_with_price_change_post_shifting_start=75,
        pct_orders_fare_increased=50,
        pct_orders_fare_decreased=25,
        median_fare_increase_amt=13,
        median_fare_decrease_amt=7,
        pct_edited_orders_with_fare_change=100,
        aov=251,
        pct_orders_with_coupon=25,
    )
    checker.digest(
        digest.digest_pricing,
        aov=2200.2,
        increased_pct=50,
        median_increase=12.5,
        surge_down_pct=20,
    )
    checker.digest(
        digest.digest_pricing,
        "segment = 'nano'",
        aov=9999,
        increased_pct=None,
        surge_pct=None,
    )


def test_durations_edits_and_add_ons(figures):
    milestones = {
        "vendor_accepted": "08:00:59",
        "supervisor_accepted": "08:01",
        "trip_started": "08:03",
    }
    milestones |= {
        "shifting_started": "08:06",
        "pickup_completed": "08:10",
        "completed": "08:15",
    }
    edits = [
        {
            "category": "Items",
            "source": "customer",
            "order_phase": "after_shifting_started",
        },
        {"category": "Locations", "source": "agent"},
        {"category": "Other", "source": "agent"},
    ]
    checker = figures(
        move_orders=[
            make_move_order(
                **{
                    f"{name}_ts": f"2026-05-10 {time}"
                    for name, time in milestones.items()
                },
                modifications=edits,
            ),
            make_move_order(
                modifications=edits[:1], add_ons="Multi-Layer Packing, Rope Pulling"
            ),
            make_move_order(add_ons="single-layer packing"),
            make_move_order(add_ons=""),
        ]
    )
    checker.review(
        "durations",
        **dict(zip(SECTIONS["durations"].metrics, (1, 2, 3, 4, 5, 9, 9), strict=True)),
    )
    checker.review(
        "edits",
        no_of_successful_edits=3,
        edits_per_order=0.75,
        pct_orders_edited=50,
        slot_adoption_pct=0,
    )
    checker.review(
        "edits",
        location_adoption_pct=25,
        items_adoption_pct=50,
        pct_edits_after_shifting_started=66.67,
    )
    checker.review(
        "add_ons",
        pct_orders_with_packing=50,
        pct_orders_with_rope_pulling=25,
        pct_orders_with_ac=0,
    )
    checker.digest(
        digest.digest_trip_edits,
        p80_accept=1,
        p80_trip=9,
        edited_pct=50,
        support_pct=25,
        late_edit_pct=200 / 3,
    )


def test_ratings_and_vendors(figures):
    checker = figures(
        move_orders=[
            make_move_order(
                classification="Promoter",
                vendor_bucket_type="Gold",
                vendor_order_fare=100,
            ),
            make_move_order(
                classification="Promoter",
                vendor_bucket_type="Gold",
                vendor_order_fare=200,
            ),
            make_move_order(
                classification="Detractor", vendor_id=2, vendor_order_fare=100
            ),
            make_move_order(vendor_id=2, shifting_ts="2026-05-11 00:00"),
            make_move_order(
                order_status="cancelled",
                cancelled_by="Customer",
                trip_started_ts="2026-05-10",
                classification="Detractor",
            ),
        ]
    )
    checker.review(
        "outcomes",
        completion_score_pct=80,
        nps=33.33,
        detractor_pct=25,
        cac_post_trip_started_pct=20,
    )
    checker.review(
        "earnings",
        active_vendor_count=2,
        total_order_count=4,
        p50_earnings_per_vendor=200,
        p80_earnings_per_vendor=260,
    )
    unknown_tier_filter = "segment = 'all' AND vendor_tier = 'Unknown'"
    checker.digest(
        digest.digest_experience,
        unknown_tier_filter,
        completion_score_pct=200 / 3,
        nps=-100,
        detractor_pct=50,
    )


def test_on_time_arrival(figures):
    start_times = {
        1: "10:29:59",
        2: "09:00:00",
        3: "09:00:00",
        4: "10:30:00",
        5: "11:00:00",
    }
    checker = figures(
        move_orders=[make_move_order(order_id=order_id) for order_id in range(1, 11)],
        supervisor_actions=[
            make_start_action(order_id, f"2026-05-10 {time}")
            for order_id, time in start_times.items()
        ],
    )
    checker.review(
        "arrival",
        ota_on_time_orders=3,
        ota_delay_orders=2,
        ota_unset_orders=5,
        ota_delay_gt_60_mins_pct=0.1,
    )
    checker.digest(digest.digest_on_time, orders=10, ota_pct=30, long_delay_pct=10)


def test_tickets_and_escalations(figures):
    created_at = "2026-05-11"
    checker = figures(
        move_orders=[
            make_move_order(crn="MOV1"),
            make_move_order(crn="MOV2"),
            make_move_order(crn="MOV2", package_name="Nano"),
        ],
        support_tickets=[
            *(
                make_ticket(
                    crn, created_at, ticket_number="T1", action_taken="Damage form sent"
                )
                for crn in ("MOV1", "MOV1", "MOV2")
            ),
            make_ticket(
                "MOV1",
                created_at,
                order_status_when_ticket_created="open",
                issue="Late",
            ),
            make_ticket(
                "MOV2", created_at, raised_by="Vendor-Owner", issue="Payment related"
            ),
            make_ticket("MOV2", created_at, raised_by="Detractor"),
        ],
        sheet_rows=[
            make_sheet_row("social_escalations", "mv-1", reason, "11/5/2026")
            for reason in ("Late", "Late ", "Rude")
        ],
    )
    checker.review(
        "tickets",
        orders_base=2,
        tpo_overall=1.5,
        tpo_customer_raised=1,
        tpo_pre_trip=0.5,
        tpo_pre_trip_vendor=0,
    )
    checker.review(
        "vendor_tickets",
        vendor_tpo=0.5,
        l1_top5_issues_vendor_raised_payment_related=50,
    )
    checker.digest(digest.digest_tickets, orders=2, tickets=3, tpo=1.5)
    checker.digest(digest.digest_tickets, "segment = 'nano'", orders=1, tickets=2)
    checker.digest(
        digest.digest_escalations, completed=2, escalation_pct=100, damage_pct=50
    )


def test_wallets(figures):
    def make_vendor(
        partner_id: int, excluded_package_ids: list | None, *withdrawals: tuple
    ) -> dict:
        return {
            "partner_id": partner_id,
            "is_listed": True,
            "configs": [
                {
                    "service_types": ["Moving", None],
                    "excluded_package_ids": excluded_package_ids,
                }
            ]
            * 2,
            "withdrawals": [
                {"status": status, "amount": amount, "created_at": "2026-05-02"}
                for status, amount in withdrawals
            ],
            "payment_links": [
                {
                    "status": partner_id,
                    "flow": "VendorWalletRecharge",
                    "amount": 7,
                    "created_at": "2026-05-02",
                }
            ],
        }

    partners = [
        make_vendor(1, [], ("Failure", 10), ("Success", 15)),
        make_vendor(2, [35], ("Failure", 1)),
        make_vendor(3, None, ("Failure", 1)),
    ]
    figures(partners=partners).review(
        "wallet",
        withdrawals_per_vendor=2,
        p50_withdrawal_amount=12.5,
        withdrawal_failure_pct=50,
        recharges_per_vendor=1,
        p50_recharge_amount=7,
        recharge_failure_pct=33.33,
    )
