"""Test edge cases in heavy-vehicle metrics against hand-computed results."""

from datetime import date, datetime, timezone

from haulometer.heavy import reports
from haulometer.plans.heavy_pack import publish_heavy_pack
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from tests.rows import make_heavy_request
from tests.support import collect_single_row, rows_of


def test_distance_falls_back_to_quotation_from_any_row(spark, make_tables):
    estimated_fares = [{"fare_type": 1, "is_current": True, "travel_distance": 99.9}]
    quotation_json = '{"quotation_uuid": "q"}'
    demand = [
        make_heavy_request(
            "2026-05-01",
            unique_id="fare",
            fares=estimated_fares,
            so_quotation=quotation_json,
        ),
        make_heavy_request(
            "2026-05-01", unique_id="quotation", so_quotation=quotation_json
        ),
        # Synthetic JSON, intentionally truncated for this test.
        make_heavy_request(
            "2026-05-01", unique_id="broken", so_quotation=quotation_json[:-1]
        ),
        make_heavy_request(
            "2026-05-01",
            tier="Tier 2",
            quotations=[{"uuid": "q", "google_distance_in_kms": 100.0}] * 2,
        ),
    ]
    result_df = reports.demand_distance(spark, make_tables(heavy_demand=demand))
    assert rows_of(result_df, "unique_id", "distance_bucket") == [
        ("broken", "unknown"),
        ("fare", "<100km"),
        ("quotation", ">=100km"),
    ]


def test_deduplication_detects_rebooking_just_after_date_range(
    spark, make_tables, tmp_path
):
    demand = [
        make_heavy_request("2026-05-02", vehicle_mapping="10ft", geo_region_id=2),
        make_heavy_request("2026-05-31 23:50", order_status=None),
        make_heavy_request("2026-06-01 00:10"),
    ]
    may = date(2026, 5, 1)
    store = Store(spark, str(tmp_path))
    publish_heavy_pack(Tables(spark, make_tables(heavy_demand=demand)), store, may, may)
    assert rows_of(
        store.read("card"),
        "month",
        "category",
        "placed",
        "unique_demand",
        "unique_fulfilment",
    ) == [
        (may, "10ft", 1, 1, 1.0),
        (may, "10ft region 2", 1, 1, 1.0),
        (may, "14ft", 1, 0, None),
        (may, "all", 2, 1, 1.0),
    ]
    assert rows_of(store.read("revenue_by_distance"), "month", "orders") == [(may, 1)]


def test_time_to_accept_only_includes_waits_up_to_one_hour(spark, make_tables):
    order_epoch = int(datetime(2026, 5, 1, 4, 30, tzinfo=timezone.utc).timestamp())
    accepted_epochs = (
        0,
        order_epoch - 1,
        order_epoch,
        order_epoch + 3600,
        order_epoch + 3601,
    )
    demand = [
        make_heavy_request("2026-05-01 10:00:00.9", fo_trip_accepted_time=epoch)
        for epoch in accepted_epochs
    ]
    row = collect_single_row(
        reports.time_to_accept(spark, make_tables(heavy_demand=demand))
    )
    assert (row["orders"], row["p50_seconds"]) == (2, 1800.0)


def test_login_hours_are_summed_per_region(spark, make_tables):
    def make_partner(partner_id: int, *logins: tuple[int, float]) -> dict:
        common_fields = {
            "day": "2026-05-01",
            "tier": "Tier 1",
            "vehicle_mapping": "9ft",
        }
        login_days = [
            {**common_fields, "geo_region_id": region, "business_login_hours": hours}
            for region, hours in logins
        ]
        return {"partner_id": partner_id, "login_days": login_days}

    partners = [
        make_partner(1, (1, 0.3), (2, 0.3)),
        make_partner(2, (1, 0.3), (1, 0.3)),
        make_partner(3, (1, 0.1), (1, 0.2), (1, 0.2)),
    ]
    assert (
        collect_single_row(
            reports.active_partners(spark, make_tables(partners=partners))
        )["active_partners"]
        == 1
    )
