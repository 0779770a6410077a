"""Test job outputs, reruns and failure handling end to end."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from haulometer.digest import measures
from haulometer.freight import pacing
from haulometer.freight.riders import compute_trip_order_checksums
from haulometer.moving import catalog, first_orders
from haulometer.plans import (
    freight_catalog,
    freight_digest,
    imports,
    monthly_review,
    moving_digest,
    review_history,
)
from haulometer.plans.freight_weekly import freight_weekly_report
from haulometer.plans.heavy_pack import heavy_monthly_pack
from haulometer.quality.inputs import FeedFreshnessObserver
from haulometer.sources.store import ConcurrentReleaseError, Store
from haulometer.sources.tables import Tables
from tests.rows import (
    account,
    make_lead,
    make_move_order,
    make_route,
    make_sheet_row,
    shipment,
)
from tests.support import SQL_FILES, assert_matches_sql, rows_of

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


def fail(*_arguments, **_options):
    raise ConnectionError("the cluster went away")


def test_review_publishes_all_metrics_and_failed_rerun_preserves_output(
    spark, sample_dir, store, monkeypatch
):
    monthly_review.monthly_review_publish(
        spark, sample_dir, store.folder, first_month=date(2026, 6, 15)
    )
    published = rows_of(store.read(monthly_review.METRIC_TABLE))
    assert {metric for _, metric, _ in published} == set(catalog.SECTION_BY_METRIC)
    assert len({row[:2] for row in published}) == len(published)
    assert min(month for month, _, _ in published) == JUNE
    june_metrics = {
        metric: value for month, metric, value in published if month == JUNE
    }
    lead_shares = [
        value
        for metric, value in june_metrics.items()
        if metric.startswith("pct_leads")
    ]
    assert sum(lead_shares) == pytest.approx(100, abs=0.02)
    assert june_metrics["tpo_overall"] == round(june_metrics["tpo_overall"], 2)

    monkeypatch.setitem(
        catalog.SECTIONS, "funnel", replace(catalog.SECTIONS["funnel"], compute=fail)
    )
    with pytest.raises(ConnectionError):
        monthly_review.monthly_review_publish(spark, sample_dir, store.folder)
    assert rows_of(store.read(monthly_review.METRIC_TABLE)) == published


def test_closed_months_are_locked_and_drift_only_raises_alerts(
    spark, make_tables, store, monkeypatch
):
    def refresh(leads_per_month: int, open_month: date, **options):
        leads = [
            make_lead(opp_created_ts=f"{month} 10:00")
            for month in (MAY, JUNE, JULY)
            for _ in range(leads_per_month)
        ]
        data_dir = make_tables(
            move_leads=leads, move_orders=[make_move_order()], accounts=[account(1)]
        )
        return review_history.review_history_refresh(
            spark, data_dir, open_month, store.folder, **options
        )

    initial_rows = [(MAY, 2, 1, 50.0, 1, 0), (JUNE, 2, 0, 0.0, 1, 0)]
    assert rows_of(refresh(2, JUNE, run=1)) == initial_rows

    assert rows_of(refresh(4, JULY, run=2, dry_run=True)) == [
        *initial_rows,
        (JULY, 4, 0, 0.0, 2, 1),
    ]
    assert len(store.releases()) == store.read_log(review_history.RUN_LOG).count() == 1

    assert rows_of(refresh(4, JUNE, run=2)) == [
        initial_rows[0],
        (JUNE, 4, 0, 0.0, 2, 2),
    ]
    run_log = rows_of(
        store.read_log(review_history.RUN_LOG),
        "run",
        "rows_written",
        "status",
        "alerted_metrics",
    )
    assert run_log == [
        (1, 2, "ok", ""),
        (2, 1, "drift", "conversion, leads, leads_app"),
    ]

    monkeypatch.setattr(first_orders, "first_order_edits", fail)
    with pytest.raises(ConnectionError):
        refresh(9, JUNE, run=3)
    assert len(store.releases()) == 2


def test_digest_is_not_published_when_validation_fails(
    spark, make_tables, store, monkeypatch
):
    report_date = date(2026, 5, 11)
    orders = [
        make_move_order(total_order_fare=100, classification="Promoter"),
        make_move_order(package_name="Nano Shifting"),
    ]
    data_dir = make_tables(
        accounts=[account(1)], move_leads=[make_lead()], move_orders=orders
    )
    headline_df = moving_digest.moving_daily_digest(
        spark, data_dir, store.folder, report_date
    )
    order_metrics = rows_of(
        headline_df.where("metric = 'orders'"), "segment", "mtd_this", "full6", "band"
    )
    assert order_metrics == [
        ("all", 2.0, 0.0, "green"),
        ("nano", 1.0, 0.0, "green"),
        ("nn", 1.0, 0.0, "green"),
    ]
    date_partition = store.part(f"report_date={report_date}")
    assert {row.section for row in date_partition.read("scorecards").collect()} == set(
        moving_digest.SECTIONS
    )
    non_null_df = date_partition.read("headline").where(
        "segment = 'all' AND mtd_this IS NOT NULL"
    )
    assert {row.metric for row in non_null_df.collect()} == set(
        moving_digest.HEADLINE_METRICS
    )
    assert date_partition.read("city_grid").select("metric").distinct().count() == 9
    assert date_partition.read("city_trends").select("metric").distinct().count() == 11

    original_order_value = measures.order_value
    monkeypatch.setattr(
        measures,
        "order_value",
        lambda *args: original_order_value(*args).withColumn("aov", col("aov") + 1),
    )
    with pytest.raises(moving_digest.DigestCheckError, match="daily_sums"):
        moving_digest.moving_daily_digest(spark, data_dir, store.folder, report_date)
    assert len(date_partition.releases()) == 1


def test_stale_feed_aborts_freight_digest_before_any_write(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(freight_orders=[shipment("2026-07-30 17:29:59")])
    assert freight_digest.freight_daily_digest(
        spark, data_dir, str(tmp_path), date(2026, 7, 30)
    ).isEmpty()
    with pytest.raises(freight_digest.StaleFeedError, match="22:59:59"):
        freight_digest.freight_daily_digest(
            spark, data_dir, str(tmp_path), date(2026, 7, 30), fail_if_stale=True
        )
    assert not any(tmp_path.iterdir())


def test_freshness_is_observed_without_rescan_and_includes_filtered_out_orders(
    spark, make_tables
):
    orders = [
        shipment("2026-07-29"),
        shipment("2026-07-30 17:30", state=0, customer_id=None),
    ]
    data_dir = make_tables(freight_orders=orders)
    observer = FeedFreshnessObserver(Tables(spark, data_dir), ["freight_orders"])
    compute_trip_order_checksums(observer.tables)
    # Intentionally corrupt the file so that a second scan would fail the test.
    Path(data_dir, "freight_orders.parquet").write_text("not Parquet")
    observer.require_fresh(date(2026, 7, 30))


@pytest.mark.parametrize(
    "orders",
    [[], [shipment("2026-07-30 17:30", state=0)]],
    ids=["none", "none completed"],
)
def test_freshness_is_available_when_observed_step_returns_no_rows(
    spark, make_tables, orders
):
    observer = FeedFreshnessObserver(
        Tables(spark, make_tables(freight_orders=orders)), ["freight_orders"]
    )
    compute_trip_order_checksums(observer.tables)
    assert observer.latest_local("freight_orders") == (
        datetime(2026, 7, 30, 23) if orders else None
    )


def test_freight_digest_can_be_rerun_after_failure(
    spark, make_tables, store, monkeypatch
):
    report_date = date(2026, 7, 30)
    orders = [
        shipment("2026-06-05"),
        shipment("2026-07-23"),
        shipment("2026-07-30 17:30"),
        shipment("2026-07-31"),
    ]
    tables = Tables(
        spark, make_tables(freight_orders=orders, routes=[make_route(1, "A-B")])
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(pacing, "pacing_scorecard", fail)
        freight_digest.publish_freight_digest(tables, store, report_date)
    history_after_failure = rows_of(store.read("history"))

    digest = freight_digest.publish_freight_digest(tables, store, report_date)
    assert rows_of(store.read("history")) == history_after_failure
    assert digest["scorecard"].count() == 30
    assert digest["scorecard"].where("provisional").count() == 21
    aov_df = digest["scorecard"].where("metric = 'aov'")
    assert rows_of(aov_df, "period", "prior") == [
        ("day", 100.0),
        ("mtd", 100.0),
        ("wtd", None),
    ]
    missing = {row.component for row in digest["missing_components"].collect()}
    assert "net" in missing and "placed" not in missing
    assert rows_of(digest["corridors"], "origin", "forward", "fulfilment_pct") == [
        ("A", 1, 100.0)
    ]


def test_freight_catalog_rejects_unregistered_metrics(spark):
    with pytest.raises(ValueError, match="uptime is not registered"):
        freight_catalog.freight_metric_catalog(spark, "never read", metric="uptime")


def test_single_metric_and_month_is_returned_with_and_without_offline_orders(
    spark, make_tables, store
):
    offline_order = make_sheet_row(
        "offline_orders", "X1", "completed", "50", "2026-05-01"
    )
    orders = [shipment("2026-05-10"), shipment("2026-06-10")]
    data_dir = make_tables(
        accounts=[account(1)], freight_orders=orders, sheet_rows=[offline_order]
    )
    result_df = freight_catalog.freight_metric_catalog(
        spark, data_dir, store.folder, "aov", MAY
    )
    assert rows_of(result_df, "month", "basis", "value") == [
        (MAY, "excl_offline", 100.0),
        (MAY, "incl_offline", 75.0),
    ]
    assert store.read(freight_catalog.METRIC_TABLE) is None


def test_red_flags_do_not_block_weekly_report(spark, make_tables, store):
    orders = [
        shipment("2026-07-06", state=1),
        shipment("2026-07-12"),
        shipment("2026-07-20"),
    ]
    report_df = freight_weekly_report(
        spark, make_tables(freight_orders=orders), store.folder, date(2026, 7, 15), 0
    )
    assert rows_of(report_df, "week", "closed", "open_orders") == [
        (date(2026, 7, 6), 1, 1)
    ]
    assert rows_of(store.read("open_orders"), "finding", "red_flag") == [
        ("stale", True)
    ]


def test_reingestion_overwrites_accepted_and_rejected_outputs(
    spark, make_tables, store, tmp_path
):
    data_dir = make_tables(
        sheet_rows=[make_sheet_row("social_escalations", "MOV1", "Late", "#N/A")]
    )
    imports.escalation_feed_ingest(spark, data_dir, store.folder)
    assert store.read("escalations").isEmpty()
    assert rows_of(store.read("rejected"), "status", "cells") == [
        ("bad_date", ["MOV1", "Late", "#N/A"])
    ]

    csv_path = tmp_path / "social.csv"
    csv_path.write_text("Order,Reason,Date\nMOV1,Late,1-Jun-26\n")
    imports.escalation_feed_ingest(
        spark, data_dir, store.folder, social_csv=str(csv_path)
    )
    assert rows_of(store.read("escalations"), "crn", "received_on") == [("MOV1", JUNE)]
    assert store.read("rejected").isEmpty()


def test_row_ids_are_unique_across_sources(spark, make_tables, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("Order,Reason,Date\nMOV1,Late,1-Jun-26\n")
    data_dir = make_tables(
        sheet_rows=[
            {
                **make_sheet_row("office_escalations", "MOV2", "Late", "1-Jun-26"),
                "row_id": 0,
            }
        ]
    )
    for office_csv in (None, str(csv_path)):
        ingested_df = imports.escalation_feed_ingest(
            spark, data_dir, social_csv=str(csv_path), office_csv=office_csv
        )
        assert len(set(rows_of(ingested_df, "row_id"))) == 2


def test_last_concurrent_release_to_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentReleaseError), store.release() as outer_release:
        outer_release.write("numbers", spark.range(1))
        with store.release() as inner_release:
            inner_release.write("numbers", spark.range(2))
    assert len(store.releases()) == 1 and store.read("numbers").count() == 2


def test_heavy_pack_stages_distance_report(spark, sample_dir, store):
    heavy_monthly_pack(spark, sample_dir, store.folder)
    assert_matches_sql(
        store.read("demand_distance"), SQL_FILES["demand_distance"], sample_dir
    )
