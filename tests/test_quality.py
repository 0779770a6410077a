"""Tests that the data quality checks detect real issues without false positives."""

import logging
import math
from datetime import date

import pytest
from pyspark.sql.functions import explode, expr, lit

from haulometer.digest import measures
from haulometer.digest.layout import Layout
from haulometer.digest.scorecard import build_scorecard
from haulometer.digest.tallies import OnDemandAggregates
from haulometer.digest.windows import get_digest_periods
from haulometer.operators.reshape import to_long
from haulometer.quality import reports
from haulometer.quality.digest_checks import check_scorecard
from haulometer.quality.drift import (
    detect_metric_drift,
    read_duration_baseline,
    filter_recent_months,
)
from haulometer.sources.tables import Tables
from tests.rows import make_move_order, shipment
from tests.support import rows_of


def test_flags_drift_strictly_above_threshold_in_last_complete_month(spark):
    columns = "month, small, exact, large, from_zero, zero, unknown, total_orders"
    stored_df = spark.sql(
        f"""VALUES (DATE '2026-05-01', 100, 40, -100, 0, 0, NULL, 1), (DATE '2026-06-01', 1, 1, 1, 1, 1, 1, 1)
            AS t({columns})"""
    )
    current_df = spark.sql(
        f"""VALUES (DATE '2026-05-01', 102, 41, -97, 1, 0, 5, 9), (DATE '2026-06-01', 9, 9, 9, 9, 9, 9, 9)
            AS t({columns})"""
    )
    assert rows_of(
        detect_metric_drift(current_df, stored_df), "metric", "drift_pct"
    ) == [("from_zero", math.inf), ("large", 3.0)]


def test_filter_recent_months_drops_unparseable_values(spark):
    months = [f"2026-{month:02}-01" for month in range(1, 9)] + ["total", None]
    history_df = spark.range(1).select(explode(lit(months)).alias("month"))
    assert rows_of(filter_recent_months(history_df)) == [
        (date(2026, month, 1),) for month in range(3, 9)
    ]


def test_baseline_accepts_byte_order_mark_and_uppercase_headers(
    spark, make_tables, tmp_path
):
    baseline_path = tmp_path / "baseline.csv"
    baseline_path.write_text(
        "MONTH,P50_TRIP,P80_TRIP\r\n2026-04-01,1,2\r\n2026-05-01,60,50\r\n",
        encoding="utf-8-sig",
    )
    data_dir = make_tables(
        move_orders=[make_move_order(shifting_started_ts="2026-05-10 14:00")]
    )
    result = reports.duration_baseline_check(spark, data_dir, str(baseline_path))
    assert [
        row[2:]
        for row in rows_of(result, "month", "metric", "drift_pct", "status", "sane")
    ] == [
        (None, "missing", False),
        (None, "missing", False),
        (0.0, "ok", True),
        (20.0, "drift", True),
    ]


def test_baseline_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "baseline.csv").write_text("month,p80_trip,p50_trip\n2026-05-01,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_duration_baseline(spark, str(tmp_path)).collect()


def test_altered_scorecard_cell_is_detected_and_logged(spark, sample_dir, caplog):
    tables = Tables(spark, sample_dir)
    report_date = date(2026, 3, 31)
    ratings_df = measures.ratings(
        OnDemandAggregates(tables), Layout(get_digest_periods(report_date))
    )
    scorecard_df = build_scorecard(
        to_long(ratings_df, ["segment", "period"]), ["segment"]
    )
    altered_df = scorecard_df.withColumn(
        "full3", expr("full3 + if(segment = 'nn' AND metric = 'nps', 0.1, 0)")
    )
    with caplog.at_level(logging.WARNING):
        checks_df = check_scorecard(
            altered_df, tables, report_date, ["nps", "detractor_pct"]
        )
    assert rows_of(checks_df.where("NOT ok"), "segment", "metric", "cell") == [
        ("nn", "nps", "full3")
    ]
    assert "1 scorecard cells differ" in caplog.text


def test_feed_freshness_cutoff_is_11pm_inclusive(spark, make_tables):
    data_dir = make_tables(
        freight_orders=[shipment("2026-07-30 17:30")],
        move_orders=[make_move_order(created_ts="2026-07-30 22:59:59.9")],
    )
    freshness_by_feed = dict(
        rows_of(
            reports.feed_freshness(spark, data_dir, [date(2026, 7, 30)]),
            "feed",
            "fresh",
        )
    )
    assert (
        freshness_by_feed["freight_orders"],
        freshness_by_feed["move_orders"],
        freshness_by_feed["app_events"],
    ) == (True, False, False)
