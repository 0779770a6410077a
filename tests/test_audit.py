"""Tests for the stored-metrics audit: individual rules, and valid and corrupted digests."""

from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from haulometer.digest import cities
from haulometer.plans import moving_digest
from haulometer.plans.monthly_review import METRIC_TABLE
from haulometer.quality import audit
from haulometer.settings import REPORT_DATE
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from tests.rows import account, make_lead, make_move_order
from tests.support import collect_single_row, rows_of


def test_audit_rules_at_boundary_values(spark):
    metrics_df = spark.sql(
        """VALUES ('Network', 'orders', 5, 2, 3), ('A', 'orders', 4, 3, 2), ('B', 'orders', 1, NULL, 1),
                  ('A', 'leads', 7, 7, 8), ('B', 'leads', 7, 7, 7),
                  ('A', 'conversion_pct', 150, NULL, 150), ('B', 'conversion_pct', NULL, NULL, NULL),
                  ('A', 'ota_pct', 0, 100, NULL), ('B', 'ota_pct', -1, 101, 50) AS t(city, metric, `all`, nn, nano)"""
    ).unpivot(["city", "metric"], None, "segment", "value")
    result = audit.publish_audit(
        audit.check_metric_invariants(metrics_df, []), Store(spark)
    )
    assert rows_of(result.findings, "city", "segment", "rule") == [
        ("A", "all", "conversion_equal"),
        ("A", "all", "leads_equal"),
        ("A", "all", "segment_sum"),
        ("B", "all", "percent_range"),
        ("B", "nn", "percent_range"),
        ("Network", "nn", "network_sum"),
    ]
    assert (result.checked, result.broken, result.passed) == (15, 6, False)


def test_audit_passes_valid_digest_and_detects_corruption(spark, rough_dir):
    digest_store = Store(spark)
    review_store = Store(spark)
    audit_store = Store(spark)
    digest = moving_digest.publish_moving_digest(
        Tables(spark, rough_dir), digest_store, REPORT_DATE
    )
    assert moving_digest.stored_digest_audit(
        spark, digest_store.folder, audit_store.folder, fail_on_findings=True
    ).isEmpty()
    assert collect_single_row(audit_store.read("verdict"))["checked"] > 500

    # Deliberately write invalid values to both the digest and the monthly review.
    corrupted_grid_df = digest["city_grid"].withColumn(
        "value", expr("value + if(segment = 'nn' AND metric = 'orders', 99, 0)")
    )
    with digest_store.part(f"report_date={REPORT_DATE}").release() as release:
        for name, df in (digest | {"city_grid": corrupted_grid_df}).items():
            release.write(name, df, ["segment"])
    with review_store.release() as release:
        metrics_df = spark.sql(
            "VALUES ('allocation_pct', 101D), ('conversion_app', 101D), ('aov', 101D) AS t(metric, value)"
        )
        release.write(
            METRIC_TABLE, metrics_df.withColumn("month", lit(date(2026, 5, 1)))
        )

    findings_df = moving_digest.stored_digest_audit(
        spark, digest_store.folder, review_dir=review_store.folder
    )
    assert set(rows_of(findings_df, "view", "metric", "rule")) == {
        ("city_grid", "orders", "segment_sum"),
        ("city_grid", "orders", "network_sum"),
        ("monthly_review", "allocation_pct", "percent_range"),
    }
    with pytest.raises(moving_digest.DigestCheckError):
        moving_digest.stored_digest_audit(
            spark, digest_store.folder, fail_on_findings=True
        )


def test_inconsistent_segment_blocks_publication(spark, make_tables, monkeypatch):
    original_weekly_trends = cities.weekly_trends
    store = Store(spark)
    corrupted_value = expr("value + if(segment = 'nano' AND metric = 'leads', 1, 0)")
    monkeypatch.setattr(
        cities,
        "weekly_trends",
        lambda df: original_weekly_trends(df).withColumn("value", corrupted_value),
    )
    input_dir = make_tables(
        move_orders=[make_move_order()], move_leads=[make_lead()], accounts=[account()]
    )
    with pytest.raises(moving_digest.DigestCheckError, match="checks/segments"):
        moving_digest.moving_daily_digest(
            spark, input_dir, store.folder, date(2026, 5, 20)
        )
    with pytest.raises(FileNotFoundError):
        moving_digest.stored_digest_audit(
            spark, store.folder, report_date=date(2026, 5, 20)
        )
