"""Tests for digest periods, baselines and performance bands."""

from datetime import date

import pytest

from haulometer.digest import reports
from haulometer.digest.scorecard import build_scorecard, with_bands
from haulometer.digest.windows import get_digest_periods, get_trend_weeks
from haulometer.operators.periods import DateRange
from haulometer.sources.store import Store
from tests.rows import account, make_move_order
from tests.support import collect_single_row, rows_of

THURSDAY = date(2026, 7, 30)
MONDAY = date(2026, 7, 27)


def test_month_to_date_comparison_periods_are_clamped_to_month_end():
    periods = get_digest_periods(date(2026, 3, 31)).ranges
    assert len(periods) == 17
    assert (
        periods["mtd_last"]
        == periods["f1"]
        == DateRange(date(2026, 2, 1), date(2026, 2, 28))
    )
    assert periods["m2"] == DateRange(date(2026, 1, 1), date(2026, 1, 31))
    assert periods["wtd_last"] == DateRange(date(2026, 3, 23), date(2026, 3, 24))


@pytest.mark.parametrize(("report_date", "last_sunday"), [(25, 19), (26, 26), (27, 26)])
def test_trend_includes_current_week_only_on_sunday(report_date, last_sunday):
    weeks = get_trend_weeks(date(2026, 7, report_date))
    assert weeks.span == DateRange.ending(date(2026, 7, last_sunday), 13 * 7)


def test_baseline_is_unweighted_mean_of_available_months(spark, make_tables):
    may_orders = [
        make_move_order(shifting_ts="2026-05-10", is_allocated=flag) for flag in (1, 0)
    ]
    june_orders = [
        make_move_order(shifting_ts="2026-06-10", is_allocated=int(i > 0))
        for i in range(10)
    ]
    scorecard_df = reports.comparison_scorecard(
        spark, make_tables(move_orders=may_orders + june_orders), THURSDAY
    )
    row = collect_single_row(
        scorecard_df.where("segment = 'all' AND metric = 'allocation_pct'")
    )
    assert (row["same6"], row["months_present"], row["band"]) == (70.0, 2, "none")


@pytest.mark.parametrize(
    ("report_date", "bands"),
    [
        (
            THURSDAY,
            {
                "ota_pct": "much_better",
                "cancel_pct": "much_worse",
                "nps": "much_better",
                "orders": "worse",
            },
        ),
        (
            MONDAY,
            {
                "ota_pct": "worse",
                "cancel_pct": "better",
                "nps": "better",
                "orders": "worse",
            },
        ),
    ],
)
def test_bands_use_metric_direction_and_comparison_basis(spark, report_date, bands):
    values_by_period = {"wtd_this": 1.2, "mtd_this": 0.9, "mtd_last": 1.0, "m1": 1.0}
    metrics = ("ota_pct", "cancel_pct", "orders", "surge_pct")
    rows = [
        (metric, period, value)
        for metric in metrics
        for period, value in values_by_period.items()
    ]
    rows += [
        ("nps", "wtd_this", -5.0),
        ("nps", "mtd_this", -10.0),
        ("nps", "m1", -10.0),
    ]
    scorecard_df = build_scorecard(
        spark.createDataFrame(rows, "metric string, period string, value double"), []
    )
    assert dict(rows_of(with_bands(scorecard_df, report_date), "metric", "band")) == {
        **bands,
        "surge_pct": "none",
    }


def test_grid_flags_low_volume_and_underperforming_cells_and_publishes_counts(
    spark, make_tables, tmp_path
):
    def make_orders(count: int, created_ts: str, package: str) -> list[dict]:
        return [
            make_move_order(
                created_ts=created_ts, shifting_ts=None, package_name=package
            )
            for _ in range(count)
        ]

    orders = (
        make_orders(30, "2026-07-02", "1 rk")
        + make_orders(30, "2026-06-02", "1 BHK")
        + make_orders(2, "2026-06-02", "5 BHK")
    )
    input_dir = make_tables(
        accounts=[account(1)],
        move_orders=orders + make_orders(1, "2026-07-02", "Villa"),
    )
    grid_df = reports.city_size_grid(spark, input_dir, str(tmp_path), THURSDAY)
    assert rows_of(grid_df, "size", "value", "baseline", "thin", "worse") == [
        ("1BHK", 30.0, 30.0, False, False),
        ("4+BHK", 0.0, 2.0, True, True),
    ]
    health_df = Store(spark, str(tmp_path)).read("grid_health")
    assert rows_of(health_df, "metric", "worse_cells", "other_cells") == [
        ("orders", 1, 1)
    ]
