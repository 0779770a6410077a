"""Tests for single-metric requests: validation, fallbacks, trends and logging."""

from datetime import date

import pytest

from haulometer.operators.periods import DateRange
from haulometer.plans.metric_requests import (
    ANSWER_LOG,
    Request,
    answer_requests,
    resolve_request,
    metric_request,
)
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from tests.rows import make_move_order
from tests.support import collect_single_row, rows_of

TODAY = date(2026, 8, 1)


@pytest.mark.parametrize(
    ("asked", "reason"),
    [
        (Request("uptime", "2026-05"), "not in the catalog"),
        (Request("nps"), "is needed"),
        (Request("nps", "2026-13"), "not a valid month"),
        (Request("nps", "May"), "not a valid month"),
        (Request("nps", day="20260502"), "not a valid day"),
        (Request("nps", week_start="2026-04-28"), "is a Tuesday"),
        (Request("nps", "2026-09"), "in the future"),
        (Request("nps", "2026-05", day="2026-08-02"), "in the future"),
        (Request("aov", day="2026-05-02"), "needs a month"),
        (Request("nps", day="2026-05-02", trend="day"), "needs a month"),
        (Request("nps", "2026-05", trend="hour"), "by day or by week"),
    ],
)
def test_invalid_request_is_refused_with_reason(asked, reason):
    decision = resolve_request(asked, TODAY)
    assert decision.status == "refused"
    assert reason in decision.reason


def test_period_precedence_is_day_then_week_then_month():
    monday, day = date(2026, 4, 27), date(2026, 5, 2)
    assert resolve_request(
        Request("nps", "2026-05", str(monday), str(day)), TODAY
    ).periods == {day: DateRange(day, day)}
    assert resolve_request(Request("nps", "2026-05", str(monday)), TODAY).periods == {
        monday: DateRange.week(monday)
    }
    assert resolve_request(Request("nps", "2026-08"), TODAY).status == "ok"


def test_unsupported_grain_and_city_filter_fall_back_with_reason():
    decision = resolve_request(
        Request("aov", "2026-05", day="2026-05-02", city="Varnika"), TODAY
    )
    assert (decision.status, decision.city) == ("fallback", None)
    assert list(decision.periods.values()) == [DateRange.month(date(2026, 5, 1))]
    assert "all cities" in decision.reason and "the month" in decision.reason


def test_refused_request_is_logged_without_reading_data(spark, tmp_path):
    for _ in range(2):
        answer = collect_single_row(
            metric_request(
                spark, "no such folder", "nps", month="soon", log_dir=str(tmp_path)
            )
        )
    assert (answer["status"], answer["value"]) == ("refused", None)
    assert Store(spark, str(tmp_path)).read_log(ANSWER_LOG).count() == 2


def test_week_request_covers_full_week_but_trend_clips_to_month(spark, make_tables):
    orders = [
        make_move_order(created_ts="2026-04-30"),
        make_move_order(created_ts="2026-05-01", pickup_city_name="O'Hara"),
    ]
    requests = [
        Request("edit_base_orders", week_start="2026-04-27"),
        Request("edit_base_orders", week_start="2026-04-27", city="O'Hara"),
        Request("edit_base_orders", "2026-05", trend="week"),
    ]
    answers_df = answer_requests(
        Tables(spark, make_tables(move_orders=orders)), requests, TODAY
    )
    monday = date(2026, 4, 27)
    assert rows_of(answers_df, "request_no", "period_start", "value") == [
        (0, monday, 2.0),
        (1, monday, 1.0),
        (2, monday, 1.0),
        *[(2, date(2026, 5, day), None) for day in (4, 11, 18, 25)],
    ]
