"""Test edge cases in the time, distance, rounding and parsing functions."""

from calendar import SATURDAY, SUNDAY
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, size

from haulometer.functions import geo, lists, measures, parsing, times
from haulometer.functions.expressions import first_match


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def timestamp_literal(text: str) -> str:
    return f"TIMESTAMP_NTZ '{text}'"


def test_local_month_starts_at_1830_utc(evaluate):
    months = (
        times.truncate_to_month(times.to_local(timestamp_literal(f"2026-05-31 {time}")))
        for time in ("18:29:59", "18:30:00")
    )
    assert evaluate(*months) == (date(2026, 5, 1), date(2026, 6, 1))


def test_durations_count_time_unit_boundaries_crossed(evaluate):
    start = timestamp_literal("2026-05-01 10:00:59.9")
    end = timestamp_literal("2026-05-01 10:01:00")
    assert evaluate(
        times.minutes_between(start, end),
        times.minutes_between(end, start),
        times.seconds_between(start, end),
        times.elapsed_seconds(start, end),
    ) == (1, -1, 1, Decimal("0.1"))


def test_time_functions_ignore_session_timezone_dst(evaluate):
    dst_gap_ts = timestamp_literal("2026-03-08 02:30:00")
    assert evaluate(
        times.minutes_between(timestamp_literal("2026-03-08 01:30:00"), dst_gap_ts),
        times.epoch_seconds(timestamp_literal("1970-01-01 05:30:01")),
    ) == (60, 1)


def test_week_start_day_is_configurable(evaluate):
    sunday = "DATE '2026-07-26'"
    assert evaluate(
        times.truncate_to_week(sunday),
        times.truncate_to_week(sunday, SUNDAY),
        times.truncate_to_week(sunday, SATURDAY),
    ) == (
        date(2026, 7, 20),
        date(2026, 7, 26),
        date(2026, 7, 25),
    )


def test_period_start_rejects_unknown_grain():
    with pytest.raises(ValueError, match="quarter"):
        times.period_start("day", "quarter")


def test_halves_round_away_from_zero_and_division_by_zero_returns_null(evaluate):
    assert evaluate(
        measures.percent("201", "20000", 2),
        measures.percent("-201", "20000", 2),
        measures.ratio("100.01BD", "2", 2),
        measures.to_whole_major_units("250"),
        measures.ratio("1", "0"),
    ) == (1.01, -1.01, 50.01, 3, None)


def test_percent_change_is_positive_for_increase_from_negative_base(evaluate):
    assert evaluate(measures.percent_change("-5", "-10")) == (50.0,)


def test_first_match_skips_null_conditions(evaluate):
    cases = {"unknown": "boolean(NULL)", "first": "true", "second": "true"}
    assert evaluate(first_match(cases), first_match({"never": "false"}, "other")) == (
        "first",
        "other",
    )


def test_distance_km_returns_great_circle_distance(spark):
    points_df = spark.range(1).select(
        geo.point("0D", "0D").alias("a"),
        geo.point("0D", "1D").alias("b"),
        geo.point("0D", "double(NULL)").alias("c"),
    )
    one_degree_km, null_distance = points_df.select(
        geo.distance_km("a", "b"), geo.distance_km("a", "c")
    ).first()
    assert one_degree_km == pytest.approx(111.19493)
    assert null_distance is None


def test_grid_line_rounds_decimal_halves_away_from_zero(evaluate):
    coordinates = ("1.0005D", "-1.0005D", "12.345499D", "-0.0001D")
    assert evaluate(*map(geo.grid_line, coordinates)) == (1001, -1001, 12345, 0)


def test_array_helpers_skip_null_arrays_elements_and_fields(spark):
    df = spark.sql(
        """VALUES (1, array(named_struct('x', 2L), NULL, named_struct('x', NULL), named_struct('x', 5L))),
                  (2, array()), (3, NULL) AS t(id, items)"""
    )
    result_df = df.orderBy("id").select(
        lists.array_sum_where("items", "it.x", "true"),
        lists.array_max_where("items", "x", "it.x < 5"),
        lists.array_any_match("items", "it.x = 9"),
        size(lists.filter_array("items", "it.x > 0")),
    )
    assert [tuple(row) for row in result_df.collect()] == [(7, 2, False, 2)] + [
        (None, None, False, 0)
    ] * 2


def test_parse_date_uses_first_format_that_yields_valid_date(evaluate):
    expected = {
        "5/1/2026": date(2026, 1, 5),
        "1/25/2026": date(2026, 1, 25),
        "7-mAY-99": date(2099, 5, 7),
        "31/2/2026": None,
        "5/1/26": None,
        " 5/1/2026": None,
        "5/1/2026\n": None,
        "1/1/0000": None,
        "#N/A": None,
    }
    formats = [parsing.DAY_FIRST, parsing.MONTH_NAME, parsing.MONTH_FIRST]
    assert evaluate(
        *(parsing.parse_date(lit(text), formats) for text in expected)
    ) == tuple(expected.values())


def test_amount_and_timestamp_parsing_is_strict(evaluate):
    amounts = {
        "12.50": Decimal("12.5"),
        "-3": -3,
        "1e3": None,
        "1,200": None,
        "NaN": None,
        "9" * 40: None,
    }
    assert evaluate(*(parsing.parse_amount(lit(text)) for text in amounts)) == tuple(
        amounts.values()
    )
    timestamps = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-02-30 10:00:00": None,
        "2026-03-08": None,
    }
    assert evaluate(
        *(parsing.parse_timestamp(lit(text)) for text in timestamps)
    ) == tuple(timestamps.values())


def test_malformed_json_yields_null_fields(spark):
    valid = ['{"id": "a"}', ' {"other": {"id": "b"}, "id": "a"}\n']
    # Synthetic JSON, intentionally malformed for this test.
    truncated = [
        '{"id": "a", "more": "b',
        '{"id": "a", "more": [1',
        '{"id": "a", "more": {}',
        '{"id": "a"',
        "",
    ]
    trailing_content = [
        '{"id": "a"} x',
        '{"id": "a"}}',
        '{"id": "a"},{"id": "a"}',
        '{"id": "a"}{"id": "a"}',
    ]
    invalid = [
        *truncated,
        *trailing_content,
        "{'id': 'a'}",
        '[{"id": "a"}]',
        "null",
        None,
    ]
    json_df = spark.range(1).select(explode(lit(valid + invalid)).alias("text"))
    parsed = dict(parsing.with_json_fields(json_df, "text", id="STRING").collect())
    assert parsed == {**dict.fromkeys(valid, "a"), **dict.fromkeys(invalid)}
