"""Serve requests for individual house-move metrics by month, week or day, and by city.

Requests are validated against the catalog before any data is read. Requests for the same section and city are then
batched into a single pass over the tables.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from haulometer.moving.catalog import SECTION_BY_METRIC, SECTIONS, Section
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import DateRange, Periods
from haulometer.operators.reshape import empty_table
from haulometer.settings import TODAY
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from haulometer.sources.workspace import stage

ANSWER_LOG = "answer_log"

_REQUEST_SCHEMA = pa.schema(
    {
        "request_no": pa.int32(),
        **dict.fromkeys(
            [
                "metric",
                "month",
                "week_start",
                "day",
                "city",
                "trend",
                "status",
                "reason",
            ],
            pa.string(),
        ),
        "period_start": pa.date32(),
        "period": pa.string(),
    }
)


@dataclass(frozen=True)
class Request:
    """A metric request for a ``month`` (yyyy-MM), the week from Monday ``week_start``, or a ``day`` (both yyyy-MM-dd).

    The order of precedence is day, week, month. ``trend`` (day or week) requests a breakdown of the month instead.
    """

    metric: str
    month: str | None = None
    week_start: str | None = None
    day: str | None = None
    city: str | None = None
    trend: str | None = None


@dataclass(frozen=True)
class Decision:
    """A resolved request: the ``periods`` to compute, keyed by label, and an optional ``city`` filter.

    The status is ``ok``, ``fallback`` (an unsupported city filter or time grain was dropped), or ``refused``.
    """

    status: str
    reason: str | None = None
    city: str | None = None
    periods: dict[date, DateRange] = field(default_factory=dict)


def resolve_request(request: Request, today: date) -> Decision:
    """Validate a request's metric and dates, and resolve the periods and city to compute."""
    if request.metric not in SECTION_BY_METRIC:
        return Decision("refused", f"{request.metric} is not in the catalog")
    section = SECTIONS[SECTION_BY_METRIC[request.metric]]
    try:
        periods = _resolve_periods(request, section, today)
    except ValueError as error:
        return Decision("refused", str(error))

    fallbacks = []
    if request.city and not section.by_city:
        fallbacks.append("by city, so all cities are shown")
    if section.monthly_only and (request.week_start or request.day or request.trend):
        fallbacks.append("by week or day, so the month is shown")
    reason = "; ".join(
        f"{request.metric} is not available {fallback}" for fallback in fallbacks
    )
    return Decision(
        "fallback" if fallbacks else "ok",
        reason or None,
        request.city if section.by_city else None,
        periods,
    )


def answer_requests(
    tables: Tables, requests: Sequence[Request], today: date, store: Store | None = None
) -> DataFrame:
    """Return one row per request, or per period of a trend, with its status, reason and value.

    ``request_no`` is the request's index in ``requests``. If ``store`` is given, the answers are appended to its log.
    """
    request_rows = []
    batches: dict[tuple[str, str | None], dict[str, DateRange]] = defaultdict(dict)
    for request_no, request in enumerate(requests):
        decision = resolve_request(request, today)
        row = {
            "request_no": request_no,
            **asdict(request),
            "status": decision.status,
            "reason": decision.reason,
        }
        if not decision.periods:
            request_rows.append(row)
        for period_start, date_range in decision.periods.items():
            period_key = f"{date_range.first}..{date_range.last} in {decision.city!r}"
            batches[SECTION_BY_METRIC[request.metric], decision.city][
                period_key
            ] = date_range
            request_rows.append(
                {**row, "period_start": period_start, "period": period_key}
            )

    metrics = {request.metric for request in requests}
    metric_dfs = [
        empty_table(tables.spark, "period STRING, metric STRING, value DOUBLE")
    ]
    for (section_name, city), date_ranges in batches.items():
        section = SECTIONS[section_name]
        options = {"city": city} if city else {}
        metric_dfs.append(
            section.values(
                tables,
                Periods(date_ranges),
                sorted(metrics & section.metrics.keys()),
                **options,
            )
        )

    answers = (
        tables.spark.createDataFrame(
            pa.Table.from_pylist(request_rows, _REQUEST_SCHEMA)
        )
        .join(union_by_name(metric_dfs), ["period", "metric"], "left")
        .select(*_REQUEST_SCHEMA.names, "value")
        .drop("period")
    )
    if store:
        answers = stage(answers, "answers")
        store.append_log(
            ANSWER_LOG, answers.withColumn("answered_at", current_timestamp())
        )
    return answers


def metric_request(
    spark: SparkSession,
    data_dir: str,
    metric: str,
    month: str | None = None,
    week_start: str | None = None,
    day: str | None = None,
    city: str | None = None,
    trend: str | None = None,
    log_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Answer one request for a catalog metric, and log the answer."""
    request = Request(metric, month, week_start, day, city, trend)
    return answer_requests(
        Tables(spark, data_dir), [request], today, Store(spark, log_dir)
    )


def _resolve_periods(
    request: Request, section: Section, today: date
) -> dict[date, DateRange]:
    """Return the date ranges to compute, or raise ``ValueError`` with the reason the request is invalid."""
    month = _parse_date(request.month, "month", r"\d{4}-\d\d", "-01")
    week = _parse_date(request.week_start, "week start", r"\d{4}-\d\d-\d\d")
    day = _parse_date(request.day, "day", r"\d{4}-\d\d-\d\d")
    if week and week != DateRange.week(week).first:
        raise ValueError(f"a week starts on a Monday, and {week} is a {week:%A}")
    if request.trend not in (None, "day", "week"):
        raise ValueError(f"a trend is by day or by week, not by {request.trend}")

    if section.monthly_only or request.trend:
        if not month:
            raise ValueError(
                "a trend needs a month"
                if request.trend
                else f"{request.metric} needs a month"
            )
        week = day = None
    if not (day or week or month):
        raise ValueError("a month, a week or a day is needed")
    date_range = (
        DateRange(day, day)
        if day
        else DateRange.week(week) if week else DateRange.month(month)
    )
    if date_range.first > today:
        raise ValueError(f"the period from {date_range.first} is in the future")
    return (
        _split_month(date_range, request.trend)
        if request.trend and not section.monthly_only
        else {date_range.first: date_range}
    )


def _split_month(month: DateRange, grain: str) -> dict[date, DateRange]:
    """Split a month into days or weeks. Weeks are clipped to the month but still keyed by their Monday."""
    days = month.days()
    if grain == "day":
        return {day: DateRange(day, day) for day in days}
    weeks = map(DateRange.week, days)
    return {
        week.first: DateRange(max(week.first, month.first), min(week.last, month.last))
        for week in weeks
    }


def _parse_date(
    text: str | None, field_name: str, pattern: str, suffix: str = ""
) -> date | None:
    if text is None:
        return None
    if re.fullmatch(pattern, text):
        with suppress(ValueError):
            return date.fromisoformat(text + suffix)
    raise ValueError(f"{text!r} is not a valid {field_name}")
