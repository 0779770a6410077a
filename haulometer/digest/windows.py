"""Reporting periods derived from a report date."""

from calendar import SUNDAY
from datetime import date, timedelta

from haulometer.operators.periods import DateRange, Periods, add_months

ONE_WEEK = timedelta(weeks=1)

# Labels for the six months before the report month, latest first: up to the same day of the month, and in full.
SAME_DAYS_MONTHS = ("m1", "m2", "m3", "m4", "m5", "m6")
FULL_MONTHS = ("f1", "f2", "f3", "f4", "f5", "f6")


def get_digest_periods(report_date: date) -> Periods:
    """Return the 17 comparison periods. Month-to-date ranges are clamped to the last day of shorter months."""

    def month_to_date(day: date) -> DateRange:
        return DateRange(day.replace(day=1), day)

    def week_to_date(day: date) -> DateRange:
        return DateRange(DateRange.week(day).first, day)

    prior_month_dates = [add_months(report_date, -offset) for offset in range(1, 7)]
    return Periods(
        {
            "mtd_this": month_to_date(report_date),
            "mtd_last": month_to_date(prior_month_dates[0]),
            "wtd_this": week_to_date(report_date),
            "wtd_last": week_to_date(report_date - ONE_WEEK),
            "lastwk": DateRange.week(report_date - ONE_WEEK),
            **dict(zip(SAME_DAYS_MONTHS, map(month_to_date, prior_month_dates))),
            **dict(zip(FULL_MONTHS, map(DateRange.month, prior_month_dates))),
        }
    )


def get_grid_periods(report_date: date) -> Periods:
    """Return the month-to-date period and the same days of the previous six months."""
    return get_digest_periods(report_date).only("mtd_this", *SAME_DAYS_MONTHS)


def get_trailing_weeks(day: date, num_weeks: int) -> Periods:
    """Return ``num_weeks`` full weeks ending with the week containing ``day``, each labelled by its Monday."""
    weeks = (
        DateRange.week(day - offset * ONE_WEEK) for offset in reversed(range(num_weeks))
    )
    return Periods({week.first.isoformat(): week for week in weeks})


def get_trend_weeks(report_date: date) -> Periods:
    """Return the last 13 full weeks. The current week is included only if the report date is a Sunday."""
    return get_trailing_weeks(
        report_date if report_date.weekday() == SUNDAY else report_date - ONE_WEEK, 13
    )
