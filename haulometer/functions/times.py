"""Calendar and duration arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Values are never converted to timezone-aware timestamps, so results do not depend on the session time zone.
"""

from calendar import MONDAY

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, lit, pmod, to_date, trunc, weekday

from haulometer.functions.expressions import SqlExpr, column
from haulometer.settings import LOCAL_OFFSET

GRAINS = ("day", "week", "month")

_LOCAL_OFFSET = f"INTERVAL {LOCAL_OFFSET.total_seconds():.0f} SECONDS"

# Precedes every timestamp, so truncating an interval measured from it always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01'"


def to_local(utc: SqlExpr) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return column(utc) + expr(_LOCAL_OFFSET)


def local_day(utc: SqlExpr) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_date(to_local(utc))


def utc_time_on(day: SqlExpr, hours: int) -> Column:
    """Return the UTC timestamp ``hours`` after local midnight on ``day``."""
    return column(day).cast("timestamp_ntz") + expr(
        f"INTERVAL {hours} HOURS - {_LOCAL_OFFSET}"
    )


def truncate_to_month(time: SqlExpr) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column(time)), "month")


def truncate_to_week(time: SqlExpr, week_start: int = MONDAY) -> Column:
    """Truncate a date or timestamp to the first day of its week; ``week_start`` is 0 for Monday."""
    day = to_date(column(time))
    return date_sub(day, pmod(weekday(day) - int(week_start), lit(7)))


def period_start(time: SqlExpr, grain: str, week_start: int = MONDAY) -> Column:
    """Return the start date of the day, week or month containing a date or timestamp."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    if grain == "month":
        return truncate_to_month(time)
    return (
        truncate_to_week(time, week_start) if grain == "week" else to_date(column(time))
    )


def time_bucket_index(time: SqlExpr, unit: str) -> Column:
    """Return the sequential index of the second, minute or hour bucket containing a timestamp."""
    return (column(time) - expr(_ORIGIN)).cast(f"interval {unit}").cast("bigint")


def seconds_between(start: SqlExpr, end: SqlExpr) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``; negative when they are reversed."""
    return time_bucket_index(end, "second") - time_bucket_index(start, "second")


def minutes_between(start: SqlExpr, end: SqlExpr) -> Column:
    """Count the minute boundaries crossed from ``start`` to ``end``, e.g. 1 for 10:00:59 to 10:01:00."""
    return time_bucket_index(end, "minute") - time_bucket_index(start, "minute")


def elapsed_seconds(start: SqlExpr, end: SqlExpr) -> Column:
    """Return the exact duration from ``start`` to ``end`` in fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18, 6)")


def epoch_seconds(local_time: SqlExpr) -> Column:
    """Convert a local timestamp to Unix time, preserving fractional seconds."""
    return elapsed_seconds(f"TIMESTAMP_NTZ '1970-01-01' + {_LOCAL_OFFSET}", local_time)
