"""Assign rows to calendar periods or to named, possibly overlapping date ranges."""

from calendar import MONDAY, monthrange
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode

from haulometer.functions.expressions import column, label_array
from haulometer.functions.times import period_start, to_local
from haulometer.operators.grouping import explode_by_conditions
from haulometer.settings import LOCAL_OFFSET

ONE_DAY = timedelta(days=1)

# Partition columns written by ``table_layout``: two dates that bound all of a row's ``<time_col>_date`` values.
ACTIVE_SPAN = ("active_from", "active_to")


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping the day to the length of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of local dates from ``first`` to ``last``. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def month(cls, day: date) -> "DateRange":
        """Return the calendar month containing ``day``."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def months(cls, first: date | None, last: date | None) -> "DateRange":
        """Return the range from ``first`` to ``last``, extended to full calendar months."""
        return cls(first and cls.month(first).first, last and cls.month(last).last)

    @classmethod
    def week(cls, day: date, week_start: int = MONDAY) -> "DateRange":
        """Return the full week containing ``day``."""
        first = day - timedelta(days=(day.weekday() - week_start) % 7)
        return cls(first, first + timedelta(days=6))

    @classmethod
    def ending(cls, last: date, num_days: int) -> "DateRange":
        """Return the ``num_days`` days up to and including ``last``."""
        return cls(last - timedelta(days=num_days - 1), last)

    def days(self) -> list[date]:
        """List every date in a bounded range."""
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def includes(self, day: date) -> bool:
        """Return whether a date is in the range."""
        return (self.first or day) <= day <= (self.last or day)

    def holds(self, time_col: str, utc: bool = False) -> str:
        """Build a SQL predicate checking that a date or timestamp column is non-null and in the range.

        For UTC columns, the bounds are shifted once to avoid converting every row.
        """
        utc_offset = LOCAL_OFFSET if utc else timedelta()

        def format_day_start(day: date) -> str:
            return (
                f"TIMESTAMP_NTZ '{datetime(day.year, day.month, day.day) - utc_offset}'"
            )

        predicates = [f"{time_col} IS NOT NULL"]
        if self.first:
            predicates.append(f"{time_col} >= {format_day_start(self.first)}")
        if self.last:
            predicates.append(f"{time_col} < {format_day_start(self.last + ONE_DAY)}")
        return " AND ".join(predicates)

    def finds(self, df: DataFrame, time_col: str, utc: bool = False) -> str:
        """Extend the ``holds`` predicate with any data skipping and partition pruning filters that ``df`` supports.

        Spark does not push TIMESTAMP_NTZ filters down to Parquet. It can skip data using a ``<time_col>_date``
        column, and prune the partitions of a table written by ``table_layout``.
        """
        predicates = [self.holds(time_col, utc)]
        columns = df.columns if self.first or self.last else []
        if columns.count(f"{time_col}_date") == 1:
            # Pad the range by one day to cover the difference between UTC and local dates.
            scan_range = (
                DateRange(
                    self.first and self.first - ONE_DAY,
                    self.last and self.last + ONE_DAY,
                )
                if utc
                else self
            )
            predicates += scan_range._overlaps(f"{time_col}_date", f"{time_col}_date")
            if all(columns.count(partition_col) == 1 for partition_col in ACTIVE_SPAN):
                predicates += scan_range._overlaps(*ACTIVE_SPAN)
        return f"({' AND '.join(predicates)})"

    def keep(self, df: DataFrame, time_col: str, utc: bool = False) -> DataFrame:
        """Filter to rows whose ``time_col`` is in the range."""
        return df.where(self.finds(df, time_col, utc))

    def _overlaps(self, start_col: str, end_col: str) -> list[str]:
        bounds = {f"{end_col} >=": self.first, f"{start_col} <=": self.last}
        return [
            f"{comparison} DATE '{day}'" for comparison, day in bounds.items() if day
        ]


ALL_TIME = DateRange()


def falls_on_days(days: Collection[date], time_col: str, utc: bool = False) -> str:
    """Build a SQL predicate checking that a date or timestamp column falls on one of the given local dates."""
    if not days:
        return "false"
    if (max(days) - min(days)).days < len(days):
        return f"({DateRange(min(days), max(days)).holds(time_col, utc)})"
    utc_offset = LOCAL_OFFSET if utc else timedelta()
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return f"(date(to_timestamp_ntz({time_col}) + INTERVAL {utc_offset.total_seconds():.0f} SECONDS) IN ({date_literals}))"


def filter_by_days(
    df: DataFrame, days: Collection[date], *time_cols: str, utc: bool = False
) -> DataFrame:
    """Filter to rows where any of ``time_cols`` falls on one of the given local dates."""
    bounding_range = DateRange(min(days, default=None), max(days, default=None))
    return df.where(
        " OR ".join(
            f"{bounding_range.finds(df, time_col, utc)} AND {falls_on_days(days, time_col, utc)}"
            for time_col in time_cols
        )
    )


@dataclass(frozen=True)
class Calendar:
    """A period spec for local days, weeks or months within ``span``.

    The period column is named after the grain and contains the period's start date. A week truncated by
    ``span`` keeps its usual label.
    """

    grain: str = "month"
    span: DateRange = ALL_TIME
    week_start: int = MONDAY

    @property
    def key(self) -> str:
        """The name of the column that ``label`` adds."""
        return self.grain

    def start_of(self, time_col: str, utc: bool = False) -> Column:
        """Return the start date of the period containing ``time_col``."""
        return period_start(
            to_local(time_col) if utc else time_col, self.grain, self.week_start
        )

    def label(self, df: DataFrame, time_col: str, utc: bool = False) -> DataFrame:
        """Filter to rows whose ``time_col`` is in the span and add the period column."""
        return self.span.keep(df, time_col, utc).withColumn(
            self.key, self.start_of(time_col, utc)
        )


MONTHLY = Calendar("month")
DAILY = Calendar("day")


@dataclass(frozen=True)
class Periods:
    """A period spec for named, bounded date ranges. A row belongs to every range that contains it.

    ``label`` explodes rows immediately. For large inputs, it is cheaper to encode periods with ``bits``,
    aggregate, and then ``expand`` the smaller result.
    """

    ranges: Mapping[str, DateRange]

    key: ClassVar[str] = "period"
    MAX_BITS: ClassVar[int] = 63

    @property
    def span(self) -> DateRange:
        """The smallest range that covers all periods."""
        ranges = self.ranges.values()
        return DateRange(
            min(date_range.first for date_range in ranges),
            max(date_range.last for date_range in ranges),
        )

    def only(self, *names: str) -> "Periods":
        """Return a copy containing only the named periods."""
        return Periods({name: self.ranges[name] for name in names})

    def label(self, df: DataFrame, time_col: str, utc: bool = False) -> DataFrame:
        """Explode each row into one row per period containing its ``time_col``."""
        predicates = {
            name: date_range.holds(time_col, utc)
            for name, date_range in self.ranges.items()
        }
        return explode_by_conditions(
            self.span.keep(df, time_col, utc), self.key, predicates
        )

    def bits(self, time_col: str, utc: bool = False) -> Column:
        """Return a bitmask of the periods containing ``time_col``. Masks can be combined with ``bit_or``."""
        if len(self.ranges) > self.MAX_BITS:
            raise ValueError(
                f"at most {self.MAX_BITS} periods fit in a bit set, not {len(self.ranges)}"
            )
        bit_exprs = (
            f"if({date_range.holds(time_col, utc)}, {1 << bit}L, 0L)"
            for bit, date_range in enumerate(self.ranges.values())
        )
        return column(" + ".join(bit_exprs))

    def expand(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per period set in its ``period_bits`` bitmask."""
        candidates = df.select(
            "*", posexplode(label_array(*self.ranges)).alias("_bit", self.key)
        )
        return candidates.where("getbit(period_bits, _bit) = 1").drop(
            "_bit", "period_bits"
        )


PeriodSpec = Calendar | Periods
