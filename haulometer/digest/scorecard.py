"""Scorecards that compare measures across digest periods and assign colour bands."""

from calendar import MONDAY
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when

from haulometer.digest.layout import SEGMENTS
from haulometer.digest.windows import FULL_MONTHS, SAME_DAYS_MONTHS
from haulometer.functions.expressions import SqlExpr, column, first_match, is_one_of
from haulometer.functions.measures import ratio, round_for_comparison
from haulometer.operators.reshape import build_label_grid

# Each scorecard column is the unweighted mean of the non-null values in these periods.
CELL_PERIODS = {
    "mtd_this": ("mtd_this",),
    "mtd_last": ("mtd_last",),
    "wtd_this": ("wtd_this",),
    "wtd_last": ("wtd_last",),
    "last_week": ("lastwk",),
    "same3": SAME_DAYS_MONTHS[:3],
    "same6": SAME_DAYS_MONTHS,
    "full3": FULL_MONTHS[:3],
    "full6": FULL_MONTHS,
}
HEADLINE_CELLS = (
    "mtd_this",
    "mtd_last",
    "wtd_this",
    "wtd_last",
    "last_week",
    "full3",
    "full6",
)

# The preferred direction of each metric. Metrics in neither list are neutral and get no colour band.
HIGHER_IS_BETTER = (
    "leads",
    "orders",
    "conversion_pct",
    "aov",
    "surge_up_pct",
    "allocation_pct",
    "completion_pct",
    "addon_pct",
    "completion_score_pct",
    "nps",
    "ota_pct",
)
LOWER_IS_BETTER = (
    "surge_down_pct",
    "deallocation_pct",
    "over_two_deallocations_pct",
    "no_vendor_pct",
    "reschedule_pct",
    "supervisor_changed_pct",
    "cac_pct",
    "pac_pct",
    "poac_pct",
    "cancel_pct",
    "p75_dry_run",
    "p80_allocation",
    "p80_pickup_deviation",
    "p80_drop_deviation",
    "edited_pct",
    "location_pct",
    "support_pct",
    "late_edit_pct",
    "detractor_pct",
    "long_delay_pct",
    "tpo",
    "headline_tpo",
    "damage_pct",
)

# Counts scale with period length, so they are only compared across periods of equal length.
VOLUME_METRICS = ("leads", "orders", "completed", "tickets", "escalations", "damages")


def mean_over_periods(periods: Iterable[str]) -> Column:
    """Return an aggregate expression for the unweighted mean of ``value`` over the given periods."""
    return avg(when(is_one_of("period", *periods), column("value")))


def months_present() -> Column:
    """Return an aggregate expression counting how many of the six ``SAME_DAYS_MONTHS`` have a non-null ``value``."""
    return count(when(is_one_of("period", *SAME_DAYS_MONTHS), column("value"))).cast(
        "int"
    )


def improvement(change: SqlExpr) -> Column:
    """Return ``change`` signed so that positive means the row's ``metric`` improved, or null for neutral metrics."""
    higher_is_better = is_one_of("metric", *HIGHER_IS_BETTER)
    lower_is_better = is_one_of("metric", *LOWER_IS_BETTER)
    change = round_for_comparison(change)
    return when(higher_is_better, change).when(lower_is_better, -change)


def relative_change(value: SqlExpr, baseline: SqlExpr) -> Column:
    """Return ``(value - baseline) / abs(baseline)``, or null when the baseline is 0."""
    return when(
        round_for_comparison(baseline) != 0,
        ratio(column(value) - column(baseline), F.abs(column(baseline))),
    )


def build_scorecard(long_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pivot (``group_keys``, metric, period, value) rows to one row per group and metric, with periods as columns."""
    return long_df.groupBy(*group_keys, "metric").agg(
        *(
            mean_over_periods(periods).alias(name)
            for name, periods in CELL_PERIODS.items()
        ),
        months_present().alias("months_present"),
    )


def build_full_scorecard(
    long_df: DataFrame, metrics: Sequence[str], zero_when_absent: Sequence[str] = ()
) -> DataFrame:
    """Build a scorecard for ``metrics`` with a row for every segment, including segments with no data."""
    periods = dict.fromkeys(
        period for periods in CELL_PERIODS.values() for period in periods
    )
    spine_df = build_label_grid(
        long_df.sparkSession, segment=SEGMENTS, metric=metrics, period=periods
    )
    default_value = when(col("metric").isin(list(zero_when_absent)), 0.0)
    filled_df = spine_df.join(long_df, spine_df.columns, "left").withColumn(
        "value", coalesce("value", default_value)
    )
    return build_scorecard(filled_df, ["segment"])


def with_bands(scorecard_df: DataFrame, report_date: date) -> DataFrame:
    """Add each metric's relative ``change`` and its ``band``, with thresholds at -20%, 0 and +20%.

    Volume metrics compare month to date with last month. Rates compare week to date with the six-month mean, except
    on Mondays, when the week has only one day of data and month to date is used instead.
    """
    is_volume = is_one_of("metric", *VOLUME_METRICS)
    current_rate_column = "mtd_this" if report_date.weekday() == MONDAY else "wtd_this"
    rate_change = relative_change(current_rate_column, "same6")
    change = when(is_volume, relative_change("mtd_this", "mtd_last")).otherwise(
        rate_change
    )
    gain = improvement("change")
    bands = {
        "much_better": gain >= 0.2,
        "better": gain >= 0,
        "worse": gain > -0.2,
        "much_worse": gain <= -0.2,
    }
    return scorecard_df.withColumn("change", change).withColumn(
        "band", first_match(bands, "none")
    )


def build_headline_scorecard(scorecard_df: DataFrame) -> DataFrame:
    """Build the summary scorecard: green if month to date is no worse than last month's, amber if it is worse."""
    gain = improvement("mtd_this - mtd_last")
    band = first_match({"green": gain >= 0, "amber": gain < 0}, "none")
    return scorecard_df.select("segment", "metric", *HEADLINE_CELLS, band.alias("band"))
