"""Validate the house-move digest by independently recomputing its key metrics and checking subtotals against totals."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from haulometer.digest.layout import CITY, NETWORK, SEGMENT_BY_PREFIX, SEGMENTS
from haulometer.digest.scorecard import CELL_PERIODS, HEADLINE_CELLS
from haulometer.digest.windows import get_digest_periods
from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.measures import total
from haulometer.moving import rules
from haulometer.moving.funnel import filter_booked_orders
from haulometer.operators.grouping import explode_by_conditions, with_totals
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import Calendar
from haulometer.operators.reshape import build_label_grid, unpivot_variants
from haulometer.sources.tables import Tables
from haulometer.sources.workspace import stage

log = logging.getLogger(__name__)

# A published cell passes if it matches its recomputed value within the larger of these two tolerances.
ABSOLUTE_TOLERANCE = 0.0006
RELATIVE_TOLERANCE = 0.0005


class DailySum(NamedTuple):
    """A metric definition: the mean of ``amount`` over orders matching ``population``, or their count if it is None."""

    time: str
    is_nano: str
    population: str = "true"
    amount: str | None = None


def _percent_of(condition: str) -> str:
    return f"if({condition}, 100, 0)"


CHECKED_METRICS = {
    "orders": DailySum("created_ts", f"({rules.NANO_PREFIX}) IS TRUE"),
    "aov": DailySum(
        "updated_ts",
        rules.NANO_PREFIX,
        all_of(rules.COMPLETED, rules.NON_TEST_USER),
        "total_order_fare",
    ),
    "surge_pct": DailySum(
        "created_ts", rules.NANO_FLAG, amount=_percent_of(rules.SURGED)
    ),
    "cancel_pct": DailySum(
        "shifting_ts",
        rules.NANO_FLAG,
        rules.NON_TEST_USER,
        _percent_of(rules.CANCELLED_BY_ANYONE),
    ),
    "deallocation_pct": DailySum(
        "shifting_ts",
        rules.NANO_FLAG,
        rules.NON_TEST_USER,
        _percent_of(rules.DEALLOCATED),
    ),
    "nps": DailySum(
        "completed_ts",
        rules.NANO_PREFIX,
        all_of(rules.COMPLETED, rules.RATED),
        f"{_percent_of(rules.PROMOTER)} - {_percent_of(rules.DETRACTOR)}",
    ),
    "detractor_pct": DailySum(
        "completed_ts", rules.NANO_PREFIX, rules.COMPLETED, _percent_of(rules.DETRACTOR)
    ),
}


def recompute_from_daily_sums(
    tables: Tables, report_date: date, metrics: Sequence[str] = tuple(CHECKED_METRICS)
) -> DataFrame:
    """Return (segment, metric, cell, recomputed) for the headline cells, without reusing the digest's aggregation code."""
    periods = get_digest_periods(report_date)

    def build_period_expr(period: str) -> str:
        in_period = periods.ranges[period].holds("day")
        order_count = f"sum(if({in_period}, orders, 0))"
        return f"if(metric = 'orders', {order_count}, try_divide(sum(if({in_period}, amount, 0)), {order_count})) AS {period}"

    def build_mean_expr(columns: Sequence[str]) -> str:
        sum_expr = " + ".join(f"coalesce({name}, 0)" for name in columns)
        non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in columns)
        return f"try_divide({sum_expr}, {non_null_count})"

    daily_sums = (
        Calendar("day", periods.span)
        .label(_get_order_contributions(tables, metrics), "time")
        .groupBy("metric", "is_nano", "day")
        .agg(*alias_columns(amount=total("amount"), orders="count(*)"))
    )
    by_segment = explode_by_conditions(
        daily_sums, "segment", {"all": "true", "nn": "NOT is_nano", "nano": "is_nano"}
    )
    by_period = (
        union_by_name(
            [
                by_segment,
                build_label_grid(tables.spark, segment=SEGMENTS, metric=metrics),
            ]
        )
        .groupBy("segment", "metric")
        .agg(*(expr(build_period_expr(period)) for period in periods.ranges))
    )
    cell_exprs = {
        cell: {"recomputed": build_mean_expr(CELL_PERIODS[cell])}
        for cell in HEADLINE_CELLS
    }
    return unpivot_variants(by_period, ["segment", "metric"], "cell", cell_exprs)


def _get_order_contributions(tables: Tables, metrics: Sequence[str]) -> DataFrame:
    """Return one row per order and metric it contributes to. Scans the orders once for bookings and once for all means."""
    moves = tables.move_orders.where(rules.INTRA_CITY)
    contributions = []
    for is_mean in (True, False):
        variants = {
            name: {
                "time": ts_col,
                "is_nano": is_nano,
                "counts": population,
                "amount": f"double({amount or 0})",
            }
            for name, (ts_col, is_nano, population, amount) in CHECKED_METRICS.items()
            if name in metrics and bool(amount) == is_mean
        }
        if variants:
            contributions.append(
                unpivot_variants(
                    moves if is_mean else filter_booked_orders(moves, tables.accounts),
                    [],
                    "metric",
                    variants,
                )
            )
    return union_by_name(contributions).where("counts")


def reconcile(scorecard: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Join each recomputed cell to its ``published`` value; ``ok`` is true if both are null or within tolerance."""
    published = scorecard.unpivot(
        ["segment", "metric"], list(HEADLINE_CELLS), "cell", "published"
    )
    tolerance = (
        f"greatest({ABSOLUTE_TOLERANCE}D, {RELATIVE_TOLERANCE}D * abs(recomputed))"
    )
    return published.join(
        recomputed, ["segment", "metric", "cell"], "right"
    ).withColumn(
        "ok",
        expr(
            f"coalesce(abs(published - recomputed) <= {tolerance}, published <=> recomputed)"
        ),
    )


def count_failures(findings: DataFrame) -> int:
    """Count the findings where ``ok`` is false."""
    return findings.where("NOT ok").count()


def check_scorecard(
    scorecard: DataFrame,
    tables: Tables,
    report_date: date,
    metrics: Sequence[str] = tuple(CHECKED_METRICS),
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Reconcile a scorecard with the daily sums of ``tables``, and log the number of mismatches."""
    recomputed = recompute_from_daily_sums(tables, report_date, metrics).where(
        col("segment").isin(*segments)
    )
    findings = stage(reconcile(scorecard, recomputed), "reconciliation")
    mismatch_count = count_failures(findings)
    level = logging.WARNING if mismatch_count else logging.INFO
    log.log(level, "%d scorecard cells differ from the daily sums", mismatch_count)
    return findings


def compute_segment_discrepancies(
    order_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Check that segments sum to ``all`` and cities sum to at most the network total.

    Expects rows of (``group_cols``, city, segment, orders).
    """
    wide_df = order_counts.groupBy(*group_cols, "city").agg(
        *(
            total("orders", f"segment = '{segment}'").alias(f"{segment}_orders")
            for segment in SEGMENTS
        )
    )
    is_network = col("city") == NETWORK
    cities_total = F.sum(when(is_network, 0).otherwise(col("all_orders"))).over(
        Window.partitionBy(*group_cols)
    )
    return wide_df.withColumns(
        {
            "segment_gap": expr("all_orders - nn_orders - nano_orders"),
            "city_gap": when(is_network, col("all_orders") - cities_total),
        }
    ).withColumn("ok", expr("segment_gap = 0 AND coalesce(city_gap, 0) >= 0"))


def segment_consistency(orders: DataFrame) -> DataFrame:
    """Compute weekly segment discrepancies for completed moves. Moves without a package name cause a discrepancy."""
    moves = Calendar("week").label(
        orders.where(all_of(rules.INTRA_CITY, rules.COMPLETED)), "completed_ts"
    )
    dimensions = alias_columns(city=CITY.member, segment=SEGMENT_BY_PREFIX.member)
    order_counts = moves.groupBy("week", *dimensions).agg(
        *alias_columns(orders="count(*)")
    )
    return compute_segment_discrepancies(
        with_totals(order_counts, city=NETWORK, segment="all"), ["week"]
    )
