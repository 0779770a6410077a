"""Consistency invariants for published metrics. Only stored values are validated; nothing is recomputed.

Every check returns one row per combination of dimensions and ``rule`` evaluated, with the outcome in ``ok``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from haulometer.digest.layout import NETWORK, SEGMENTS
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import total
from haulometer.moving import catalog
from haulometer.operators.joins import coalesce_if_tiny, union_by_name
from haulometer.sources.store import Store

log = logging.getLogger(__name__)

# Percentages that can exceed 100 because the numerator is not a subset of the denominator.
UNBOUNDED_PERCENTAGES = (
    "conversion_pct",
    "completion_score_pct",
    "increased_pct",
    "decreased_pct",
    "changed_pct",
    "escalation_pct",
    "damage_pct",
    "utilisation_pct",
)

# Scorecard columns that cover a single period. The others are averages, which are not necessarily additive.
_PERIOD_COLUMNS = ["mtd_this", "mtd_last", "wtd_this", "wtd_last", "last_week"]

# Schema of the audited columns in each digest table.
DIGEST_TABLES = {
    "headline": "segment STRING, metric STRING, mtd_this DOUBLE",
    "scorecards": "segment STRING, metric STRING, section STRING, member STRING, "
    + ", ".join(f"{column} DOUBLE" for column in _PERIOD_COLUMNS),
    "city_grid": "segment STRING, metric STRING, city STRING, size STRING, value DOUBLE",
    "city_trends": "segment STRING, metric STRING, city STRING, week DATE, value DOUBLE",
}

_SEGMENT_RULE = """CASE metric WHEN 'orders' THEN 'segment_sum' WHEN 'leads' THEN 'leads_equal'
                               WHEN 'conversion_pct' THEN 'conversion_equal' END"""


@dataclass(frozen=True)
class AuditResult:
    """The rule violations, with counts of total and failed checks."""

    findings: DataFrame
    checked: int
    broken: int

    @property
    def passed(self) -> bool:
        return not self.broken


def check_metric_invariants(
    metrics_df: DataFrame, group_cols: Sequence[str], member_cols: Sequence[str] = ()
) -> DataFrame:
    """Check all invariants on rows of (``group_cols``, ``member_cols``, city, segment, metric, value).

    City values are summed across ``member_cols``, such as move size, before being compared with the network total.
    """
    return union_by_name(
        [
            check_segments(metrics_df, [*group_cols, *member_cols, "city"]),
            check_network_totals(metrics_df, group_cols),
            check_percentages(
                metrics_df, [*group_cols, *member_cols, "city", "segment"]
            ),
        ]
    )


def check_segments(metrics_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Check that segment orders sum to ``all`` (missing counts as zero), and leads and conversion match across segments."""
    pivot_exprs = {
        f"in_{segment}": f"max(if(segment = '{segment}', value, NULL))"
        for segment in SEGMENTS
    }
    sum_matches = "zeroifnull(in_all) = zeroifnull(in_nn) + zeroifnull(in_nano)"
    ok_expr = f"if(metric = 'orders', {sum_matches}, in_all <=> in_nn AND in_all <=> in_nano) AS ok"
    with_rule = metrics_df.withColumn("rule", expr(_SEGMENT_RULE)).where(
        "rule IS NOT NULL"
    )
    by_segment = with_rule.groupBy(*dimensions, "metric", "rule").agg(
        *alias_columns(**pivot_exprs)
    )
    return by_segment.selectExpr(
        *dimensions, "'all' AS segment", "metric", "rule", ok_expr
    )


def check_network_totals(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Check that each segment's city orders sum to at most the network total, which includes orders without a city."""
    is_city = f"city != '{NETWORK}'"
    agg_exprs = alias_columns(
        in_cities=f"sum(if({is_city}, value, NULL))",
        in_network=total("value", f"NOT {is_city}"),
    )
    order_totals = (
        metrics_df.where("metric = 'orders'")
        .groupBy(*group_cols, "segment", "metric")
        .agg(*agg_exprs)
    )
    return order_totals.where("in_cities IS NOT NULL").selectExpr(
        *group_cols,
        f"'{NETWORK}' AS city",
        "segment",
        "metric",
        "'network_sum' AS rule",
        "in_cities <= in_network AS ok",
    )


def check_percentages(
    metrics_df: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Check that the given ``metrics`` are between 0 and 100. Defaults to all bounded metrics ending in ``_pct``."""
    is_bounded_pct = col("metric").endswith("_pct") & ~col("metric").isin(
        *UNBOUNDED_PERCENTAGES
    )
    percentages = metrics_df.where(
        is_bounded_pct if metrics is None else col("metric").isin(*metrics)
    ).where("value IS NOT NULL")
    return percentages.selectExpr(
        *dimensions,
        "metric",
        "'percent_range' AS rule",
        "round(value, 9) BETWEEN 0 AND 100 AS ok",
    )


def check_digest(digest: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``check_metric_invariants`` on the ``DIGEST_TABLES``, using the headline as the city grid's network total."""
    network_expr = f"'{NETWORK}' AS city"
    scorecards = digest["scorecards"].unpivot(
        ["section", "member", "segment", "metric"], _PERIOD_COLUMNS, "period", "value"
    )
    # Outside the funnel, moves without a package are in neither segment, so segment orders may not sum to the total.
    scorecards = scorecards.where("section = 'funnel' OR metric != 'orders'")
    network_orders = (
        digest["headline"]
        .where("metric = 'orders'")
        .withColumnRenamed("mtd_this", "value")
    )
    grid = union_by_name(
        [
            digest["city_grid"],
            network_orders.selectExpr("*", network_expr, "'all' AS size"),
        ]
    )
    views = [
        scorecards.selectExpr("*", "section AS view", network_expr),
        grid.selectExpr(
            "*", "'city_grid' AS view", "'mtd_this' AS period", "size AS member"
        ),
        digest["city_trends"].selectExpr(
            "*", "'city_trends' AS view", "string(week) AS period", "'all' AS member"
        ),
    ]
    columns = ("view", "period", "member", "city", "segment", "metric", "value")
    metrics_df = coalesce_if_tiny(
        union_by_name([view.selectExpr(*columns) for view in views])
    )
    return check_metric_invariants(metrics_df, ["view", "period"], ["member"])


def check_review(monthly_metrics: DataFrame) -> DataFrame:
    """Check that the bounded percentages in the monthly house-move review are between 0 and 100."""
    bounded_metrics = [
        name
        for section in catalog.SECTIONS.values()
        for name, metric in section.metrics.items()
        if metric.column.endswith(("_pct", "_share"))
        and metric.column not in UNBOUNDED_PERCENTAGES
    ]
    metrics_df = monthly_metrics.selectExpr(
        "*", "'monthly_review' AS view", "string(month) AS period"
    )
    return check_percentages(metrics_df, ["view", "period"], bounded_metrics)


def publish_audit(checks: DataFrame, store: Store) -> AuditResult:
    """Publish the violations as ``findings``, and a one-row ``verdict`` that fails if there are any."""
    count_exprs = alias_columns(
        checked="count(*)", broken="count_if(NOT ok)", passed="count_if(NOT ok) = 0"
    )
    with store.release() as release:
        checks = release.write("checks", checks)
        outputs = release.write_all(
            {
                "findings": lambda: checks.where("NOT ok").drop("ok"),
                "verdict": lambda: checks.agg(*count_exprs),
            }
        )
    check_count, violation_count, passed = outputs["verdict"].first()
    log.log(
        logging.INFO if passed else logging.WARNING,
        "%d of %d audited cells break a rule",
        violation_count,
        check_count,
    )
    return AuditResult(outputs["findings"], check_count, violation_count)
