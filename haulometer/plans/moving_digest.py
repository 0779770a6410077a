"""Build the daily house-move digest, reconcile it with an independent computation, and publish it if it passes."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulometer.digest import cities, sections
from haulometer.digest.daily import (
    MaterializedAggregates,
    compute_daily_totals,
    refresh_days,
)
from haulometer.digest.layout import NETWORK, SIZE
from haulometer.digest.scorecard import (
    build_full_scorecard,
    build_headline_scorecard,
    build_scorecard,
    with_bands,
)
from haulometer.digest.windows import get_digest_periods, get_trend_weeks
from haulometer.operators.joins import coalesce_if_tiny, union_by_name
from haulometer.operators.reshape import to_long
from haulometer.plans.monthly_review import METRIC_TABLE
from haulometer.quality import audit, digest_checks
from haulometer.settings import REPORT_DATE
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables

HEADLINE_METRICS = (
    *digest_checks.CHECKED_METRICS,
    "leads",
    "conversion_pct",
    "ota_pct",
    "tpo",
    "escalation_pct",
)
SHOWN_METRICS = ("orders", "aov", "nps", "detractor_pct")

# Section name -> (compute function, optional breakdown column in addition to period and segment).
SECTIONS = {
    "funnel": (sections.funnel, "channel"),
    "allocation": (sections.allocation, "bucket"),
    "pricing": (sections.pricing, None),
    "trip_edits": (sections.trip_edits, None),
    "experience": (sections.experience, "vendor_tier"),
    "on_time": (sections.on_time, None),
    "tickets": (sections.tickets, None),
    "escalations": (sections.escalations, None),
}

DAILY_STORE = "days"


class DigestCheckError(RuntimeError):
    """Raised when a digest fails a data quality check. A new digest that fails is not published."""


def publish_moving_digest(
    tables: Tables, store: Store, report_date: date
) -> dict[str, DataFrame]:
    """Publish the digest for a report date, overwriting only that date's partition, and return its tables.

    The tables are ``headline``, ``scorecards``, ``city_grid``, ``grid_health``, ``city_trends`` and ``city_funnel``,
    each partitioned by segment. Check results are written alongside them, even when a failure blocks the release.
    Sums and histograms are materialized by day, and only the days that changed since the last run are recomputed.
    """
    tables.verify(
        "move_orders",
        "move_leads",
        "accounts",
        "supervisor_actions",
        "support_tickets",
        "sheet_rows",
    )
    with store.part(f"report_date={report_date}").release() as release:
        source = MaterializedAggregates(
            tables, store.part(DAILY_STORE), get_digest_periods(report_date).span
        )
        step_outputs = release.write_all(_build_compute_steps(source, report_date))
        section_metrics = coalesce_if_tiny(
            union_by_name([step_outputs[f"sections/{name}"] for name in SECTIONS])
        )
        city_metrics = coalesce_if_tiny(
            union_by_name(
                [df for name, df in step_outputs.items() if name.startswith("cities/")]
            )
        )
        grid = cities.flag_low_volume_cells(cities.build_size_grid(city_metrics))
        digest = release.write_all(
            {
                "headline": lambda: _build_headline(
                    section_metrics, step_outputs["cities/bookings"]
                ),
                "scorecards": lambda: with_bands(
                    build_scorecard(section_metrics, ["section", "segment", "member"]),
                    report_date,
                ),
                "city_grid": lambda: grid,
                "grid_health": lambda: cities.grid_health(grid),
                "city_trends": lambda: cities.weekly_trends(city_metrics),
                "city_funnel": lambda: cities.compute_funnel_movement(
                    source, report_date
                ).withColumn("segment", lit("all")),
            },
            partition_by=["segment"],
        )
        check_results = release.write_all(
            {
                "checks/daily_sums": lambda: digest_checks.reconcile(
                    digest["headline"], step_outputs["recomputed"]
                ),
                "checks/segments": lambda: audit.check_digest(digest),
            }
        )
        for name, findings in check_results.items():
            if failure_count := digest_checks.count_failures(findings):
                raise DigestCheckError(
                    f"{failure_count} findings failed in {release.folder}/{name}"
                )
    return digest


def moving_daily_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Publish the daily digest, and return orders, order value and ratings from its headline scorecard."""
    digest = publish_moving_digest(
        Tables(spark, data_dir), Store(spark, output_dir), report_date
    )
    return digest["headline"].where(col("metric").isin(*SHOWN_METRICS))


def stored_digest_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Refresh the materialized daily aggregates without publishing the digest, and return the daily totals."""
    store = Store(spark, output_dir).part(DAILY_STORE)
    return compute_daily_totals(
        refresh_days(
            Tables(spark, data_dir), store, get_digest_periods(report_date).span
        )
    )


def stored_digest_audit(
    spark: SparkSession,
    digest_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    review_dir: str | None = None,
    fail_on_findings: bool = False,
) -> DataFrame:
    """Audit a published digest and, optionally, a monthly review's percentages. Return all rule violations."""
    digest_store = Store(spark, digest_dir).part(f"report_date={report_date}")
    checks = [
        audit.check_digest(
            {
                name: digest_store.require(name, schema)
                for name, schema in audit.DIGEST_TABLES.items()
            }
        )
    ]
    if review_dir:
        checks.append(
            audit.check_review(Store(spark, review_dir).require(METRIC_TABLE))
        )
    result = audit.publish_audit(union_by_name(checks), Store(spark, output_dir))
    if fail_on_findings and not result.passed:
        raise DigestCheckError(
            f"{result.broken} of {result.checked} audited cells break a rule"
        )
    return result.findings


def _build_compute_steps(
    source: MaterializedAggregates, report_date: date
) -> Mapping[str, Callable[[], DataFrame]]:
    """Return the steps that read more than a few thousand rows, keyed by output table name."""

    def compute_section_metrics(name: str) -> DataFrame:
        compute, breakdown_col = SECTIONS[name]
        wide_df = compute(source, report_date)
        wide_df = (
            wide_df.withColumnRenamed(breakdown_col, "member")
            if breakdown_col
            else wide_df.withColumn("member", lit("all"))
        )
        return to_long(wide_df, ["period", "segment", "member"]).withColumn(
            "section", lit(name)
        )

    # Steps that aggregate row-level data take longest, so schedule them first.
    return {
        "cities/tickets": partial(cities.ticket_measures, source, report_date),
        "recomputed": partial(
            digest_checks.recompute_from_daily_sums, source.tables, report_date
        ),
        **{
            f"sections/{name}": partial(compute_section_metrics, name)
            for name in reversed(SECTIONS)
        },
        "cities/service": partial(cities.service_measures, source, report_date),
        "cities/bookings": partial(
            cities.booking_measures, source, get_digest_periods(report_date)
        ),
        "cities/funnel": partial(
            cities.funnel_measures, source, get_trend_weeks(report_date)
        ),
        "cities/supply": partial(
            cities.supply_measures,
            source,
            cities.get_grid_and_trend_periods(report_date),
        ),
    }


def _build_headline(section_metrics: DataFrame, bookings: DataFrame) -> DataFrame:
    # Take orders from the bookings, because the funnel section omits periods that have orders but no leads.
    orders = bookings.where(f"city = '{NETWORK}' AND size = '{SIZE.total}'")
    overall = section_metrics.where("member IN ('all', 'Overall')")
    tickets = overall.where(
        "metric = if(period IN ('mtd_this', 'mtd_last'), 'headline_tpo', 'tpo')"
    )
    metric_dfs = [
        orders,
        tickets.withColumn("metric", lit("tpo")),
        overall.where("metric NOT IN ('orders', 'tpo')"),
    ]
    return build_headline_scorecard(
        build_full_scorecard(
            union_by_name(metric_dfs), HEADLINE_METRICS, zero_when_absent=["orders"]
        )
    )
