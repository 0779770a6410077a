"""Maintain the history table of the original monthly review. Closed months are immutable."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit

from haulometer.functions.expressions import alias_columns
from haulometer.moving import first_orders
from haulometer.moving.funnel import CHANNEL_CONDITIONS
from haulometer.moving.tickets import TICKET_STAGES
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import Calendar, DateRange, add_months
from haulometer.operators.reshape import build_label_grid
from haulometer.quality.drift import detect_metric_drift, filter_recent_months
from haulometer.sources.buckets import stage_bucketed_pair
from haulometer.sources.store import Release, Store
from haulometer.sources.tables import Tables

log = logging.getLogger(__name__)

HISTORY_TABLE = "history"
RUN_LOG = "run_log"
HEADLINE_METRICS = ("leads", "orders", "conversion")


class RefreshResult(NamedTuple):
    """The refreshed history and the drift alerts raised by the refresh."""

    history: DataFrame
    alerts: DataFrame


def refresh_review(
    tables: Tables, store: Store, open_month: date, run: int = 1, dry_run: bool = False
) -> RefreshResult:
    """Compute the open and previous months, check the previous month for drift, and upsert both.

    Each row records the ``run`` that wrote it and, in ``alerts``, that run's alert count for headline metrics. Alerts
    never block the write. A dry run returns the same result without writing to the history or the run log.
    """
    tables.verify(
        "move_leads", "move_orders", "accounts", "supervisor_actions", "support_tickets"
    )
    open_month = open_month.replace(day=1)
    existing = store.read(HISTORY_TABLE)
    with store.part("staging").release() as staging:
        updates = staging.write("review", _compute_review(tables, staging, open_month))
        baseline = (
            updates.limit(0) if existing is None else filter_recent_months(existing)
        )
        alerts = staging.write("alerts", detect_metric_drift(updates, baseline))

    # Safe to collect: there is at most one alert per metric column.
    drifted_metrics = sorted(row.metric for row in alerts.select("metric").collect())
    if drifted_metrics:
        log.warning("Stored figures have drifted: %s", ", ".join(drifted_metrics))
    updates = updates.withColumns(
        {
            "run": lit(run),
            "alerts": lit(len(set(drifted_metrics) & set(HEADLINE_METRICS))),
        }
    )
    upserted, history = upsert_open_month(existing, updates, open_month)
    if dry_run:
        return RefreshResult(history, alerts)

    with store.release() as release:
        history = release.write(HISTORY_TABLE, history)
    run_log_cols = alias_columns(
        run_ts=current_timestamp(),
        run=lit(run),
        month=lit(open_month),
        rows_written="count(*)",
        alert_count=lit(len(drifted_metrics)),
        alerted_metrics=lit(", ".join(drifted_metrics)),
        status=lit("drift" if drifted_metrics else "ok"),
    )
    store.append_log(RUN_LOG, upserted.agg(*run_log_cols))
    return RefreshResult(history, alerts)


def upsert_open_month(
    existing: DataFrame | None, updates: DataFrame, open_month: date
) -> tuple[DataFrame, DataFrame]:
    """Merge ``updates`` into the history, and return the upserted rows and the resulting history.

    The open month is overwritten. Any other month is inserted if it is new and otherwise left unchanged.
    """
    if existing is None:
        return updates, updates
    closed_months = existing.withColumn("month", col("month").try_cast("date")).where(
        col("month") != open_month
    )
    upserted = updates.join(closed_months, "month", "left_anti")
    return upserted, union_by_name([upserted, closed_months])


def review_history_refresh(
    spark: SparkSession,
    data_dir: str,
    open_month: date,
    history_dir: str | None = None,
    run: int = 1,
    dry_run: bool = False,
) -> DataFrame:
    """Refresh the review history for one open month, and return its headline columns."""
    history = refresh_review(
        Tables(spark, data_dir), Store(spark, history_dir), open_month, run, dry_run
    ).history
    return history.select("month", *HEADLINE_METRICS, "run", "alerts")


def _compute_review(tables: Tables, staging: Release, open_month: date) -> DataFrame:
    """Stage leads and orders, and return one wide row of all section metrics each for the open and previous months."""
    months = [add_months(open_month, -1), open_month]
    calendar = Calendar("month", DateRange.months(*months))
    leads = staging.write(
        "leads",
        first_orders.filter_review_leads(
            calendar.span.keep(tables.move_leads, "opp_created_ts")
        ),
    )
    orders = first_orders.get_first_non_cancelled_orders(
        calendar.span.keep(tables.move_orders, "created_ts"), tables.accounts
    )
    orders, lead_sources = stage_bucketed_pair(
        orders,
        first_orders.get_lead_sources(leads),
        "sr_id",
        f"{staging.folder}/orders",
    )

    def compute_funnel() -> DataFrame:
        by_channel = first_orders.first_order_funnel(
            leads, orders, calendar, lead_sources
        )
        by_channel = by_channel.withColumnRenamed("conversion_pct", "conversion")
        return _spread(by_channel, "channel", ["all", *CHANNEL_CONDITIONS]).drop(
            "order_share_pct"
        )

    def compute_tickets() -> DataFrame:
        by_stage = first_orders.same_month_tickets(
            orders, tables.support_tickets, calendar
        )
        return _spread(by_stage, "stage", list(TICKET_STAGES), shared=["orders_base"])

    def compute_service() -> DataFrame:
        service_levels = first_orders.arrival_and_durations(
            orders, tables.supervisor_actions, calendar
        )
        return service_levels.withColumnRenamed("orders", "base_orders")

    def compute_edits() -> DataFrame:
        return first_orders.first_order_edits(orders, calendar).withColumnRenamed(
            "orders", "total_orders"
        )

    sections = staging.write_all(
        {
            "funnel": compute_funnel,
            "tickets": compute_tickets,
            "service": compute_service,
            "edits": compute_edits,
        }
    )
    combined = union_by_name(
        [build_label_grid(tables.spark, month=months), *sections.values()]
    )
    agg_exprs = (
        expr(f"max({name}) AS {name}") for name in combined.columns if name != "month"
    )
    return combined.groupBy("month").agg(*agg_exprs).fillna(0, ["leads", "orders"])


def _spread(
    section: DataFrame,
    dimension: str,
    members: Sequence[str],
    shared: Sequence[str] = (),
) -> DataFrame:
    """Project each measure into one ``<measure>_<member>`` column per dimension member, with no suffix for ``all``."""
    measures = [
        name for name in section.columns if name not in ("month", dimension, *shared)
    ]
    pivot_exprs = (
        f"if({dimension} = '{member}', {name}, NULL) AS {name if member == 'all' else f'{name}_{member}'}"
        for member in members
        for name in measures
    )
    return section.selectExpr("month", *shared, *pivot_exprs)
