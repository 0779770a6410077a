"""Daily freight digest: refresh the history, then build the pacing and route tables from it."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulometer.freight import history, pacing, routes
from haulometer.freight.riders import refresh_riders, compute_trip_order_checksums
from haulometer.freight.rules import get_customer_orders
from haulometer.operators.reshape import empty_table
from haulometer.quality.inputs import FeedFreshnessObserver, StaleFeedError
from haulometer.settings import REPORT_DATE
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables

log = logging.getLogger(__name__)

HEADLINE_METRICS = ("orders", "net", "fulfilment", "aov")
HEADLINE_SCHEMA = "metric STRING, period STRING, value DOUBLE, prior DOUBLE, change DOUBLE, band STRING"


def publish_freight_digest(
    tables: Tables, store: Store, report_day: date
) -> dict[str, DataFrame]:
    """Refresh the history in ``store``, publish the day's digest under it, and return the digest's tables.

    Nothing is written unless the order feed has reached 23:00 on the report day. Freshness is measured during the
    change detection scan. Every step recomputes its output, so an interrupted run is safe to retry.
    """
    tables.verify("freight_orders", "accounts", "batch_links", "routes", "partners")
    observer = FeedFreshnessObserver(tables, ["freight_orders"])
    checksums = compute_trip_order_checksums(observer.tables)
    observer.require_fresh(report_day)

    history_tables = history.refresh_history(
        tables, store, report_day, checksums=checksums
    )
    daily_history = history_tables[history.HISTORY_TABLE]
    orders = get_customer_orders(tables)

    def build_route_totals() -> DataFrame:
        totals = routes.compute_route_totals(orders, tables.routes, report_day)
        orders_per_trip = history_tables["orders_per_trip"]
        utilisation = history_tables["utilisation"]
        return routes.with_trip_totals(
            totals, orders_per_trip, utilisation, tables.routes, report_day
        )

    with store.part(f"digest/report_day={report_day}").release() as release:
        digest = release.write_all(
            {
                "scorecard": lambda: pacing.pacing_scorecard(daily_history, report_day),
                "series": lambda: pacing.build_daily_series(daily_history, report_day),
                "missing_components": lambda: history.missing_components(
                    daily_history, report_day
                ),
                "route_weeks": lambda: routes.route_weekly_trend(
                    orders, tables.routes, report_day
                ),
                "route_totals": build_route_totals,
            }
        )
        totals = digest["route_totals"]
        digest |= release.write_all(
            {
                "routes": lambda: routes.build_route_scorecard(totals),
                "corridors": lambda: routes.compute_corridor_balance(totals),
            }
        )
    if missing := sorted(
        row.component for row in digest["missing_components"].collect()
    ):
        log.warning("The history of %s lacks %s", report_day, ", ".join(missing))
    return digest


def freight_daily_digest(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    report_day: date = REPORT_DATE,
    fail_if_stale: bool = False,
) -> DataFrame:
    """Publish the daily freight digest and return its four headline metrics.

    If the order feed is stale, return an empty DataFrame. With ``fail_if_stale``, raise ``StaleFeedError`` instead
    so that a scheduler can retry.
    """
    empty_df = empty_table(spark, HEADLINE_SCHEMA)
    try:
        digest = publish_freight_digest(
            Tables(spark, data_dir), Store(spark, history_dir), report_day
        )
    except StaleFeedError as error:
        if fail_if_stale:
            raise
        log.warning("No digest was written: %s", error)
        return empty_df
    return (
        digest["scorecard"]
        .where(col("metric").isin(*HEADLINE_METRICS))
        .select(*empty_df.columns)
    )


def freight_daily_history(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    report_day: date = REPORT_DATE,
) -> DataFrame:
    """Refresh all six feeds of the stored daily history through ``report_day``, and return the history."""
    tables = Tables(spark, data_dir)
    store = Store(spark, history_dir)
    return history.refresh_history(tables, store, report_day)[history.HISTORY_TABLE]


def stored_riders(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Refresh the history's table of completed trip orders, and return each order's trip and load."""
    trip_orders = refresh_riders(
        Tables(spark, data_dir),
        Store(spark, history_dir).part(history.TRIP_ORDERS_STORE),
    )
    return trip_orders.select(
        "order_id",
        "day",
        "route_id",
        "kg",
        "batch_id",
        "link_status",
        "linked_at",
        "capacity",
    )


def pacing_scorecard(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    report_day: date = REPORT_DATE,
) -> DataFrame:
    """Refresh the history and return all ten pacing metrics with their prior values, baselines and bands."""
    return pacing.pacing_scorecard(
        freight_daily_history(spark, data_dir, history_dir, report_day), report_day
    )
