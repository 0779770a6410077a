"""Catalog of monthly freight metrics, published with their numerators and denominators."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulometer.customers.accounts import filter_business_customers
from haulometer.customers.retention import get_active_months, compute_monthly_retention
from haulometer.freight.fulfilment import compute_business_fulfilment
from haulometer.freight.trips import compute_clubbed_orders_per_trip
from haulometer.functions.measures import ratio
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import Calendar, DateRange
from haulometer.operators.reshape import unpivot_variants
from haulometer.sessions.funnel import session_conversion
from haulometer.sources import sheets
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables

METRIC_TABLE = "freight_metrics"
ONLINE_BASIS = "excl_offline"
HEADLINE_METRICS = (
    "total_fulfilment_pct",
    "avg_orders_per_trip",
    "business_session_conversion",
    "m1_business_retention_pct",
)


class Metric(NamedTuple):
    """A metric defined as ``scale * numerator / denominator`` over a section's columns. Counts have no denominator."""

    section: str
    numerator: str
    denominator: str | None = None
    scale: int = 1


# Keyed by published metric ID.
METRICS = {
    "placed_orders_business": Metric("orders", "placed"),
    "completed_orders_business": Metric("orders", "completed"),
    "total_fulfilment_pct": Metric("orders", "completed", "placed", 100),
    "effective_fulfilment_pct": Metric("orders", "completed", "placed - cbdf", 100),
    "cbdf_pct": Metric("orders", "cbdf", "placed", 100),
    "cadf_pct": Metric("orders", "cadf", "placed", 100),
    "aov": Metric("orders", "revenue", "completed"),
    "avg_orders_per_trip": Metric("trips", "orders", "trips"),
    "business_session_conversion": Metric(
        "sessions", "ordering_sessions", "sessions", 100
    ),
    "m1_business_retention_pct": Metric("customers", "retained", "customers", 100),
    "nsm_txn_business_customers": Metric("customers", "customers"),
    "new_business_users": Metric("customers", "new_customers"),
}


def _orders(tables: Tables, cut: Calendar) -> DataFrame:
    online_orders = filter_business_customers(tables.freight_orders, tables.accounts)
    return compute_business_fulfilment(
        online_orders, sheets.offline_orders(tables.sheet_rows), cut
    )


def _trips(tables: Tables, cut: Calendar) -> DataFrame:
    return compute_clubbed_orders_per_trip(
        tables.freight_orders, tables.batch_links, cut
    )


def _sessions(tables: Tables, cut: Calendar) -> DataFrame:
    return session_conversion(
        filter_business_customers(tables.app_events, tables.accounts), cut
    )


def _customers(tables: Tables, cut: Calendar) -> DataFrame:
    # New and retained customer counts depend on other months, so read the full history and filter afterwards.
    active_months = filter_business_customers(
        get_active_months(tables.freight_orders), tables.accounts
    )
    return compute_monthly_retention(active_months).where(cut.span.holds("month"))


_SECTIONS: Mapping[str, Callable[[Tables, Calendar], DataFrame]] = {
    "orders": _orders,
    "trips": _trips,
    "sessions": _sessions,
    "customers": _customers,
}


def publish_freight_metrics(
    tables: Tables, store: Store, metric: str | None = None, month: date | None = None
) -> DataFrame:
    """Publish (month, basis, metric, numerator, denominator, value), optionally filtered by metric and month.

    Order metrics are reported both excluding and including offline orders. A filtered run is published to its own
    subdirectory so that it never overwrites the full catalog.
    """
    if metric is not None and metric not in METRICS:
        raise ValueError(
            f"{metric} is not registered; choose from {', '.join(METRICS)}"
        )
    selected_metrics = {metric: METRICS[metric]} if metric else METRICS
    calendar = Calendar("month", DateRange.months(month, month))

    def compute_section_metrics(section: str) -> DataFrame:
        wide_df = _SECTIONS[section](tables, calendar)
        wide_df = (
            wide_df
            if "basis" in wide_df.columns
            else wide_df.withColumn("basis", lit(ONLINE_BASIS))
        )
        variants = {
            name: {
                "numerator": f"double({spec.numerator})",
                "denominator": f"bigint({spec.denominator or 'NULL'})",
                "value": ratio(
                    f"{spec.scale} * {spec.numerator}", spec.denominator or "1", 2
                ),
            }
            for name, spec in selected_metrics.items()
            if spec.section == section
        }
        return unpivot_variants(wide_df, ["month", "basis"], "metric", variants)

    if metric or month:
        store = store.part(
            f"extracts/{metric or 'all'}/{f'{month:%Y-%m}' if month else 'all'}"
        )
    with store.release() as release:
        required_sections = dict.fromkeys(
            spec.section for spec in selected_metrics.values()
        )
        sections = release.write_all(
            {
                f"sections/{name}": partial(compute_section_metrics, name)
                for name in required_sections
            }
        )
        return release.write(METRIC_TABLE, union_by_name(list(sections.values())))


def freight_metric_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Publish the freight metrics and return ``metric``, or by default the four headline rates for online orders."""
    published_df = publish_freight_metrics(
        Tables(spark, data_dir), Store(spark, output_dir), metric, month
    )
    if metric:
        return published_df
    headline_df = published_df.where(col("metric").isin(*HEADLINE_METRICS)).where(
        f"basis = '{ONLINE_BASIS}' AND denominator > 0"
    )
    return headline_df.selectExpr(
        "month", "metric", "bigint(numerator) AS numerator", "denominator", "value"
    )
