"""Monthly freight product review: business demand, marketplace and supply metrics in one long-format table."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, expr, lag, lit, struct, when

from haulometer.customers import retention, suppliers
from haulometer.customers.accounts import filter_business_customers, with_account_flags
from haulometer.digest.layout import NETWORK
from haulometer.freight import fleet, service
from haulometer.freight.rules import COMPLETED
from haulometer.functions.measures import ratio
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import ONE_DAY, Calendar, DateRange
from haulometer.operators.reshape import empty_table, to_long, unpivot_variants
from haulometer.quality.audit import check_percentages
from haulometer.session import run_concurrently
from haulometer.sessions import funnel
from haulometer.sessions.events import (
    BOOKING_CLICK,
    LIST_SHOWN,
    QUOTE_SHOWN,
    may_contain_freight,
)
from haulometer.sources import sheets
from haulometer.sources.schemas import SCHEMAS
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from haulometer.sources.workspace import stage

log = logging.getLogger(__name__)

_INPUT_TABLES = (
    "freight_orders",
    "accounts",
    "app_events",
    "batch_links",
    "partners",
    "routes",
    "sheet_rows",
    "freight_claims",
)
_ORDER_COLUMNS = (
    *("order_id", "external_id", "customer_id", "route_id", "state", "created_at"),
    *(
        "pickup_slot_start",
        "pickup_slot_end",
        "estimated_delivery_ts",
        "loads",
        "assignments",
    ),
)
_EVENT_COLUMNS = (
    "customer_id",
    "app_session_id",
    "event_name",
    "event_timestamp",
    "variable_attr",
)


def publish_freight_review(
    tables: Tables, store: Store, months: DateRange
) -> dict[str, DataFrame]:
    """Publish the review for ``months``, replacing the previous release, and return its tables.

    The tables are ``review`` (section, month, metric, value, change), ``demand`` (with numerators and denominators),
    ``owner_service_levels`` and ``out_of_range`` (invalid percentages). First orders and inactivity periods require
    the full history. The other sections read only the requested months, plus the adjacent months needed for
    month-over-month changes and retention.
    """
    tables.verify(*_INPUT_TABLES)
    extended_months = DateRange.months(
        months.first and months.first - ONE_DAY, months.last and months.last + ONE_DAY
    )
    staged = _stage_inputs(tables, extended_months)
    calendar = Calendar("month", extended_months)
    claims = tables.freight_claims
    orders = staged["orders"].where("is_external")
    trip_orders = staged["riders"]
    trip_log = staged["trip_log"]

    def build_network_reallocations() -> DataFrame:
        return (
            fleet.compute_reallocation_rate(orders, tables.routes, calendar)
            .where(col("city") == NETWORK)
            .drop("city")
        )

    def build_owner_supply() -> DataFrame:
        return suppliers.compute_owner_supply(
            extended_months.keep(staged["orders"], "created_at", utc=True),
            tables.partners,
        )

    def build_section(name: str, report: DataFrame) -> DataFrame:
        return months.keep(
            _with_month_over_month_change(to_long(report, ["month"])), "month"
        ).withColumn("section", lit(name))

    demand = business_demand(orders.where("is_business"), staged["events"], calendar)
    section_builders = {
        "demand": lambda: months.keep(_with_month_over_month_change(demand), "month"),
        "parts/perfect_orders": lambda: build_section(
            "marketplace",
            service.compute_perfect_order_metrics(orders, trip_log, claims, calendar),
        ),
        "parts/clubbing": lambda: build_section(
            "marketplace",
            fleet.compute_clubbing_efficiency(orders, trip_orders, calendar),
        ),
        "parts/reallocations": lambda: build_section(
            "marketplace", build_network_reallocations()
        ),
        "parts/owners": lambda: build_section("supply", build_owner_supply()),
        "parts/fleet": lambda: build_section(
            "supply", fleet.compute_fleet_activity(trip_orders, trip_log, calendar)
        ),
    }
    owner_service_levels = service.compute_owner_service_levels(
        orders, tables.partners, trip_log, claims, Calendar("month", months)
    )
    with store.release() as release:
        outputs = release.write_all(
            {**section_builders, "owner_service_levels": lambda: owner_service_levels}
        )
        review = union_by_name([outputs[name] for name in section_builders]).fillna(
            {"section": "demand"}
        )
        review = release.write(
            "review", review.select("section", "month", "metric", "value", "change")
        )
        violations = release.write(
            "out_of_range",
            check_percentages(review, ["section", "month"]).where("NOT ok"),
        )
    if violation_count := violations.count():
        log.warning(
            "%d published percentages lie outside 0 to 100; see %s/out_of_range",
            violation_count,
            release.folder,
        )
    return {
        "review": review,
        "out_of_range": violations,
        **{name: outputs[name] for name in ("demand", "owner_service_levels")},
    }


def freight_product_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Publish the monthly freight product review, and return its business demand section."""
    months = DateRange.months(first_month, last_month)
    return publish_freight_review(
        Tables(spark, data_dir), Store(spark, output_dir), months
    )["demand"]


def _stage_inputs(tables: Tables, months: DateRange) -> dict[str, DataFrame]:
    """Stage the column-pruned tables shared by the sections, each from a single scan of its source."""
    orders = tables.freight_orders
    accounts = tables.accounts
    orders = orders.where(
        f"{COMPLETED} OR {months.finds(orders, 'created_at', utc=True)}"
    ).select(*_ORDER_COLUMNS)
    events = DateRange(last=months.last).keep(
        tables.app_events, "event_timestamp", utc=True
    )
    events = events.where(
        expr(f"{QUOTE_SHOWN} OR {BOOKING_CLICK}")
        | expr(LIST_SHOWN) & may_contain_freight()
    )
    sources = {
        "orders": with_account_flags(orders, accounts),
        "events": filter_business_customers(events.select(*_EVENT_COLUMNS), accounts),
        "trip_log": sheets.trip_log(tables.sheet_rows),
    }
    staged = run_concurrently(
        tables.spark, {name: partial(stage, df, name) for name, df in sources.items()}
    )
    trip_orders = fleet.get_fleet_trip_orders(
        staged["orders"].where("is_external"), tables.batch_links
    )
    return staged | {"riders": stage(trip_orders, "riders")}


def business_demand(
    orders: DataFrame, events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute funnel, first-order, repeat share and reactivation metrics for months with orders.

    ``orders`` and ``events`` must already be filtered to business customers.
    """
    # The inputs contain only external customers, so there are no accounts left to exclude.
    accounts = empty_table(orders.sparkSession, SCHEMAS["accounts"])
    funnel_counts = funnel.count_sessions_per_step(events, calendar)
    new_customer_sessions = funnel.sessions_before_first_order(
        events, orders, accounts, calendar
    )
    ratio_dfs = [
        _unpivot_ratios(
            funnel_counts,
            view_to_quote=("quoted", "viewed"),
            quote_to_book=("clicked", "quoted"),
        ),
        _unpivot_ratios(
            new_customer_sessions, sessions_before_order=("sessions", "customers")
        ),
        _unpivot_ratios(
            retention.count_repeat_customers(orders),
            repeat_share=("repeat_customers", "customers"),
        ),
        _unpivot_ratios(
            retention.compute_reactivation_rate(orders, accounts),
            reactivation=("reactivated", "idle"),
        ),
    ]
    return (
        union_by_name(ratio_dfs)
        .withColumn(
            "has_orders",
            expr("bool_or(metric = 'repeat_share') OVER (PARTITION BY month)"),
        )
        .where("has_orders AND denominator > 0")
        .select(
            "month",
            "metric",
            "numerator",
            "denominator",
            ratio("numerator", "denominator").alias("value"),
        )
    )


def _unpivot_ratios(report: DataFrame, **metrics: tuple[str, str]) -> DataFrame:
    variants = {
        name: {"numerator": numerator, "denominator": denominator}
        for name, (numerator, denominator) in metrics.items()
    }
    return unpivot_variants(report, ["month"], "metric", variants)


def _with_month_over_month_change(values: DataFrame) -> DataFrame:
    """Add ``change``, each metric's difference from the previous calendar month (null if that month has no row)."""
    previous = lag(struct("month", "value")).over(
        Window.partitionBy("metric").orderBy("month")
    )
    return values.withColumn(
        "change",
        when(previous.month == add_months("month", -1), col("value") - previous.value),
    )
