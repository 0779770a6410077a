"""Freight reports computed from a data directory. Staff and test accounts are excluded unless stated otherwise."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulometer.customers.accounts import filter_business_customers
from haulometer.freight import (
    cancellations,
    clubbing,
    demand,
    fleet,
    fulfilment,
    margin,
    pacing,
    risk,
    routes,
    service,
    trips,
)
from haulometer.freight.rules import get_customer_orders
from haulometer.operators.periods import (
    DAILY,
    MONTHLY,
    Calendar,
    PeriodSpec,
    add_months,
)
from haulometer.settings import REPORT_DATE
from haulometer.sources import sheets
from haulometer.sources.tables import Tables

# By default, score the report month and the two preceding months, and train on all earlier data.
RISK_CUTOFF = add_months(REPORT_DATE.replace(day=1), -2)


def daily_demand(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = DAILY
) -> DataFrame:
    """Report placed orders, completed orders and quoted revenue by booking day."""
    return demand.daily_demand(get_customer_orders(Tables(spark, data_dir)), cut)


def daily_revenue(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = DAILY
) -> DataFrame:
    """Report net and gross revenue by settlement day."""
    return demand.daily_revenue(get_customer_orders(Tables(spark, data_dir)), cut)


def unique_demand_chains(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = DAILY,
    keep_unrecorded: bool = False,
) -> DataFrame:
    """Report demand and fulfilment, deduplicating booking attempts for the same shipment.

    ``keep_unrecorded`` also counts cancelled orders that have no cancellation record.
    """
    return demand.unique_demand(
        get_customer_orders(Tables(spark, data_dir)), cut, keep_unrecorded
    )


def clustered_demand(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report fulfilment with orders deduplicated by customer, hour and locations."""
    return demand.compute_clustered_demand(
        get_customer_orders(Tables(spark, data_dir)), cut
    )


def freight_fulfilment(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report business customers' fulfilment, cancellations and order value, with and without offline orders."""
    tables = Tables(spark, data_dir)
    online_orders = filter_business_customers(tables.freight_orders, tables.accounts)
    return fulfilment.compute_business_fulfilment(
        online_orders, sheets.offline_orders(tables.sheet_rows), cut
    ).drop("revenue")


def fulfilment_variants(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = MONTHLY,
    by_route: bool = False,
) -> DataFrame:
    """Report three fulfilment rate variants for same-day and next-day orders, optionally per route."""
    tables = Tables(spark, data_dir)
    return fulfilment.compute_fulfilment_variants(
        get_customer_orders(tables),
        tables.routes,
        cut,
        ["route_id"] if by_route else [],
    )


def cancellation_stage(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report cancellations by order lifecycle stage, relative to driver assignment and the pickup slot."""
    return cancellations.compute_cancellations_by_stage(
        get_customer_orders(Tables(spark, data_dir)), cut
    )


def cancellation_attribution(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Attribute cancellations before and after driver assignment to the customer, partner or platform."""
    return cancellations.compute_cancellation_attribution(
        get_customer_orders(Tables(spark, data_dir)), cut
    )


def cancellation_profile(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report cancellation reasons, sources and time from booking to cancellation."""
    return cancellations.compute_cancellation_profile(
        get_customer_orders(Tables(spark, data_dir)), cut
    )


def rebooking_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon the customer rebooked after each cancelled order."""
    return cancellations.find_rebookings(
        get_customer_orders(Tables(spark, data_dir))
    ).drop("day")


def rebooking_rates(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report rebooking rates and time to rebook for cancelled orders."""
    return cancellations.compute_rebooking_rates(
        get_customer_orders(Tables(spark, data_dir)), cut
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order booked since ``cutoff``, training on earlier orders."""
    return risk.predict_cancellation_risk(
        get_customer_orders(Tables(spark, data_dir)), cutoff
    )


def truck_utilisation(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = DAILY
) -> DataFrame:
    """Report truck capacity utilisation per route."""
    tables = Tables(spark, data_dir)
    return trips.truck_utilisation(
        trips.get_trip_orders(get_customer_orders(tables), tables.batch_links), cut
    )


def orders_per_trip(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = DAILY
) -> DataFrame:
    """Report orders per trip by route, including single-order trips."""
    tables = Tables(spark, data_dir)
    return trips.orders_per_trip(
        trips.get_trip_orders(get_customer_orders(tables), tables.batch_links), cut
    )


def clubbed_orders_per_trip(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report orders per clubbed (multi-order) trip. Includes all accounts, since every order uses truck capacity."""
    tables = Tables(spark, data_dir)
    return trips.compute_clubbed_orders_per_trip(
        tables.freight_orders, tables.batch_links, cut
    )


def return_trip_share(
    spark: SparkSession,
    data_dir: str,
    cut: PeriodSpec = DAILY,
    two_way_only: bool = False,
) -> DataFrame:
    """Report the share of return trips; ``two_way_only`` filters to routes that run in both directions."""
    tables = Tables(spark, data_dir)
    orders = get_customer_orders(tables)
    if two_way_only:
        orders = orders.join(
            routes.filter_two_way_routes(tables.routes), "route_id", "left_semi"
        )
    return trips.return_trip_share(
        trips.get_trip_orders(orders, tables.batch_links),
        tables.routes,
        tables.partners,
        cut,
    )


def batch_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of trips by order count."""
    tables = Tables(spark, data_dir)
    return trips.compute_batch_size_distribution(
        get_customer_orders(tables), tables.batch_links
    )


def batch_delivery_mix(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the mix of next-day and same-day trips and compare clubbing between them."""
    tables = Tables(spark, data_dir)
    return trips.compute_batch_delivery_mix(
        get_customer_orders(tables), tables.batch_links, cut
    )


def corridor_clubbing(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report orders per trip and next-day trips for each route corridor."""
    tables = Tables(spark, data_dir)
    return trips.compute_corridor_clubbing(
        get_customer_orders(tables), tables.batch_links, tables.routes, cut
    )


def gross_margin(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report gross margin after trip costs, along with discounts and the share of revenue from reweighing."""
    tables = Tables(spark, data_dir)
    return margin.compute_gross_margin(
        get_customer_orders(tables),
        tables.batch_links,
        sheets.trip_log(tables.sheet_rows),
        cut,
    )


def clubbing_opportunity(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compare potential and actual order clubbing."""
    tables = Tables(spark, data_dir)
    return clubbing.compute_clubbing_opportunity(
        get_customer_orders(tables), tables.freight_orders, tables.batch_links, cut
    )


def batch_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether operations followed the planner's suggestion for each completed order."""
    return _load_batch_matches(Tables(spark, data_dir)).drop("created_at")


def batch_match_rates(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report full and partial match rates between trips and the planner's suggestions."""
    return clubbing.compute_match_rates(
        _load_batch_matches(Tables(spark, data_dir)), cut
    )


def clubbing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pools of orders connected by overlapping suggestions, and their trips. Includes all accounts."""
    tables = Tables(spark, data_dir)
    return clubbing.find_clubbing_pools(tables.freight_orders, tables.batch_links)


def allocation_clock(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the latency of the first and final vehicle allocations."""
    return service.compute_allocation_latency(
        get_customer_orders(Tables(spark, data_dir)), cut
    )


def pickup_drop_sla(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report pickup and drop SLA compliance based on the trip log."""
    tables = Tables(spark, data_dir)
    return service.compute_pickup_drop_sla(
        get_customer_orders(tables), sheets.trip_log(tables.sheet_rows), cut
    )


def batching_sla_breaches(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compare pickup and drop SLA breach rates between clubbed and single-order trips."""
    tables = Tables(spark, data_dir)
    trip_log = sheets.trip_log(tables.sheet_rows)
    return service.compute_batching_sla_breaches(
        get_customer_orders(tables), tables.batch_links, trip_log, cut
    )


def perfect_orders(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report perfect order metrics: on-time pickup, on-time delivery, accurate weight and no damage."""
    tables = Tables(spark, data_dir)
    trip_log = sheets.trip_log(tables.sheet_rows)
    return service.compute_perfect_order_metrics(
        get_customer_orders(tables), trip_log, tables.freight_claims, cut
    )


def owner_service_levels(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report on-time pickup, on-time drop and damage liability rates per truck owner."""
    tables = Tables(spark, data_dir)
    trip_log = sheets.trip_log(tables.sheet_rows)
    return service.compute_owner_service_levels(
        get_customer_orders(tables),
        tables.partners,
        trip_log,
        tables.freight_claims,
        cut,
    )


def clubbing_efficiency(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report orders per trip and utilisation where clubbing was possible, and eligible trips left unclubbed."""
    tables = Tables(spark, data_dir)
    orders = get_customer_orders(tables)
    return fleet.compute_clubbing_efficiency(
        orders, fleet.get_fleet_trip_orders(orders, tables.batch_links), cut
    )


def fleet_activity(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report active vehicles, trips per vehicle, and owner earnings per trip and per vehicle."""
    tables = Tables(spark, data_dir)
    trip_orders = fleet.get_fleet_trip_orders(
        get_customer_orders(tables), tables.batch_links
    )
    return fleet.compute_fleet_activity(
        trip_orders, sheets.trip_log(tables.sheet_rows), cut
    )


def owner_batch_completion(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report the completion rate of accepted batches per truck owner."""
    tables = Tables(spark, data_dir)
    return fleet.compute_owner_batch_completion(
        get_customer_orders(tables), tables.batch_links, tables.partners, cut
    )


def reallocation_rate(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report how often orders are reallocated to another vehicle, per pickup city and for the network."""
    tables = Tables(spark, data_dir)
    return fleet.compute_reallocation_rate(
        get_customer_orders(tables), tables.routes, cut
    )


def weight_profile(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Report shipment weights and under- and over-declaration rates per city."""
    tables = Tables(spark, data_dir)
    return service.compute_weight_profile(
        get_customer_orders(tables), tables.routes, cut
    )


def route_scorecard(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Report the ten busiest routes of the last seven days, a rollup of the remaining routes, and the total."""
    tables = Tables(spark, data_dir)
    return routes.build_route_scorecard(
        routes.compute_route_totals(
            get_customer_orders(tables), tables.routes, report_day
        )
    )


def corridor_balance(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Report the directional traffic balance of the busiest corridors over the last seven days."""
    tables = Tables(spark, data_dir)
    corridors = routes.compute_corridor_balance(
        routes.compute_route_totals(
            get_customer_orders(tables), tables.routes, report_day
        )
    )
    return corridors.drop("net", "gross", "fulfilment_pct")


def route_weekly_trend(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Report 13 weeks of orders and fulfilment for the 12 busiest routes."""
    tables = Tables(spark, data_dir)
    return routes.route_weekly_trend(
        get_customer_orders(tables), tables.routes, report_day
    )


def route_volume_tiers(
    spark: SparkSession, data_dir: str, cut: PeriodSpec = MONTHLY
) -> DataFrame:
    """Group routes into volume tiers to compare their service levels."""
    tables = Tables(spark, data_dir)
    return routes.compute_route_volume_tiers(
        get_customer_orders(tables), tables.routes, cut
    )


def pacing_baselines(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Compare period-to-date bookings, fulfilment and order value with their three- and six-month baselines."""
    demand_history = daily_demand(
        spark, data_dir, Calendar("day", pacing.get_pacing_date_range(report_day))
    )
    metrics = {
        "placed": pacing.PacingMetric("placed"),
        **{name: pacing.METRICS[name] for name in ("fulfilment", "aov")},
    }
    return pacing.pacing_scorecard(demand_history, report_day, metrics).select(
        "metric",
        "period",
        "value",
        "short_baseline",
        "long_baseline",
        "short_windows",
        "long_windows",
    )


def _load_batch_matches(tables: Tables) -> DataFrame:
    return clubbing.classify_batch_matches(
        get_customer_orders(tables), tables.freight_orders, tables.batch_links
    )
