"""Heavy-vehicle supply metrics: active partners, supply-demand balance and partner engagement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.measures import ratio, percent_where
from haulometer.heavy.demand import CLOSED, COMPLETED, REPORTED_VEHICLE
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import (
    ALL_TIME,
    MONTHLY,
    Calendar,
    PeriodSpec,
    DateRange,
)

# A day counts as a working day when the partner's login hours in a single region exceed this threshold.
MIN_WORKING_HOURS = 0.5

# Minimum number of working days in a month for a partner to count as regular.
MIN_REGULAR_DAYS = 20


def get_working_days(
    partners: DataFrame, date_range: DateRange = ALL_TIME
) -> DataFrame:
    """Return the tier-1 (partner_id, day, geo_region_id) rows whose total login ``hours`` exceed ``MIN_WORKING_HOURS``."""
    logins = partners.select("partner_id", inline("login_days")).where(
        all_of(
            "tier = 'Tier 1'",
            REPORTED_VEHICLE,
            "geo_region_id IS NOT NULL",
            date_range.holds("day"),
        )
    )
    # The epsilon stops sums equal to the threshold, such as 0.1 + 0.2 + 0.2, from exceeding it through floating-point error.
    return (
        logins.groupBy("partner_id", "day", "geo_region_id")
        .agg(*alias_columns(hours="sum(business_login_hours)"))
        .where(col("hours") > MIN_WORKING_HOURS + 1e-12)
    )


def active_partners(
    partners: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Count the partners with at least one working day in each period."""
    working_days = period_spec.label(
        get_working_days(partners, period_spec.span), "day"
    )
    return working_days.groupBy(period_spec.key).agg(
        *alias_columns(active_partners="count(DISTINCT partner_id)")
    )


def supply_balance(
    requests: DataFrame, partners: DataFrame, date_range: DateRange = ALL_TIME
) -> DataFrame:
    """Compare closed requests with active partners per day and region, regardless of who served each request."""
    demand = Calendar("day", date_range).label(
        requests.where(all_of(CLOSED, "geo_region_id IS NOT NULL")), "order_time"
    )
    demand = demand.selectExpr("day", "geo_region_id", f"{COMPLETED} AS is_completed")
    return (
        union_by_name([demand, get_working_days(partners, date_range)])
        .groupBy("day", "geo_region_id")
        .agg(
            *alias_columns(
                demand="count(is_completed)",
                completed="count_if(is_completed)",
                active_partners="count(hours)",
            )
        )
        .withColumn("partners_per_demand", ratio("active_partners", "demand"))
        .withColumn("orders_per_partner", ratio("completed", "active_partners"))
    )


def partner_engagement(
    partners: DataFrame, date_range: DateRange = ALL_TIME
) -> DataFrame:
    """Compute monthly engagement: active partners' working days, the share of regular partners and hours per working day."""
    return (
        MONTHLY.label(get_working_days(partners, date_range), "day")
        .groupBy("month", "partner_id")
        .agg(
            *alias_columns(
                days="bit_count(bit_or(shiftleft(1L, day(day))))", hours="sum(hours)"
            )
        )
        .groupBy("month")
        .agg(
            *alias_columns(
                active_partners="count(*)",
                working_days="sum(days)",
                p50_days="percentile(days, 0.5)",
                p90_days="percentile(days, 0.9)",
                regular_pct=percent_where(f"days >= {MIN_REGULAR_DAYS}"),
                hours_per_day=ratio("sum(hours)", "sum(days)"),
            )
        )
    )
