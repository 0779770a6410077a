"""Reports by trip distance. All take ``get_requests_with_distance`` rows, so they can share one staged table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.measures import count_where, ratio
from haulometer.functions.times import epoch_seconds, truncate_to_month
from haulometer.heavy.demand import (
    ALLOCATED,
    CANCELLED,
    CLOSED,
    COMPLETED,
    finest_category,
    flag_duplicates,
    explode_categories,
)
from haulometer.operators.periods import MONTHLY, PeriodSpec

# Longer waits indicate advance bookings rather than time spent searching for a driver.
MAX_WAIT_SECONDS = 3600


def demand_distance(requests: DataFrame) -> DataFrame:
    """Return each closed request's distance along with its source columns."""
    return requests.where(CLOSED).select(
        "unique_id",
        *alias_columns(month=truncate_to_month("order_time"), completed=COMPLETED),
        "quotation_uuid",
        "fare_km",
        "quotation_km",
        "distance_km",
        "distance_bucket",
    )


def compute_fulfilment_rates(
    requests: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute allocation and fulfilment rates as fractions; ``effective_fulfilment`` excludes customer cancellations."""
    counts = (
        explode_categories(period_spec.label(requests.where(CLOSED), "order_time"))
        .groupBy(period_spec.key, "category", "distance_bucket")
        .agg(
            *alias_columns(
                placed="count(*)",
                allocated=count_where(ALLOCATED),
                completed=count_where(COMPLETED),
                customer_cancelled=count_where(
                    CANCELLED, "lower(cancel_attribution) = 'customer'"
                ),
            )
        )
    )
    return counts.withColumns(
        {
            "allocation": ratio("allocated", "placed", 4),
            "fulfilment": ratio("completed", "placed", 4),
            "effective_fulfilment": ratio(
                "completed", "placed - customer_cancelled", 4
            ),
        }
    )


def build_fulfilment_summary(
    requests: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Summarise allocation, fulfilment and unique-demand fulfilment rates as fractions.

    ``requests`` should extend one day past the reporting range, so that rebookings just after it are detected.
    """
    counts = (
        explode_categories(period_spec.label(flag_duplicates(requests), "order_time"))
        .groupBy(period_spec.key, "category", "distance_bucket")
        .agg(
            *alias_columns(
                placed="count(*)",
                allocated=count_where(ALLOCATED),
                unique_demand=count_where("NOT is_duplicate"),
                completed=count_where(COMPLETED),
            )
        )
    )
    return counts.withColumns(
        {
            "allocation": ratio("allocated", "placed", 4),
            "fulfilment": ratio("completed", "placed", 4),
            "unique_fulfilment": ratio("completed", "unique_demand", 4),
        }
    )


def unique_fulfilment(summary: DataFrame) -> DataFrame:
    """Select the unique-demand metrics from the output of ``build_fulfilment_summary``."""
    return summary.drop("placed", "allocated", "allocation", "fulfilment")


def revenue_by_distance(
    requests: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute order count, revenue and average order value for standard, completed, non-deleted orders."""
    billed_orders = requests.where(
        all_of(COMPLETED, "tier = 'Tier 1'", "order_type = 0", "deleted_at IS NULL")
    )
    return (
        period_spec.label(billed_orders, "order_time")
        .groupBy(period_spec.key, "distance_bucket")
        .agg(
            *alias_columns(
                orders="count(*)", revenue="CAST(sum(revenue) AS DECIMAL(28, 2))"
            )
        )
        .withColumn("aov", ratio("revenue", "orders"))
    )


def time_to_accept(requests: DataFrame, period_spec: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute percentiles of the wait for driver acceptance, measured in whole seconds.

    Waits over an hour are excluded. Each request is counted in exactly one category.
    """
    wait_times = (
        period_spec.label(requests.where("fo_trip_accepted_time > 0"), "order_time")
        .withColumn(
            "wait",
            (col("fo_trip_accepted_time") - floor(epoch_seconds("order_time"))).cast(
                "double"
            ),
        )
        .where(f"wait BETWEEN 0 AND {MAX_WAIT_SECONDS}")
    )
    return (
        wait_times.groupBy(
            period_spec.key,
            finest_category().alias("category"),
            "distance_bucket",
            "wait",
        )
        .agg(*alias_columns(requests="count(*)"))
        .groupBy(period_spec.key, "category", "distance_bucket")
        .agg(
            *alias_columns(
                orders="sum(requests)",
                marks="percentile(wait, array(0.5, 0.75, 0.9), requests)",
            )
        )
        .selectExpr(
            "* EXCEPT (marks)",
            "marks[0] AS p50_seconds",
            "marks[1] AS p75_seconds",
            "marks[2] AS p90_seconds",
        )
    )
