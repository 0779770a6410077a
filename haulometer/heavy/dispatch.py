"""Dispatch metrics: the partner funnel, unserved demand, and cancellations before and after allocation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from haulometer.functions.expressions import all_of, first_match, alias_columns
from haulometer.functions.measures import count_where, percent, percent_where, total
from haulometer.functions.times import epoch_seconds
from haulometer.heavy.demand import (
    ALLOCATED,
    CANCELLED,
    CLOSED,
    COMPLETED,
    explode_categories,
)
from haulometer.operators.percentiles import percentiles
from haulometer.operators.periods import MONTHLY, PeriodSpec

BOOKING_TYPES = {
    "scheduled": "NOT so_is_express_booking",
    "tray": "so_is_express_booking AND so_driver_assignment_type = 4",
    "express": "so_is_express_booking AND so_driver_assignment_type != 4",
}
RESPONSIBLE_PARTY_BY_METRIC = {
    "cac_pct": "customer",
    "pac_pct": "partner",
    "poac_pct": "platform",
}


def compute_unserved_demand(
    requests: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Count unallocated closed requests as ``stock_outs`` (no driver available) or ``missed`` (offered but not accepted)."""
    is_unserved = f"NOT {ALLOCATED}"
    batch_count_col = "dispatch.num_batches_created"
    return (
        period_spec.label(requests.where(CLOSED), "order_time")
        .groupBy(
            period_spec.key, first_match(BOOKING_TYPES, "spot").alias("booking_type")
        )
        .agg(
            *alias_columns(
                demand="count(*)",
                stock_outs=count_where(is_unserved, f"{batch_count_col} = 0"),
                missed=count_where(is_unserved, f"{batch_count_col} > 0"),
                unknown=count_where(
                    is_unserved, f"({batch_count_col} >= 0) IS NOT TRUE"
                ),
            )
        )
        .withColumns(
            {
                "stock_out_pct": percent("stock_outs", "demand"),
                "missed_pct": percent("missed", "demand"),
            }
        )
    )


def compute_cancellation_rates(
    requests: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute the percentage of closed requests cancelled before (``cbdf``) and after (``cadf``) allocation, per category.

    Post-allocation cancellations are also split by responsible party; some are unattributed.
    """
    cancelled_after_allocation = all_of(CANCELLED, ALLOCATED)
    attribution_rates = {
        name: percent_where(
            all_of(cancelled_after_allocation, f"lower(cancel_attribution) = '{party}'")
        )
        for name, party in RESPONSIBLE_PARTY_BY_METRIC.items()
    }
    return (
        explode_categories(period_spec.label(requests.where(CLOSED), "order_time"))
        .groupBy(period_spec.key, "category")
        .agg(
            *alias_columns(
                placed="count(*)",
                cbdf_pct=percent_where(all_of(CANCELLED, f"NOT {ALLOCATED}")),
                cadf_pct=percent_where(cancelled_after_allocation),
            ),
            *alias_columns(**attribution_rates),
        )
    )


def compute_dispatch_profile(
    requests: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute partner funnel counts, fulfilment, acceptance and median acceptance-to-arrival minutes by hour of day."""
    group_keys = [period_spec.key, "hour"]
    closed_requests = period_spec.label(
        requests.where(CLOSED), "order_time"
    ).withColumn("hour", hour("order_time"))
    accepted = total("dispatch.accepted")
    counts = closed_requests.groupBy(*group_keys).agg(
        *alias_columns(
            demand="count(*)",
            fetched=total("dispatch.fetched"),
            ranked=total("dispatch.ranked"),
            notified=total("dispatch.notified"),
            fulfilment_pct=percent_where(COMPLETED),
            acceptance_pct=percent(accepted, accepted + total("dispatch.rejected")),
        )
    )
    arrival_minutes = (epoch_seconds("arrived_at") - col("fo_trip_accepted_time")).cast(
        "double"
    ) / 60
    arrivals = closed_requests.withColumn("minutes", arrival_minutes).where(
        "fo_trip_accepted_time > 0 AND minutes >= 0"
    )
    return counts.join(
        percentiles(arrivals, group_keys, {"p50_arrival_minutes": ("minutes", 0.5)}),
        group_keys,
        "left",
    )
