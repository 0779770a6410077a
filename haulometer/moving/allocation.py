"""Vendor allocation metrics for moves: success rate, turnaround time and post-allocation issues."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.measures import count_where, percent_where
from haulometer.moving.rules import (
    ALLOCATED,
    COMPLETED,
    DEALLOCATED,
    FLAGGED_NOT_NANO,
    INTRA_CITY,
    NANO_NAME,
    NON_TEST_USER,
)
from haulometer.operators.grouping import with_totals
from haulometer.operators.percentiles import histogram, percentiles_from_histogram
from haulometer.operators.periods import MONTHLY, PeriodSpec

BUCKET_EXPR = "if(order_bucket IN ('SPOT', 'SCHEDULED'), order_bucket, NULL)"

# Vendor supply rates and order outcome rates, each mapping an output column to its SQL condition.
SUPPLY_RATES = {
    "allocation_pct": ALLOCATED,
    "deallocation_pct": DEALLOCATED,
    "no_vendor_pct": "no_vendor_before_slot = 1",
    "over_two_deallocations_pct": "deallocation_count > 2",
}
OUTCOME_RATES = {
    "completion_pct": COMPLETED,
    "cac_pct": "cancellation_type = 'CAC'",
    "pac_pct": "cancellation_type = 'PAC'",
    "poac_pct": "cancellation_type = 'PoAC'",
    "reschedule_pct": "rescheduled_ts IS NOT NULL",
}
SUPERVISOR_CHANGED = "is_supervisor_changed = 1"

_CORE_ORDER_FILTER = all_of(FLAGGED_NOT_NANO, NON_TEST_USER)


def allocation_quality(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute allocation counts and rates for spot, scheduled and all moves, by scheduled start period.

    Supply rates cover every order. Outcome rates and the channel split exclude Nano and test orders.
    """
    is_auto_allocated = all_of(
        _CORE_ORDER_FILTER, "allocation_channel IN ('Engine', 'Open Pool')"
    )
    return (
        with_totals(_with_bucket(orders, cut), bucket="all")
        .groupBy(cut.key, "bucket")
        .agg(
            *alias_columns(
                orders="count(*)",
                allocated=count_where(ALLOCATED),
                over_two_deallocations=count_where(
                    SUPPLY_RATES["over_two_deallocations_pct"]
                ),
            ),
            *(
                percent_where(condition, digits=2).alias(name)
                for name, condition in SUPPLY_RATES.items()
            ),
            *(
                percent_where(condition, _CORE_ORDER_FILTER, 2).alias(name)
                for name, condition in OUTCOME_RATES.items()
            ),
            percent_where("allocation_channel = 'Engine'", is_auto_allocated, 2).alias(
                "engine_pct"
            ),
            percent_where(
                "allocation_channel = 'Open Pool'", is_auto_allocated, 2
            ).alias("open_pool_pct"),
        )
    )


def allocation_times(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute allocation time, dry run and address deviation percentiles, and supervisor change rates, per bucket.

    Times are in minutes. ``p80_allocation_near`` covers moves booked at most two days ahead.
    """
    keys = [cut.key, "bucket"]
    moves = _with_bucket(orders, cut)
    is_completed_core = all_of(_CORE_ORDER_FILTER, COMPLETED)
    metrics = moves.selectExpr(
        *keys,
        f"if({ALLOCATED}, allocation_tat_minutes, NULL) AS wait",
        f"if({ALLOCATED} AND datediff(shifting_ts, created_ts) <= 2, allocation_tat_minutes, NULL) AS near_wait",
        f"if({_CORE_ORDER_FILTER}, dry_run_distance_kms, NULL) AS dry_run",
        f"if({is_completed_core}, pickup_km_deviation, NULL) AS pickup_km",
        f"if({is_completed_core}, drop_km_deviation, NULL) AS drop_km",
    )
    specs = {
        "p80_allocation": ("wait", 0.8),
        "p80_allocation_near": ("near_wait", 0.8),
        "p75_dry_run": ("dry_run", 0.75),
        "p80_pickup_deviation": ("pickup_km", 0.8),
        "p80_drop_deviation": ("drop_km", 0.8),
    }
    percentiles = percentiles_from_histogram(
        with_totals(histogram(metrics, keys, specs), bucket="all"), keys, specs
    )
    is_eligible = all_of(COMPLETED, NON_TEST_USER, f"NOT {NANO_NAME}")
    change_rates = alias_columns(
        supervisor_changed_pct=percent_where(SUPERVISOR_CHANGED, is_eligible, 2),
        changed_post_trip_pct=percent_where(
            "is_supervisor_changed_post_trip = 1", is_eligible, 2
        ),
    )
    return percentiles.join(
        with_totals(moves, bucket="all").groupBy(*keys).agg(*change_rates),
        keys,
        "right",
    )


def _with_bucket(orders: DataFrame, cut: PeriodSpec) -> DataFrame:
    return cut.label(orders.where(INTRA_CITY), "shifting_ts").withColumn(
        "bucket", expr(BUCKET_EXPR)
    )
