"""Freight order cancellations: timing, reasons and rebookings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, floor, least, lit, when

from haulometer.freight.demand import shipment_grid_cell
from haulometer.freight.rules import (
    CANCELLED,
    COMPLETED,
    cancelled_at,
    cancelled_quickly,
    driver_found,
)
from haulometer.functions.expressions import first_match, alias_columns
from haulometer.functions.lists import array_any_match
from haulometer.functions.measures import percent, percent_where, total
from haulometer.functions.times import elapsed_seconds, local_day, seconds_between
from haulometer.operators.grouping import with_totals
from haulometer.operators.joins import lookup_join
from haulometer.operators.percentiles import histogram, percentiles_from_histogram
from haulometer.operators.periods import MONTHLY, PeriodSpec, DateRange
from haulometer.operators.reshape import unpivot_variants
from haulometer.operators.sequences import with_next

# Inclusive upper bounds, in hours, of the latency buckets from cancellation to rebooking.
LATENCY_HOURS = {"1h": 1, "6h": 6, "24h": 24, "48h": 48, "7d": 168}
MAX_SLOT_OFFSET_HOURS = 3

# Buckets for the minutes (``value``) from booking to cancellation.
TIME_TO_CANCEL_BANDS = {
    "upto_5": "value <= 5",
    "upto_15": "value > 5 AND value <= 15",
    "upto_30": "value > 15 AND value <= 30",
    "over_30": "value > 30",
}

# Keywords in a cancellation reason that identify the responsible party, in order of precedence.
DRIVER_KEYWORDS = ("driver",)
PLATFORM_KEYWORDS = ("too long",)
CUSTOMER_KEYWORDS = ("mistake", "cheaper", "not ready", "wrong weight")


def compute_cancellations_by_stage(
    orders: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Count cancellations by whether a driver had been found and by whole hours before or after the pickup slot.

    Quick cancellations are excluded from the counts but remain in the ``share_pct`` denominator, which is all orders.
    """
    timing = first_match(
        {
            "unknown": "called_off_at IS NULL OR pickup_slot_start IS NULL OR pickup_slot_end IS NULL",
            "before_slot": "called_off_at < pickup_slot_start",
            "after_slot": "called_off_at > pickup_slot_end",
        },
        "in_slot",
    )
    slot_offset_seconds = (
        when(
            expr("timing = 'before_slot'"),
            elapsed_seconds("called_off_at", "pickup_slot_start"),
        )
        .when(
            expr("timing = 'after_slot'"),
            elapsed_seconds("pickup_slot_end", "called_off_at"),
        )
        .otherwise(0)
    )
    counts = (
        period_spec.label(orders, "created_at", utc=True)
        .withColumn("called_off_at", cancelled_at())
        .withColumn("timing", timing)
        .groupBy(
            period_spec.key,
            _stage_excluding_quick_cancellations().alias("stage"),
            "timing",
            least(floor(slot_offset_seconds / 3600), lit(MAX_SLOT_OFFSET_HOURS))
            .cast("int")
            .alias("hours_off"),
        )
        .agg(*alias_columns(cancelled="count(*)"))
    )
    total_orders = F.sum("cancelled").over(Window.partitionBy(period_spec.key))
    return counts.withColumn("share_pct", percent("cancelled", total_orders)).where(
        "stage IS NOT NULL"
    )


def compute_cancellation_attribution(
    orders: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Count cancellations by responsible ``party`` and stage: before a driver was found, after, and ``all``.

    Driver-related reasons are attributed to the partner if a driver was found, and to the platform otherwise. Quick
    cancellations are excluded from the counts but remain in the ``placed_pct`` denominator, which is all orders.
    ``share_pct`` is computed within each stage.
    """

    def reason_contains_any(keywords: tuple[str, ...]) -> Column:
        return array_any_match(
            "cancellations",
            " OR ".join(
                f"contains(lower(it.reason), '{keyword}')" for keyword in keywords
            ),
        )

    party_conditions = {
        "partner": reason_contains_any(DRIVER_KEYWORDS) & driver_found(),
        "platform": reason_contains_any(DRIVER_KEYWORDS + PLATFORM_KEYWORDS),
        "customer": reason_contains_any(CUSTOMER_KEYWORDS),
    }
    counts = (
        period_spec.label(orders, "created_at", utc=True)
        .groupBy(
            period_spec.key,
            *alias_columns(
                stage=_stage_excluding_quick_cancellations(),
                party=first_match(party_conditions, "unknown"),
            ),
        )
        .agg(*alias_columns(orders="count(*)"))
        .withColumn("placed", F.sum("orders").over(Window.partitionBy(period_spec.key)))
    )
    return (
        with_totals(counts.where("stage IS NOT NULL"), stage="all")
        .groupBy(period_spec.key, "stage", "party")
        .agg(*alias_columns(cancelled="sum(orders)", placed="max(placed)"))
        .withColumn(
            "share_pct",
            percent(
                "cancelled",
                F.sum("cancelled").over(Window.partitionBy(period_spec.key, "stage")),
            ),
        )
        .withColumn("placed_pct", percent("cancelled", "placed"))
        .drop("placed")
    )


def compute_cancellation_profile(
    orders: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute cancelled order counts and time to cancel in minutes, overall and per recorded reason and source."""
    reason_expr = (
        "if(it.reason ILIKE 'other%', 'Text Box', coalesce(it.reason, 'Unknown'))"
    )
    source_expr = "coalesce(string(it.cancellation_source), 'Unknown')"
    dimensions = {
        "all": {"members": "array('all')"},
        "reason": {
            "members": f"array_distinct(transform(cancellations, it -> {reason_expr}))"
        },
        "source": {
            "members": f"array_distinct(transform(cancellations, it -> {source_expr}))"
        },
    }
    cancelled_orders = period_spec.label(
        orders.where(CANCELLED), "created_at", utc=True
    ).withColumn("minutes", seconds_between("created_at", "updated_at") / 60)
    keys = [period_spec.key, "dimension", "member"]
    unpivoted = unpivot_variants(
        cancelled_orders, [period_spec.key, "minutes"], "dimension", dimensions
    )
    unpivoted = unpivoted.withColumn("member", explode("members"))
    percentile_specs = {
        "p50_minutes": ("minutes", 0.5),
        "p90_minutes": ("minutes", 0.9),
    }
    duration_histogram = histogram(unpivoted, keys, percentile_specs).where(
        "value IS NOT NULL"
    )
    counts = duration_histogram.groupBy(*keys).agg(
        *alias_columns(
            orders="sum(weight)", mean_minutes="sum(value * weight) / sum(weight)"
        ),
        *(
            total("weight", condition).alias(bucket)
            for bucket, condition in TIME_TO_CANCEL_BANDS.items()
        ),
    )
    profile = counts.join(
        percentiles_from_histogram(duration_histogram, keys, percentile_specs),
        keys,
        "left",
    )
    return profile.select(
        *keys, "orders", "mean_minutes", *percentile_specs, *TIME_TO_CANCEL_BANDS
    )


def find_rebookings(orders: DataFrame) -> DataFrame:
    """Find each cancelled order's rebooking and flag whether the customer ordered again on the same day.

    The rebooking is the customer's next order in the same ``shipment_grid_cell``, with no time limit. ``latency`` is
    the bucketed time from cancellation to rebooking.
    """
    bookings = orders.select(
        "order_id",
        "customer_id",
        "state",
        "created_at",
        *alias_columns(
            day=local_day("created_at"),
            cell=shipment_grid_cell(),
            called_off_at=cancelled_at(),
        ),
    )
    sort_key = "struct(created_at, order_id)"
    bookings = bookings.withColumn(
        "customer_day", expr("if(customer_id IS NULL, NULL, struct(customer_id, day))")
    )
    latest_per_customer_day = bookings.groupBy("customer_day").agg(
        *alias_columns(
            last_placed=f"max({sort_key})",
            last_completed=f"max(if({COMPLETED}, {sort_key}, NULL))",
        )
    )
    flagged_bookings = lookup_join(
        bookings, latest_per_customer_day, "customer_day"
    ).withColumns(
        {
            "reordered_same_day": expr(f"(last_placed > {sort_key}) IS TRUE"),
            "completed_same_day": expr(f"(last_completed > {sort_key}) IS TRUE"),
        }
    )
    latency_seconds = elapsed_seconds("called_off_at", "next.created_at")
    latency_bucket = first_match(
        {
            "never": "rebooking_id IS NULL",
            "unknown": "called_off_at IS NULL",
            **{
                bucket: latency_seconds <= hours * 3600
                for bucket, hours in LATENCY_HOURS.items()
            },
        },
        "later",
    )
    return (
        with_next(
            flagged_bookings,
            ["customer_id", "cell"],
            ["created_at", "order_id"],
            ["created_at", "order_id"],
        )
        .where(CANCELLED)
        .withColumn("rebooking_id", expr("if(cell IS NOT NULL, next.order_id, NULL)"))
        .select(
            "order_id",
            "day",
            "reordered_same_day",
            "completed_same_day",
            "rebooking_id",
            latency_bucket.alias("latency"),
        )
    )


def compute_rebooking_rates(
    orders: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute same-day reorder rates for cancelled orders, and rebooking rates overall and within each latency bound.

    The bounds are cumulative. A rebooking with unknown latency counts in ``rebooked_pct`` only.
    """
    buckets = list(LATENCY_HOURS)
    cumulative_buckets = {
        bucket: ", ".join(map(repr, buckets[: index + 1]))
        for index, bucket in enumerate(buckets)
    }
    orders_since_start = DateRange(period_spec.span.first).keep(
        orders, "created_at", utc=True
    )
    return (
        period_spec.label(find_rebookings(orders_since_start), "day")
        .groupBy(period_spec.key)
        .agg(
            *alias_columns(
                cancelled="count(*)",
                reordered_same_day_pct=percent_where("reordered_same_day"),
                completed_same_day_pct=percent_where("completed_same_day"),
                rebooked_pct=percent_where("rebooking_id IS NOT NULL"),
            ),
            *(
                percent_where(f"latency IN ({in_list})").alias(f"within_{bucket}_pct")
                for bucket, in_list in cumulative_buckets.items()
            ),
        )
    )


def _stage_excluding_quick_cancellations() -> Column:
    """Return the stage for orders cancelled after their first minute or at an unknown time, and null otherwise."""
    is_eligible = expr(CANCELLED) & ~cancelled_quickly()
    return when(
        is_eligible, first_match({"after_driver": driver_found()}, "before_driver")
    )
