"""Move outcome metrics: completion, ratings, weekend demand and cancellations after the trip started."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.measures import count_where, percent, percent_where, total
from haulometer.moving.rules import (
    COMPLETED,
    DETRACTOR,
    FULL_SERVICE,
    HAS_VENDOR,
    INTRA_CITY,
    NANO_SUBSTRING,
    PROMOTER,
    RATED,
)
from haulometer.operators.periods import MONTHLY, PeriodSpec

_WEEKEND = "weekday(shifting_ts) >= 5"
_CUSTOMER_CANCELLED_AFTER_START = "order_status = 'cancelled' AND cancelled_by = 'Customer' AND trip_started_ts IS NOT NULL"


def move_outcomes(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute outcome rates for full-service moves, by scheduled start.

    The weekend share covers all shifting types; the other rates cover only ``intra_city_orders``. The completion
    score uses orders with a vendor as its denominator and can exceed 100. NPS is 0 when there are no ratings.
    """
    is_completed = all_of(INTRA_CITY, COMPLETED)
    net_promoters = count_where(is_completed, PROMOTER) - count_where(
        is_completed, DETRACTOR
    )
    return (
        cut.label(orders.where(FULL_SERVICE), "shifting_ts")
        .groupBy(cut.key)
        .agg(
            *alias_columns(
                intra_city_orders=count_where(INTRA_CITY),
                weekend_pct=percent_where(
                    _WEEKEND, all_of(HAS_VENDOR, "crn ILIKE 'MOV%'"), 2
                ),
                completion_score_pct=percent(
                    count_where(is_completed), count_where(INTRA_CITY, HAS_VENDOR), 2
                ),
                nps=coalesce(
                    percent(net_promoters, count_where(is_completed, RATED), 2),
                    lit(0.0),
                ),
                detractor_pct=percent_where(DETRACTOR, is_completed, 2),
                post_start_cancel_pct=percent_where(
                    _CUSTOMER_CANCELLED_AFTER_START,
                    all_of(INTRA_CITY, f"NOT {NANO_SUBSTRING}"),
                    2,
                ),
            )
        )
    )


def city_outcomes(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Aggregate total, completed and cancelled orders and completed revenue by pickup city and booking period."""
    return (
        cut.label(
            orders.where(all_of(INTRA_CITY, "pickup_city_name IS NOT NULL")),
            "created_ts",
        )
        .groupBy(cut.key, col("pickup_city_name").alias("city"))
        .agg(
            *alias_columns(
                total_orders="count(*)",
                completed=count_where(COMPLETED),
                cancelled=count_where("order_status = 'cancelled'"),
                completion_pct=percent_where(COMPLETED),
                revenue=total("total_order_fare", COMPLETED),
            )
        )
    )
