"""Fare metrics: booking surge, post-start fare changes, average order value and coupon usage."""

from pyspark.sql import DataFrame

from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.measures import (
    count_where,
    percent,
    ratio,
    percent_where,
    total,
)
from haulometer.moving.rules import (
    COMPLETED,
    FULL_SERVICE,
    INTRA_CITY,
    NANO_NAME,
    NON_TEST_USER,
    SURGE_DOWN,
    SURGE_UP,
    SURGED,
)
from haulometer.operators.percentiles import percentiles
from haulometer.operators.periods import MONTHLY, PeriodSpec


def fare_movement(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute surge and fare changes by booking time, and order value and coupon usage by last update time.

    Fare change rates use ``started`` orders as the denominator. ``surged`` is the numerator of the surge rate,
    and ``valued`` is the denominator of the average order value.
    """
    moves = orders.where(INTRA_CITY)
    booking_metrics = _fare_changes(cut.label(moves, "created_ts"), cut.key)
    settlement_metrics = _order_values(cut.label(moves, "updated_ts"), cut.key)
    return booking_metrics.join(settlement_metrics, cut.key, "full").fillna(
        {"orders": 0}
    )


def _fare_changes(orders: DataFrame, period_col: str) -> DataFrame:
    started_count = count_where("shifting_started_ts IS NOT NULL")
    rates = orders.groupBy(period_col).agg(
        *alias_columns(
            orders="count(*)",
            surged=count_where(SURGED),
            started=started_count,
            surge_pct=percent_where(SURGED, digits=2),
            surge_up_pct=percent_where(SURGE_UP, digits=2),
            surge_down_pct=percent_where(SURGE_DOWN, digits=2),
            increased_pct=percent(count_where("fare_delta > 0"), started_count, 2),
            decreased_pct=percent(count_where("fare_delta < 0"), started_count, 2),
            changed_pct=percent(count_where("fare_delta != 0"), started_count, 2),
            edited_changed_pct=percent_where(
                "fare_delta != 0", "is_edited_post_start = 1", 2
            ),
        )
    )
    deltas = orders.where("fare_delta != 0").selectExpr(
        period_col,
        "if(fare_delta > 0, fare_delta, NULL) AS rise",
        "if(fare_delta < 0, -fare_delta, NULL) AS fall",
    )
    medians = percentiles(
        deltas,
        [period_col],
        {"median_increase": ("rise", 0.5), "median_decrease": ("fall", 0.5)},
        0,
    )
    return rates.join(medians, period_col, "left")


def _order_values(orders: DataFrame, period_col: str) -> DataFrame:
    aov_condition = all_of(COMPLETED, NON_TEST_USER, FULL_SERVICE)
    return orders.groupBy(period_col).agg(
        *alias_columns(
            valued=count_where(aov_condition),
            aov=ratio(
                total("total_order_fare", aov_condition), count_where(aov_condition), 0
            ),
            coupon_pct=percent_where(
                "discount_coupon != ''", all_of(COMPLETED, f"NOT {NANO_NAME}"), 2
            ),
        )
    )
