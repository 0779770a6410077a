"""Route-level experiments on freight customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, expr, lit

from haulometer.freight.rules import CANCELLED, COMPLETED
from haulometer.functions.expressions import first_match, alias_columns
from haulometer.functions.measures import count_where, percent, ratio
from haulometer.functions.times import local_day
from haulometer.sessions.events import (
    VARIANT_ALIASES,
    BOOKING_CLICK,
    LIST_SHOWN,
    QUOTE_SHOWN,
)


def compute_experiment_arm_metrics(
    orders: DataFrame, routes: DataFrame, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute order counts, orders per user and outcome rates by arm for external customers on experiment routes.

    An order is attributed to its customer's assigned arm (test takes precedence over control) only if, as of the order
    date, the experiment was live on its route and the customer had been exposed. All other orders are ``outside``.
    """
    # Pre-aggregate to one row per customer, experiment and day to avoid skew in the customer joins.
    daily_orders = (
        orders.where("customer_id IS NOT NULL")
        .join(routes.where("experiment_key IS NOT NULL"), "route_id")
        .withColumn("day", local_day("created_at"))
        .groupBy(
            "customer_id",
            "experiment_key",
            expr("if(go_live <= day, day, NULL) AS live_day"),
        )
        .agg(
            *alias_columns(
                orders="count(*)",
                completed=count_where(COMPLETED),
                cancelled=count_where(CANCELLED),
            )
        )
    )
    exposures = (
        events.where(f"{LIST_SHOWN} OR {QUOTE_SHOWN} OR {BOOKING_CLICK}")
        .groupBy("customer_id")
        .agg(local_day("min(event_timestamp)").alias("exposed_on"))
    )
    assigned_arms = expr(
        "filter(experiments, it -> it.experiment_key = experiment_key).arm"
    )
    arm_conditions = {
        arm: expr("exposed_on <= live_day")
        & arrays_overlap(assigned_arms, lit(list(aliases)))
        for arm, aliases in VARIANT_ALIASES.items()
    }
    return (
        daily_orders.join(exposures, "customer_id", "left")
        .join(accounts, "customer_id", "left")
        .where("is_internal IS NOT TRUE")
        .groupBy("experiment_key", first_match(arm_conditions, "outside").alias("arm"))
        .agg(
            *alias_columns(
                orders="sum(orders)",
                users="count(DISTINCT customer_id)",
                orders_per_user=ratio("sum(orders)", "count(DISTINCT customer_id)"),
                completion_pct=percent("sum(completed)", "sum(orders)"),
                cancel_pct=percent("sum(cancelled)", "sum(orders)"),
            )
        )
    )
