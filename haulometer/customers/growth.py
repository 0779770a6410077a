"""Acquisition, revenue and activation metrics for freight customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lead, least, lit

from haulometer.customers.accounts import filter_business_customers, with_customer_type
from haulometer.freight.rules import COMPLETED, active_plates, billed_fare
from haulometer.functions.expressions import first_match, alias_columns
from haulometer.functions.measures import MINOR_UNITS_PER_MAJOR, percent, ratio
from haulometer.functions.times import local_day, to_local
from haulometer.heavy import demand as heavy
from haulometer.moving import rules as moving
from haulometer.operators.joins import lookup_join, union_by_name
from haulometer.operators.periods import MONTHLY, PeriodSpec
from haulometer.operators.reshape import unpivot_variants
from haulometer.sessions.events import filter_freight_views

# A first order within this many days of the first view, or of onboarding, counts as an activation.
VIEWER_ACTIVATION_DAYS = 7
OWNER_ACTIVATION_DAYS = 30


def compute_customer_mix(
    orders: DataFrame,
    accounts: DataFrame,
    routes: DataFrame,
    period_spec: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Aggregate customers, completed orders and revenue overall, by customer type and by route.

    Includes shares and averages. A customer may use several routes, so customer shares by route can sum to over 100%.
    """
    customer_route_totals = (
        period_spec.label(orders.where(COMPLETED), "created_at", utc=True)
        .groupBy(period_spec.key, "customer_id", "route_id")
        .agg(*alias_columns(orders="count(*)", fares=F.sum(billed_fare())))
    )
    enriched_totals = with_customer_type(customer_route_totals, accounts).join(
        routes, "route_id", "left"
    )
    dimensions = {
        "all": {"member": "'all'"},
        "type": {"member": "customer_type"},
        "route": {"member": "coalesce(route_label, 'Unknown')"},
    }
    revenue = F.sum("fares") / MINOR_UNITS_PER_MAJOR
    period_window = Window.partitionBy(period_spec.key)
    return (
        unpivot_variants(
            enriched_totals, customer_route_totals.columns, "dimension", dimensions
        )
        .groupBy(period_spec.key, "dimension", "member")
        .agg(
            *alias_columns(
                customers="count(DISTINCT customer_id)",
                orders="sum(orders)",
                revenue=revenue,
            )
        )
        .withColumns(
            {
                "customer_share_pct": percent(
                    "customers", F.max("customers").over(period_window)
                ),
                "order_share_pct": percent(
                    "orders", F.max("orders").over(period_window)
                ),
                "orders_per_customer": ratio("orders", "customers"),
                "revenue_per_customer": ratio("revenue", "customers"),
                "aov": ratio("revenue", "orders"),
            }
        )
    )


def compute_acquisition_source(
    freight_orders: DataFrame,
    move_orders: DataFrame,
    heavy_demand: DataFrame,
    accounts: DataFrame,
    period_spec: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Count new freight customers by the business line of their first completed order.

    Ties are broken in favor of freight, then moving.
    """
    completed_orders = union_by_name(
        [
            freight_orders.where(COMPLETED).select(
                "customer_id", to_local("created_at").alias("freight")
            ),
            move_orders.where(moving.COMPLETED).selectExpr(
                "customer_id", "created_ts AS moving"
            ),
            heavy_demand.where(heavy.COMPLETED).selectExpr(
                "customer_id", "order_time AS heavy"
            ),
        ]
    )
    business_lines = ("freight", "moving", "heavy")
    first_order_times = completed_orders.groupBy("customer_id").agg(
        *(F.min(line).alias(line) for line in business_lines)
    )
    first_business_line = first_match(
        {line: col(line) == least(*business_lines) for line in business_lines}
    )
    customer_type_total = F.sum("customers").over(
        Window.partitionBy(period_spec.key, "customer_type")
    )
    return (
        with_customer_type(period_spec.label(first_order_times, "freight"), accounts)
        .groupBy(
            period_spec.key, "customer_type", first_business_line.alias("first_line")
        )
        .agg(*alias_columns(customers="count(*)"))
        .withColumn("share_pct", percent("customers", customer_type_total))
    )


def compute_activation_and_gaps(
    orders: DataFrame,
    events: DataFrame,
    partners: DataFrame,
    accounts: DataFrame,
    period_spec: PeriodSpec = MONTHLY,
    viewer_days: int = VIEWER_ACTIVATION_DAYS,
) -> DataFrame:
    """Compute days to activation and days between orders, grouped by the period in which each interval starts.

    ``viewer`` measures from a business customer's first freight view in the app to their first completed order.
    ``owner`` measures from a truck owner's onboarding to their first trip. ``repeat`` measures the gap between a
    business customer's consecutive orders. Subjects with no order or trip yet are counted but excluded from the median.
    """
    completed_orders = orders.where(COMPLETED).withColumn(
        "day", local_day("created_at")
    )
    daily_orders = completed_orders.groupBy("customer_id", "day").agg(
        *alias_columns(orders="count(*)")
    )
    intervals = union_by_name(
        [
            _compute_viewer_activation_days(
                completed_orders, events, accounts
            ).withColumn("allowed", lit(viewer_days)),
            _compute_owner_activation_days(completed_orders, partners).withColumn(
                "allowed", lit(OWNER_ACTIVATION_DAYS)
            ),
            _compute_repeat_order_gaps(
                filter_business_customers(daily_orders, accounts)
            ),
        ]
    )
    return (
        period_spec.label(intervals, "started")
        .groupBy("measure", period_spec.key)
        .agg(
            *alias_columns(
                subjects="sum(subjects)",
                activated="sum(CASE WHEN days <= allowed THEN subjects WHEN allowed IS NOT NULL THEN 0 END)",
                median_days="percentile(days, 0.5, subjects)",
            )
        )
    )


def _compute_viewer_activation_days(
    completed_orders: DataFrame, events: DataFrame, accounts: DataFrame
) -> DataFrame:
    views_and_orders = union_by_name(
        [
            filter_freight_views(events).select("customer_id", "event_timestamp"),
            completed_orders.select("customer_id", "day"),
        ]
    )
    first_dates = views_and_orders.groupBy("customer_id").agg(
        *alias_columns(started=local_day("min(event_timestamp)"), ordered="min(day)")
    )
    return (
        filter_business_customers(first_dates, accounts)
        .where("started <= coalesce(ordered, started)")
        .withColumn("days", datediff("ordered", "started"))
        .selectExpr("'viewer' AS measure", "started", "days", "1L AS subjects")
    )


def _compute_owner_activation_days(
    completed_orders: DataFrame, partners: DataFrame
) -> DataFrame:
    # Each plate's array is bounded at one entry per calendar day, regardless of order volume.
    active_days_by_plate = (
        completed_orders.select("day", explode(active_plates()).alias("plate"))
        .groupBy("plate")
        .agg(*alias_columns(working_days="collect_set(day)"))
    )
    trucks = partners.where(
        "business_line = 'freight' AND onboarded_on IS NOT NULL"
    ).selectExpr(
        "partner_id",
        "onboarded_on AS started",
        "explode_outer(vehicles.registration_number) AS plate",
    )
    return (
        lookup_join(trucks, active_days_by_plate, "plate", row_id="partner_id")
        .groupBy("partner_id", "started")
        .agg(
            *alias_columns(
                days="datediff(min(array_min(filter(working_days, day -> day >= started))), started)"
            )
        )
        .selectExpr("'owner' AS measure", "started", "days", "1L AS subjects")
    )


def _compute_repeat_order_gaps(daily_orders: DataFrame) -> DataFrame:
    """Compute the gaps in days between each customer's consecutive orders.

    Same-day orders produce gaps of 0, and each day's last order produces one gap to the next active day.
    """
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gap_variants = {
        "within_day": {"days": "0", "subjects": "orders - 1"},
        "to_next_day": {
            "days": "datediff(next_day, day)",
            "subjects": "if(next_day IS NULL, 0L, 1L)",
        },
    }
    return (
        unpivot_variants(
            daily_orders.withColumn("next_day", next_day), ["day"], "gap", gap_variants
        )
        .where("subjects > 0")
        .selectExpr("'repeat' AS measure", "day AS started", "days", "subjects")
    )
