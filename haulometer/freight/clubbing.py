"""Compare the planner's shared-trip suggestions (combos) with actual trips.

A combo is logged on only one of its orders, possibly an internal one, so combos are read from ``all_orders``.
Each combo is exploded into one narrow row per member, with no pairwise self-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    monotonically_increasing_id,
    size,
)

from haulometer.freight.rules import COMPLETED, get_latest_links
from haulometer.functions.expressions import first_match, alias_columns
from haulometer.functions.measures import count_where, percent, percent_where, total
from haulometer.functions.times import local_day
from haulometer.operators.components import connected_components
from haulometer.operators.grouping import top_n_per_key
from haulometer.operators.joins import lookup_join
from haulometer.operators.periods import MONTHLY, PeriodSpec
from haulometer.sources.workspace import stage

MAX_SUGGESTIONS_COMPARED = 2

# The first matching condition determines an order's class.
MATCH_CLASSES = {
    "NO_BATCH": "batch_id IS NULL",
    "NO_SUGGESTION": "most_in_common IS NULL",
    "FULL_MATCH": "wholly_carried = batch_size",
    "PARTIAL_MATCH": "most_in_common >= 2",
    "NO_MATCH": "true",
}

_MEMBER_IDS_EXPR = "array_distinct(split(trim(order_ids), ' *, *'))"


def explode_combo_members(
    all_orders: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return one row per logged combo and member: (combo, combo_size, external_id).

    ``combo`` is an ID that increases monotonically in ``order_by`` order, so an order's combos can be ranked
    without copying the potentially long member list to every row.
    """
    combos = all_orders.select("order_id", inline("combos")).where(
        "order_ids IS NOT NULL"
    )
    # Use the order_id that logged the combo as the last sort key, so duplicate combos can be split across tasks.
    ranked_combos = combos.orderBy(*order_by, "order_ids", "order_id").select(
        *alias_columns(combo=monotonically_increasing_id(), members=_MEMBER_IDS_EXPR)
    )
    return ranked_combos.withColumn("combo_size", size("members")).select(
        "combo", "combo_size", explode("members").alias("external_id")
    )


def compute_clubbing_opportunity(
    orders: DataFrame,
    all_orders: DataFrame,
    links: DataFrame,
    period_spec: PeriodSpec = MONTHLY,
) -> DataFrame:
    """Count completed orders that could have shared a trip and those that did, by pickup slot end date.

    An order is assigned to its largest combo, with ties going to the latest. It is ``clubbable`` if that combo
    contains another completed order, and ``clubbed`` if it also shared a trip with a completed order. It is
    ``overlapping`` if another completed order has the same route and slot date, regardless of planner suggestions.
    """
    completed_orders = orders.where(COMPLETED)
    members = explode_combo_members(
        all_orders, [desc("order_count"), desc("inserted_at")]
    )
    clubbable_flags = (
        members.join(completed_orders.select("external_id", "order_id"), "external_id")
        .withColumn("has_company", count("*").over(Window.partitionBy("combo")) > 1)
        .groupBy("order_id")
        .agg(*alias_columns(is_clubbable="min_by(has_company, combo)"))
    )
    batch_order_count = F.sum("orders").over(Window.partitionBy("batch_id"))
    route_day_counts = (
        completed_orders.join(clubbable_flags, "order_id", "left")
        .join(get_latest_links(links), "order_id", "left")
        .groupBy("batch_id", "route_id", local_day("pickup_slot_end").alias("day"))
        .agg(*alias_columns(orders="count(*)", clubbable="count_if(is_clubbable)"))
        .withColumn("shared", isnotnull("batch_id") & (batch_order_count > 1))
        .groupBy("route_id", "day")
        .agg(
            *alias_columns(
                orders="sum(orders)",
                clubbable="sum(clubbable)",
                clubbed=total("clubbable", "shared"),
            )
        )
    )
    agg_exprs = alias_columns(
        completed="sum(orders)",
        clubbable="sum(clubbable)",
        clubbed="sum(clubbed)",
        overlapping=total("orders", "route_id IS NOT NULL AND orders > 1"),
    )
    return (
        period_spec.label(route_day_counts, "day")
        .groupBy(period_spec.key)
        .agg(*agg_exprs)
        .withColumns(
            {
                "potential_pct": percent("clubbable", "completed"),
                "realised_pct": percent("clubbed", "completed"),
                "opportunity_pct": percent("overlapping", "completed"),
                "gap_pct": percent("clubbable - clubbed", "clubbable"),
            }
        )
    )


def classify_batch_matches(
    orders: DataFrame, all_orders: DataFrame, links: DataFrame
) -> DataFrame:
    """Classify each completed order by comparing its trip's set of orders with its two shortest-distance combos.

    FULL_MATCH means the set equals one of the combos; PARTIAL_MATCH means it shares at least two orders with one.
    """
    batched_orders = stage(
        all_orders.join(get_latest_links(links), "order_id").select(
            "order_id", "external_id", "batch_id"
        ),
        "batched-orders",
    )
    combo_overlaps = (
        explode_combo_members(all_orders, [asc_nulls_last("total_distance_km")])
        .join(batched_orders, "external_id")
        .withColumn(
            "in_common", count("*").over(Window.partitionBy("combo", "batch_id"))
        )
    )
    max_overlaps = (
        top_n_per_key(combo_overlaps, ["order_id"], ["combo"], MAX_SUGGESTIONS_COMPARED)
        .groupBy("order_id")
        .agg(
            *alias_columns(
                most_in_common="max(in_common)",
                wholly_carried="max(if(in_common = combo_size, in_common, 0))",
            )
        )
    )
    orders_with_overlap = (
        orders.where(COMPLETED)
        .select("order_id", "created_at")
        .join(batched_orders.drop("external_id"), "order_id", "left")
        .join(max_overlaps, "order_id", "left")
    )
    batch_sizes = batched_orders.groupBy("batch_id").agg(
        *alias_columns(batch_size="count(*)")
    )
    match_class = first_match(MATCH_CLASSES).alias("match_class")
    orders_with_batch_size = lookup_join(
        orders_with_overlap, batch_sizes, "batch_id", row_id="order_id"
    )
    return orders_with_batch_size.select(
        "order_id", "created_at", "batch_id", match_class
    )


def compute_match_rates(
    matches: DataFrame, period_spec: PeriodSpec = MONTHLY
) -> DataFrame:
    """Compute the percentage of ``classify_batch_matches`` rows per class; ``match_pct`` combines full and partial."""
    return (
        period_spec.label(matches, "created_at", utc=True)
        .groupBy(period_spec.key)
        .agg(
            *alias_columns(
                completed="count(*)",
                match_pct=percent_where(
                    "match_class IN ('FULL_MATCH', 'PARTIAL_MATCH')"
                ),
            ),
            *(
                percent_where(f"match_class = '{name}'").alias(f"{name.lower()}_pct")
                for name in MATCH_CLASSES
            ),
        )
    )


def find_clubbing_pools(all_orders: DataFrame, links: DataFrame) -> DataFrame:
    """Find pools (connected components of orders linked by combos) and count each pool's orders and actual trips.

    A pool is identified by its lowest order ID. Each combo becomes a star graph centred on its lowest member ID,
    which gives the same components as generating an edge for every pair.
    """
    members = (
        all_orders.selectExpr(
            "order_id AS logged_on",
            "posexplode(combos.order_ids) AS (entry, order_ids)",
        )
        .select(
            "logged_on", "entry", explode(expr(_MEMBER_IDS_EXPR)).alias("external_id")
        )
        .join(all_orders.select("external_id", "order_id"), "external_id")
    )
    min_order_id = F.min("order_id").over(Window.partitionBy("logged_on", "entry"))
    components = connected_components(
        members.select(*alias_columns(a=min_order_id, b="order_id")).where("a != b")
    )
    return (
        components.selectExpr("node AS order_id", "component AS pool_id")
        .join(all_orders.select("order_id", "state"), "order_id")
        .join(get_latest_links(links), "order_id", "left")
        .groupBy("pool_id")
        .agg(
            *alias_columns(
                orders="count(*)",
                completed=count_where(COMPLETED),
                trips=f"count(DISTINCT if({COMPLETED}, batch_id, NULL))",
            )
        )
    )
