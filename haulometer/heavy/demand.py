"""Filter heavy-vehicle requests to the reporting scope and derive their distance, category and rebooking flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
)

from haulometer.customers.accounts import filter_external_customers
from haulometer.functions.expressions import all_of, first_match, alias_columns
from haulometer.functions.geo import point, is_same_location
from haulometer.functions.lists import array_max_where, array_sum_where
from haulometer.functions.parsing import with_json_fields
from haulometer.functions.times import minutes_between
from haulometer.operators.joins import lookup_join
from haulometer.operators.periods import ALL_TIME, ONE_DAY, DateRange
from haulometer.operators.sequences import with_next

REPORTED_VEHICLE = "vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')"

# A request that never became an order has a null status and is treated as cancelled.
COMPLETED = "order_status <=> 4"
CANCELLED = "coalesce(order_status, 5) = 5"
CLOSED = "coalesce(order_status, 5) IN (4, 5)"
ALLOCATED = "fo_driver_id IS NOT NULL"

LONG_HAUL_KM = 100
REBOOKING_MINUTES = 60


def get_reported_requests(
    demand: DataFrame, accounts: DataFrame, date_range: DateRange = ALL_TIME
) -> DataFrame:
    """Return external customers' requests of any status for the five reported vehicle sizes in tier-1 regions."""
    in_scope = all_of("lower(tier) = 'tier 1'", REPORTED_VEHICLE)
    return filter_external_customers(
        date_range.keep(demand, "order_time").where(in_scope), accounts
    )


def get_requests_with_distance(
    demand: DataFrame,
    accounts: DataFrame,
    date_range: DateRange = ALL_TIME,
    every_quotation: bool = False,
) -> DataFrame:
    """Return ``get_reported_requests`` rows with an estimated ``distance_km`` and its ``distance_bucket``.

    The distance comes from the current fare estimate (``fare_km``), falling back to the quotation referenced in
    the request's JSON (``quotation_km``). The quotation may be logged on any row, including out-of-scope ones.
    It is looked up only when ``fare_km`` is null, unless ``every_quotation`` is set. In-progress requests get
    a null distance.
    """
    quotations = (
        demand.select(inline("quotations"))
        .where("uuid IS NOT NULL")
        .groupBy(col("uuid").alias("quotation_uuid"))
        .agg(*alias_columns(quotation_km="max(google_distance_in_kms)"))
    )
    requests = get_reported_requests(demand, accounts, date_range).withColumns(
        {
            "fare_km": array_max_where(
                "fares", "travel_distance", "it.fare_type = 1 AND it.is_current"
            ),
            "revenue": _revenue(),
        }
    )
    if not every_quotation:
        requests = requests.withColumn(
            "so_quotation", expr("if(fare_km IS NULL, so_quotation, NULL)")
        )
    requests = with_json_fields(requests, "so_quotation", quotation_uuid="STRING")
    buckets = {
        "<100km": f"distance_km < {LONG_HAUL_KM}",
        ">=100km": f"distance_km >= {LONG_HAUL_KM}",
    }
    return (
        lookup_join(
            requests.drop("fares", "quotations", "so_quotation"),
            quotations,
            "quotation_uuid",
            row_id="unique_id",
        )
        .withColumn(
            "distance_km", expr(f"if({CLOSED}, coalesce(fare_km, quotation_km), NULL)")
        )
        .withColumn("distance_bucket", first_match(buckets, "unknown"))
    )


def finest_category() -> Column:
    """Return the most granular category: the vehicle size, with 10ft split into region 2 and other regions."""
    return expr(
        "if(vehicle_mapping = '10ft', if(geo_region_id = 2, '10ft region 2', '10ft other'), vehicle_mapping)"
    )


def explode_categories(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per ``category``: its size, its regional split if any, and ``all``."""
    categories = array_distinct(array("vehicle_mapping", finest_category(), lit("all")))
    return requests.withColumn("category", explode(categories))


def extend_range_for_rebookings(date_range: DateRange) -> DateRange:
    """Extend ``date_range`` by one day, since next-day rebookings can mark its last requests as duplicates."""
    return DateRange(date_range.first, date_range.last and date_range.last + ONE_DAY)


def flag_duplicates(requests: DataFrame) -> DataFrame:
    """Return closed requests, with ``is_duplicate`` set on cancelled requests that were rebooked.

    A request is rebooked if the customer's next closed request is within an hour and has the same origin and destination.
    """
    closed_requests = requests.where(CLOSED).withColumns(
        {
            "origin": point("from_address_lat", "from_address_long"),
            "target": point("to_address_lat", "to_address_long"),
        }
    )
    is_rebooked = (
        expr(CANCELLED)
        & (minutes_between("order_time", "next.order_time") <= REBOOKING_MINUTES)
        & is_same_location("origin", "next.origin")
        & is_same_location("target", "next.target")
    )
    requests_with_next = with_next(
        closed_requests,
        ["customer_id"],
        ["order_time", "unique_id"],
        ["order_time", "origin", "target"],
    )
    return requests_with_next.withColumn(
        "is_duplicate", coalesce(is_rebooked, lit(False))
    ).drop("next", "origin", "target")


def _revenue() -> Column:
    """Sum the current final fares, each rounded up with its discounts added back. Fares with a null component are skipped."""
    amount = "ceil(it.fare) + it.coupon_discount + it.referral_discount + it.subscription_discount"
    return array_sum_where(
        "fares", amount, "it.fare_type = 2 AND it.is_current", "DECIMAL(28, 2)"
    )
