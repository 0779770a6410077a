"""Metrics for freight vendors and truck owners, joined to orders on vehicle registration number."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lead, translate, upper

from haulometer.freight.rules import (
    COMPLETED,
    TRUCK_OWNER,
    active_plates,
    get_owner_plates,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import count_where, percent
from haulometer.functions.times import local_day, truncate_to_month
from haulometer.operators.joins import union_by_name


def get_active_vendor_months(
    orders: DataFrame, batch_links: DataFrame, vendor_plates: DataFrame
) -> DataFrame:
    """Return distinct (vendor, month) pairs that have a completed order linked to a batch.

    Plates are entered manually, so matching ignores case, spaces and hyphens. A plate listed under several vendors
    counts for each of them.
    """
    normalized_plate = upper(translate("plate", " -", "")).alias("plate")
    batched_orders = orders.join(
        batch_links.select("order_id").distinct(), "order_id", "left_semi"
    )
    active_plate_months = _get_active_plate_months(batched_orders).select(
        normalized_plate, "month"
    )
    vendor_lookup = (
        vendor_plates.select(normalized_plate, "vendor")
        .where("plate != '' AND vendor IS NOT NULL")
        .distinct()
    )
    return (
        active_plate_months.join(vendor_lookup, "plate")
        .select("vendor", "month")
        .distinct()
    )


def compute_owner_supply(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Count truck owners by month: newly onboarded, cumulative onboarded, active, and retained the next month.

    An owner is active in a month if one of their trucks is assigned to a completed order booked in that month.
    """
    owners = partners.where(TRUCK_OWNER)
    owner_activity = (
        _get_active_plate_months(orders)
        .join(get_owner_plates(partners), "plate")
        .groupBy("partner_id", "month")
        .agg(*alias_columns(trucks="count(*)"))
        .withColumn(
            "next_active",
            lead("month").over(Window.partitionBy("partner_id").orderBy("month")),
        )
    )
    onboarded_owners = owners.where("onboarded_on IS NOT NULL").select(
        *alias_columns(month=truncate_to_month("onboarded_on"), is_new="true")
    )
    # The running total uses an unpartitioned window, but its input is only one row per month.
    return (
        union_by_name([owner_activity, onboarded_owners])
        .groupBy("month")
        .agg(
            *alias_columns(
                onboarded="count(is_new)",
                active_owners="count(trucks)",
                trucks_per_owner="avg(trucks)",
                retained=count_where("next_active = add_months(month, 1)"),
            )
        )
        .withColumn(
            "onboarded_so_far", F.sum("onboarded").over(Window.orderBy("month"))
        )
        .withColumn("retention_pct", percent("retained", "active_owners"))
    )


def compute_new_owner_retention(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Count truck owners ``onboarded`` each month, and how many of them were active in that month and in the next."""
    owner_activity = _get_active_plate_months(orders).join(
        get_owner_plates(partners), "plate"
    )
    active_months_by_owner = owner_activity.groupBy("partner_id").agg(
        *alias_columns(worked="collect_set(month)")
    )
    return (
        partners.where(f"{TRUCK_OWNER} AND onboarded_on IS NOT NULL")
        .join(active_months_by_owner, "partner_id", "left")
        .withColumn("month", truncate_to_month("onboarded_on"))
        .groupBy("month")
        .agg(
            *alias_columns(
                onboarded="count(*)",
                started=count_where("array_contains(worked, month)"),
                retained=count_where("array_contains(worked, add_months(month, 1))"),
            )
        )
        .withColumn("retention_pct", percent("retained", "onboarded"))
    )


def _get_active_plate_months(orders: DataFrame) -> DataFrame:
    """Return distinct (plate, month) pairs for completed orders. Deduplicating limits skew from high-volume trucks."""
    month = truncate_to_month(local_day("created_at")).alias("month")
    return (
        orders.where(COMPLETED)
        .select(month, explode(active_plates()).alias("plate"))
        .distinct()
    )
