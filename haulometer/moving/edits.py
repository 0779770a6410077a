"""Booking edit and add-on adoption metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lower, size

from haulometer.functions.expressions import alias_columns
from haulometer.functions.lists import filter_array, array_any_match
from haulometer.functions.measures import percent, ratio, percent_where
from haulometer.moving.rules import FINISHED_MOVE, INTRA_CITY, filter_by_city
from haulometer.operators.periods import MONTHLY, PeriodSpec

HAS_ADD_ON = "add_ons != ''"

_IS_EDIT = "it.category IN ('Locations', 'Items', 'AddOns', 'ShiftingTime')"
_IS_LATE = "it.order_phase IN ('after_shifting_started', 'after_pickup_completed')"

# An order counts towards an edit kind if any of its edits matches the condition.
EDIT_KINDS = {
    "edited": "true",
    "location": "it.category = 'Locations'",
    "items": "it.category = 'Items'",
    "addons": "it.category = 'AddOns'",
    "slot": "it.category = 'ShiftingTime'",
    "support": "it.source NOT IN ('customer', 'customer_app_webview')",
}

# Phrases that identify each category in the free-text add-on list. The misspelling "dismantelling" occurs in bookings.
ADD_ON_PHRASES = {
    "packing": ("single-layer packing", "multi-layer packing"),
    "ac": ("ac installation", "ac uninstallation"),
    "carpentry": (
        "professional carpenter",
        "dismantling and reassembly",
        "dismantelling and reassembly",
    ),
    "rope": ("rope pull",),
    "vehicle": ("bigger vehicle",),
    "labour": ("extra labour",),
}


def with_edits(moves: DataFrame) -> DataFrame:
    """Add ``edit_list``, the logged modifications that count as edits."""
    return moves.withColumn("edit_list", filter_array("modifications", _IS_EDIT))


def edit_counts() -> dict[str, Column]:
    """Return aggregates over ``with_edits`` output that count orders, edits, late edits and orders per edit kind."""
    return {
        "orders": count("*"),
        "edits": F.sum(size("edit_list")),
        "late_edits": F.sum(size(filter_array("edit_list", _IS_LATE))),
        **{
            kind: count_if(array_any_match("edit_list", condition))
            for kind, condition in EDIT_KINDS.items()
        },
    }


def edit_rates(moves: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute edits per order, the share of orders with each edit kind and the share of post-start edits."""
    counts = (
        with_edits(cut.label(moves, "created_ts"))
        .groupBy(cut.key)
        .agg(*alias_columns(**edit_counts()))
    )
    return counts.select(
        cut.key,
        "orders",
        "edits",
        ratio("edits", "orders", 2).alias("edits_per_order"),
        *(percent(kind, "orders", 2).alias(f"{kind}_pct") for kind in EDIT_KINDS),
        percent("late_edits", "edits", 2).alias("late_edit_pct"),
    )


def edit_adoption(
    orders: DataFrame, cut: PeriodSpec = MONTHLY, city: str | None = None
) -> DataFrame:
    """Compute ``edit_rates`` for completed full-service moves, by booking time."""
    return edit_rates(filter_by_city(orders, city).where(FINISHED_MOVE), cut)


def addon_adoption(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute the share of bookings with add-ons, overall and per category, including Nano and incomplete orders."""
    moves = cut.label(orders.where(INTRA_CITY), "created_ts").withColumn(
        "add_ons", lower("add_ons")
    )
    conditions = {
        category: " OR ".join(f"contains(add_ons, '{phrase}')" for phrase in phrases)
        for category, phrases in ADD_ON_PHRASES.items()
    }
    return moves.groupBy(cut.key).agg(
        *alias_columns(orders="count(*)", any_pct=percent_where(HAS_ADD_ON, digits=2)),
        *(
            percent_where(condition, digits=2).alias(f"{category}_pct")
            for category, condition in conditions.items()
        ),
    )
