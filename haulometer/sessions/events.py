"""App event definitions. Events may be duplicated or arrive late, so reports count sessions and customers, not rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from haulometer.functions.parsing import with_json_fields

HAS_SESSION_ID = "app_session_id IS NOT NULL"

LIST_SHOWN = "event_name = 'vehicles_loaded'"
PRESELECTED = "event_name = 'vehicle_auto_selected'"
CONFIRMED = "event_name = 'confirm_clicked'"
QUOTE_SHOWN = "event_name = 'quote_viewed'"
BOOKING_CLICK = "event_name = 'booknow_clicked'"
ORDER_PLACED = "event_name = 'order_placed'"

# The vehicle IDs that the app uses for the freight option.
FREIGHT_OPTION_IDS = (-1, 1159)

# The labels used for each experiment arm in accounts and events.
VARIANT_ALIASES = {
    "test": ("Target Group", "TG", "TG1"),
    "control": ("Control Group", "control", "Control"),
}

ATTRIBUTE_TYPES = {
    "vehicle_ids_seq": "ARRAY<BIGINT>",
    "vehicle_id": "STRING",
    "variant_name": "STRING",
}


def with_attributes(events: DataFrame, *names: str) -> DataFrame:
    """Extract the named fields from each event's JSON payload into columns. Malformed JSON yields nulls."""
    return with_json_fields(
        events, "variable_attr", **{name: ATTRIBUTE_TYPES[name] for name in names}
    )


def freight_position() -> Column:
    """Return the zero-based position of the freight option in ``vehicle_ids_seq``, or null if it is not listed."""
    position_exprs = (
        f"nullif(array_position(vehicle_ids_seq, {option_id}L), 0)"
        for option_id in FREIGHT_OPTION_IDS
    )
    return expr(f"least({', '.join(position_exprs)}) - 1")


def may_contain_freight() -> Column:
    """Return a cheap substring prefilter on the raw JSON, to avoid parsing events that have no freight ID."""
    return expr(
        " OR ".join(
            f"contains(variable_attr, '{option_id}')"
            for option_id in FREIGHT_OPTION_IDS
        )
    )


def filter_freight_views(events: DataFrame) -> DataFrame:
    """Return the events that showed a vehicle list containing the freight option."""
    list_events = with_attributes(
        events.where(expr(LIST_SHOWN) & may_contain_freight()), "vehicle_ids_seq"
    )
    return list_events.where(freight_position().isNotNull())
