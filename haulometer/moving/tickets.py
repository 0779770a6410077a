"""Support ticket metrics per move. Exports contain duplicate tickets, so counts use distinct ticket numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.lists import filter_array
from haulometer.functions.measures import percent, ratio
from haulometer.moving.rules import INTRA_CITY, HAS_MOVE_REFERENCE, NANO_SUBSTRING
from haulometer.operators.grouping import count_distinct_entities
from haulometer.operators.joins import lookup_join
from haulometer.operators.periods import MONTHLY, PeriodSpec
from haulometer.operators.reshape import unpivot_variants

# Tickets opened automatically after a bad rating are not support requests.
IS_SUPPORT_REQUEST = "raised_by IS DISTINCT FROM 'Detractor'"
RAISED_BY_CUSTOMER = "raised_by = 'Customer'"
RAISED_BY_CREW = "raised_by IN ('Vendor-Owner', 'Vendor-Supervisor')"
HAS_TICKET_NUMBER = "ticket_number IS NOT NULL"

# Ticket stages, based on the order status when the ticket was created.
TICKET_STAGES = {
    "all": "true",
    "pre_trip": "status IN ('open', 'vendor_accepted', 'supervisor_assigned', 'supervisor_accepted')",
    "trip_shift": "status IN ('trip_started', 'shifting_started')",
    "pickup": "status = 'pickup_completed'",
    "completed": "status = 'completed'",
    "cancelled": "status = 'cancelled'",
}

# Vendor issues tracked monthly. This is a fixed list, not the current top five.
VENDOR_ISSUES = {
    "requirement": "Changes in order requirement",
    "reject": "Supervisor Reject order",
    "cancellation": "Cancellation",
    "unreachable": "Customer Unreachable",
    "payment": "Payment related",
}

_SUPPORTED_MOVE = all_of(INTRA_CITY, HAS_MOVE_REFERENCE, f"NOT {NANO_SUBSTRING}")


def get_move_references(orders: DataFrame) -> DataFrame:
    """Return one row per intra-city ``crn``, with ``is_supported`` set if it has a non-Nano move."""
    moves = orders.where(all_of(INTRA_CITY, HAS_MOVE_REFERENCE))
    return moves.groupBy("crn").agg(
        *alias_columns(is_supported=f"bool_or({_SUPPORTED_MOVE})")
    )


def tickets_per_order(
    orders: DataFrame,
    tickets: DataFrame,
    cut: PeriodSpec = MONTHLY,
    digits: int = 4,
    references: DataFrame | None = None,
) -> DataFrame:
    """Compute tickets per move by period, stage and requester. Moves count when their active allocation completes.

    Tickets with a null move type inherit it from their order. Periods with no tickets have null rates.
    If ``orders`` is already filtered to ``cut``, pass ``get_move_references`` of all orders as ``references``.
    """
    references = get_move_references(orders) if references is None else references
    support_tickets = tickets.where(
        all_of(HAS_MOVE_REFERENCE, IS_SUPPORT_REQUEST, "hs_package NOT ILIKE '%nano%'")
    )
    support_tickets = cut.label(support_tickets, "created_at", utc=True)
    untyped_tickets = lookup_join(
        support_tickets.where("shifting_type IS NULL"), references, "crn", "left_semi"
    )
    counts = count_by_stage(
        support_tickets.where(INTRA_CITY).unionByName(untyped_tickets),
        cut.key,
        "raised_by ILIKE 'vendor%'",
    )
    return rates_by_stage(
        _count_completed_moves(orders, cut).join(counts, cut.key, "left"),
        cut.key,
        digits,
    )


def count_by_stage(tickets: DataFrame, key: str, vendor_condition: str) -> DataFrame:
    """Count distinct tickets per ``key``, with one column for each stage and requester."""
    requester_conditions = {
        "any": "true",
        "customer": RAISED_BY_CUSTOMER,
        "vendor": vendor_condition,
    }
    conditions = {
        f"{stage}_{requester}": all_of(stage_condition, requester_condition)
        for stage, stage_condition in TICKET_STAGES.items()
        for requester, requester_condition in requester_conditions.items()
    }
    valid_tickets = tickets.where(HAS_TICKET_NUMBER).withColumnRenamed(
        "order_status_when_ticket_created", "status"
    )
    return count_distinct_entities(valid_tickets, [key], "ticket_number", **conditions)


def rates_by_stage(counts: DataFrame, key: str, digits: int) -> DataFrame:
    """Unpivot ``count_by_stage`` columns to one row per stage and divide the counts by ``orders_base``."""
    stage_columns = {
        stage: {
            "anyone": f"{stage}_any",
            "customer": f"{stage}_customer",
            "vendor": f"{stage}_vendor",
        }
        for stage in TICKET_STAGES
    }
    return unpivot_variants(
        counts, [key, "orders_base"], "stage", stage_columns
    ).select(
        key,
        "stage",
        "orders_base",
        *alias_columns(
            tpo=ratio("anyone", "orders_base", digits),
            tpo_customer=ratio("customer", "orders_base", digits),
            tpo_vendor=ratio("vendor", "orders_base", digits),
        ),
    )


def vendor_ticket_issues(
    orders: DataFrame,
    tickets: DataFrame,
    cut: PeriodSpec = MONTHLY,
    references: DataFrame | None = None,
) -> DataFrame:
    """Compute vendor-raised tickets per move, and each tracked issue as a percentage of all tickets with an issue.

    A ticket exported under two issues counts twice in ``vendor_tpo``. Issues with no tickets are null.
    See ``tickets_per_order`` for ``references``.
    """
    references = get_move_references(orders) if references is None else references
    support_tickets = cut.label(
        tickets.where(
            all_of(HAS_TICKET_NUMBER, IS_SUPPORT_REQUEST, "issue IS NOT NULL")
        ),
        "created_at",
        utc=True,
    )
    ticket_issues = (
        lookup_join(
            support_tickets, references.where("is_supported"), "crn", "left_semi"
        )
        .groupBy(cut.key, "ticket_number", "issue")
        .agg(*alias_columns(by_vendor=f"max(if({RAISED_BY_CREW}, 1, NULL))"))
    )
    counts = ticket_issues.groupBy(cut.key).agg(
        *alias_columns(
            tickets="count(DISTINCT ticket_number)", vendor_tickets="sum(by_vendor)"
        ),
        *(
            expr(f"sum(if(issue = '{issue}', by_vendor, NULL)) AS {name}")
            for name, issue in VENDOR_ISSUES.items()
        ),
    )
    return (
        counts.where("vendor_tickets > 0")
        .join(_count_completed_moves(orders, cut), cut.key)
        .select(
            cut.key,
            ratio("vendor_tickets", "orders_base", 4).alias("vendor_tpo"),
            *(
                percent(name, "tickets", 2).alias(f"{name}_pct")
                for name in VENDOR_ISSUES
            ),
        )
    )


def _count_completed_moves(orders: DataFrame, cut: PeriodSpec) -> DataFrame:
    active_attempts = orders.where(_SUPPORTED_MOVE).select(
        "crn", inline(filter_array("attempts", "it.is_active"))
    )
    return (
        cut.label(active_attempts, "completed_at", utc=True)
        .groupBy(cut.key)
        .agg(*alias_columns(orders_base="count(DISTINCT crn)"))
    )
