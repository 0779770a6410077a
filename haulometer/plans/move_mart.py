"""Move experience mart: one row per move with edit, ticket and punctuality metrics, for querying without joins.

Moves receive updates for weeks, so a refresh overwrites the open month and the two before it. Older months are final.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from haulometer.functions.expressions import alias_columns
from haulometer.functions.lists import array_any_match
from haulometer.functions.times import minutes_between, truncate_to_month
from haulometer.moving.arrival import START_EVENT, with_arrival_metrics
from haulometer.moving.durations import stage_minutes
from haulometer.moving.edits import EDIT_KINDS, with_edits
from haulometer.moving.rules import COMPLETED
from haulometer.moving.tickets import (
    HAS_TICKET_NUMBER,
    RAISED_BY_CREW,
    RAISED_BY_CUSTOMER,
)
from haulometer.operators.grouping import count_distinct_entities
from haulometer.operators.joins import selective_semi_join, lookup_join
from haulometer.operators.periods import ALL_TIME, DateRange, add_months
from haulometer.sources.monthly import MonthlyTable
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables

MART = MonthlyTable("mart", "created_ts")
REPLACED_MONTHS = 3

# A start is on time if it is at most GRACE_MINUTES late and less than NEAR_KM from the pickup.
GRACE_MINUTES = 30
NEAR_KM = 0.5

# Move columns passed through to the mart unchanged.
ORDER_COLUMNS = (
    *(
        "order_id",
        "crn",
        "customer_id",
        "vendor_id",
        "created_ts",
        "shifting_ts",
        "completed_ts",
        "order_status",
    ),
    *(
        "shifting_type",
        "package_name",
        "pickup_city_name",
        "tier",
        "order_bucket",
        "vendor_bucket_type",
    ),
    *("is_nano_order", "is_test_user", "classification", "total_order_fare"),
)
DISPLAY_COLUMNS = (
    "order_id",
    "month",
    "run",
    "edits",
    "tickets",
    "on_time",
    "breach_minutes",
)

_TICKET_KINDS = {
    "tickets": "true",
    "customer_tickets": RAISED_BY_CUSTOMER,
    "crew_tickets": RAISED_BY_CREW,
}


def build_move_experience(
    moves: DataFrame, actions: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Build one row per move with ``ORDER_COLUMNS``, edits, distinct ticket counts, stage durations and punctuality.

    ``on_time`` and ``breach_minutes`` are null unless the move is completed. A missing timestamp or location counts
    as not on time. A breach is measured in clock minutes past the deadline.
    """
    ticket_counts = count_distinct_entities(
        tickets.where(HAS_TICKET_NUMBER), ["crn"], "ticket_number", **_TICKET_KINDS
    )
    # Join a narrow projection so that the wide rows are shuffled only once, in the final join.
    narrow_df = lookup_join(
        moves.select("order_id", "crn", "shifting_ts", "locations"),
        ticket_counts,
        "crn",
        row_id="order_id",
    )
    enriched_df = with_arrival_metrics(
        narrow_df.fillna(0, list(_TICKET_KINDS)), actions, list(_TICKET_KINDS)
    ).drop("shifting_ts")

    started_at = col("started_at")
    deadline = expr(f"shifting_ts + INTERVAL {GRACE_MINUTES} MINUTES")
    on_time = ((started_at <= deadline) & (col("nearest_km") < NEAR_KM)).eqNullSafe(
        True
    )
    measures = alias_columns(
        edits="bigint(size(edit_list))",
        **{
            f"has_{kind}_edit": array_any_match("edit_list", predicate)
            for kind, predicate in EDIT_KINDS.items()
            if kind != "edited"
        },
        **{f"{stage}_minutes": minutes for stage, minutes in stage_minutes().items()},
        on_time=when(expr(COMPLETED), on_time),
        breach_minutes=when(
            expr(COMPLETED) & (started_at > deadline),
            minutes_between(deadline, started_at),
        ),
    )
    return (
        with_edits(moves)
        .join(enriched_df, "order_id")
        .select(*ORDER_COLUMNS, *_TICKET_KINDS, "started_at", *measures)
    )


def refresh_mart(tables: Tables, store: Store, open_month: date) -> DataFrame:
    """Overwrite the mart from two months before ``open_month`` onwards, or backfill all history if it is empty.

    Orders deleted from the source are removed when their month is overwritten. Each row records the number of the
    ``run`` that wrote it.
    """
    tables.verify("move_orders", "supervisor_actions", "support_tickets")
    with store.release() as release:
        previous_release = store.latest()
        incremental_range = DateRange.months(
            add_months(open_month, 1 - REPLACED_MONTHS), None
        )
        refresh_range = (
            incremental_range if MART.holders(previous_release) else ALL_TIME
        )
        moves = refresh_range.keep(tables.move_orders, "created_ts")
        actions, tickets = (
            tables.supervisor_actions.where(START_EVENT),
            tables.support_tickets,
        )
        if refresh_range.first:
            actions, tickets = selective_semi_join(
                actions, moves, "order_id"
            ), selective_semi_join(tickets, moves, "crn")
        mart_df = build_move_experience(moves, actions, tickets).withColumn(
            "run", lit(release.number)
        )
        MART.replace_months(release, previous_release, mart_df, refresh_range)
    return read_mart(store)


def read_mart(store: Store, months: DateRange = ALL_TIME) -> DataFrame:
    """Read the published mart, optionally limited to whole ``months``, and add each move's booking ``month``."""
    if (release := store.latest()) is None:
        raise FileNotFoundError(f"no mart has been published to {store.folder}")
    return MART.read(release, months.includes).withColumn(
        "month", truncate_to_month("created_ts")
    )


def move_mart(
    spark: SparkSession, data_dir: str, open_month: date, mart_dir: str | None = None
) -> DataFrame:
    """Refresh the experience mart for one open month, and return each move's edits, tickets and punctuality."""
    return refresh_mart(
        Tables(spark, data_dir), Store(spark, mart_dir), open_month
    ).select(*DISPLAY_COLUMNS)
