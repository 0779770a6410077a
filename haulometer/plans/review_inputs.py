"""Stage the column-pruned input tables shared by the sections of the monthly review.

A single scan filters the moves to the reviewed months and selects the required columns. Both sides of each of the
review's three joins are then bucketed on the join key, so that sections can join them without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulometer.moving import arrival, funnel, tickets
from haulometer.moving.rules import FINISHED_MOVE, FULL_SERVICE, INTRA_CITY
from haulometer.operators.joins import selective_semi_join
from haulometer.operators.periods import DateRange
from haulometer.session import memoize_step
from haulometer.sources.buckets import stage_bucketed_lookup, stage_bucketed_pair
from haulometer.sources.schemas import DERIVED_TIMES, declared_columns
from haulometer.sources.tables import Tables
from haulometer.sources.workspace import stage, new_work_folder

# The timestamps that sections use to assign a move to a period, and the columns that no section reads.
_TIMESTAMP_COLUMNS = ("created_ts", "updated_ts", "shifting_ts", "completed_ts")
_UNUSED_MOVE_COLUMNS = ("pickup_city_name", "tier", "supervisor_assigned_ts")
_UNUSED_TICKET_COLUMNS = ("issue_description", "action_taken")

DataFramePair = tuple[DataFrame, DataFrame]


@dataclass(frozen=True)
class ReviewInputs:
    """The staged ``moves`` and three pairs of bucketed tables, each staged lazily on first use.

    ``channels`` returns the bookings and their lead channels, ``tickets`` returns the tickets and the moves they may
    reference, and ``starts`` returns the finished moves and their latest start events.
    """

    tables: Tables
    moves: DataFrame
    channels: Callable[[], DataFramePair]
    tickets: Callable[[], DataFramePair]
    starts: Callable[[], DataFramePair]

    def of_section(self, name: str) -> tuple[Tables, dict[str, DataFrame]]:
        """Return a catalog section's input tables and the prepared DataFrames that it takes as options."""
        overrides = {"move_orders": self.moves}
        options = {}
        if name == "funnel":
            options["booked"] = funnel.with_lead_channel(*self.channels())
        elif name == "arrival":
            overrides["move_orders"], overrides["supervisor_actions"] = self.starts()
        elif name in ("tickets", "vendor_tickets"):
            overrides["support_tickets"], options["references"] = self.tickets()
        return self.tables.replacing(**overrides), options


def stage_review_inputs(tables: Tables, months: DateRange) -> ReviewInputs:
    """Stage the review's inputs from the start of ``months`` onward.

    A recent row can reference a lead, start event or move of any age. For older rows, only the columns needed by the
    join are read, and only the referenced rows are shuffled.
    """
    spark = tables.spark
    moves = stage(_select_review_moves(tables.move_orders, months), "reviewed-moves")

    def filter_referenced(
        df: DataFrame, referencing_df: DataFrame, join_key: str
    ) -> DataFrame:
        return selective_semi_join(df, referencing_df, join_key) if months.first else df

    def stage_channels() -> DataFramePair:
        bookings = funnel.filter_funnel_orders(moves, tables.accounts, months).select(
            "order_id", "sr_id", "created_ts"
        )
        lead_channels = funnel.get_lead_channels(
            filter_referenced(tables.move_leads, bookings, "sr_id"), ["opp_id"]
        )
        return stage_bucketed_lookup(
            bookings, lead_channels, "sr_id", new_work_folder(spark, "review-channels")
        )

    def stage_tickets() -> DataFramePair:
        support_requests = months.keep(
            tables.support_tickets, "created_at", utc=True
        ).where(tickets.IS_SUPPORT_REQUEST)
        support_requests = support_requests.select(
            *declared_columns("support_tickets", without=_UNUSED_TICKET_COLUMNS)
        )
        ticket_moves = filter_referenced(
            tables.move_orders if months.first else moves, support_requests, "crn"
        )
        return stage_bucketed_lookup(
            support_requests,
            tickets.get_move_references(ticket_moves),
            "crn",
            new_work_folder(spark, "review-tickets"),
        )

    def stage_starts() -> DataFramePair:
        finished_moves = months.keep(moves.where(FINISHED_MOVE), "completed_ts").select(
            *arrival.ARRIVAL_COLUMNS
        )
        start_events = arrival.get_latest_start_events(
            filter_referenced(tables.supervisor_actions, finished_moves, "order_id")
        )
        return stage_bucketed_pair(
            finished_moves,
            start_events,
            "order_id",
            new_work_folder(spark, "review-starts"),
        )

    return ReviewInputs(
        tables,
        moves,
        memoize_step(stage_channels),
        memoize_step(stage_tickets),
        memoize_step(stage_starts),
    )


def _select_review_moves(orders: DataFrame, months: DateRange) -> DataFrame:
    moves = orders.where(f"{INTRA_CITY} OR {FULL_SERVICE}")
    if months.first:
        moves = moves.withColumn(
            "last_attempt_at", expr(DERIVED_TIMES["last_attempt_at"])
        )
        predicates = [
            *(months.finds(moves, ts_col) for ts_col in _TIMESTAMP_COLUMNS),
            months.finds(moves, "last_attempt_at", utc=True),
        ]
        moves = moves.where(" OR ".join(predicates))
    return moves.select(*declared_columns("move_orders", without=_UNUSED_MOVE_COLUMNS))
