"""Funnel progress per app session, from a clickstream that may contain late or duplicate events.

Duplicates can arrive arbitrarily late, so there is no watermark. State is stored in RocksDB, with one entry per seen
event ID and one per session's aggregates. Each batch accesses only the entries for its own events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from haulometer.functions.expressions import alias_columns
from haulometer.operators.joins import union_by_name
from haulometer.sessions.events import (
    BOOKING_CLICK,
    LIST_SHOWN,
    ORDER_PLACED,
    QUOTE_SHOWN,
)
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from haulometer.streaming.changes import UpsertTable, make_idempotent_batch_handler
from haulometer.streaming.runner import catch_up

_SESSION_KEY = "app_session_id"

SESSIONS = UpsertTable(
    "sessions",
    key=_SESSION_KEY,
    schema="""app_session_id STRING, events BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,
              viewed BOOLEAN, quoted BOOLEAN, clicked BOOLEAN, ordered BOOLEAN""",
)
FUNNEL_STEPS = {
    "viewed": LIST_SHOWN,
    "quoted": QUOTE_SHOWN,
    "clicked": BOOKING_CLICK,
    "ordered": ORDER_PLACED,
}


def stream_session_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the sessions table: distinct event count, start and end times, and funnel steps reached."""
    store = Store(spark, output_dir)
    events = (
        Tables(spark, data_dir)
        .stream("app_events", files_per_batch)
        .where(isnotnull(_SESSION_KEY))
    )
    # Deduplicate only for the event count. Duplicates may differ in timestamp or name, and all of those values count.
    distinct_events = events.select(_SESSION_KEY, "event_id").dropDuplicates()
    all_events = events.select(
        _SESSION_KEY, "event_timestamp", *alias_columns(**FUNNEL_STEPS)
    )
    agg_exprs = alias_columns(
        events="count(event_id)",
        started_at="min(event_timestamp)",
        ended_at="max(event_timestamp)",
        **{step: f"bool_or({step})" for step in FUNNEL_STEPS},
    )
    updates = (
        union_by_name([distinct_events, all_events])
        .groupBy(_SESSION_KEY)
        .agg(*agg_exprs)
    )
    catch_up(
        updates,
        store,
        make_idempotent_batch_handler(store, SESSIONS.replace),
        mode="update",
        large_state=True,
    )
    return SESSIONS.read(store)
