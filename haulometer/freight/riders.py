"""Incremental refresh of the persisted trip orders table from changed orders and batch links.

Finding each order's latest link shuffles both tables, which a daily run should avoid doing over the full history.
The result is instead stored by booking day, and a day is recomputed when its orders or any of their current or
previous links change.
"""

from datetime import date

from pyspark.sql import DataFrame

from haulometer.freight.rules import COMPLETED, get_customer_orders
from haulometer.freight.trips import get_completed_loads, get_trip_orders
from haulometer.functions.times import local_day
from haulometer.operators.joins import selective_semi_join
from haulometer.operators.periods import filter_by_days
from haulometer.sources.checksums import (
    Checksums,
    collect_distinct_days,
    hash_rows_by_day,
)
from haulometer.sources.monthly import MonthlyTable
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables

TRIP_ORDERS_TABLE = MonthlyTable("riders", "day")

_LINK_COLUMNS = (
    "link_id",
    "order_id",
    "batch_id",
    "status",
    "created_at",
    "updated_at",
    "batch_status",
    "jobs",
)


def compute_trip_order_checksums(tables: Tables) -> Checksums:
    """Compute checksums of all inputs to the trip orders table, by order or link creation day."""
    return Checksums.take(
        orders=hash_rows_by_day(
            get_completed_loads(get_customer_orders(tables)), local_day("created_at")
        ),
        links=hash_rows_by_day(
            tables.batch_links.select(*_LINK_COLUMNS), local_day("created_at")
        ),
    )


def refresh_riders(
    tables: Tables, store: Store, checksums: Checksums | None = None
) -> DataFrame:
    """Incrementally refresh the stored ``get_trip_orders`` output and return it with each order's booking ``day``.

    The result always matches a full rebuild, which is the fallback if the stored table is missing or incomplete.
    Pass ``checksums`` to reuse a fresh result of ``compute_trip_order_checksums``.
    """
    checksums = checksums or compute_trip_order_checksums(tables)
    orders = (
        get_customer_orders(tables)
        .where(COMPLETED)
        .withColumn("day", local_day("created_at"))
    )
    with store.release() as release:
        previous_release = store.latest()
        previous_checksums = (
            checksums.stored_in(previous_release)
            if TRIP_ORDERS_TABLE.is_whole(previous_release)
            else None
        )
        stale_days, batch_links = (
            checksums.changed_since(previous_checksums, "orders"),
            tables.batch_links,
        )
        if previous_checksums:
            stale_days |= _find_relinked_days(
                orders,
                batch_links,
                TRIP_ORDERS_TABLE.read(previous_release),
                checksums.changed_since(previous_checksums, "links"),
            )
            orders = filter_by_days(orders, stale_days, "created_at", utc=True)
            batch_links = selective_semi_join(batch_links, orders, "order_id")
        checksums.write(release, stale_days)
        return TRIP_ORDERS_TABLE.replace_days(
            release,
            previous_checksums and previous_release,
            get_trip_orders(orders, batch_links, "day"),
            stale_days,
        )


def _find_relinked_days(
    orders: DataFrame,
    batch_links: DataFrame,
    stored_trip_orders: DataFrame,
    link_days: set[date],
) -> set[date]:
    """Return the booking days of orders with a current or previously stored link created on one of ``link_days``."""
    linked_orders = selective_semi_join(
        orders,
        filter_by_days(batch_links, link_days, "created_at", utc=True),
        "order_id",
    )
    return collect_distinct_days(
        linked_orders,
        filter_by_days(stored_trip_orders, link_days, "linked_at", utc=True),
    )
