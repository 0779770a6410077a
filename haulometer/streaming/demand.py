"""Streaming aggregations of freight orders. Each order arrives once, in its latest state.

There is no watermark, so late orders are never dropped. State stays small regardless: one row per day, or per route
and day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, date_add, explode, lit, pmod, sequence

from haulometer.customers.accounts import get_internal_customer_ids
from haulometer.freight.demand import daily_demand
from haulometer.freight.history import (
    merge_daily_history,
    read_coverage,
    read_history,
    write_history,
)
from haulometer.freight.routes import RECENT_DAYS
from haulometer.freight.rules import COMPLETED, ended_quickly, with_route_label
from haulometer.functions.expressions import alias_columns
from haulometer.functions.measures import count_where, percent
from haulometer.operators.joins import broadcast_if_small
from haulometer.operators.periods import DAILY
from haulometer.operators.reshape import empty_table
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from haulometer.streaming.runner import catch_up

NUM_SALT_BUCKETS = 32

ROUTE_WEEKS_TABLE = "route_weeks"
ROUTE_WEEKS_SCHEMA = "route STRING, end_day DATE, placed BIGINT, completed BIGINT, quick BIGINT, fulfilment_pct DOUBLE"


def read_order_stream(tables: Tables, files_per_batch: int | None) -> DataFrame:
    """Read external customers' freight orders as a stream.

    Adaptive query execution does not handle skew in stateful streams, so the anti join on internal accounts is salted.
    """
    salts = explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    internal_customers = broadcast_if_small(
        get_internal_customer_ids(tables.accounts).withColumn("salt", salts)
    )
    return (
        tables.stream("freight_orders", files_per_batch)
        .where("customer_id IS NOT NULL")
        .withColumn("salt", pmod(F.hash("order_id"), lit(NUM_SALT_BUCKETS)))
        .join(internal_customers, ["customer_id", "salt"], "left_anti")
        .drop("salt")
    )


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return placed orders, completed orders and quoted revenue in the stored daily history.

    Only days that received orders are updated. Columns from other feeds are preserved.
    """
    store = Store(spark, history_dir)
    daily_totals = daily_demand(
        read_order_stream(Tables(spark, data_dir), files_per_batch)
    )

    def upsert(changed_days: DataFrame, _batch_id: int) -> None:
        # The rows are running totals rather than increments, so the merge is idempotent.
        with store.release() as release:
            write_history(
                release,
                merge_daily_history(read_history(store), [changed_days]),
                read_coverage(store),
            )

    catch_up(daily_totals, store, upsert, mode="update")
    return read_history(store).where("placed IS NOT NULL").select(*daily_totals.columns)


def stream_route_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return each route's order counts and fulfilment rate over sliding seven-day windows.

    The stream counts each order once in a daily total. Each total is then summed into the seven windows that cover it.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    orders = with_route_label(read_order_stream(tables, files_per_batch), tables.routes)
    daily_totals = (
        DAILY.label(orders, "created_at", utc=True)
        .groupBy("route", "day")
        .agg(
            *alias_columns(
                placed="count(*)",
                completed=count_where(COMPLETED),
                quick=count_if(ended_quickly()),
            )
        )
    )

    def publish(totals: DataFrame, _batch_id: int) -> None:
        with store.release() as release:
            release.write(ROUTE_WEEKS_TABLE, aggregate_sliding_weeks(totals))

    catch_up(daily_totals, store, publish, mode="complete")
    weekly_totals = store.read(ROUTE_WEEKS_TABLE, ROUTE_WEEKS_SCHEMA)
    return (
        empty_table(spark, ROUTE_WEEKS_SCHEMA)
        if weekly_totals is None
        else weekly_totals
    )


def aggregate_sliding_weeks(daily_totals: DataFrame) -> DataFrame:
    """Aggregate daily route totals into sliding seven-day windows, each identified by its ``end_day``."""
    return (
        daily_totals.withColumn(
            "end_day", explode(sequence("day", date_add("day", RECENT_DAYS - 1)))
        )
        .groupBy("route", "end_day")
        .agg(
            *alias_columns(
                placed="sum(placed)", completed="sum(completed)", quick="sum(quick)"
            )
        )
        .withColumn("fulfilment_pct", percent("completed", "placed"))
    )
