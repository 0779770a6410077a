"""Incremental updates of demand chains from orders that may arrive out of order.

A late order can extend, merge or split chains of any age, so there is no watermark and state is never evicted.
State is stored in RocksDB, so each batch accesses only its own keys.

State is keyed by customer and clock hour to avoid one huge entry for a high-volume customer. The first stream stores
each hour's orders and builds chain segments (``pieces``) for the hours updated by a batch. Only an hour's first and
last segments can continue in another hour. The second stream lists all hours of the affected customers. The third
stores only those two boundary segments per hour, looks up the listed hours, and merges their segments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    struct,
)

from haulometer.freight.demand import (
    CHAIN_SORT_KEYS,
    CHAIN_VALUE_COLUMNS,
    is_shipment_retry,
    get_chain_steps,
    format_chains,
)
from haulometer.functions.expressions import alias_columns
from haulometer.functions.times import time_bucket_index
from haulometer.operators.grouping import top_n_per_key
from haulometer.operators.joins import union_by_name
from haulometer.operators.sequences import merge_chain_segments
from haulometer.sources.store import Release, Store
from haulometer.sources.tables import Tables
from haulometer.streaming.changes import UpsertTable, make_idempotent_batch_handler
from haulometer.streaming.demand import read_order_stream
from haulometer.streaming.runner import catch_up

# Upserts replace a whole part: either the inner chains of one customer-hour, or a customer's merged boundary segments.
CHAINS = UpsertTable(
    "chains",
    key="part",
    schema="first_order_id BIGINT, customer_id BIGINT, day DATE, orders BIGINT, fulfilled BOOLEAN",
)
CROSS_HOUR_PART = -1

SEGMENT_LOG = "pieces"
HOUR_LOG = "lists"


def stream_demand_chains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the demand chains table, including chains that are still open."""
    store = Store(spark, output_dir)
    steps = get_chain_steps(read_order_stream(Tables(spark, data_dir), files_per_batch))
    hourly_store = store.part("hours")
    segments = _log_segments(steps, hourly_store)
    customer_hours = _log_customer_hours(segments, hourly_store.part("customers"))
    batch_handler = make_idempotent_batch_handler(store, _replace_parts)
    catch_up(
        _get_affected_parts(segments, customer_hours),
        store,
        batch_handler,
        mode="update",
        large_state=True,
    )
    return CHAINS.read(store)


def _log_segments(steps: DataFrame, store: Store) -> DataFrame:
    """Log the segments of each hour that received new ``steps``, and return the log as a stream."""
    hourly_steps = (
        steps.withColumn("hour", time_bucket_index("created_at", "hour"))
        .groupBy("customer_id", "hour")
        .agg(
            collect_list(struct(*CHAIN_SORT_KEYS, *CHAIN_VALUE_COLUMNS)).alias("steps")
        )
    )

    def append_segments(batch: DataFrame, batch_id: int) -> None:
        # Each row supersedes earlier versions of its hour, so replaying a batch is safe.
        store.append_log(
            SEGMENT_LOG,
            _build_hourly_segments(batch).withColumn(
                "version", lit(batch_id).cast("bigint")
            ),
        )

    catch_up(hourly_steps, store, append_segments, mode="update", large_state=True)
    step_type = hourly_steps.schema["steps"].dataType.elementType.simpleString()
    segments_type = f"array<struct<head: {step_type}, tail: {step_type}, orders: bigint, is_first: boolean>>"
    schema = f"customer_id BIGINT, hour BIGINT, version BIGINT, outer_pieces {segments_type}, inner_pieces {segments_type}"
    return store.stream_log(SEGMENT_LOG, schema)


def _build_hourly_segments(hours: DataFrame) -> DataFrame:
    """Build each hour's boundary and inner segments. The latter are null if it has too few orders to have had any."""
    segments = hours.select("customer_id", "hour", explode("steps").alias("head"))
    segments = segments.selectExpr("*", "head AS tail", "1 AS orders")
    # A single-order segment has the same head and tail, so store only the head.
    collect_expr = "collect_list(struct(head, if(orders > 1, tail, NULL) AS tail, orders, is_first))"
    boundary_expr = f"{collect_expr} FILTER (WHERE is_first OR is_last)"
    inner_expr = f"if(sum(orders) > 2, {collect_expr} FILTER (WHERE NOT (is_first OR is_last)), NULL)"
    return (
        merge_chain_segments(
            segments, ["customer_id", "hour"], is_shipment_retry(), ["orders"]
        )
        .groupBy("customer_id", "hour")
        .agg(*alias_columns(outer_pieces=boundary_expr, inner_pieces=inner_expr))
    )


def _log_customer_hours(pieces: DataFrame, store: Store) -> DataFrame:
    """Log all hours, existing and new, of each customer with new segments, and return them as a stream."""
    # Wrap the hour in a struct so that collect_set keeps the null hour of orders without a timestamp.
    customers = pieces.groupBy("customer_id").agg(
        collect_set(struct("hour")).alias("hours")
    )
    catch_up(
        customers,
        store,
        lambda batch, _: store.append_log(HOUR_LOG, batch),
        mode="update",
        large_state=True,
    )
    hour_log = store.stream_log(
        HOUR_LOG, "customer_id BIGINT, hours ARRAY<STRUCT<hour: BIGINT>>"
    )
    return hour_log.select("customer_id", inline("hours"))


def _get_affected_parts(pieces: DataFrame, hours: DataFrame) -> DataFrame:
    """Return a stream of the parts to replace, with a row of segments for each of their hours."""
    # Rows from ``hours`` have no version, so they leave the state unchanged and only re-emit the stored segments.
    boundary_segments = (
        union_by_name([pieces, hours])
        .groupBy("customer_id", "hour")
        .agg(*alias_columns(pieces="max_by(outer_pieces, version)"))
        .withColumn(
            "part",
            struct("customer_id", lit(CROSS_HOUR_PART).cast("bigint").alias("hour")),
        )
    )
    inner_segments = pieces.where("inner_pieces IS NOT NULL").selectExpr(
        "customer_id",
        "hour",
        "version",
        "inner_pieces AS pieces",
        "struct(customer_id, hour) AS part",
    )
    return union_by_name([boundary_segments, inner_segments])


def _replace_parts(
    batch: DataFrame, release: Release, earlier: Sequence[Release]
) -> None:
    part_keys = ["customer_id", "part"]
    # Repartition once so that selecting the latest versions and merging segments share a single shuffle.
    latest = top_n_per_key(
        batch.repartition(*part_keys), [*part_keys, "hour"], [desc("version")]
    )
    # Keep a placeholder row for a part with no segments so that its previous chains are still deleted.
    segments = latest.select(*part_keys, inline_outer("pieces")).withColumn(
        "tail", coalesce("tail", "head")
    )
    merged = merge_chain_segments(
        segments, part_keys, col("is_first") & is_shipment_retry(), ["orders"]
    )
    chains = release.write("parts", format_chains(merged, "part", "is_first"))
    CHAINS.replace(
        chains.where("orders > 0").drop("is_first"),
        release,
        earlier,
        keys=chains.where("is_first"),
    )
