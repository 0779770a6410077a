"""Partition a data folder by date so that a report reads only the files for its date range.

Spark can skip Parquet data using a date filter, but not a TIMESTAMP_NTZ filter. Each timestamp that reports filter on
therefore gets a ``<timestamp>_date`` column. A row has several such timestamps, so it is partitioned by the range of
periods they span, from ``active_from`` to ``active_to``; a range filter on any one of them then prunes most partitions.
``DateRange.keep`` uses these columns whenever a table has them.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    date_sub,
    expr,
    lit,
    to_date,
)

from haulometer.functions.expressions import alias_columns
from haulometer.functions.times import period_start
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import ACTIVE_SPAN
from haulometer.quality.inputs import FEED_TIMESTAMP_COLUMNS, FeedFreshnessObserver
from haulometer.session import run_concurrently
from haulometer.sources.schemas import DERIVED_TIMES, REPORTED_TIMES, SCHEMAS
from haulometer.sources.store import Release, Store
from haulometer.sources.tables import Tables

log = logging.getLogger(__name__)

FEEDS_METADATA_KEY = "feeds"


def apply_date_layout(
    table: DataFrame, ts_cols: tuple[str, ...], grain: str
) -> DataFrame:
    """Add the date columns, range-partition into evenly sized tasks, and sort by partition columns, then by date."""
    date_cols = {
        f"{ts_col}_date": to_date(expr(DERIVED_TIMES.get(ts_col, ts_col)))
        for ts_col in ts_cols
    }
    first_period, last_period = (
        period_start(bound_fn(array(*date_cols)), grain)
        for bound_fn in (array_min, array_max)
    )
    partition_cols = dict(
        zip(
            ACTIVE_SPAN,
            (first_period, date_sub(last_period + expr(f"INTERVAL 1 {grain}"), 1)),
        )
    )
    # The hash lets range partitioning split a skewed day across tasks.
    sort_cols = [*ACTIVE_SPAN, *date_cols]
    with_dates = table.withColumns(date_cols).withColumns(partition_cols)
    return with_dates.repartitionByRange(
        *sort_cols, F.hash(table.columns[0])
    ).sortWithinPartitions(*sort_cols)


def publish_layout(tables: Tables, store: Store, grain: str = "week") -> Tables:
    """Publish and return the declared columns of all tables, partitioning fact tables by day, week or month.

    The release can be used as a regular data folder. Each feed's latest timestamp is observed during the writes and
    saved as release metadata.
    """
    tables.verify(*SCHEMAS)
    observer = FeedFreshnessObserver(tables, FEED_TIMESTAMP_COLUMNS)
    with store.release() as release:
        write_steps = {
            name: partial(_write, release, name, getattr(observer.tables, name), grain)
            for name in SCHEMAS
        }
        run_concurrently(tables.spark, write_steps)
        release.write_note(
            FEEDS_METADATA_KEY,
            {feed: observer.latest_local(feed) for feed in FEED_TIMESTAMP_COLUMNS},
        )
    log.info("Reports can now take %s as their data folder", release.folder)
    return Tables(tables.spark, release.folder)


def table_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grain: str = "week",
) -> DataFrame:
    """Publish the data folder partitioned by date, and return the row count per partition of each fact table."""
    partitioned_tables = publish_layout(
        Tables(spark, data_dir), Store(spark, output_dir), grain
    )
    fact_tables = run_concurrently(
        spark,
        {name: partial(getattr, partitioned_tables, name) for name in REPORTED_TIMES},
    )
    empty_span_df = spark.range(0).selectExpr(
        *(f"date(NULL) AS {column}" for column in ACTIVE_SPAN)
    )
    span_dfs = [
        table.select(
            lit(name).alias("fact"),
            *(column for column in ACTIVE_SPAN if column in table.columns),
        )
        for name, table in fact_tables.items()
    ]
    return (
        union_by_name([*span_dfs, empty_span_df])
        .groupBy("fact", *ACTIVE_SPAN)
        .agg(*alias_columns(n_rows="count(*)"))
    )


def _write(release: Release, name: str, table: DataFrame, grain: str) -> None:
    folder = f"{name}.parquet"
    if name not in REPORTED_TIMES:
        release.write(folder, table)
        return
    apply_date_layout(table, REPORTED_TIMES[name], grain).write.partitionBy(
        *ACTIVE_SPAN
    ).parquet(f"{release.folder}/{folder}")
    # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
    if not release.names_in(folder):
        table.limit(0).write.mode("append").parquet(f"{release.folder}/{folder}")
