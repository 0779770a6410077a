"""Data quality checks that run against a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulometer.freight.rules import get_customer_orders
from haulometer.moving.durations import TIMED_MOVE, stage_durations
from haulometer.quality import digest_checks, drift, inputs
from haulometer.settings import REPORT_DATE, TODAY
from haulometer.sources.tables import Tables


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    report_days: Sequence[date] = (REPORT_DATE, TODAY),
) -> DataFrame:
    """Check whether each feed has been loaded through the end of each report day."""
    return inputs.check_feed_freshness(Tables(spark, data_dir), report_days)


def join_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the main joins would drop or duplicate."""
    return inputs.check_join_relationships(Tables(spark, data_dir))


def stale_open_orders(
    spark: SparkSession, data_dir: str, report_end: date = REPORT_DATE
) -> DataFrame:
    """Report open freight orders by city and flag those that appear stale."""
    tables = Tables(spark, data_dir)
    return inputs.stale_open_orders(
        get_customer_orders(tables), tables.routes, report_end
    )


def segment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether weekly completed move counts reconcile across segments and cities."""
    return digest_checks.segment_consistency(Tables(spark, data_dir).move_orders)


def duration_baseline_check(
    spark: SparkSession, data_dir: str, baseline_csv: str
) -> DataFrame:
    """Compare monthly trip duration percentiles against an approved baseline file."""
    current_df = stage_durations(Tables(spark, data_dir).move_orders.where(TIMED_MOVE))
    return drift.reconcile_durations(
        current_df, drift.read_duration_baseline(spark, baseline_csv)
    )
