"""Detect drift between stored and recomputed monthly metrics, such as that caused by late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from haulometer.functions.expressions import first_match
from haulometer.functions.measures import percent_change, round_for_comparison
from haulometer.operators.reshape import to_long

DRIFT_THRESHOLD_PCT = 2.5

# Columns that only hold a section's population size and are excluded from drift detection.
BASE_COUNTS = ("total_orders", "orders_base", "base_orders")

DURATION_METRICS = ("p50_trip", "p80_trip")


def filter_recent_months(history: DataFrame, num_months: int = 6) -> DataFrame:
    """Keep the latest ``num_months`` months. A string ``month`` is cast to a date, and unparseable rows are dropped."""
    parsed = history.withColumn("month", col("month").try_cast("date")).where(
        "month IS NOT NULL"
    )
    return parsed.join(_latest_months(parsed, num_months), "month", "left_semi")


def detect_metric_drift(
    current: DataFrame,
    history: DataFrame,
    group_cols: Sequence[str] = (),
    threshold_pct: float = DRIFT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the last complete month's metrics that differ from their stored values by more than the threshold.

    Both inputs have one row per month and ``group_cols``, and one column per metric. The last complete month is the
    second latest in ``current``, or its only month. A change from zero is infinite drift; a metric that is null on
    either side is skipped.
    """
    keys = ["month", *group_cols]
    metrics = [
        name
        for name in current.columns
        if name in history.columns and name not in (*keys, *BASE_COUNTS)
    ]
    last_complete_month = _latest_months(current, 2).agg(F.min("month").alias("month"))
    history_long = to_long(history, keys, metrics).withColumnRenamed(
        "value", "prev_stored"
    )
    drift_pct = when(
        expr("prev_stored = 0 AND new_value != 0"), float("inf")
    ).otherwise(percent_change("new_value", "prev_stored"))
    return (
        history_long.join(
            to_long(current, keys, metrics).withColumnRenamed("value", "new_value"),
            [*keys, "metric"],
        )
        .join(last_complete_month, "month")
        .withColumn("drift_pct", drift_pct)
        .where(F.abs(round_for_comparison("drift_pct")) > threshold_pct)
    )


def read_duration_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of month, p50_trip and p80_trip. The header is validated, ignoring case and any byte-order mark."""
    schema = ", ".join(
        ["month DATE", *(f"{metric} DOUBLE" for metric in DURATION_METRICS)]
    )
    return spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def reconcile_durations(
    current: DataFrame, baseline: DataFrame, threshold_pct: float = DRIFT_THRESHOLD_PCT
) -> DataFrame:
    """Compare monthly trip percentiles with a baseline, marking each ``ok``, ``drift`` or ``missing`` on either side.

    ``sane`` is true if the month's current median is between zero and its 80th percentile.
    """
    validated = current.withColumn("sane", expr("p50_trip BETWEEN 0 AND p80_trip"))
    baseline_long = to_long(baseline, ["month"], DURATION_METRICS).withColumnRenamed(
        "value", "baseline"
    )
    status_conditions = {
        "missing": "value IS NULL OR baseline IS NULL",
        "ok": expr("value = baseline")
        | (F.abs(round_for_comparison("drift_pct")) <= threshold_pct),
    }
    return (
        baseline_long.join(
            to_long(validated, ["month", "sane"], DURATION_METRICS),
            ["month", "metric"],
            "full",
        )
        .withColumn("drift_pct", percent_change("value", "baseline"))
        .withColumn("status", first_match(status_conditions, "drift"))
        .selectExpr(
            "month",
            "metric",
            "baseline",
            "value",
            "drift_pct",
            "status",
            "sane IS TRUE AS sane",
        )
    )


def _latest_months(df: DataFrame, num_months: int) -> DataFrame:
    return df.select("month").distinct().orderBy(desc("month")).limit(num_months)
