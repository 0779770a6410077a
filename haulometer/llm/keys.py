"""Content fingerprints and helpers for joining derived results back to a large table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, struct, xxhash64

from haulometer.sources.workspace import stage

FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"

# Broadcast thresholds. A staged table within both limits uses tens of MB per executor.
BROADCAST_FILE_BYTES = 16 << 20
BROADCAST_ROWS = 500_000


def fingerprint(content: Column | str) -> Column:
    """Return a 128-bit content hash. Unlike an id, it is never null and matches only for duplicate values."""
    return struct(
        xxhash64(content).alias("high"), xxhash64(lit(1), content).alias("low")
    )


def with_text_fingerprint(documents: DataFrame) -> DataFrame:
    """Add a text ``fingerprint``, nesting the original columns in a ``row`` struct to avoid name collisions."""
    return documents.select(
        struct("*").alias("row"), fingerprint(expr("string(text)")).alias("fingerprint")
    )


def stage_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame for a join with a large table, adding a broadcast hint if it is small enough.

    Above the thresholds, both sides are shuffled. A staged table has no partitioning to preserve, so adaptive
    query execution can split skewed partitions.
    """
    df = stage(df, label)
    file_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        broadcast(df)
        if file_bytes <= BROADCAST_FILE_BYTES and df.count() <= BROADCAST_ROWS
        else df
    )
