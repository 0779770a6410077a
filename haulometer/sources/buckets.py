"""Stage tables bucketed on a join key so they can be joined repeatedly without a shuffle."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from haulometer.operators.joins import SALT_COLUMN, estimated_bytes
from haulometer.session import run_concurrently, get_shuffle_partitions
from haulometer.sources.store import qualify_path

BUCKET_BYTES = 16 << 20

# A key is hot if it alone would fill 1 / _PARTS_PER_BUCKET of a bucket. There is one salt value per part,
# capped because each hot key's lookup row is replicated for every salt value.
_PARTS_PER_BUCKET = 4
_MAX_PARTS = 2048


def stage_bucketed_pair(
    left: DataFrame, right: DataFrame, key: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write two identically bucketed tables under ``folder`` and read them back. Assumes few rows per ``key``."""
    return _write_bucketed_pair(left, right, [key], _bucket_count(left, right), folder)


def stage_bucketed_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Stage both sides of a ``lookup_join`` like ``stage_bucketed_pair``, allowing hot or null keys in ``rows``.

    Adaptive execution cannot split a bucket, so skew is handled by salting. One shuffle-free pass finds candidate
    hot keys. Their rows are salted across all buckets, and their ``lookup_df`` row is replicated for each salt value.
    """
    n_buckets = _bucket_count(rows, lookup_df)
    n_salts = min(_PARTS_PER_BUCKET * n_buckets, _MAX_PARTS)
    is_hot_key = col(key).isin(
        rows.where(isnotnull(key)).freqItems([key], 1 / n_salts).first()[0]
    )
    row_salt = when(
        is_hot_key | isnull(key), pmod(F.hash(*rows.columns), lit(n_salts))
    ).otherwise(0)
    lookup_salt = explode(sequence(lit(0), when(is_hot_key, n_salts - 1).otherwise(0)))
    rows = rows.withColumn(SALT_COLUMN, row_salt)
    lookup_df = lookup_df.withColumn(SALT_COLUMN, lookup_salt)
    return _write_bucketed_pair(rows, lookup_df, [key, SALT_COLUMN], n_buckets, folder)


def _bucket_count(left: DataFrame, right: DataFrame) -> int:
    return min(
        2 + max(map(estimated_bytes, (left, right))) // BUCKET_BYTES,
        get_shuffle_partitions(left.sparkSession),
    )


def _write_bucketed_pair(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_buckets: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    sides = {"left": left, "right": right}
    write_steps = {
        side: partial(_write, df, keys, n_buckets, f"{folder}/{side}")
        for side, df in sides.items()
    }
    return tuple(run_concurrently(left.sparkSession, write_steps).values())


def _write(
    rows: DataFrame, keys: Sequence[str], n_buckets: int, path: str
) -> DataFrame:
    """Write a bucketed table and read it back.

    Bucketing requires a catalog table. The returned DataFrame retains the bucket spec, so the catalog entry is
    dropped immediately, leaving the files in place.
    """
    spark = rows.sparkSession
    table_name = f"haulometer_{uuid4().hex}"
    writer = rows.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
    # Qualify the path because the catalog resolves relative paths against its warehouse directory.
    writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
