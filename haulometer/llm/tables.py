"""Reader for the corpus tables: ``documents``, ``pages``, ``embeddings``, ``benchmark``, ``conversations``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, keeping all columns so that filters can pass them through."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
