"""Working storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's checkpoint directory.

    The checkpoint directory is required except in local mode, which falls back to a temporary directory.
    Results are read lazily from these paths, so cleanup is left to the directory's retention policy.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = _local_temp_folder()
    return f"{base_dir.rstrip('/')}/{label}-{uuid4().hex}"


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to working storage and read them back, to reuse them across steps or truncate lineage."""
    path = new_work_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_aggregate(
    rows: DataFrame, label: str, agg_expr: str
) -> tuple[DataFrame, Any]:
    """Stage ``rows`` and return the staged DataFrame with the value of a SQL aggregate over it."""
    staged_df = stage(rows, label)
    return staged_df, staged_df.selectExpr(agg_expr).collect()[0][0]


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="haulometer-")
