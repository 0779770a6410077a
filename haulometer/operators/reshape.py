"""Reshape metric tables between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import StructType

from haulometer.functions.expressions import SqlExpr, column, label_array, alias_columns


def to_long(
    df: DataFrame, id_cols: Sequence[str], metrics: Iterable[str] | None = None
) -> DataFrame:
    """Unpivot ``metrics`` (by default, all non-ID columns) into (``id_cols``, metric, value) rows, keeping nulls."""
    metrics = (
        [name for name in df.columns if name not in id_cols]
        if metrics is None
        else list(metrics)
    )
    cast_df = df.selectExpr(
        *id_cols, *(f"CAST({name} AS DOUBLE) AS {name}" for name in metrics)
    )
    return cast_df.unpivot(list(map(column, id_cols)), None, "metric", "value")


def unpivot_variants(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    variants: Mapping[str, Mapping[str, SqlExpr]],
) -> DataFrame:
    """Unpivot each row into one row per variant, named in ``label_col``. All variants must define the same columns."""
    structs = (
        struct(lit(name).alias(label_col), *alias_columns(**columns))
        for name, columns in variants.items()
    )
    return df.select(*id_cols, inline(array(*structs)))


def build_label_grid(spark: SparkSession, **labels: Iterable) -> DataFrame:
    """Build the Cartesian product of fixed labels, giving the rows a report shows even when it has no data."""
    grid = spark.range(1, numPartitions=1)
    for name, values in labels.items():
        grid = grid.withColumn(name, explode(label_array(*values)))
    return grid.select(*labels)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )
