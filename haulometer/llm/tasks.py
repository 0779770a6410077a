"""Helpers for running NumPy and Arrow functions in Spark tasks, in batches of a few megabytes."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib.resources import files
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulometer.llm.storage import upload
from haulometer.sources.workspace import new_work_folder

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Small enough for the allocator to reuse working arrays across batches.
BATCH_BYTES = 2_500_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, passed as non-empty batches of at most ``BATCH_BYTES`` or a single row."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(
            sub_batch for batch in batches for sub_batch in _split_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The Python worker is reused, so release memory to keep peak usage from accumulating across tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless ``func`` to each batch. See ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, for record-by-record file I/O. See ``map_partitions``."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches: Batches) -> Iterator[Columns]:
        buffered_rows, buffered_bytes = [], 0
        for row in func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffered_rows.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row))
            if buffered_bytes >= BATCH_BYTES:
                yield dict(zip(column_names, zip(*buffered_rows)))
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield dict(zip(column_names, zip(*buffered_rows)))

    return map_partitions(df, process_partition, schema)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], schema: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF that returns its outputs as struct fields. Other columns stay in the JVM."""
    _prepare_session(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(values: pa.Array) -> pa.Array:
        results = (
            func(batch["values"])
            for batch in _split_batch(pa.record_batch({"values": values}))
        )
        result_batches = [
            pa.record_batch(list(fields), schema=arrow_schema) for fields in results
        ]
        return (
            pa.Table.from_batches(result_batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(run, schema)


def _split_batch(batch: pa.RecordBatch) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        # Target 80% of the limit to leave headroom for variable row sizes.
        rows_per_slice = max(int(0.8 * batch.num_rows * BATCH_BYTES / batch.nbytes), 1)
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from _split_batch(batch.slice(start, rows_per_slice))
    elif batch.num_rows:
        yield batch


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size, unless it is already configured.

    Spark holds several copies of each batch off-heap, and the default limit is 64 MB per batch.
    """
    _ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, int(0.9 * BATCH_BYTES))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so that it need not be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("haulometer", files("haulometer"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark.sparkContext.addPyFile(
        upload(
            spark, f"{new_work_folder(spark, 'haulometer')}.zip", zip_buffer.getvalue()
        )
    )
    _contexts_with_package.add(spark.sparkContext)
