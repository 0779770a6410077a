"""Test helpers for building small input tables and comparing results with reference SQL run in DuckDB."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import haulometer
from haulometer.sources.schemas import SCHEMAS

SQL_FILES = {
    path.stem: path for path in Path(haulometer.__file__).parent.glob("*/sql/*.sql")
}

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, coercing ISO date/time strings and decimals. Missing columns are null."""
    schema = arrow_schema(table)
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]
) -> str:
    assert rows_by_table.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(item, data_type.field(name).type)
            for name, item in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def run_sql(sql: str, input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(input_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection.execute(sql)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def plan_of(frame: DataFrame) -> str:
    """Return the formatted physical plan. After an action on the DataFrame, this is the final AQE plan."""
    with redirect_stdout(StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def largest_task_share(frame) -> float:
    partition_sizes = [
        row["count"] for row in frame.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in frame.select(*(columns or frame.columns)).collect()
    )


def collect_single_row(frame: DataFrame) -> dict:
    (row,) = frame.collect()
    return row.asDict()


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float values first, so floating-point error does not reorder rows."""

    def sort_key(row):
        exact_values = (
            value for value in row if value is not None and not isinstance(value, float)
        )
        return [(type(value).__name__, value) for value in exact_values], str(row)

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(frame: DataFrame, sql_file: Path, input_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    result = run_sql(sql_file.read_text(), input_dir)
    expected_dtypes = [
        (name, DUCKDB_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert (
        frame.dtypes == expected_dtypes
    ), f"got {frame.dtypes}, expected {expected_dtypes}"
    expected_rows = result.fetchall()
    assert_same_rows([tuple(row) for row in frame.collect()], expected_rows)
    return len(expected_rows)
