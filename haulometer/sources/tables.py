"""Readers for the input tables in a data folder, each stored as ``<name>.parquet`` (a file or a folder of files)."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from haulometer.operators.joins import broadcast_if_small
from haulometer.session import run_concurrently
from haulometer.sources.schemas import REPORTED_TIMES, SCHEMAS
from haulometer.sources.store import stream_files

# Reading a Parquet footer triggers a Spark job, so each table's schema is validated only on first use.
# Jobs that publish output call ``Tables.verify`` to revalidate.
# Validation also caches which ``<time>_date`` columns each table has.
_date_columns: dict[str, list[str]] = {}


class MissingColumnError(ValueError):
    """Raised when an input table is missing a column from its declared schema."""


class Tables:
    """Exposes each input table as an attribute, loaded lazily with its declared schema.

    To use a table from another source, such as a catalog, pass it as a keyword override:
    ``Tables(spark, folder, accounts=spark.table("crm.accounts"))``.
    """

    accounts: DataFrame
    move_leads: DataFrame
    move_orders: DataFrame
    supervisor_actions: DataFrame
    support_tickets: DataFrame
    sheet_rows: DataFrame
    partners: DataFrame
    routes: DataFrame
    freight_orders: DataFrame
    batch_links: DataFrame
    app_events: DataFrame
    heavy_demand: DataFrame
    freight_claims: DataFrame

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        if unknown_tables := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._given = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = self._given[name] if name in self._given else self._read(name)
        setattr(self, name, df)
        return df

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        tables = Tables(self.spark, self.folder, **self._given | overrides)
        # Reuse loaded DataFrames and their file listings so that all steps of a job see the same rows.
        vars(tables).update(
            {name: df for name, df in vars(self).items() if name in SCHEMAS} | overrides
        )
        return tables

    def verify(self, *names: str) -> None:
        """Raise if a table is missing a declared column or nested field, which would silently be read as null."""
        run_concurrently(
            self.spark, {name: partial(self._verify, name) for name in names}
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's files in arrival order. The table's folder must exist but may be empty."""
        try:
            self._verify(name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        return stream_files(
            self.spark, self.folder, f"{name}.parquet", SCHEMAS[name], files_per_batch
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _verify(self, name: str) -> None:
        df = (
            self._given[name]
            if name in self._given
            else self.spark.read.parquet(self._path(name))
        )
        if missing_fields := _field_paths(
            StructType.fromDDL(SCHEMAS[name])
        ) - _field_paths(df.schema):
            raise MissingColumnError(
                f"{name} lacks {', '.join(sorted(missing_fields))}"
            )
        if name not in self._given:
            candidates = (
                f"{time_column}_date" for time_column in REPORTED_TIMES.get(name, ())
            )
            _date_columns[self._path(name)] = [
                column for column in candidates if (column, "date") in df.dtypes
            ]

    def _read(self, name: str) -> DataFrame:
        if self._path(name) not in _date_columns:
            self._verify(name)
        schema = ", ".join(
            [
                SCHEMAS[name],
                *(f"{column} DATE" for column in _date_columns[self._path(name)]),
            ]
        )
        df = self.spark.read.schema(schema).parquet(self._path(name))
        # Routes is only used as a lookup table, and shuffling orders on so few join keys would leave most tasks idle.
        return broadcast_if_small(df) if name == "routes" else df


def _field_paths(data_type: DataType, prefix: str = "") -> set[str]:
    if isinstance(data_type, ArrayType):
        return _field_paths(data_type.elementType, prefix)
    if isinstance(data_type, StructType):
        nested_paths = (
            _field_paths(field.dataType, f"{prefix}{field.name.lower()}.")
            for field in data_type
        )
        return set().union(*nested_paths)
    return {prefix.rstrip(".")}
