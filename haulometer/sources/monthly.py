"""Monthly partition replacement for tables that are too large to rewrite on every run.

A release stores only the partitions it replaced, plus a manifest mapping each month to the release that stores it.
Publishing the manifest commits the change, so a failed run leaves the table unchanged.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from haulometer.functions.times import truncate_to_month
from haulometer.operators.periods import DateRange, falls_on_days
from haulometer.operators.reshape import empty_table
from haulometer.sources.store import Release


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by the month of its ``time`` column, which must be non-null and in local time."""

    name: str
    time: str

    def read(
        self,
        release: Release,
        month_filter: Callable[[date], bool] = lambda month: True,
    ) -> DataFrame:
        """Read the table as of a release, optionally pruning partitions with ``month_filter``."""
        schema = StructType.fromJson(release.read_note(self.name)["schema"])
        paths = [
            self._folder(source_release, month)
            for month, source_release in self.holders(release).items()
            if month_filter(month)
        ]
        return (
            release.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(release.spark, schema)
        )

    def holders(self, release: Release | None) -> dict[date, Release]:
        """Map each month to the release that stores it, as of ``release``. Retention must not delete these releases."""
        release_names = (
            release.read_note(self.name).get("months", {}) if release else {}
        )
        return {
            date.fromisoformat(month): release.sibling(name)
            for month, name in release_names.items()
        }

    def is_whole(self, release: Release | None) -> bool:
        """Return whether the table was written and all of its partitions still exist."""
        if not (release and release.read_note(self.name)):
            return False
        return all(
            source_release.names_in(f"{self.name}/month={month}")
            for month, source_release in self.holders(release).items()
        )

    def replace_months(
        self,
        release: Release,
        previous_release: Release | None,
        df: DataFrame,
        date_range: DateRange,
    ) -> DataFrame:
        """Replace the whole monthly partitions in ``date_range`` with ``df`` and return the updated table."""
        return self._write(
            release, previous_release, self._by_month(df), date_range.includes
        )

    def replace_days(
        self,
        release: Release,
        previous_release: Release | None,
        df: DataFrame,
        days: Collection[date],
    ) -> DataFrame:
        """Replace ``days`` with ``df`` and return the table. Other rows in those months are copied without a shuffle."""
        is_affected_month = {day.replace(day=1) for day in days}.__contains__
        df = self._by_month(df)
        if previous_release:
            unchanged_df = self.read(previous_release, is_affected_month).where(
                f"NOT {falls_on_days(days, self.time)}"
            )
            df = df.unionByName(
                unchanged_df.withColumn("month", truncate_to_month(self.time))
            )
        return self._write(release, previous_release, df, is_affected_month)

    def _by_month(self, df: DataFrame) -> DataFrame:
        # Rebalancing, unlike repartitioning, splits a large month across multiple tasks.
        return df.withColumn("month", truncate_to_month(self.time)).hint(
            "rebalance", "month"
        )

    def _write(
        self,
        release: Release,
        previous_release: Release | None,
        df: DataFrame,
        is_replaced: Callable[[date], bool],
    ) -> DataFrame:
        df.write.parquet(f"{release.folder}/{self.name}", partitionBy="month")
        retained_months = {
            str(month): source_release.name
            for month, source_release in self.holders(previous_release).items()
            if not is_replaced(month)
        }
        written_months = {
            name.removeprefix("month="): release.name
            for name in release.names_in(self.name)
        }
        release.write_note(
            self.name,
            {
                "schema": df.drop("month").schema.jsonValue(),
                "months": retained_months | written_months,
            },
        )
        return self.read(release)

    def _folder(self, source_release: Release, month: date) -> str:
        return f"{source_release.folder}/{self.name}/month={month}"
