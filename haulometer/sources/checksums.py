"""Detect which days of an input have changed since the last run, without relying on update timestamps.

A watermark on update time would miss late-arriving rows, in-place corrections and deletes. A daily sum of row
hashes detects all three. Computing it reads only the relevant columns and shuffles one row per day per task.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, explode, expr, lit

from haulometer import __version__
from haulometer.operators.joins import union_by_name
from haulometer.sources.store import Release

log = logging.getLogger(__name__)

_CHECKSUMS_METADATA_KEY = "checksums"


def hash_rows_by_day(df: DataFrame, *day_columns: Column) -> DataFrame:
    """Hash each full row and return a (``hash``, ``day``) row for each of its distinct, non-null days."""
    # Spark's hash skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in df.columns)})"
    )
    hashed_df = df.select(
        row_hash.alias("hash"), array_distinct(array(*day_columns)).alias("days")
    )
    return hashed_df.select("hash", explode("days").alias("day")).where(
        "day IS NOT NULL"
    )


def collect_distinct_days(*dfs: DataFrame) -> set[date]:
    """Collect the distinct ``day`` values to the driver. The result is bounded by the number of calendar days."""
    return {
        row.day
        for row in union_by_name([df.select("day") for df in dfs]).distinct().collect()
    }


def get_recomputed_days(release: Release) -> list[date]:
    """Return the days that a release recomputed, in ascending order."""
    return list(
        map(date.fromisoformat, release.read_note(_CHECKSUMS_METADATA_KEY)["redone"])
    )


@dataclass(frozen=True)
class Checksums:
    """Checksums keyed by input name and ISO date string. ``recipe`` identifies the logic that builds the output."""

    inputs: Mapping[str, Mapping[str, str]]
    recipe: str = __version__

    @classmethod
    def take(cls, **inputs: DataFrame) -> "Checksums":
        """Compute daily checksums from ``hash_rows_by_day`` outputs in a single job."""
        hashed_df = union_by_name(
            [df.withColumn("input", lit(name)) for name, df in inputs.items()]
        )
        checksum_rows = (
            hashed_df.groupBy("input", "day")
            .agg(expr("string(sum(CAST(hash AS DECIMAL(20))))"))
            .collect()
        )
        return cls(
            {
                name: {
                    str(day): checksum
                    for source, day, checksum in checksum_rows
                    if source == name
                }
                for name in inputs
            }
        )

    def stored_in(self, release: Release | None) -> "Checksums | None":
        """Load a release's input checksums, or return None if they are missing or have a different ``recipe``."""
        metadata = release.read_note(_CHECKSUMS_METADATA_KEY) if release else {}
        return (
            Checksums(metadata["inputs"], self.recipe)
            if metadata.get("recipe") == self.recipe
            else None
        )

    def write(self, release: Release, recomputed_days: Collection[date]) -> None:
        """Write these checksums and the recomputed days to the release metadata."""
        log.info(
            "%d days are computed anew for %s", len(recomputed_days), release.folder
        )
        release.write_note(
            _CHECKSUMS_METADATA_KEY,
            {
                "recipe": self.recipe,
                "inputs": self.inputs,
                "redone": sorted(recomputed_days),
            },
        )

    def changed_since(self, previous: "Checksums | None", input_name: str) -> set[date]:
        """Return the days of an input that were added, removed or modified since ``previous``."""
        previous_checksums = previous.inputs[input_name] if previous else {}
        return {
            date.fromisoformat(day)
            for day, _ in self.inputs[input_name].items() ^ previous_checksums.items()
        }
