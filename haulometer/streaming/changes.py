"""Merge-on-read upserts for tables that are too large to rewrite in every micro-batch.

Each batch publishes a delta release containing only the replaced keys and their new rows. Readers take each key's rows
from the latest release that contains it. Periodically a batch also writes the unchanged rows, creating a full snapshot
that limits how many releases readers must merge. Releases are numbered by batch ID so that replays can be skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from haulometer.operators.reshape import empty_table
from haulometer.sources.store import Release, Store

# Snapshot interval. Part of the storage format: output written with one value cannot be read with another.
WHOLE_EVERY = 32

BatchUpdateFn = Callable[[DataFrame, Release, Sequence[Release]], None]


def make_idempotent_batch_handler(
    store: Store, update_fn: BatchUpdateFn
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that applies ``update_fn(batch, release, earlier)`` exactly once per batch."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        recent_releases = store.releases(last=WHOLE_EVERY)
        last_batch_id = recent_releases[-1].number if recent_releases else -1
        if batch_id == last_batch_id + 1:
            with store.release(batch_id) as release:
                update_fn(batch, release, recent_releases)
        elif batch_id == last_batch_id:
            # Streaming state is only committed once the batch is fully consumed, even on a replay.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{store.folder} ends at batch {last_batch_id}, but its saved progress is at {batch_id}"
            )

    return handle_batch


@dataclass(frozen=True)
class UpsertTable:
    """A table whose rows are upserted by ``key`` in each batch. ``schema`` defines the columns exposed to readers."""

    name: str
    key: str
    schema: str

    def replace(
        self,
        df: DataFrame,
        release: Release,
        earlier: Sequence[Release],
        keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key. To also delete keys with no new rows, pass all affected keys as ``keys``."""
        df = release.write(self.name, _with_release_number(df, release))
        keys = _with_release_number(
            (df if keys is None else keys).select(self.key), release
        )
        if release.number % WHOLE_EVERY:
            release.write(f"{self.name}_replaced", keys)
        elif earlier:
            release.write(
                f"{self.name}_kept", self._without(self._current(earlier), keys)
            )

    def read(self, store: Store) -> DataFrame:
        """Read the current table from a stream's output store. The result is empty before the first batch."""
        empty_df = empty_table(store.spark, self.schema)
        releases = store.releases(last=WHOLE_EVERY)
        return (
            self._current(releases).select(*empty_df.columns) if releases else empty_df
        )

    def _current(self, releases: Sequence[Release]) -> DataFrame:
        snapshot, *deltas = releases[-1 - releases[-1].number % WHOLE_EVERY :]
        unchanged_paths = (
            [f"{snapshot.folder}/{self.name}_kept"] if snapshot.number else []
        )
        df = snapshot.spark.read.parquet(
            *unchanged_paths, *(f"{r.folder}/{self.name}" for r in [snapshot, *deltas])
        )
        replaced_key_paths = [
            f"{release.folder}/{self.name}_replaced" for release in deltas
        ]
        return (
            self._without(df, snapshot.spark.read.parquet(*replaced_key_paths))
            if deltas
            else df
        )

    def _without(self, df: DataFrame, replaced_keys: DataFrame) -> DataFrame:
        replaced_keys = replaced_keys.selectExpr(
            f"{self.key} AS replaced_key", "written_in AS replaced_in"
        )
        return df.join(
            replaced_keys,
            expr(f"{self.key} = replaced_key AND written_in < replaced_in"),
            "left_anti",
        )


def _with_release_number(df: DataFrame, release: Release) -> DataFrame:
    return df.withColumn("written_in", lit(release.number).cast("bigint"))
