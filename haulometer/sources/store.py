"""Atomic publishing of a job's output tables.

Each run writes plain Parquet tables to a new folder, ``release-<number>-<attempt>``, and adds a ``_PUBLISHED``
marker once all writes succeed. Readers only see releases with this marker. Nothing is overwritten or renamed,
so a failed run leaves previous outputs intact, even on object stores.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulometer.session import run_concurrently
from haulometer.sources.workspace import new_work_folder

log = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"

_MAX_FILE_AGE = "365000d"


class ConcurrentReleaseError(RuntimeError):
    """Raised when two runs write to a store concurrently. The failed run published nothing and can be retried."""


@dataclass(frozen=True)
class Release:
    """The tables written by one run."""

    spark: SparkSession
    number: int
    folder: str

    @property
    def name(self) -> str:
        """The name of the release folder."""
        return self.folder.rpartition("/")[2]

    def sibling(self, name: str) -> "Release":
        """Return the release with the given name from the same store."""
        return _parse_release(self.spark, self.folder.rpartition("/")[0], name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        df.write.parquet(
            f"{self.folder}/{name}", partitionBy=list(partition_by) or None
        )
        written_df = self.read(name, df.schema)
        return written_df.select(*df.columns) if partition_by else written_df

    def write_all(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        partition_by: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently; see ``write``."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name](), partition_by)

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from this release. Columns in ``schema`` that are missing from the files are null."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.folder}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the release contains a table or file with the given name."""
        fs, path = _get_fs_and_path(self.spark, f"{self.folder}/{name}")
        return fs.exists(path)

    def write_note(self, name: str, metadata: Mapping) -> None:
        """Write release metadata as JSON without running a Spark job. Dates are serialized as ISO strings."""
        fs, path = _get_fs_and_path(self.spark, f"{self.folder}/{name}.json")
        with closing(fs.create(path, False)) as stream:
            stream.write(json.dumps(metadata, default=str).encode())

    def read_note(self, name: str) -> dict:
        """Return the metadata saved by ``write_note``, or an empty dict if there is none."""
        fs, path = _get_fs_and_path(self.spark, f"{self.folder}/{name}.json")
        if not fs.exists(path):
            return {}
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def names_in(self, folder: str) -> list[str]:
        """List the names of the data files and folders directly under ``folder`` in this release."""
        fs, pattern = _get_fs_and_path(self.spark, f"{self.folder}/{folder}/[^._]*")
        return [status.getPath().getName() for status in fs.globStatus(pattern) or ()]


class Store:
    """A job's output folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Use ``folder`` for output, defaulting to a new folder in the session's working storage."""
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_work_folder(spark, "output")
        )

    def part(self, name: str) -> "Store":
        """Return a nested store with its own releases, e.g. for a single report date."""
        return Store(self.spark, f"{self.folder}/{name}")

    @contextmanager
    def release(self, number: int | None = None) -> Iterator[Release]:
        """Open release ``number`` (the next one by default) and publish it if the block exits without an error.

        Any stored tables that the release depends on must be read inside the block. If another run publishes in the
        meantime, ``ConcurrentReleaseError`` is raised to prevent a lost update.
        """
        previous = self.latest()
        if number is None:
            number = previous.number + 1 if previous else 1
        release = Release(
            self.spark, number, f"{self.folder}/release-{number:08d}-{uuid4().hex[:8]}"
        )
        yield release
        if not self._publish(release, previous):
            raise ConcurrentReleaseError(
                f"another run has published to {self.folder} since this one began"
            )
        log.info("Published %s", release.folder)

    def releases(self, last: int | None = None) -> list[Release]:
        """Return published releases, oldest first, optionally limited to the ``last`` most recent."""
        return list(islice(self._newest_first(), last))[::-1]

    def latest(self) -> Release | None:
        """Return the latest published release, or None if there is none."""
        return next(self._newest_first(), None)

    def read(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame | None:
        """Read a table from the latest published release. Return None if the release or table does not exist."""
        latest = self.latest()
        return latest.read(name, schema) if latest and latest.has(name) else None

    def require(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Like ``read``, but raise ``FileNotFoundError`` if the table is missing."""
        if (df := self.read(name, schema)) is None:
            raise FileNotFoundError(
                f"no table {name} has been published to {self.folder}"
            )
        return df

    def append_log(self, name: str, df: DataFrame) -> None:
        """Write rows to an append-only log stored alongside the releases."""
        df.write.mode("append").parquet(f"{self.folder}/{name}")

    def read_log(self, name: str) -> DataFrame:
        """Read all rows appended to a log."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def stream_log(self, name: str, schema: str) -> DataFrame:
        """Read a log as a stream. The log does not need to exist yet."""
        return stream_files(self.spark, self.folder, name, schema)

    def _newest_first(self) -> Iterator[Release]:
        """Yield published releases, newest first, from a single name-sorted listing. Markers are checked lazily."""
        fs, pattern = _get_fs_and_path(self.spark, f"{self.folder}/release-[0-9]*-*")
        for status in reversed(fs.globStatus(pattern) or ()):
            release = _parse_release(
                self.spark, self.folder, status.getPath().getName()
            )
            if release.has(PUBLISHED_MARKER):
                yield release

    def _publish(self, release: Release, previous: Release | None) -> bool:
        """Write the marker, or return False on conflict. If two runs race, at least one detects the other."""
        if self.latest() != previous:
            return False
        fs, marker_path = _get_fs_and_path(
            self.spark, f"{release.folder}/{PUBLISHED_MARKER}"
        )
        fs.create(marker_path, False).close()
        if self.releases(last=2) != ([previous, release] if previous else [release]):
            fs.delete(marker_path, False)
            return False
        return True


def stream_files(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet data from ``folder/name``, which can be a single file or a folder that is read recursively."""
    # By default Spark skips files a week older than the newest one, which could drop restored or copied files.
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single file path but accepts a glob. This one matches either a file or a folder.
    return reader.parquet(f"{folder}/{{{name}}}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _parse_release(spark: SparkSession, store_folder: str, name: str) -> Release:
    return Release(spark, int(name.split("-")[1]), f"{store_folder}/{name}")


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
