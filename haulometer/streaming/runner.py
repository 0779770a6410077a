"""Run a streaming query with its checkpoint stored in the output folder."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from haulometer.sources.store import Store

# Keep state on executor disks. Each batch reads only its own keys and checkpoints only its own changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


def catch_up(
    stream: DataFrame,
    store: Store,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
    large_state: bool = False,
) -> None:
    """Process all files added since the last call with ``batch_handler``, in micro-batches, and then stop.

    On restart Spark replays an unfinished batch with the same batch ID, so ``batch_handler`` must be idempotent.
    Set ``large_state`` to use the RocksDB state store when state grows with the data.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch_handler)
        .trigger(availableNow=True)
    )
    with _temporary_conf(stream.sparkSession, LARGE_STATE_CONF if large_state else {}):
        query = writer.option("checkpointLocation", f"{store.folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them on startup, so they can be restored right after."""
    with _stream_start_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.unset(key)
                if value is not None:
                    spark.conf.set(key, value)
