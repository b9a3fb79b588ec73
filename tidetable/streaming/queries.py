"""Start a job's streaming queries together and await their termination."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidetable import files

_POLL_INTERVAL_SECONDS = 1
_MIN_STATE_PARTITIONS = 8
_SETTINGS_LOCK = threading.Lock()

# Applied unless set in the session. State is kept on disk instead of the heap and uses changelog
# checkpointing, cached micro-batches are too short-lived to be worth compressing, and timestamps
# are written as a type for which Parquet keeps column statistics.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Additional defaults for checkpoints on a local disk or mounted share. These already have atomic
# renames and file checksums, and Spark's default file manager spawns several processes per file.
LOCAL_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Always applied: windows close once the minimum watermark passes them, even without new data, and
# accept records until the batch that emits them.
REQUIRED_STREAM_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}


def run_queries(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    checkpoints: str,
    follow: bool,
    state_partitions: int | None = None,
) -> None:
    """Run queries until all have caught up or, with ``follow``, until one of them is stopped.

    If one fails, the others are stopped and its error is raised.
    """
    queries: list[StreamingQuery] = []
    required = dict(REQUIRED_STREAM_SETTINGS)
    if state_partitions:
        required["spark.sql.shuffle.partitions"] = str(state_partitions)
    try:
        with _stream_settings(spark, checkpoints, required):
            for writer in writers:
                queries.append(writer.start())
        is_done = any if follow else all
        while not is_done(
            [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
        ):
            pass
    finally:
        for query in queries:
            query.stop()


def read_checkpoint_watermark_ms(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> int:
    """Return the watermark that Spark wrote to a query's offset log before running a batch."""
    if batch_id < 0:
        return 0
    _version, metadata, *_ = files.read_text(
        spark, f"{checkpoint}/offsets/{batch_id}"
    ).splitlines()
    return json.loads(metadata)["batchWatermarkMs"]


@contextmanager
def _stream_settings(
    spark: SparkSession, checkpoints: str, required: dict[str, str]
) -> Iterator[None]:
    """Apply the streaming settings only while queries start; each query keeps its own copy."""
    defaults = dict(STREAM_DEFAULTS)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        # Spark never coalesces state partitions, so use one per core on a fixed-size cluster.
        cores = spark.sparkContext.defaultParallelism
        defaults["spark.sql.shuffle.partitions"] = str(
            max(cores, _MIN_STATE_PARTITIONS)
        )
    if files.is_local(spark, checkpoints):
        defaults |= LOCAL_CHECKPOINT_DEFAULTS
    with _SETTINGS_LOCK:
        original = {name: spark.conf.get(name, None) for name in defaults | required}
        unset = {
            name: value for name, value in defaults.items() if original[name] is None
        }
        overrides = unset | required
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in overrides:
                if original[name] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original[name])
