"""A resumable streaming job with its sources, sinks and output directory."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidetable import files
from tidetable.session import cached, new_temp_path
from tidetable.sinks.batch_tables import AppendTable, KeyedTable, SnapshotTable
from tidetable.sinks.topics import KafkaTopic, open_topic
from tidetable.sources import kafka
from tidetable.sources.readers import list_files, read_stream
from tidetable.sources.tables import (
    TOPICS,
    Format,
    Location,
    Source,
    Table,
    resolve_location,
)
from tidetable.streaming.options import StreamOptions, StopCondition
from tidetable.streaming.queries import read_checkpoint_watermark_ms, run_queries

# The maximum clock value, which marks the end of input: the start of the year 9999.
END_OF_TIME = "TIMESTAMP_LTZ '9999-01-01 00:00:00Z'"

BATCH_BYTES_PER_CORE = 128 * 2**20
# Kafka limits micro-batches by message count, so byte limits are converted with this estimate.
_ESTIMATED_MESSAGE_BYTES = 256
# Increment when a state format change prevents resuming from existing output directories.
_FOLDER_LAYOUT_VERSION = 3

Schema = str | StructType

BatchHandler = Callable[[DataFrame, int], None]
"""A callback for a micro-batch and its ID; after a failure it is retried with the same input."""


class StreamJob:
    """A group of streaming queries that start, fail and resume together.

    A job declares its sources and sinks and then calls ``run``. Each sink is a subdirectory of
    ``output``, next to ``checkpoints``. A job resumes from a directory that it previously used
    with the same ``parameters``; any other directory must be empty, so that results of
    different runs never mix.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        options: StreamOptions | None = None,
        **parameters: float,
    ):
        self.spark = spark
        self.options = options or StreamOptions()
        self._name = name
        self._source = source
        self._output = str(output) if output else new_temp_path(spark, name)
        self._until = self.options.until or (
            StopCondition.CAUGHT_UP if output else StopCondition.END_OF_INPUT
        )
        self._checkpoints = self.path("checkpoints")
        self._end_signals = f"{self._checkpoints}/end_of_input"
        self._streams: dict[Table, DataFrame] = {}
        self._writers: list[DataStreamWriter] = []
        self._has_windows = False
        self._may_take_batches = False
        self._claim_output(parameters | {"wall_clock": self.options.wall_clock})

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the job's output directory."""
        return f"{self._output}/{name}"

    def read(self, table: Table) -> DataFrame:
        """Read an input table as a stream; all uses within one query see the same batches."""
        if table not in self._streams:
            stream = self._open(table)
            if self.options.wall_clock and "arrived_at" in table.columns:
                stream = stream.withColumn("arrived_at", current_timestamp())
            self._streams[table] = stream
        return self._streams[table]

    def ticks(self) -> DataFrame:
        """Return a stream of ``arrived_at`` heartbeats that advance the watermark without data.

        Spark has no end-of-stream concept and would never emit the final windows, so the end of
        input is a far-future heartbeat. Wall-clock mode also emits one in every micro-batch.
        """
        self._has_windows = True
        files.make_folder(self.spark, self._end_signals)
        signals = self.spark.readStream.text(self._end_signals)
        heartbeats = signals.selectExpr(f"{END_OF_TIME} AS arrived_at")
        if self.options.wall_clock:
            rate_stream = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            heartbeats = heartbeats.union(rate_stream.select(current_timestamp()))
        return heartbeats

    def watermark_ms(self, name: str, batch_id: int) -> int:
        """Return the watermark of a completed or running micro-batch of the query ``name``."""
        return read_checkpoint_watermark_ms(
            self.spark, f"{self._checkpoints}/{name}", batch_id
        )

    def append_table(
        self, name: str, schema: Schema, file_format: str = "parquet"
    ) -> AppendTable:
        """Open an output table for appends from ``each_batch``."""
        return AppendTable(
            self.spark, self.path(name), _normalize_schema(schema), file_format
        )

    def keyed_table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        lookup_by: Sequence[str] | None = None,
    ) -> KeyedTable:
        """Open an output or state table for upserts from ``each_batch``."""
        layout = keys, partition_by, lookup_by
        return KeyedTable(
            self.spark, self.path(name), _normalize_schema(schema), *layout
        )

    def snapshot_table(self, name: str, schema: Schema) -> SnapshotTable:
        """Open a small state table for full overwrites from ``each_batch``."""
        return SnapshotTable(self.spark, self.path(name), _normalize_schema(schema))

    def topic(self) -> KafkaTopic | AppendTable:
        """Open the job's output topic, which accepts rows of ``key`` and ``value``."""
        address = self.options.topic or self.path("topic")
        return open_topic(self.spark, address, self.options.client_properties)

    def append(self, name: str, stream: DataFrame) -> None:
        """Write each row of a stream exactly once to the Parquet sink ``name``."""
        self._add(
            name, stream.writeStream.format("parquet").option("path", self.path(name))
        )

    def upsert(
        self, name: str, aggregates: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Upsert the changed rows of a streaming aggregation into the table ``name``."""
        table = self.keyed_table(name, aggregates.schema, keys, lookup_by=[])
        self._add(
            name, aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
        )
        return table

    def each_batch(
        self, name: str, stream: DataFrame, handler: BatchHandler, cache: bool = True
    ) -> None:
        """Register ``handler`` to process every micro-batch of a stream.

        With ``cache``, each batch is cached to avoid rereading it, and empty batches are skipped.
        """

        def process_cached(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                if batch.count():
                    handler(batch, batch_id)

        self._add(
            name, stream.writeStream.foreachBatch(process_cached if cache else handler)
        )

    def run(self) -> None:
        """Run the registered queries until the stop condition is met."""
        signal_path = f"{self._end_signals}/signal"
        closes_windows = self._has_windows and self._until is StopCondition.END_OF_INPUT
        if closes_windows and not files.exists(self.spark, signal_path):
            if self._may_take_batches:
                # Drain pending input first, or the end-of-input signal would be read before it.
                self._run_queries(follow=False)
            files.write_text_atomic(self.spark, signal_path, "end of input\n")
        self._run_queries(follow=self._until is StopCondition.STOPPED)

    def _run_queries(self, follow: bool) -> None:
        partitions = self.options.state_partitions
        run_queries(self.spark, self._writers, self._checkpoints, follow, partitions)

    def _claim_output(self, parameters: dict[str, float]) -> None:
        metadata = {"job": self._name, "layout": _FOLDER_LAYOUT_VERSION, **parameters}
        metadata_path = self.path("_job.json")
        if files.exists(self.spark, metadata_path):
            existing = json.loads(files.read_text(self.spark, metadata_path))
            if existing != metadata:
                raise ValueError(
                    f"{self._output} was started as {existing}, not as {metadata}"
                )
        elif files.list_names(self.spark, self._output):
            raise FileExistsError(
                f"{self._output} holds files that are not from a stream job"
            )
        else:
            files.write_text_atomic(self.spark, metadata_path, json.dumps(metadata))

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        if self._until is StopCondition.STOPPED:
            writer = writer.trigger(
                processingTime=f"{self.options.poll_interval_ms} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        writer = writer.queryName(f"{self._name}.{name}.{uuid.uuid4().hex[:8]}")
        self._writers.append(
            writer.option("checkpointLocation", f"{self._checkpoints}/{name}")
        )

    def _open(self, table: Table) -> DataFrame:
        location = resolve_location(self.spark, self._source, table)
        options = self.options
        cores = self.spark.sparkContext.defaultParallelism
        max_size = options.batch_bytes or cores * BATCH_BYTES_PER_CORE
        if location.format is Format.KAFKA:
            max_offsets = (
                options.batch_limit or max_size // _ESTIMATED_MESSAGE_BYTES + 1
            )
            return self._subscribe(location, table, max_offsets)

        limits = {"maxBytesPerTrigger": max_size}
        if options.batch_limit:
            limits = {"maxFilesPerTrigger": options.batch_limit}
        if options.batch_limit or not files.is_smaller_than(
            self.spark, location.address, max_size
        ):
            self._may_take_batches = True
        skips_backlog = options.from_latest and table in TOPICS
        backlog = self._backlog(location, table) if skips_backlog else None
        return read_stream(self.spark, location, table, limits, backlog)

    def _subscribe(self, location: Location, table: Table, limit: int) -> DataFrame:
        self._may_take_batches = True
        start = "latest" if self.options.from_latest else "earliest"
        reader = self.spark.readStream.options(
            startingOffsets=start, maxOffsetsPerTrigger=limit
        )
        properties = self.options.client_properties
        messages = kafka.read_messages(
            self.spark, reader, location.address, table, properties
        )
        decoded, undecodable = kafka.split_undecodable(messages, table)
        if undecodable is not None:
            self.append(f"quarantine/{table.name}", undecodable)
        return decoded

    def _backlog(self, location: Location, table: Table) -> DataFrame:
        """Return the files that were in a topic directory when the job first started."""
        manifest_path = f"{self._checkpoints}/{table.name}.backlog"
        if not files.exists(self.spark, manifest_path):
            with files.staged(self.spark, manifest_path) as staging_path:
                list_files(self.spark, location, table).write.parquet(staging_path)
        return self.spark.read.schema("file_path string").parquet(manifest_path)


def _normalize_schema(schema: Schema) -> StructType:
    """Return the field names and types, without a streaming schema's watermark metadata."""
    return StructType.fromDDL(schema if isinstance(schema, str) else schema.toDDL())
