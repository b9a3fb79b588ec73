"""Parse raw text streams into typed records and quarantine the rejected lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tidetable.functions.times import is_valid_event_time
from tidetable.session import cached, meanwhile
from tidetable.sinks.batch_tables import AppendTable
from tidetable.sources import records, tables
from tidetable.sources.lines import number_lines, skip_provisional_ids
from tidetable.sources.readers import read_table_with_source_file
from tidetable.streaming.job import BatchHandler, StreamJob


@dataclass(frozen=True)
class Feed:
    """A raw text source: its table, the text column and the schema of the parsed records."""

    table: tables.Table
    text: str
    fields: str
    parser: Callable[[DataFrame, str, str], DataFrame] = records.parse_feed
    has_headers: bool = False
    needs_event_time: bool = False

    @property
    def field_names(self) -> list[str]:
        """The record's field names in their declared order."""
        return list(tables.parse_field_types(self.fields))

    def with_event_time(self) -> Feed:
        """Return a feed that also rejects records whose ``event_ms`` is implausible."""
        return replace(self, needs_event_time=True)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse a batch or stream of the table's rows, skipping any file headers."""
        if self.has_headers:
            lines = lines.where(col("line_no") != 1)
        parsed = self.parser(lines, self.text, self.fields)
        if not self.needs_event_time:
            return parsed
        return records.reject_unless(
            parsed, is_valid_event_time(col("event_ms")), "implausible_time"
        )

    def split(self, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split valid records from rejected lines, which keep their raw text and reject reason."""
        valid = records.filter_accepted(parsed).drop(self.text)
        return valid, records.filter_rejected(parsed, self.table.columns)

    def read(
        self, spark: SparkSession, source: tables.Source
    ) -> tuple[DataFrame, DataFrame]:
        """Read the table as a batch and return its valid records and rejected lines."""
        return self.split(
            self.parse(read_table_with_source_file(spark, source, self.table))
        )

    def raw(self, job: StreamJob) -> DataFrame:
        """Return the unparsed stream; pass its micro-batches to ``sort_out``."""
        return skip_provisional_ids(job.read(self.table))

    def stream(self, job: StreamJob) -> DataFrame:
        """Return the stream of valid records, for Spark's built-in stateful operators."""
        return self.split(self.parse(job.read(self.table)))[0]

    def quarantine(self, job: StreamJob) -> AppendTable:
        """Open the job's quarantine table for this feed."""
        schema = f"{self.table.schema}, {records.REJECT_REASON} string"
        return job.append_table(f"quarantine/{self.table.name}", schema)

    @contextmanager
    def parsed_once(
        self, lines: DataFrame, fields: Sequence[str] | None = None
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield valid records, pruned to ``fields`` if given, and rejected lines from one scan."""
        unused = set(self.field_names).difference(
            self.field_names if fields is None else fields
        )
        rejected_text = when(isnotnull(records.REJECT_REASON), col(self.text))
        with cached(
            self.parse(lines).withColumn(self.text, rejected_text).drop(*unused)
        ) as parsed:
            yield self.split(parsed)

    @contextmanager
    def sort_out(
        self,
        job: StreamJob,
        batch: DataFrame,
        batch_id: int,
        fields: Sequence[str] | None = None,
    ) -> Iterator[DataFrame]:
        """Yield a raw micro-batch's valid records and quarantine rejected lines concurrently."""
        with (
            self.parsed_once(number_lines(batch), fields) as (valid, rejected),
            meanwhile(
                job.spark, lambda: self.quarantine(job).append(rejected, batch_id)
            ),
        ):
            yield valid

    def each_batch(
        self, job: StreamJob, handler: BatchHandler, fields: Sequence[str] | None = None
    ) -> None:
        """Read and parse each micro-batch once, and call ``handler`` with its valid records."""

        def process_records(batch: DataFrame, batch_id: int) -> None:
            with self.sort_out(job, batch, batch_id, fields) as valid:
                handler(valid, batch_id)

        job.each_batch(self.table.name, self.raw(job), process_records, cache=False)

    def only_quarantine(self, job: StreamJob) -> None:
        """Quarantine rejected lines for a job that reads its records only through ``stream``."""
        self.each_batch(job, lambda _records, _batch_id: None, fields=())

    def ingest(self, job: StreamJob, name: str) -> DataFrame:
        """Run a job that loads the typed table ``name``; return its union with the quarantine."""
        target = job.append_table(
            name, self.stream(job).drop(tables.SOURCE_FILE).schema
        )
        self.each_batch(job, target.append)
        job.run()
        return target.read().unionByName(
            self.quarantine(job).read(), allowMissingColumns=True
        )


AUDIT_FOLDER = Feed(tables.AUDIT_FILE_LINES, "line_text", tables.AUDIT_FIELDS)
AUDIT_TOPIC = Feed(tables.AUDIT_MESSAGES, "payload", tables.AUDIT_FIELDS)
BROWSER_FOLDER = Feed(tables.BROWSER_FILE_LINES, "line_text", tables.BROWSER_FIELDS)
ORDER_FILES = Feed(
    tables.ORDER_FILE_LINES,
    "line_text",
    tables.ORDER_FIELDS,
    records.parse_csv,
    has_headers=True,
)
