"""Jobs that ingest audit records into typed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, struct

from tidetable.operators.joins import join_null_safe
from tidetable.operators.ranking import first_per_group
from tidetable.plans.audit.columns import event_day
from tidetable.session import cached, run_concurrently
from tidetable.sources.records import REJECT_REASON
from tidetable.sources.tables import (
    AUDIT_FIELDS,
    AUDIT_TRAIL,
    MESSAGE_ARRIVAL_ORDER,
    Source,
    parse_field_types,
)
from tidetable.streaming.feeds import AUDIT_FOLDER, AUDIT_TOPIC
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions


def audit_file_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Stream the audit folder into the typed table ``records``, quarantining invalid lines.

    Returns one row per line, with either its parsed fields or its rejection reason.
    """
    job = StreamJob("audit_file_ingest", spark, source, output, options)
    lines = AUDIT_FOLDER.ingest(job, "records")
    return lines.select("line_id", REJECT_REASON, *AUDIT_FOLDER.field_names)


def audit_topic_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Decode the raw audit topic into the typed table ``records``, quarantining invalid messages.

    Returns one row per message, with either its parsed fields or its rejection reason.
    """
    return _ingest_topic(
        StreamJob("audit_topic_ingest", spark, source, output, options)
    )


def audit_topic_live_tail(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Consume the raw audit topic from its latest position, decoding only new messages.

    The starting position (Kafka offsets, or the files already in a topic folder) is fixed on the
    first run. A restarted job therefore also processes messages that arrived while it was down,
    regardless of their timestamps. Outputs and result match ``audit_topic_ingest``.
    """
    options = replace(options or StreamOptions(), from_latest=True)
    return _ingest_topic(
        StreamJob("audit_topic_live_tail", spark, source, output, options)
    )


def audit_drop_redeliveries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Deduplicate audit events, appending the first delivery of each to ``first_deliveries``.

    Producers reuse IDs, so the deduplication key includes every event field. Duplicates are looked
    up in the state partition for their event day, so they are detected however late they arrive.
    Other streaming jobs can consume ``first_deliveries``. If an earlier delivery is read after a
    later one, the event is not appended again, but the result contains the earlier delivery.
    """
    job = StreamJob("audit_drop_redeliveries", spark, source, output, options)
    records = job.read(AUDIT_TRAIL).withColumn("event_day", event_day())
    keys = [*parse_field_types(AUDIT_FIELDS), "event_day"]
    arrival = struct(*MESSAGE_ARRIVAL_ORDER)
    state = job.keyed_table(
        "state/seen", records.schema, keys, partition_by=["event_day"]
    )
    sink = job.append_table("first_deliveries", AUDIT_TRAIL.schema)

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = first_per_group(batch, keys, MESSAGE_ARRIVAL_ORDER)
        with state.stored_for(deduplicated, batch_id) as stored:
            joined = join_null_safe(
                deduplicated, stored.select(*keys, arrival.alias("seen")), keys, "left"
            )
            with cached(
                joined.where(isnull("seen") | (arrival < col("seen")))
            ) as earliest:
                run_concurrently(
                    spark,
                    lambda: state.merge_before(batch_id),
                    lambda: sink.append(earliest.where("seen IS NULL"), batch_id),
                )
                # Upsert after the append fills the cache; running concurrently would recompute it.
                state.upsert(earliest, batch_id)

    job.each_batch("first_deliveries", records, deduplicate_batch, cache=False)
    job.run()
    return state.read().drop("event_day")


def audit_files_to_topic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Publish the audit folder's records to a topic, as messages keyed by event time.

    Each payload is the record's fields, comma-separated and unquoted. Messages are sent from the
    ``published`` table, so every message in the topic is also in the table. Returns that table.
    """
    job = StreamJob("audit_files_to_topic", spark, source, output, options)
    published = job.append_table(
        "published", "line_id bigint, msg_key string, payload string"
    )
    payload = concat_ws(",", *AUDIT_FOLDER.field_names)
    topic = job.topic()

    def publish(records: DataFrame, batch_id: int) -> None:
        message_cols = {"msg_key": col("event_ms").cast("string"), "payload": payload}
        published.append(records.withColumns(message_cols), batch_id)
        messages = published.read_batch(batch_id)
        topic.append(
            messages.selectExpr("msg_key AS key", "payload AS value"), batch_id
        )

    AUDIT_FOLDER.each_batch(job, publish)
    job.run()
    return published.read()


def _ingest_topic(job: StreamJob) -> DataFrame:
    messages = AUDIT_TOPIC.ingest(job, "records")
    return messages.select("msg_id", "msg_key", REJECT_REASON, *AUDIT_TOPIC.field_names)
