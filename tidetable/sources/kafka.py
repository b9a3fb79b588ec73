"""Kafka topics, addressed as ``kafka://host:port[,host:port]/topic``.

Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, from_csv, shiftleft
from pyspark.sql.streaming import DataStreamReader

from tidetable.sources.records import REJECT_REASON, filter_accepted, filter_rejected
from tidetable.sources.tables import (
    AUDIT_FIELDS,
    AUDIT_MESSAGES,
    AUDIT_TRAIL,
    TOPICS,
    Table,
)

CONNECTOR = "kafka"
# Session settings with this prefix apply to every Kafka client, including those of batch jobs.
PROPERTY_SETTINGS = "spark.tidetable.kafka."
# A message id stores the partition in this many low bits and the offset in the high bits.
PARTITION_BITS = 16


def parse_address(address: str) -> tuple[str, str]:
    """Return the brokers and the topic of a ``kafka://`` address."""
    brokers, _, topic = address.removeprefix("kafka://").partition("/")
    if not (address.startswith("kafka://") and brokers and topic):
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return brokers, topic


def build_client_options(
    spark: SparkSession, brokers: str, properties: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build connector options from the session's Kafka settings, overridden by ``properties``."""
    session_properties = {
        name.removeprefix(PROPERTY_SETTINGS): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(PROPERTY_SETTINGS)
    }
    merged = {**session_properties, **(properties or {}), "bootstrap.servers": brokers}
    return {f"kafka.{name}": value for name, value in merged.items()}


def read_messages(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    address: str,
    table: Table,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a topic and decode it with ``decode_messages``."""
    if table not in TOPICS:
        raise ValueError(f"{table.name} cannot be read from a topic")
    brokers, topic = parse_address(address)
    reader = reader.format(CONNECTOR).options(
        **build_client_options(spark, brokers, properties)
    )
    return decode_messages(reader.option("subscribe", topic).load(), table)


def decode_messages(messages: DataFrame, table: Table) -> DataFrame:
    """Map the connector's rows to a topic table's schema.

    The broker timestamp is used as the arrival time, so the topic should use ``LogAppendTime``. The
    typed audit topic is decoded here, with empty fields as nulls. Its rows also keep the message
    and a ``reject_reason``: ``no_payload``, or ``undecodable`` if it does not match the schema.
    """
    df = messages.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
    if table != AUDIT_TRAIL:
        return df
    options = {"escape": '"', "columnNameOfCorruptRecord": "corrupt"}
    reason = f"""
        CASE WHEN nvl(trim(payload), '') = '' THEN 'no_payload'
             WHEN record.corrupt IS NOT NULL THEN 'undecodable' END AS {REJECT_REASON}
    """
    record = from_csv("payload", f"{AUDIT_FIELDS}, corrupt string", options)
    decoded = df.withColumn("record", record).selectExpr("*", "record.*", reason)
    return decoded.drop("record", "corrupt")


def split_undecodable(
    messages: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame | None]:
    """Return the valid rows of ``table`` and, for the typed topic, the rejected messages."""
    if table != AUDIT_TRAIL:
        return messages, None
    return filter_accepted(messages).select(table.columns), filter_rejected(
        messages, AUDIT_MESSAGES.columns
    )
