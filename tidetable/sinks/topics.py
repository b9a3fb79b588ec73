"""Publish messages to a Kafka topic or a file-based substitute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidetable.sinks.batch_tables import AppendTable
from tidetable.sources import kafka

MESSAGE_SCHEMA = "key string, value string"


class KafkaTopic:
    """A Kafka sink for micro-batches, with at-least-once delivery.

    Spark has no transactional Kafka writer, so a message may be resent after a failure. The
    duplicate has the same key and value, so a compacted topic retains only one copy.
    """

    def __init__(
        self, spark: SparkSession, address: str, properties: Mapping[str, str]
    ):
        brokers, topic = kafka.parse_address(address)
        self._options = kafka.build_client_options(spark, brokers, properties) | {
            "topic": topic
        }

    def append(self, messages: DataFrame, _batch_id: int) -> None:
        """Send a batch's messages."""
        messages.write.format(kafka.CONNECTOR).options(**self._options).mode(
            "append"
        ).save()


def open_topic(
    spark: SparkSession, address: str, properties: Mapping[str, str]
) -> KafkaTopic | AppendTable:
    """Open a ``kafka://`` topic, or a directory sink with exactly-once writes."""
    if address.startswith("kafka://"):
        return KafkaTopic(spark, address, properties)
    return AppendTable(spark, address, StructType.fromDDL(MESSAGE_SCHEMA))
