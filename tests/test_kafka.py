"""Test Kafka reads and writes using a fake connector instead of a broker."""

import datetime as dt
import json
import sys
import uuid
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.compare import assert_rows_equal
from tests.inputs import timestamp_at, make_audit_line, ms, write_tables
from tidetable.plans.audit import activity, ingest, lateness
from tidetable.session import create_local_dataframe
from tidetable.sources import kafka, tables
from tidetable.streaming.options import StreamOptions

CONNECTOR_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


class EchoConnector(DataSource):
    """Fake connector that emits one message keyed by its options and writes to a directory."""

    def schema(self):
        return CONNECTOR_SCHEMA

    def simpleStreamReader(self, schema):
        return EchoReader(json.dumps(dict(self.options)))

    def writer(self, schema, overwrite):
        client_values = (
            value for name, value in sorted(self.options.items()) if "kafka." in name
        )
        return FolderWriter(" ".join(client_values), self.options["topic"])


class EchoReader(SimpleDataSourceStreamReader):
    def __init__(self, key):
        payload = b"cut,off" if "damaged" in key else b"7,Ann,Customer,Query,1,1,1"
        self.message = (key.encode(), payload, 0, 0, dt.datetime.now(dt.UTC))

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        return self.readBetweenOffsets(start, {"offset": 1}), {"offset": 1}

    def readBetweenOffsets(self, start, end):
        return iter([self.message][start["offset"] : end["offset"]])


class FolderWriter(DataSourceWriter):
    def __init__(self, brokers, folder):
        self.brokers, self.folder = brokers, folder

    def write(self, iterator):
        for row in iterator:
            Path(self.folder, uuid.uuid4().hex).write_text(
                f"{self.brokers}|{row.key}|{row.value}"
            )
        return WriterCommitMessage()


@pytest.fixture
def connector(spark, monkeypatch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(EchoConnector)
    monkeypatch.setattr(kafka, "CONNECTOR", EchoConnector.name())


@pytest.mark.usefixtures("connector")
def test_live_tail_subscribes_from_latest_offset(spark, output, configure):
    source = {"audit_messages": "kafka://one:9092,two:9092/audit"}
    configure("spark.tidetable.kafka.group.id", "audit-jobs")
    options = StreamOptions(
        batch_limit=50, client_properties={"security.protocol": "SSL"}
    )
    tail_df = ingest.audit_topic_live_tail(spark, source, output, options)
    (message,) = tail_df.collect()
    assert message.user_name == "Ann"
    assert json.loads(message.msg_key) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.group.id": "audit-jobs",
        "kafka.security.protocol": "SSL",
        "subscribe": "audit",
        "startingoffsets": "latest",
        "maxoffsetspertrigger": "50",
    }


@pytest.mark.usefixtures("connector")
def test_counts_are_published_to_configured_topic(spark, tmp_path, tmp_path_factory):
    topic = tmp_path_factory.mktemp("topic")
    source = write_tables(tmp_path, {tables.AUDIT_FILE_LINES: [make_audit_line(0.5)]})
    options = StreamOptions(topic=f"kafka://one:9092/{topic}")
    lateness.audit_event_counts_to_topic(spark, source, options=options)
    assert [path.read_text() for path in topic.iterdir()] == [
        f"one:9092|{ms(0)}|{ms(0.5)} = 1"
    ]


@pytest.mark.usefixtures("connector")
def test_forwarded_lines_are_published_with_client_properties(
    spark, tmp_path, tmp_path_factory
):
    topic = tmp_path_factory.mktemp("topic")
    lines = [
        (1, timestamp_at(0), '"+07", Ann,,Query,-0,1,2,extra'),
        (2, timestamp_at(0), "cut,off"),
    ]
    source = write_tables(tmp_path, {tables.AUDIT_FILE_LINES: lines})
    options = StreamOptions(
        topic=f"kafka://one:9092/{topic}", client_properties={"acks": "all"}
    )
    ingest.audit_files_to_topic(spark, source, options=options)
    assert [path.read_text() for path in topic.iterdir()] == [
        "all one:9092|0|7, Ann,,Query,0,1,2"
    ]


@pytest.mark.usefixtures("connector")
def test_undecodable_typed_message_is_quarantined_and_not_counted(
    spark, output, stored
):
    source = {"audit_trail": "kafka://one:9092/damaged"}
    assert_rows_equal(activity.customer_activity_changelog(spark, source, output), [])
    rejects = stored("quarantine/audit_trail").select("payload", "reject_reason")
    assert_rows_equal(rejects, [("cut,off", "undecodable")])


def test_decode_messages_assigns_unique_ids_in_offset_order(spark):
    rows = [(b"k", b"text", 1, 0, timestamp_at(0)), (None, None, 0, 1, timestamp_at(1))]
    assert_rows_equal(
        kafka.decode_messages(
            create_local_dataframe(spark, rows, CONNECTOR_SCHEMA), tables.AUDIT_MESSAGES
        ),
        [(1, timestamp_at(0), "k", "text"), (65_536, timestamp_at(1), None, None)],
    )


def test_typed_messages_allow_null_fields_but_must_match_schema(spark):
    payloads = [
        b'7,"Lee, Ann",,Delete,1000,,2',
        b"7,Ann,Customer,Delete,1000,x,2",
        b"7,Ann",
        None,
    ]
    rows = [
        (None, payload, i, 0, timestamp_at(0)) for i, payload in enumerate(payloads)
    ]
    decoded = kafka.decode_messages(
        create_local_dataframe(spark, rows, CONNECTOR_SCHEMA), tables.AUDIT_TRAIL
    )
    valid_df, invalid_df = kafka.split_undecodable(decoded, tables.AUDIT_TRAIL)
    assert_rows_equal(
        valid_df, [(0, timestamp_at(0), 7, "Lee, Ann", None, "Delete", 1000, None, 2)]
    )
    reasons = [(1, "undecodable"), (2, "undecodable"), (3, "no_payload")]
    assert_rows_equal(invalid_df.select("msg_id", "reject_reason"), reasons)


def test_parse_address_rejects_missing_topic():
    with pytest.raises(ValueError, match="expected kafka://"):
        kafka.parse_address("kafka://one:9092")
