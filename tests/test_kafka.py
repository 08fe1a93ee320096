"""Mapping between Kafka records and stored messages."""

from __future__ import annotations

import datetime as dt

from tagtide.sources.kafka import messages_from_kafka, messages_to_kafka
from tagtide.sources.messages import MESSAGE_SCHEMA

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                "timestampType int, headers array<struct<key:string,value:binary>>")


def test_records_map_to_messages_and_back(spark):
    when = dt.datetime(2026, 5, 4, 10, 0, tzinfo=dt.timezone.utc)
    # made-up records for the test
    records = spark.createDataFrame([
        (b"gw-1", b'{"T":[{"q":1}]}', "telemetry", 3, 17, when, 0, [("site", b"s1"), ("schema_rev", b"3")]),
        (None, b"\xff{}", "telemetry", 0, 5, when, 0, None),
        (b"gw-2", None, "telemetry", 1, 9, when, 0, [("site", b"a"), ("site", b"b"), (None, b"x")]),
    ], KAFKA_SCHEMA)
    messages = messages_from_kafka(records)
    assert [(f.name, f.dataType) for f in messages.schema] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA]
    rows = {r.message_id: r for r in messages.collect()}
    assert set(rows) == {"telemetry/3/17", "telemetry/0/5", "telemetry/1/9"}
    first = rows["telemetry/3/17"]
    assert (bytes(first.data), first.attributes, first.ordering_key) == (
        b'{"T":[{"q":1}]}', {"site": "s1", "schema_rev": "3"}, "gw-1")
    assert rows["telemetry/0/5"].attributes == {} and rows["telemetry/0/5"].ordering_key == ""
    assert rows["telemetry/1/9"].attributes == {"site": "b"} and rows["telemetry/1/9"].data is None

    back = {r.value if r.value is None else bytes(r.value): r for r in messages_to_kafka(messages).collect()}
    assert back[b'{"T":[{"q":1}]}'].key == bytearray(b"gw-1")
    assert sorted((h.key, bytes(h.value)) for h in back[b'{"T":[{"q":1}]}'].headers) == [
        ("schema_rev", b"3"), ("site", b"s1")]
    assert back[b"\xff{}"].key is None
