"""Publishing readings as messages, copying messages, and the round trip."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tagtide.plans import publish
from tagtide.session import new_work_dir, table_path
from tagtide.sources.messages import read_messages


def _wire(ts):
    if ts is None:
        return None
    ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def _expected_payloads(rows):
    by_env = defaultdict(list)
    for r in rows:
        by_env[r.envelope_id].append(r)
    out = {}
    for env, items in by_env.items():
        doc = {}
        for r in sorted(items, key=lambda x: x.reading_id):
            reading = {}
            if r.q is not None:
                reading["q"] = r.q
            if r.v is not None and math.isfinite(r.v):
                reading["v"] = r.v
            if r.ts is not None:
                reading["ts"] = _wire(r.ts)
            doc.setdefault(r.tag_name, []).append(reading)
        out[env] = doc
    return out


def test_published_payloads_equal_brute_force(spark, dirty_dir):
    readings = spark.read.parquet(table_path(dirty_dir, "device_readings"))
    out = new_work_dir(spark, "test-publish")
    publish.publish_readings(readings, out, attributes={"encoding": "json"})
    back = read_messages(spark, out).collect()
    got = {int(r.message_id): json.loads(r.payload) for r in back}
    assert len(back) == len(got)
    assert got == _expected_payloads(readings.collect())
    from relaxed_json import body_is_valid
    assert all(body_is_valid(r.payload) for r in back)
    attrs = {tuple(r.attributes.items()) for r in publish.published_messages(spark, out).select("attributes").collect()}
    assert attrs == {(("encoding", "json"),)}


def test_roundtrip_returns_the_readings(spark, dirty_dir):
    readings = spark.read.parquet(table_path(dirty_dir, "device_readings"))
    got = Counter(tuple(r) for r in publish.roundtrip_readings(readings).collect())
    truncated = F.timestamp_micros(F.floor(F.unix_micros("ts") / 1000) * 1000)
    expected_df = readings.select(
        "envelope_id", "tag_name", "q",
        F.when(~F.isnan("v") & (F.abs("v") != float("inf")), F.col("v")).alias("v"),
        truncated.alias("ts"))
    expected = Counter(tuple(r) for r in expected_df.collect())
    assert got == expected


def test_copied_messages_read_back_unchanged(spark, dirty_dir):
    source = table_path(dirty_dir, "telemetry_messages")
    out = new_work_dir(spark, "test-copy")
    publish.copy_messages(spark, source, out)
    original = Counter((r.payload, tuple(sorted(r.attributes.items())))
                       for r in publish.published_messages(spark, source).collect())
    copied = Counter((r.payload, tuple(sorted(r.attributes.items())))
                     for r in publish.published_messages(spark, out).collect())
    assert copied == original
    assert sum(original.values()) == spark.read.parquet(source).count()


def test_stream_publishes_each_envelope_once_and_whole(spark, sf001):
    from tagtide.streaming.publish import run_publish_stream
    readings = spark.read.parquet(table_path(sf001, "device_readings"))
    work = new_work_dir(spark, "test-publish-stream")
    # readings in four files, in reading order: envelopes are cut across files
    readings.repartitionByRange(4, "reading_id").write.parquet(f"{work}/source")
    out = f"{work}/messages"
    run_publish_stream(spark, f"{work}/source", readings.schema, f"{work}/publisher", out,
                       max_files_per_trigger=1)
    back = read_messages(spark, out).collect()
    ids = [int(r.message_id) for r in back]
    assert len(ids) == len(set(ids))
    assert {int(r.message_id): json.loads(r.payload) for r in back} == _expected_payloads(readings.collect())
    # flushing again publishes nothing new
    from tagtide.streaming.publish import publish_sealed
    publish_sealed(spark, f"{work}/publisher/staging", out, f"{work}/publisher/published", "final")
    assert read_messages(spark, out).count() == len(ids)


def test_quiet_sealing_holds_back_late_readings(spark, sf001):
    from tagtide.streaming.publish import run_publish_stream
    readings = spark.read.parquet(table_path(sf001, "device_readings"))
    work = new_work_dir(spark, "test-publish-quiet")
    readings.repartitionByRange(4, "reading_id").write.parquet(f"{work}/source")
    out = f"{work}/messages"
    run_publish_stream(spark, f"{work}/source", readings.schema, f"{work}/publisher", out,
                       quiet_batches=1, max_files_per_trigger=1)
    back = read_messages(spark, out).collect()
    ids = [int(r.message_id) for r in back]
    assert len(ids) == len(set(ids))
    expected = _expected_payloads(readings.collect())
    assert set(ids) == set(expected)
    # an envelope goes out once; it may lack readings that arrived after it was sealed
    for r in back:
        got = json.loads(r.payload)
        want = expected[int(r.message_id)]
        for tag, items in got.items():
            assert all(item in want[tag] for item in items)


def test_second_run_adds_only_new_envelopes_and_streams_read_all(spark, sf0001):
    from tagtide.streaming.publish import late_readings, run_publish_stream
    readings = spark.read.parquet(table_path(sf0001, "device_readings"))
    middle = readings.approxQuantile("envelope_id", [0.5], 0.0)[0]
    work = new_work_dir(spark, "test-publish-twice")
    out, source = f"{work}/messages", f"{work}/source"

    def stored():
        return set(spark.read.option("recursiveFileLookup", "true").parquet(out)
                   .select("message_id", "_metadata.file_path", "_metadata.file_modification_time").collect())

    readings.where(F.col("envelope_id") <= middle).write.parquet(source)
    run_publish_stream(spark, source, readings.schema, f"{work}/publisher", out)
    first = stored()
    readings.where(F.col("envelope_id") > middle).write.mode("append").parquet(source)
    run_publish_stream(spark, source, readings.schema, f"{work}/publisher", out)
    second = stored()
    assert first < second
    back = read_messages(spark, out).collect()
    assert {int(r.message_id): json.loads(r.payload) for r in back} == _expected_payloads(readings.collect())
    q = (read_messages(spark, out, stream=True).writeStream.format("memory").queryName("published_stream_check")
         .option("checkpointLocation", f"{work}/read-checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.message_id for r in spark.table("published_stream_check").collect()) == sorted(r.message_id for r in back)
    assert late_readings(spark, f"{work}/publisher").count() == 0


def test_late_readings_are_reported(spark):
    from tagtide.streaming.publish import StagingPublisher, late_readings
    work = new_work_dir(spark, "test-publish-late")
    publisher = StagingPublisher(f"{work}/staging", f"{work}/messages", f"{work}/published", quiet_batches=1)
    columns = "reading_id long, envelope_id long, tag_name string, q int, v double, ts timestamp"
    # readings made up for the test: envelope 1 goes out after the second batch, and one of its readings comes third
    for batch, (reading, envelope) in enumerate([(1, 1), (2, 2), (3, 1)]):
        publisher(spark.createDataFrame([(reading, envelope, "T", 1, 1.0, None)], columns), batch)
    publisher.flush(spark)
    assert sorted(int(r.message_id) for r in read_messages(spark, f"{work}/messages").collect()) == [1, 2]
    assert [r.reading_id for r in late_readings(spark, work).collect()] == [3]


def test_stream_forms_of_reading_and_copying(spark, sf001):
    from tagtide.plans.publish import copy_messages_stream
    source = table_path(sf001, "telemetry_messages")
    work = new_work_dir(spark, "test-stream-copy")
    query = copy_messages_stream(spark, source, f"{work}/copy", f"{work}/checkpoint")
    query.awaitTermination()
    batch = Counter((r.message_id, r.payload) for r in read_messages(spark, source).collect())
    copied = Counter((r.message_id, r.payload) for r in read_messages(spark, f"{work}/copy").collect())
    assert copied == batch
    stream = read_messages(spark, source, stream=True)
    q = (stream.writeStream.format("memory").queryName("read_messages_stream_check")
         .option("checkpointLocation", f"{work}/read-checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = Counter((r.message_id, r.payload) for r in spark.table("read_messages_stream_check").collect())
    assert streamed == batch


def test_messages_in_another_file_format(spark, sf0001):
    from tagtide.sources.messages import read_message_table
    source = table_path(sf0001, "telemetry_messages")
    out = new_work_dir(spark, "test-orc")
    read_message_table(spark, source).write.orc(out)
    as_orc = Counter((r.message_id, bytes(r.data) if r.data is not None else None)
                     for r in read_message_table(spark, out, format="orc").collect())
    original = Counter((r.message_id, bytes(r.data) if r.data is not None else None)
                       for r in read_message_table(spark, source).collect())
    assert as_orc == original
