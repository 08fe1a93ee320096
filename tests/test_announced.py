"""Envelopes published once complete, whatever the order of arrival.  The readings added here are made up for the tests."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagtide import jobs
from tagtide.plans.publish import envelopes_as_messages
from tagtide.session import new_work_dir, table_path
from tagtide.sources.messages import read_messages
from tagtide.streaming import announced
from tagtide.streaming.announced import account_for_envelopes, start_announced_stream


def _want(readings, manifests):
    """Announced, received, published and held of each envelope."""
    received, announced = {}, {r.envelope_id: r.n_readings for r in manifests.collect()}
    for r in readings.select("envelope_id").collect():
        received[r.envelope_id] = received.get(r.envelope_id, 0) + 1
    out = {}
    for envelope in received.keys() | announced.keys():
        n, most = announced.get(envelope), received.get(envelope, 0)
        published = n if n and 1 <= n <= most else 0
        out[envelope] = (n, most, published, most - published)
    return out


def _tables(spark, folder):
    return (spark.read.parquet(table_path(folder, name)) for name in ("device_readings", "envelope_manifests"))


def test_counts_and_messages_of_whole_tables(spark, sf0001):
    readings, manifests = _tables(spark, sf0001)
    rows = jobs.publish_announced_envelopes_job(spark, sf0001).collect()
    assert {r.envelope_id: tuple(r)[1:5] for r in rows} == _want(readings, manifests) and len(rows) == len({r.envelope_id for r in rows})
    whole = {int(r.message_id): r.payload for r in envelopes_as_messages(readings).collect()}
    assert all((r.payload is None) == (r.published == 0) for r in rows)
    assert all(r.payload == whole[r.envelope_id] for r in rows if r.published and not r.held)
    assert all(sum(map(len, json.loads(r.payload).values())) == r.published for r in rows if r.published)


def test_any_order_restarts_and_repeated_batches(spark, sf0001):
    readings, manifests = (x.where("envelope_id % 8 = 1") for x in _tables(spark, sf0001))
    work = new_work_dir(spark, "test-announced")
    readings.repartition(3, F.xxhash64("reading_id")).write.parquet(f"{work}/readings")
    manifests.repartition(2, F.xxhash64("envelope_id", "closed_at")).write.parquet(f"{work}/manifests")

    def start():
        return start_announced_stream(spark, f"{work}/readings", f"{work}/manifests", readings.schema, f"{work}/publisher",
                                      f"{work}/messages", max_files_per_trigger=1)

    query, publisher = start()
    query.awaitTermination()
    assert query.lastProgress["batchId"] >= 2
    before = read_messages(spark, f"{work}/messages").count()
    assert before > 0
    # What comes later: a reading for an envelope already sent, and an envelope that completes only now.
    extra = spark.createDataFrame([(-1, 1, "T", 1, 0.5, None), (-2, -9, "T", None, float("nan"), None)],
                                  "reading_id long, envelope_id long, tag_name string, q int, v double, ts timestamp")
    extra.select(*readings.columns).write.mode("append").parquet(f"{work}/readings")
    late = spark.createDataFrame([(-9, 1), (-8, 0)], "envelope_id long, n_readings int").withColumn("closed_at", F.current_timestamp())
    late.write.mode("append").parquet(f"{work}/manifests")
    query, publisher = start()
    query.awaitTermination()
    every = readings.unionByName(extra), manifests.select("envelope_id", "n_readings").unionByName(late.drop("closed_at"))
    rows = account_for_envelopes(spark, every[1], publisher).collect()
    assert {r.envelope_id: tuple(r)[1:5] for r in rows} == _want(*every)
    assert publisher.held_readings(spark).count() == sum(r.held for r in rows)
    ids = [r.message_id for r in read_messages(spark, f"{work}/messages").collect()]
    assert len(ids) == len(set(ids)) and "-9" in ids


@pytest.mark.parametrize("broken_at", ["before the messages", "half of the messages", "after the messages"])
def test_interrupted_flush_publishes_once(spark, monkeypatch, broken_at):
    from tagtide.streaming import publish
    work = new_work_dir(spark, "test-interrupted")
    columns = "reading_id long, envelope_id long, tag_name string, q int, v double, ts timestamp"
    publisher = publish.StagingPublisher(f"{work}/staging", f"{work}/messages", f"{work}/published", None)
    publisher(spark.createDataFrame([(i, i % 5, "T", 1, 1.0, None) for i in range(20)], columns), 0)
    write = publish.publish_once

    def broken(messages, *args):
        if broken_at != "before the messages":
            write(messages.where("message_id < 2") if broken_at.startswith("half") else messages, *args)
        raise RuntimeError(broken_at)

    monkeypatch.setattr(publish, "publish_once", broken)
    with pytest.raises(RuntimeError):
        publisher.flush(spark)
    monkeypatch.setattr(publish, "publish_once", write)
    publisher(spark.createDataFrame([(20, 0, "T", 1, 1.0, None), (21, 7, "T", 1, 1.0, None)], columns), 1)
    publisher.flush(spark)
    publisher.flush(spark)
    stream = read_messages(spark, f"{work}/messages", stream=True).writeStream.format("memory").queryName("sent_once")
    stream.option("checkpointLocation", f"{work}/reader").trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.message_id for r in spark.table("sent_once").collect()) == ["0", "1", "2", "3", "4", "7"]
    assert [r.reading_id for r in publish.late_readings(spark, work).collect()] == [20]


def test_manifest_alone_makes_no_rows():
    state = SimpleNamespace(exists=False, update=lambda value: None)
    told = pd.DataFrame({"envelope_id": [7], "fields": [None], "announced": [2.0]})
    assert list(announced._settle((7,), iter([told]), state)) == []
