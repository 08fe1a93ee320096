"""Publishing envelopes as soon as all readings that their gateway announced are there.

Two streams meet here: readings, and manifests that say how many readings an envelope
holds.  Spark keeps a state for each envelope: the number announced, and the readings that
wait.  Once there are enough of them, the envelope is complete and leaves as one message.
Everything else is held in a table of its own: readings of envelopes that stay short or
have no manifest, and those beyond the announced number.

A micro-batch reads and writes only the envelopes that it brings something for.  One that
is run again writes only what is still missing, so no envelope is published twice.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagtide.plans.publish import envelopes_as_messages
from tagtide.sources.messages import publish_once, read_messages, stream_path
from tagtide.sources.tables import existing_schema, read_table, write_commit
from tagtide.streaming.ingest import checkpoint_stream_id

#: What became of a reading in the micro-batch that dealt with it.
PUBLISHED, WAITING, SURPLUS = "published", "waiting", "surplus"

_STEP = "envelope_id long, fields array<string>, fate string"
_STATE = "announced long, waiting binary"


def _settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add what has arrived for one envelope; return its readings with what becomes of them now.

    In the state, ``waiting`` is null once the envelope has been published.
    """
    announced, waiting = state.get if state.exists else (0, pickle.dumps([]))
    arrived = []
    # Most envelopes are small, so plain lists are used: each pandas operation would cost more than all the rest.
    for batch in batches:
        announced = max([announced, *(int(x) for x in batch["announced"].tolist() if not pd.isna(x))])
        arrived += [list(x) for x in batch["fields"].tolist() if x is not None]
    arrived.sort(key=lambda fields: [x or "" for x in fields])  # a repeated micro-batch must choose the same ones
    if waiting is None:
        fates = [(x, SURPLUS) for x in arrived]
    else:
        readings = pickle.loads(bytes(waiting)) + arrived
        if key[0] is not None and 1 <= announced <= len(readings):
            fates = [(x, PUBLISHED if i < announced else SURPLUS) for i, x in enumerate(readings)]
            waiting = None
        else:
            fates, waiting = [(x, WAITING) for x in arrived], pickle.dumps(readings)
    state.update((int(announced), waiting))
    if fates:
        yield pd.DataFrame({"envelope_id": [key[0]] * len(fates), "fields": [x for x, _ in fates], "fate": [x for _, x in fates]})


def _as_text(column: str, kind: T.DataType) -> Column:
    return F.unix_micros(column).cast("string") if isinstance(kind, T.TimestampType) else F.col(column).cast("string")


def _from_text(text: Column, kind: T.DataType) -> Column:
    return F.timestamp_micros(text.cast("long")) if isinstance(kind, T.TimestampType) else text.cast(kind)


class AnnouncedPublisher:
    """``foreachBatch`` handler: write complete envelopes as messages, and hold the other readings."""

    def __init__(self, work: str, out: str, readings: T.StructType):
        self.work, self.out, self.readings = work.rstrip("/"), out, readings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{checkpoint_stream_id(spark, f'{self.work}/checkpoint')}-{batch_id:012d}"
        fields = [_from_text(F.col("fields")[i], f.dataType).alias(f.name) for i, f in enumerate(self.readings)]
        settled = batch.select(*fields, "fate").persist()
        try:
            held = settled.where(F.col("fate") != PUBLISHED)
            write_commit(held, f"{self.work}/held", name, replace=True)
            complete = settled.where(F.col("fate") == PUBLISHED).drop("fate")
            publish_once(envelopes_as_messages(complete), self.out, name)
        finally:
            settled.unpersist()

    def held_readings(self, spark: SparkSession) -> DataFrame:
        """Readings held at the moment: those that waited and have since been published are left out."""
        if existing_schema(spark, f"{self.work}/held") is None:
            return spark.createDataFrame([], self.readings)
        held = read_table(spark, f"{self.work}/held")
        surplus, waiting = held.where(F.col("fate") == SURPLUS), held.where(F.col("fate") == WAITING)
        if existing_schema(spark, self.out) is not None:
            sent = read_table(spark, self.out).select(F.col("message_id").cast("long").alias("envelope_id"))
            waiting = waiting.join(sent, "envelope_id", "left_anti").select(*held.columns)
        return surplus.unionByName(waiting).drop("fate")


def start_announced_stream(spark: SparkSession, readings: str, manifests: str, schema: T.StructType, work: str, out: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           ) -> tuple[StreamingQuery, AnnouncedPublisher]:
    """Start publishing the readings at ``readings`` (with ``schema``) as the manifests at ``manifests`` complete them.

    ``work`` holds the checkpoint and the held readings, ``out`` the messages.  Readings have
    envelope_id, reading_id, tag_name, q, v and ts.  Manifests have envelope_id and n_readings; those
    of one envelope are copies.  An envelope announced with fewer than one reading, or without an id, is held.
    """
    def stream(path: str, columns: T.StructType | str) -> DataFrame:
        reader = spark.readStream.schema(columns)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(stream_path(path))

    fields = F.array(*(_as_text(f.name, f.dataType) for f in schema)).alias("fields")
    arrived = stream(readings, schema).select(F.col("envelope_id").cast("long"), fields, F.lit(None).cast("long").alias("announced"))
    told = stream(manifests, "envelope_id long, n_readings int").select(
        "envelope_id", F.lit(None).cast("array<string>").alias("fields"), F.col("n_readings").cast("long").alias("announced"))
    settled = arrived.unionByName(told).groupBy("envelope_id").applyInPandasWithState(
        _settle, _STEP, _STATE, "append", GroupStateTimeout.NoTimeout)
    publisher = AnnouncedPublisher(work, out, schema)
    writer = settled.writeStream.foreachBatch(publisher).option("checkpointLocation", f"{publisher.work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start(), publisher


def account_for_envelopes(spark: SparkSession, manifests: DataFrame, publisher: AnnouncedPublisher) -> DataFrame:
    """Per envelope that has a reading or a manifest: readings announced, received, published and held, and the message sent."""
    announced = manifests.groupBy("envelope_id").agg(F.max("n_readings").alias("announced"))
    held = publisher.held_readings(spark).groupBy("envelope_id").agg(F.count("*").alias("held"))
    rows = announced.join(held, "envelope_id", "full")
    sent = read_messages(spark, publisher.out) if existing_schema(spark, publisher.out) else spark.createDataFrame(
        [], "message_id string, payload string")
    rows = rows.join(sent.select(F.col("message_id").cast("long").alias("envelope_id"), "payload"), "envelope_id", "left")
    published = F.when(F.col("payload").isNotNull(), F.col("announced").cast("long")).otherwise(0)
    kept = F.coalesce("held", F.lit(0).cast("long"))
    return rows.select("envelope_id", "announced", (published + kept).alias("received"), published.alias("published"),
                       kept.alias("held"), "payload")
