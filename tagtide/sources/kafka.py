"""Messages on Kafka: map Kafka records to stored messages and back.

Spark's Kafka source yields ``key, value, topic, partition, offset,
timestamp, timestampType, headers``; the ingest job works on
``message_id, data, attributes, publish_time, ordering_key``.  The mapping is
column expressions only, so it works the same on a batch read, a stream, or
any frame with the Kafka record layout.  The Kafka connector itself must be
on the classpath (``spark.jars.packages``) to read or write a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.messages import MESSAGE_SCHEMA


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Stored-message columns of Kafka records.

    ``message_id`` is ``topic/partition/offset``, which names a record
    uniquely; the key becomes the ordering key (empty when absent) and the
    headers become attributes, decoded as UTF-8 (a repeated header keeps its
    last value).
    """
    headers = F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:binary>>"))
    # keep the last of repeated keys, so building the map never meets a duplicate
    last = F.filter(headers, lambda h, i: h["key"].isNotNull() & ~F.exists(
        F.slice(headers, i + 2, F.greatest(F.size(headers) - i - 1, F.lit(1))),
        lambda later: later["key"].eqNullSafe(h["key"])))
    attributes = F.map_from_entries(F.transform(
        last,
        lambda h: F.struct(h["key"].alias("key"),
                           F.make_valid_utf8(h["value"].cast("string")).alias("value"))))
    return records.select(
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("message_id"),
        F.col("value").alias("data"),
        attributes.alias("attributes"),
        F.col("timestamp").alias("publish_time"),
        F.coalesce(F.make_valid_utf8(F.col("key").cast("string")), F.lit("")).alias("ordering_key"),
    ).select([F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])


def messages_to_kafka(messages: DataFrame, *keep: str) -> DataFrame:
    """Kafka record columns (``key, value, headers``) of stored messages, after the columns ``keep``."""
    headers = F.transform(F.map_entries(F.coalesce(F.col("attributes"), F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(e["key"].alias("key"), F.encode(e["value"], "UTF-8").alias("value")))
    return messages.select(
        *keep, F.when(F.col("ordering_key") != "", F.encode(F.col("ordering_key"), "UTF-8")).alias("key"),
        F.col("data").alias("value"),
        headers.alias("headers"),
    )


def write_kafka_messages(messages: DataFrame, options: dict[str, str]) -> None:
    """Send stored messages to a Kafka topic (``kafka.bootstrap.servers``, ``topic``, ...)."""
    messages_to_kafka(messages).write.format("kafka").options(**options).save()


def read_kafka_messages(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Stored-message rows from a Kafka topic (``kafka.bootstrap.servers``, ``subscribe``, ...)."""
    reader = spark.readStream if stream else spark.read
    records = reader.format("kafka").option("includeHeaders", "true").options(**options).load()
    return messages_from_kafka(records)
