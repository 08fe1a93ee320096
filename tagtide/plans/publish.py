"""Publishing: readings -> messages where the ingest job reads them.

The producer side of the telemetry flow.  A readings table is packed into
one envelope per message and written in the stored-message layout, so the
ingest job (batch or stream) can read the folder directly.  Raw messages can
also be copied, body text and attributes unchanged, to another location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.timestamps import parse_reading_time
from tagtide.operators.encode import pack_envelopes
from tagtide.operators.envelope import explode_readings
from tagtide.sources.kafka import messages_to_kafka, write_kafka_messages
from tagtide.sources.messages import as_message_rows, body_text, publish_messages, read_message_table


def _attributes(values: dict[str, str] | None) -> Column:
    if not values:
        return F.create_map().cast("map<string,string>")
    pairs = [part for key, value in values.items() for part in (F.lit(key), F.lit(value))]
    return F.create_map(*pairs)


def envelopes_as_messages(readings: DataFrame, envelope_key: str = "envelope_id",
                          attributes: dict[str, str] | None = None, **columns: str) -> DataFrame:
    """``message_id, payload, attributes``: one message per envelope key."""
    packed = pack_envelopes(readings, envelope_key=envelope_key, **columns)
    return packed.select(F.col(envelope_key).cast("string").alias("message_id"), "payload",
                         _attributes(attributes).alias("attributes"))


def publish_readings(readings: DataFrame, path: str, attributes: dict[str, str] | None = None,
                     envelope_key: str = "envelope_id", **columns: str) -> None:
    """Pack readings into envelopes and append them as messages under ``path``."""
    publish_messages(envelopes_as_messages(readings, envelope_key, attributes, **columns), path)


def readings_as_records(readings: DataFrame, attributes: dict[str, str] | None = None,
                        envelope_key: str = "envelope_id") -> DataFrame:
    """``<envelope_key>, value, headers``: the broker record of every envelope; it has no key."""
    messages = as_message_rows(envelopes_as_messages(readings, envelope_key, attributes))
    return messages_to_kafka(messages, "message_id").select(
        F.col("message_id").cast(readings.schema[envelope_key].dataType).alias(envelope_key), "value", "headers")


def send_readings(readings: DataFrame, options: dict[str, str], attributes: dict[str, str] | None = None,
                  envelope_key: str = "envelope_id") -> None:
    """Pack readings into envelopes and send each as one record to a Kafka topic."""
    write_kafka_messages(as_message_rows(envelopes_as_messages(readings, envelope_key, attributes)), options)


def copy_messages(spark: SparkSession, source: str, path: str) -> None:
    """Copy stored messages, body text and attributes, to another location."""
    raw = read_message_table(spark, source)
    publish_messages(raw.select("message_id", body_text(F.col("data")).alias("payload"), "attributes"), path)


def copy_messages_stream(spark: SparkSession, source: str, path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Copy stored messages as a stream into ``path``; returns the started query.

    Rows keep their message id, body bytes and attributes.  Spark's file sink
    records every committed micro-batch in ``path/_spark_metadata``, so a
    replayed batch is not written twice and readers see committed files only.
    """
    rows = read_message_table(spark, source, stream=True, max_files_per_trigger=max_files_per_trigger)
    writer = (rows.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def published_messages(spark: SparkSession, path: str) -> DataFrame:
    """``message_id, payload, attributes`` as the ingest reader sees them."""
    return read_message_table(spark, path).select(
        "message_id", body_text(F.col("data")).alias("payload"), "attributes")


def roundtrip_readings(readings: DataFrame, envelope_key: str = "envelope_id") -> DataFrame:
    """Pack readings into envelopes and decode them again.

    ``envelope_key, tag_name, q, v, ts``: the decoded readings, which equal
    the input as a multiset except for millisecond truncation of ``ts`` and
    non-finite values becoming null.
    """
    messages = envelopes_as_messages(readings, envelope_key)
    decoded = explode_readings(messages)
    return decoded.select(
        F.col("message_id").cast("bigint").alias(envelope_key), "tag_name", "q", "v",
        parse_reading_time(F.col("ts")).alias("ts"))
