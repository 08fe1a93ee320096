"""The raw message source and the message publisher.

Messages are stored as a parquet table (a folder, or a single file) with a
fixed schema, the shape a broker export or a Kafka-to-parquet landing job
produces: the body stays binary so that line breaks, non-ASCII text and even
bytes that are not UTF-8 survive unchanged.  The same reader serves batch
backfills and Structured Streaming; the schema is always declared, never
inferred.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sources.tables import existing_schema, read_table, write_commit

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
])


#: Inputs up to this size are spread over the cores.
SPREAD_BYTES = 1 << 30

# The two to four bytes of a character in UTF-8, each byte as a Latin-1 letter.
_CHARACTER = ("[\u00C2-\u00DF][\u0080-\u00BF]|\u00E0[\u00A0-\u00BF][\u0080-\u00BF]"
              "|[\u00E1-\u00EC\u00EE\u00EF][\u0080-\u00BF]{2}|\u00ED[\u0080-\u009F][\u0080-\u00BF]"
              "|\u00F0[\u0090-\u00BF][\u0080-\u00BF]{2}|[\u00F1-\u00F3][\u0080-\u00BF]{3}"
              "|\u00F4[\u0080-\u008F][\u0080-\u00BF]{2}")


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The streaming file source lists a folder or a glob; a path naming one
    parquet, ORC or Avro file is turned into a glob that matches exactly that
    file.
    """
    if re.search(r"\.(parquet|orc|avro)$", path) and not re.search(r"[*?\[{]", path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_message_table(spark: SparkSession, path: str, stream: bool = False,
                       max_files_per_trigger: int | None = None, format: str = "parquet",
                       options: dict[str, str] | None = None) -> DataFrame:
    """Raw message rows with the declared schema, as a batch or a stream.

    ``format`` and ``options`` select another file format holding the same
    columns (``orc``, or ``avro`` where its package is installed).  Files in
    sub-folders are included, since publishers place each commit of messages in
    its own.
    """
    if not stream:
        reader = spark.read.format(format).schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        return reader.options(**(options or {})).load(path)
    reader = spark.readStream.format(format).schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    reader = reader.options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path))


def spread(frame: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an under-partitioned input over the cluster's cores.

    A single unsplittable file (one parquet row group, a small micro-batch)
    arrives as one or two partitions, and the ingest plan has no shuffle that
    would add parallelism later.  Such inputs are redistributed round-robin.
    Inputs that have enough partitions, are larger than ``SPREAD_BYTES`` or are
    themselves worked out by a shuffle are left as they are.
    """
    if frame.isStreaming:
        return frame
    plan = frame._jdf.queryExecution().optimizedPlan()
    if re.search(r"\b(Aggregate|Join|Window|Sort|Repartition\w*)\b", plan.toString()):
        return frame
    if int(str(plan.stats().sizeInBytes())) > SPREAD_BYTES:
        return frame
    wanted = min_partitions or frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= wanted:
        return frame
    return frame.repartition(wanted)


def body_text(data: Column) -> Column:
    """Body bytes as UTF-8 text; each invalid byte becomes U+FFFD, null stays null."""
    text = data.cast("string")
    # Bytes as letters: put characters between marks, replace the bytes that stand outside, take the marks away.
    marked = F.regexp_replace(F.decode(data, "ISO-8859-1"), f"({_CHARACTER})", "\u0100$1\u0101")
    mended = F.regexp_replace(marked, "(?<!\u0100[\u0080-\u00FF]{0,3})[\u0080-\u00FF]", "\u00EF\u00BF\u00BD")
    plain = F.encode(F.translate(mended, "\u0100\u0101", ""), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(plain)


def body_is_utf8(data: Column) -> Column:
    """True when the body is present and valid UTF-8; never null."""
    return F.coalesce(F.is_valid_utf8(data.cast("string")), F.lit(False))


def with_body_text(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (text) and ``body_ok`` (present, valid UTF-8) to message rows.

    Rows that already carry text in ``payload`` and no ``data`` column are
    taken as decoded text.
    """
    if "data" in messages.columns:
        return messages.withColumns({"payload": body_text(F.col("data")),
                                     "body_ok": body_is_utf8(F.col("data"))})
    return messages.withColumn("body_ok", F.col("payload").isNotNull())


def read_messages(spark: SparkSession, path: str, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """``message_id, payload``: every stored message with its body as text."""
    rows = read_message_table(spark, path, stream, max_files_per_trigger)
    return rows.select("message_id", body_text(F.col("data")).alias("payload"))


def as_message_rows(messages: DataFrame, publish_time: Column | None = None) -> DataFrame:
    """Shape ``message_id, payload, attributes`` rows as stored messages.

    Missing attributes become an empty map and the ordering key is empty, as
    when a publisher sets none.
    """
    attributes = (F.col("attributes") if "attributes" in messages.columns
                  else F.create_map().cast("map<string,string>"))
    message_id = (F.col("message_id").cast("string") if "message_id" in messages.columns
                  else F.lit(None).cast("string"))
    return messages.select(
        message_id.alias("message_id"),
        F.encode(F.col("payload"), "UTF-8").alias("data"),
        F.coalesce(attributes, F.create_map().cast("map<string,string>")).alias("attributes"),
        (publish_time if publish_time is not None else F.current_timestamp()).alias("publish_time"),
        F.lit("").alias("ordering_key"),
    )


def publish_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``message_id, payload, attributes`` rows where the reader finds them.

    Parquet keeps line breaks and arbitrary text intact, unlike line-based
    text formats.  Every write adds new files, so a stream source on the
    folder sees each published batch once.
    """
    as_message_rows(messages).write.mode(mode).parquet(path)


def publish_once(messages: DataFrame, path: str, publication: str) -> None:
    """Write the messages of one publication that no earlier attempt at it has written.

    A publication is broken off and run again under the same name.  Files once written are
    never replaced, as a stream may have read them; their message ids are left out.  Message
    ids are never null and occur once in a publication.
    """
    spark, written = messages.sparkSession, f"{path.rstrip('/')}/{publication}-part-*"
    if existing_schema(spark, written) is not None:
        messages = messages.join(read_table(spark, written).select("message_id"), "message_id", "left_anti")
        if messages.isEmpty():
            return
    write_commit(as_message_rows(messages), path, f"{publication}-part-{uuid.uuid4().hex[:12]}")
