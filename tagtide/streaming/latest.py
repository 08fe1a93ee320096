"""Current value of every known tag, kept up to date from the message stream.

Each micro-batch merges its readings with the newest version of the table and
writes the result as a version of its own, then notes that version in a log.
Readers take the newest version in the log, so they never see one half written.
Versions are numbered by the log, not by the stream: a new checkpoint goes on from
what is there, and merging a micro-batch again changes nothing.  A version
has one row per tag, however many messages have passed.  Older versions are
kept; whoever runs the stream may remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.dimension import TagDimension, load_tag_dimension
from tagtide.plans.ingest import FACT_TABLE, route_messages
from tagtide.sources.messages import read_message_table
from tagtide.sources.tables import existing_schema, read_table, write_commit

_STATE = "tag_name string, payload_timestamp timestamp, value decimal(38,9), quality int"


class LatestValues:
    """The table of current values under ``path``, and the ``foreachBatch`` handler that updates it."""

    def __init__(self, path: str, dimension: TagDimension):
        self.path = path.rstrip("/")
        self.dimension = dimension

    def _newest(self, spark: SparkSession) -> int | None:
        if existing_schema(spark, f"{self.path}/log") is None:
            return None
        return read_table(spark, f"{self.path}/log").agg(F.max("version")).first()[0]

    def _version(self, spark: SparkSession, version: int | None) -> DataFrame:
        if version is None:
            return spark.createDataFrame([], _STATE)
        return spark.read.schema(_STATE).parquet(f"{self.path}/values/{version:012d}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch.

        The latest reading time wins, then the largest value, then the largest
        quality; null is lowest.  So the order of arrival and repeats don't matter.
        """
        spark = batch.sparkSession
        facts = route_messages(batch, self.dimension).where(F.col("target") == FACT_TABLE)
        newest = self._newest(spark)
        rows = self._version(spark, newest).unionByName(
            facts.select("tag_name", "payload_timestamp", "value", F.col("quality").cast("int")))
        latest = rows.groupBy("tag_name").agg(F.max(F.struct("payload_timestamp", "value", "quality")).alias("r"))
        version = 0 if newest is None else newest + 1
        write_commit(latest.select("tag_name", "r.*"), f"{self.path}/values", f"{version:012d}", replace=True)
        done = spark.range(1).select(F.lit(version).cast("long").alias("version"))
        write_commit(done, f"{self.path}/log", f"{version:012d}", replace=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per tag: its ids, alarm flag, and latest value, quality and reading time."""
        values = self._version(spark, self._newest(spark))
        return values.join(self.dimension.for_join(), "tag_name").select(
            "tag_name", "tag_id", "asset_id", "alarm", "value", "quality", "payload_timestamp")


def start_latest_values_stream(spark: SparkSession, source: str | DataFrame, tag_entries: DataFrame, path: str,
                               checkpoint: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, LatestValues]:
    """Start keeping current values in ``path`` from the messages at ``source`` (a folder or a stream)."""
    table = LatestValues(path, load_tag_dimension(tag_entries, reliable=True))
    stream = source if isinstance(source, DataFrame) else read_message_table(
        spark, source, stream=True, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(table).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(), table
