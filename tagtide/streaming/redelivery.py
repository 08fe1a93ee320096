"""Messages that are delivered more than once, counted while they stream in.

A copy counts however late it arrives, so every message id must be remembered.  The ids lie in
a table by time of publication instead of Spark's state: each micro-batch adds its deliveries to
the ids of the days that occur in it, so memory doesn't grow with the stream.  The counts per
gateway are renewed for these days only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.sources.messages import read_message_table
from tagtide.sources.snapshots import Snapshot, is_recorded, record
from tagtide.streaming.ingest import checkpoint_stream_id

_IDS = "gateway string, hour timestamp, message_id string, n long"
_REPORT = "gateway string, hour timestamp, n_messages long, n_redelivered long, n_extra long, most_deliveries long"


class RedeliveryReport:
    """The report under ``path``, and the ``foreachBatch`` handler that updates it.

    Each checkpoint has counts of its own: a stream that starts anew reads its input again, and
    those aren't new deliveries.  ``span_hours`` is the time that a folder of ids covers.  With very
    many messages a day choose a shorter one, so that a micro-batch renews fewer ids; keep it for the life of a checkpoint.
    """

    def __init__(self, path: str, checkpoint: str, span_hours: int = 24):
        self.path, self.checkpoint, self.span_hours = path.rstrip("/"), checkpoint.rstrip("/"), span_hours

    def _places(self, spark: SparkSession) -> tuple[str, dict[str, str]]:
        root = f"{self.path}/{checkpoint_stream_id(spark, self.checkpoint)}"
        return f"{root}/log", {"ids": f"{root}/ids", "report": f"{root}/report"}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Count the deliveries of one micro-batch; one that was counted already is ignored."""
        spark, name = batch.sparkSession, f"{batch_id:012d}"
        log, paths = self._places(spark)
        if is_recorded(spark, log, name):
            return
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("publish_time") / 3600) * 3600)
        # gateway and hour of a message are those of its copies
        fresh = batch.groupBy(F.coalesce("ordering_key", F.lit("")).alias("gateway"), hour.alias("hour"), "message_id").agg(
            F.count(F.lit(1)).alias("n")).checkpoint()
        number = F.floor(F.unix_seconds("hour") / (3600 * self.span_hours))
        spans = {f"of={r[0]}" for r in fresh.select(number).distinct().collect()}
        state = Snapshot(spark, log, paths)
        replaced = [(table, folder) for table, folder in state.folders or [] if folder.rsplit("/", 1)[1] in spans]
        if replaced:
            fresh = fresh.unionByName(state.read("ids", spark.createDataFrame([], _IDS).schema, only=[f for t, f in replaced if t == "ids"]))
        # an attempt that broke off is never read, so the next one writes beside it
        attempt = f"{name}-{uuid.uuid4().hex[:12]}"
        ids = fresh.groupBy("gateway", "hour", "message_id").agg(F.sum("n").alias("n")).withColumn("of", number)
        ids.hint("rebalance", F.col("of")).write.partitionBy("of").parquet(f"{paths['ids']}/{attempt}")
        counted = spark.read.parquet(f"{paths['ids']}/{attempt}") if spans else ids
        report = counted.groupBy("gateway", "hour", "of").agg(
            F.count(F.lit(1)).alias("n_messages"), F.count(F.when(F.col("n") > 1, 1)).alias("n_redelivered"),
            F.sum(F.col("n") - 1).alias("n_extra"), F.max("n").alias("most_deliveries"))
        report.repartition("of").write.partitionBy("of").parquet(f"{paths['report']}/{attempt}")
        record(spark, log, name, [(table, f"{attempt}/{span}") for table in paths for span in sorted(spans)], replaced)

    def read(self, spark: SparkSession) -> DataFrame:
        """Per gateway ('' when none) and hour of publication: messages, those delivered again, and by how much."""
        log, paths = self._places(spark)
        schema = spark.createDataFrame([], _REPORT).schema
        state = Snapshot(spark, log, paths)
        return state.read("report", schema) if state.folders else spark.createDataFrame([], schema)


def start_redelivery_stream(spark: SparkSession, source: str | DataFrame, path: str, checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None, span_hours: int = 24) -> tuple[StreamingQuery, RedeliveryReport]:
    """Start counting the deliveries of the messages at ``source`` (a folder or a stream)."""
    report = RedeliveryReport(path, checkpoint, span_hours)
    stream = source if isinstance(source, DataFrame) else read_message_table(spark, source, stream=True, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(), report
