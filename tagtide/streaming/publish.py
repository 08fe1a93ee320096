"""Publishing readings as a stream: stage per micro-batch, seal, publish once.

Readings of one envelope may arrive in different micro-batches, and nothing
in a reading says that its envelope is complete.  The publisher therefore
never sends an envelope from a single micro-batch:

1. every micro-batch is staged as its own commit of a staging table
   (rewritten on replay, so staging is exactly-once);
2. an envelope is *sealed* when the input is exhausted or, if the caller
   accepts that a reading arriving later than that is held back, once no
   reading for it has arrived for ``quiet_batches`` micro-batches;
3. the ids of sealed envelopes that were never published are logged as a
   round; then they are packed (one hash aggregation on the envelope key) and
   written as one message each.  A round that was interrupted is taken up from
   its log entry and writes only the messages that are still missing, so a stream
   reading them sees each once.  A round with nothing to send writes nothing.

An envelope goes out once.  Readings that arrive after that are held back, and
``late_readings`` returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.plans.publish import envelopes_as_messages
from tagtide.sources.messages import publish_once, stream_path
from tagtide.sources.tables import existing_schema, read_table, write_commit

STAGED_BATCH = "staged_batch"
SEAL_ROUND = "seal_round"
SEALED_THROUGH = "sealed_through"


def publish_sealed(spark: SparkSession, staging: str, out: str, log: str, seal_round: str,
                   quiet_batches: int | None = None, envelope_key: str = "envelope_id",
                   attributes: dict[str, str] | None = None) -> None:
    """Publish every sealed, unpublished envelope found in ``staging``.

    With ``quiet_batches`` None every staged envelope counts as sealed (the
    input is exhausted).  A round already in the log publishes what it was to publish.
    """
    if existing_schema(spark, staging) is None:
        return
    staged = read_table(spark, staging)
    if existing_schema(spark, f"{log}/{seal_round}") is None:
        newest = staged.agg(F.max(STAGED_BATCH)).first()[0]
        last = staged.groupBy(envelope_key).agg(F.max(STAGED_BATCH).alias("_last"))
        if quiet_batches is not None:
            last = last.filter(F.col("_last") <= F.lit(newest - quiet_batches))
        todo = last.select(envelope_key)
        if existing_schema(spark, log) is not None:
            todo = todo.join(read_table(spark, log).select(envelope_key), envelope_key, "left_anti")
        if todo.isEmpty():
            return
        entries = todo.withColumns({SEAL_ROUND: F.lit(seal_round), SEALED_THROUGH: F.lit(newest).cast("long")})
        write_commit(entries, log, seal_round)
    entries = read_table(spark, f"{log}/{seal_round}").select(envelope_key, SEALED_THROUGH)
    readings = staged.join(entries, envelope_key).where(F.col(STAGED_BATCH) <= F.col(SEALED_THROUGH))
    publish_once(envelopes_as_messages(readings.drop(STAGED_BATCH, SEALED_THROUGH), envelope_key, attributes), out, seal_round)


def late_readings(spark: SparkSession, work: str, envelope_key: str = "envelope_id") -> DataFrame:
    """Readings in the publisher's folder ``work`` that arrived after their envelope was published."""
    staged = read_table(spark, f"{work}/staging")
    if existing_schema(spark, f"{work}/published") is None:
        return staged.drop(STAGED_BATCH).limit(0)
    sealed = read_table(spark, f"{work}/published").select(envelope_key, SEALED_THROUGH)
    late = staged.join(sealed, envelope_key).where(F.col(STAGED_BATCH) > F.col(SEALED_THROUGH))
    return late.drop(STAGED_BATCH, SEALED_THROUGH)


class StagingPublisher:
    """``foreachBatch`` handler: stage the micro-batch, then publish sealed envelopes."""

    def __init__(self, staging: str, out: str, log: str, quiet_batches: int | None,
                 attributes: dict[str, str] | None = None):
        self.staging, self.out, self.log = staging, out, log
        self.quiet_batches = quiet_batches
        self.attributes = attributes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(STAGED_BATCH, F.lit(batch_id).cast("long"))
        write_commit(rows, self.staging, f"batch-{batch_id:012d}", replace=True)
        if self.quiet_batches is not None:
            publish_sealed(batch.sparkSession, self.staging, self.out, self.log,
                           f"batch-{batch_id:012d}", self.quiet_batches, attributes=self.attributes)

    def flush(self, spark: SparkSession) -> None:
        """Publish everything still staged: call once the input is exhausted.

        The last flush in the log is run again first, in case it was interrupted.
        """
        done = 0
        if existing_schema(spark, self.log) is not None:
            rounds = read_table(spark, self.log).where(F.col(SEAL_ROUND).startswith("flush-"))
            done = rounds.select(SEAL_ROUND).distinct().count()
        for flush in range(max(0, done - 1), done + 1):
            publish_sealed(spark, self.staging, self.out, self.log, f"flush-{flush:06d}", None, attributes=self.attributes)


def start_publish_stream(spark: SparkSession, source: str, schema, work: str, out: str,
                         quiet_batches: int | None = None, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         attributes: dict[str, str] | None = None) -> tuple[StreamingQuery, StagingPublisher]:
    """Start publishing the readings stream at ``source`` into the message folder ``out``.

    ``work`` holds the checkpoint, the staging table and the publication log.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    handler = StagingPublisher(f"{work}/staging", out, f"{work}/published", quiet_batches, attributes)
    writer = (reader.parquet(stream_path(source)).writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{work}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), handler


def run_publish_stream(spark: SparkSession, source: str, schema, work: str, out: str,
                       quiet_batches: int | None = None, max_files_per_trigger: int | None = None,
                       attributes: dict[str, str] | None = None) -> None:
    """Publish all readings available at ``source``, then flush the rest."""
    query, handler = start_publish_stream(spark, source, schema, work, out, quiet_batches,
                                          True, max_files_per_trigger, attributes)
    query.awaitTermination()
    handler.flush(spark)
