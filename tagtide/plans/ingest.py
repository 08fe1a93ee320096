"""The telemetry ingest job: messages -> fact_main, error_cache, invalid_schema.

Plan, per batch of messages (a backfill or one streaming micro-batch):

1. decode each body as UTF-8 text and parse it once (``from_json``);
2. expand every message into output records with Spark's generators
   (``explode`` over the envelope, ``posexplode`` over each tag's readings):
   one record per reading of a valid message, one dead-letter record per
   invalid one;
3. left-join the records to the tag dimension on the exact tag name, as a
   broadcast hash join when the checked dimension size allows it (no shuffle
   at all), otherwise a shuffle join whose hot keys AQE splits;
4. give every record its target table and reason;
5. persist that routed frame and write the three tables from it, so the
   input is read and parsed once for three outputs.

Reasons, first that applies: ``Not Found in cache`` (no dimension row, or a
null tag or asset id), ``Invalid timestamp`` (the reading time is not an
acceptable ISO-8601 text), ``Value out of range`` (the value does not fit
``decimal(38,9)``).  Readings without a reason go to fact_main.  Repeated
messages and readings are all kept; nothing is de-duplicated or windowed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions import envelope as env
from tagtide.functions.timestamps import parse_reading_time
from tagtide.operators.dimension import DEFAULT_ALARM_KEY, TagDimension, load_tag_dimension
from tagtide.operators.enrich import REASON_NOT_FOUND
from tagtide.operators.envelope import judge, unnest
from tagtide.operators.schema_docs import conform_to_schema, resolve_output_schemas
from tagtide.session import shared_root
from tagtide.sources.catalog import name_table, refresh_tables
from tagtide.sources.snapshots import Snapshot, record, start_log
from tagtide.sources.tables import prepare_tables, write_commit

FACT_TABLE = "fact_main"
ERROR_TABLE = "error_cache"
INVALID_TABLE = "invalid_schema"
OUTPUT_TABLES = (FACT_TABLE, ERROR_TABLE, INVALID_TABLE)
#: Readings that miss the dimension, as received: error_cache shows a value out of range as null.
MISSED_TABLE = "missed_readings"
MISSED_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("message_id", T.StringType()), ("position", T.IntegerType()), ("tag_name", T.StringType()),
    ("q", T.IntegerType()), ("v", T.DoubleType()), ("ts", T.StringType()))])

# Reason texts written to the output tables.
REASON_BAD_TIME = "Invalid timestamp"
REASON_OUT_OF_RANGE = "Value out of range"
REASON_INVALID_PAYLOAD = "error"

VALUE_TYPE = T.DecimalType(38, 9)


def processing_instant(now: dt.datetime | None = None) -> dt.datetime:
    """The run's processing instant in UTC, truncated to milliseconds."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    now = now.astimezone(dt.timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def iso_text(instant: dt.datetime) -> str:
    """ISO-8601 text of a UTC instant, ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return instant.strftime("%Y-%m-%dT%H:%M:%S.") + f"{instant.microsecond // 1000:03d}Z"


def message_records(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``message_id`` (and the ``carry`` columns) plus the output records of every message row.

    Valid rows yield one record per reading (``is_reading`` true), invalid
    rows one record holding the body text.  The body is parsed exactly once.
    """
    readings = unnest(judge(messages, carry), carry, dead_letters=True)
    return readings.select(
        "message_id", *carry,
        F.col("_valid").alias("is_reading"),
        F.when(F.col("_valid"), F.col("tag_name")).alias("tag_name"),
        F.when(F.col("_valid"), F.col("position")).alias("position"),
        env.reading_quality(F.col("_raw.q")).alias("q"),
        env.reading_value(F.col("_raw.v")).alias("v"),
        F.col("_raw.ts").alias("ts"),
        "payload",
    )


def enrich_records(records: DataFrame, dimension: TagDimension) -> DataFrame:
    """Left-join records to the dimension on the exact tag name.

    Dead-letter records carry a join key built from their message id, which
    spreads them over partitions in a shuffle join instead of piling every
    null key into one task; their dimension columns are never used.
    """
    keyed = records.withColumn(
        "_key", F.when(F.col("is_reading"), F.col("tag_name"))
                 .otherwise(F.concat(F.lit("\u0000"), F.col("message_id").cast("string"))))
    dim = dimension.for_join(F.col("tag_name").alias("_key"), "tag_id", "asset_id", "alarm")
    return keyed.join(dim, "_key", "left").drop("_key")


def route(enriched: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Target table, reason and typed output values of every record."""
    # The parsed time, the rounded value and the lookup result are each used
    # by the reason and by an output column; computing them in a projection
    # of their own evaluates each once per record.
    typed = enriched.select(
        "message_id", *carry, "is_reading", "position", "tag_name", "payload", "v", "q",
        (F.col("tag_id").isNotNull() & F.col("asset_id").isNotNull()).alias("_hit"),
        "tag_id", "asset_id", "alarm",
        parse_reading_time(F.col("ts")).alias("payload_timestamp"), "ts",
        F.col("v").try_cast(VALUE_TYPE).alias("value"),
    )
    reason = (F.when(~F.col("is_reading"), F.lit(REASON_INVALID_PAYLOAD))
              .when(~F.col("_hit"), F.lit(REASON_NOT_FOUND))
              .when(F.col("payload_timestamp").isNull(), F.lit(REASON_BAD_TIME))
              .when(F.col("v").isNotNull() & F.col("value").isNull(), F.lit(REASON_OUT_OF_RANGE))
              .otherwise(F.lit("")))
    routed = typed.select(
        "message_id", *carry, "is_reading", "position",
        reason.alias("reason"),
        F.when(F.col("_hit"), F.col("tag_id")).alias("tag_id"),
        F.when(F.col("_hit"), F.col("asset_id")).alias("asset_id"),
        F.when(F.col("is_reading"), F.coalesce(F.col("alarm"), F.lit(False))).alias("alarm"),
        "tag_name", "value",
        F.col("q").cast(VALUE_TYPE).alias("quality"),
        "payload_timestamp", "payload",
        F.when(F.col("is_reading") & ~F.col("_hit"), F.struct("q", "v", "ts")).alias("received"),
    )
    target = (F.when(~F.col("is_reading"), F.lit(INVALID_TABLE))
              .when(F.col("reason") == "", F.lit(FACT_TABLE))
              .otherwise(F.lit(ERROR_TABLE)))
    return routed.withColumn("target", target)


def route_messages(messages: DataFrame, dimension: TagDimension, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every output record of ``messages`` with its target and reason.

    ``carry`` names input columns kept on every record (for reports).
    """
    return route(enrich_records(message_records(messages, carry), dimension), carry)


def fact_readings(messages: DataFrame, dimension: TagDimension, *columns: str) -> DataFrame:
    """These columns of every reading that goes to fact_main."""
    # A generator instead of a filter: a filter on the target would be pushed
    # below the projections and parse every reading time once more.
    fact = F.when(F.col("target") == FACT_TABLE, F.array(F.struct(*columns)))
    return route_messages(messages, dimension).select(F.inline(fact))


def place(routed: DataFrame) -> DataFrame:
    """Every record as the rows that the tables receive: one column for each table, null where it gets none.

    Persist this form.  Spark looks into each plain value that it keeps, in search of a way to
    compress it, but copies a struct as it is; and a table's write then reads its own column only.
    """
    def row(condition, *columns):
        return F.when(condition, F.struct(*columns))

    return routed.select(
        row(F.col("target") == FACT_TABLE, "tag_id", "asset_id", "alarm", "tag_name", "value", "quality",
            "payload_timestamp").alias(FACT_TABLE),
        row(F.col("target") == ERROR_TABLE, "tag_name", "reason", "value", "quality", "payload_timestamp").alias(ERROR_TABLE),
        row(F.col("target") == INVALID_TABLE, "payload", "reason").alias(INVALID_TABLE),
        row(F.col("reason") == REASON_NOT_FOUND, "message_id", "position", "tag_name", "received.q", "received.v",
            "received.ts").alias(MISSED_TABLE))


def _rows_of(placed: DataFrame, name: str) -> DataFrame:
    return placed.where(F.col(name).isNotNull()).select(f"{name}.*")


def table_rows(placed: DataFrame, instant: dt.datetime) -> dict[str, DataFrame]:
    """The rows each output table receives, in the documents' column order."""
    created = F.lit(instant).cast("timestamp").alias("created_timestamp")
    return {
        FACT_TABLE: _rows_of(placed, FACT_TABLE).select(
            F.col("tag_id").cast(VALUE_TYPE), F.col("asset_id").cast(VALUE_TYPE), "alarm",
            "tag_name", "value", "quality", "payload_timestamp", created),
        ERROR_TABLE: _rows_of(placed, ERROR_TABLE).select("*", created),
        INVALID_TABLE: _rows_of(placed, INVALID_TABLE).select(
            "payload", F.lit(iso_text(instant)).alias("timestamp"), "reason"),
    }


def missed_rows(placed: DataFrame) -> DataFrame:
    """The readings that missed the dimension, as received."""
    return _rows_of(placed, MISSED_TABLE).select(*(F.col(f.name).cast(f.dataType) for f in MISSED_SCHEMA))


@dataclass
class IngestTargets:
    """Where the three output tables live, the schemas they are written with, and the log that makes runs visible."""

    paths: dict[str, str]
    schemas: dict[str, T.StructType]
    log: str

    @classmethod
    def under(cls, root: str, schemas: dict[str, T.StructType]) -> "IngestTargets":
        root = root.rstrip("/")
        return cls({name: f"{root}/{name}" for name in (*OUTPUT_TABLES, MISSED_TABLE)}, schemas, f"{root}/visible_commits")

    def prepare(self, spark: SparkSession, create: bool = True) -> list[str]:
        """Check existing tables against the schemas and create absent ones.

        With ``create`` false absent tables are only reported: a run that
        writes a commit to every table creates them with that write.
        """
        absent = prepare_tables(spark, {n: (self.paths[n], self.schemas[n]) for n in OUTPUT_TABLES}, create)
        start_log(spark, self.log, self.paths)
        return absent

    def write(self, placed: DataFrame, instant: dt.datetime, commit: str, replace: bool = False) -> None:
        """Write a run's rows to every table, then make them visible in all at once."""
        for name, rows in table_rows(placed, instant).items():
            write_commit(conform_to_schema(rows, self.schemas[name]), self.paths[name], commit, replace)
        write_commit(missed_rows(placed), self.paths[MISSED_TABLE], commit, replace)
        record(placed.sparkSession, self.log, commit, [(name, commit) for name in self.paths])

    def state(self, spark: SparkSession) -> Snapshot:
        """The tables as they are now: reads from one state agree with each other, whatever is written meanwhile."""
        return Snapshot(spark, self.log, self.paths)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.state(spark).read(name, self.schemas[name])

    def name_in(self, spark: SparkSession, database: str) -> None:
        """Make the tables known to the catalog as ``database.fact_main`` and so on, with their latest rows."""
        refresh_tables(spark, [name_table(spark, database, n, self.paths[n], self.schemas[n]) for n in OUTPUT_TABLES])


def write_routed(routed: DataFrame, targets: IngestTargets, instant: dt.datetime,
                 commit: str, replace: bool = False, reliable: bool = False) -> None:
    """Materialise the routed records once and write all three tables from them.

    By default the records are persisted on the executors (memory, spilling
    to disk); a lost block is recomputed from its input split.  With
    ``reliable`` they are checkpointed to the shared checkpoint folder
    instead, which suits very large backfills: nothing has to be recomputed
    after an executor loss, at the cost of one extra write and read.
    """
    if reliable:
        shared_root(routed.sparkSession)
        targets.write(place(routed).checkpoint(eager=True), instant, commit, replace)
        return
    cached = place(routed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        targets.write(cached, instant, commit, replace)
    finally:
        cached.unpersist()


@dataclass
class IngestRun:
    targets: IngestTargets
    commit: str
    instant: dt.datetime
    created_tables: list[str]


def run_ingest(spark: SparkSession, messages: DataFrame, tag_entries: DataFrame,
               schema_docs: DataFrame, tables_root: str, now: dt.datetime | None = None,
               alarm_key: str = DEFAULT_ALARM_KEY, run_id: str | None = None,
               reliable: bool = False) -> IngestRun:
    """Batch ingest: append the routed messages to the three tables.

    Schema documents and the dimension are checked, and existing tables are
    compared with the documents, before anything is written.  Absent tables
    are created by the run's first write; existing rows are never rewritten.
    Every row of the run shares one processing instant.

    ``run_id`` names the run's commit in every table.  A run repeated with the
    same id (after a failure part-way through its three writes) replaces that
    commit instead of adding rows a second time; without it each run gets a
    fresh id.  ``reliable`` checkpoints the routed records to shared storage
    instead of persisting them on the executors (see ``write_routed``).
    """
    instant = processing_instant(now)
    targets = IngestTargets.under(tables_root, resolve_output_schemas(schema_docs))
    dimension = load_tag_dimension(tag_entries, alarm_key)
    try:
        created = targets.prepare(spark, create=False)
        if run_id is None:
            commit, replace = f"run-{instant.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}", False
        else:
            commit, replace = f"run-{run_id}", True
        write_routed(route_messages(messages, dimension), targets, instant, commit, replace, reliable)
    finally:
        dimension.release()
    return IngestRun(targets, commit, instant, created)


def count_rows_by_reason(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """``target_table, reason, n_rows`` over the committed rows of the three tables.

    Only the reason columns are scanned (column pruning); fact_main's reason
    is the empty string.
    """
    state = targets.state(spark)
    fact = state.read(FACT_TABLE, targets.schemas[FACT_TABLE]).select(F.lit(FACT_TABLE).alias("target_table"),
                                                   F.lit("").alias("reason"))
    err_reason = targets.schemas[ERROR_TABLE].fields[1].name
    errors = state.read(ERROR_TABLE, targets.schemas[ERROR_TABLE]).select(F.lit(ERROR_TABLE).alias("target_table"),
                                                      F.col(f"`{err_reason}`").cast("string").alias("reason"))
    bad_reason = targets.schemas[INVALID_TABLE].fields[2].name
    invalid = state.read(INVALID_TABLE, targets.schemas[INVALID_TABLE]).select(F.lit(INVALID_TABLE).alias("target_table"),
                                                         F.col(f"`{bad_reason}`").cast("string").alias("reason"))
    return (fact.unionByName(errors).unionByName(invalid)
            .groupBy("target_table", "reason").agg(F.count(F.lit(1)).alias("n_rows")))


def reconcile_routes(messages: DataFrame, dimension: TagDimension) -> DataFrame:
    """Per distinct message id: copies, validity, readings and where they went.

    ``to_fact`` and ``to_errors`` count the readings of one copy.  The
    records of each row are aggregated back to their message id with a
    partial (map-side) aggregation, so only one small row per message and
    input partition is shuffled.  Copies of an id are identical, so summed
    counts divide exactly by the number of copies.
    """
    routed = route_messages(messages, dimension)
    per_record = routed.select(
        "message_id",
        F.col("is_reading"),
        (F.col("target") == FACT_TABLE).alias("_fact"),
        (F.col("target") == ERROR_TABLE).alias("_err"),
    )
    # Valid rows without readings produce no record; count them from the
    # message rows themselves.
    copies = messages.groupBy("message_id").agg(F.count(F.lit(1)).alias("copies"))
    per_message = per_record.groupBy("message_id").agg(
        F.count(F.when(F.col("is_reading"), 1)).alias("_readings"),
        F.count(F.when(F.col("_fact"), 1)).alias("_fact"),
        F.count(F.when(F.col("_err"), 1)).alias("_err"),
        F.max(F.when(~F.col("is_reading"), 1).otherwise(0)).alias("_dead"),
    )
    joined = copies.join(per_message, "message_id", "left")
    return joined.select(
        F.col("message_id").cast("string").alias("message_id"),
        F.col("copies"),
        F.coalesce(F.col("_dead") == 0, F.lit(True)).alias("is_valid"),
        F.coalesce(F.col("_readings") / F.col("copies"), F.lit(0)).cast("int").alias("readings"),
        F.coalesce(F.col("_fact") / F.col("copies"), F.lit(0)).cast("int").alias("to_fact"),
        F.coalesce(F.col("_err") / F.col("copies"), F.lit(0)).cast("int").alias("to_errors"),
    )


def ingest_health(messages: DataFrame, dimension: TagDimension) -> DataFrame:
    """Per publishing gateway and UTC day: messages and where their readings went.

    ``gateway`` is the message ordering key ('' when the publisher set none),
    ``day`` the UTC date of the broker publish time.  Both aggregations are
    combined map-side before the shuffle, so a gateway sending a large share
    of all messages costs one partial row per task, not a hot partition.
    """
    keys = [F.col("ordering_key").alias("gateway"),
            F.date_from_unix_date(F.floor(F.unix_seconds("publish_time") / 86400).cast("int")).alias("day")]
    per_message = messages.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"))
    routed = route_messages(messages, dimension, carry=("ordering_key", "publish_time"))

    def n(condition):
        return F.count(F.when(condition, 1))

    per_record = routed.groupBy(*keys).agg(
        n(~F.col("is_reading")).alias("invalid_messages"),
        n(F.col("is_reading")).alias("readings"),
        n(F.col("target") == FACT_TABLE).alias("to_fact"),
        n(F.col("reason") == REASON_NOT_FOUND).alias("not_found"),
        n(F.col("reason") == REASON_BAD_TIME).alias("invalid_timestamp"),
        n(F.col("reason") == REASON_OUT_OF_RANGE).alias("value_out_of_range"),
    )
    joined = per_message.join(per_record, ["gateway", "day"], "left")
    counts = ["invalid_messages", "readings", "to_fact", "not_found", "invalid_timestamp", "value_out_of_range"]
    return joined.select("gateway", "day", "messages",
                         *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])


# Readings older than this when their message was published count as late.
LATE_AFTER_SECONDS = 3600


def reading_lateness(messages: DataFrame) -> DataFrame:
    """Per publishing gateway and UTC day: how far reading times trail publication.

    Over readings of valid messages whose time parses: ``readings``, ``late``
    (older than ``LATE_AFTER_SECONDS`` at publication), ``ahead`` (stamped
    after publication), and the lag in seconds at the median, the 99th
    percentile (approximate, mergeable sketches) and the maximum.  Late data
    is ingested like any other; this report shows where it comes from.
    """
    carry = ("ordering_key", "publish_time")
    readings = unnest(judge(messages, carry), carry)
    timed = readings.select(
        F.col("ordering_key").alias("gateway"),
        F.date_from_unix_date(F.floor(F.unix_seconds("publish_time") / 86400).cast("int")).alias("day"),
        "publish_time",
        parse_reading_time(F.col("_raw.ts")).alias("_ts"),
    ).filter(F.col("_ts").isNotNull())
    lagged = timed.select("gateway", "day",
                          ((F.unix_micros("publish_time") - F.unix_micros("_ts")) / 1e6).alias("lag"))
    return lagged.groupBy("gateway", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"),
        F.percentile_approx("lag", 0.5).alias("lag_p50_seconds"),
        F.percentile_approx("lag", 0.99).alias("lag_p99_seconds"),
        F.max("lag").alias("lag_max_seconds"),
    )
