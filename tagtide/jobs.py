"""Ready-to-run jobs over a folder of tables, each ``job(spark, folder) -> DataFrame``.

The folder holds the inputs as ``<name>.parquet``: ``telemetry_messages``
(raw broker messages), ``tag_entries`` (raw tag dimension), ``schema_docs``
(output schema documents), ``device_readings`` (readings to publish),
``envelope_manifests`` (readings announced), ``publish_log`` (what publishers sent), ``status_docs`` (schemaless gateway
status) and ``events``.  Jobs that write
tables do so under a fresh folder in the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.timestamps import format_wire_time, parse_reading_time
from tagtide.operators.dimension import LEGACY_ALARM_KEY, load_tag_dimension
from tagtide.operators.enrich import enrich_readings
from tagtide.operators.envelope import decode_envelopes, explode_readings, validate_payloads
from tagtide.operators.jsondocs import profile_json, rebuild_json
from tagtide.operators.jsontree import flatten_json
from tagtide.operators.schema_docs import check_documents, describe_columns, resolve_output_schemas
from tagtide.plans import ingest, publish, reports
from tagtide.plans.distribution import DailySummaries
from tagtide.plans.status import status_changes
from tagtide.session import new_work_dir, table_path
from tagtide.sources.messages import read_message_table, read_messages, spread
from tagtide.sources.tables import existing_schema
from tagtide.streaming.announced import account_for_envelopes, start_announced_stream
from tagtide.streaming.ingest import run_ingest_stream
from tagtide.streaming.latest import start_latest_values_stream
from tagtide.streaming.publish import run_publish_stream
from tagtide.streaming.redelivery import start_redelivery_stream


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table whose rows each carry real work, spread over the cores when it
    arrives in fewer partitions than that (a single small file)."""
    return spread(_table(spark, folder, name))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_table(spark, table_path(folder, "telemetry_messages"))


# --- reading and judging messages -------------------------------------------

def read_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored message as ``message_id, payload`` (body decoded as UTF-8)."""
    return read_messages(spark, table_path(folder, "telemetry_messages"))


def validate_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """``message_id, is_valid`` for every message row."""
    return validate_payloads(_messages(spark, folder))


def decode_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """``message_id, envelope`` for every valid message row."""
    return decode_envelopes(_messages(spark, folder))


def explode_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading of every valid message row."""
    return explode_readings(_messages(spark, folder))


def check_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading-time text found in valid messages, parsed to UTC."""
    texts = explode_readings(_messages(spark, folder)).select(F.col("ts").alias("ts_text"))
    distinct = texts.filter(F.col("ts_text").isNotNull()).distinct()
    parsed = distinct.withColumn("payload_timestamp", parse_reading_time(F.col("ts_text")))
    return parsed.select("ts_text", F.col("payload_timestamp").isNotNull().alias("is_valid"), "payload_timestamp")


# --- dimension and schema documents -----------------------------------------

def decode_tag_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed tag dimension; fails when a tag has two different entries."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    return dimension.frame


def check_schema_docs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readability, field names and unknown types of every schema document."""
    return check_documents(_table(spark, folder, "schema_docs")).drop("field_types")


# --- the ingest job -----------------------------------------------------------

def _run_ingest(spark: SparkSession, folder: str, alarm_key: str = "is_alarm") -> ingest.IngestRun:
    return ingest.run_ingest(
        spark, _messages(spark, folder), _table(spark, folder, "tag_entries"),
        _table(spark, folder, "schema_docs"), new_work_dir(spark, "ingest"), alarm_key=alarm_key)


def ingest_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest into new tables; rows written per target table and reason."""
    run = _run_ingest(spark, folder)
    return ingest.count_rows_by_reason(spark, run.targets)


def ingest_fact_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a batch ingest appends to fact_main."""
    run = _run_ingest(spark, folder)
    return run.targets.read(spark, ingest.FACT_TABLE)


def ingest_fact_rows_legacy_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """fact_main rows with the alarm read from the legacy field name (all false)."""
    run = _run_ingest(spark, folder, alarm_key=LEGACY_ALARM_KEY)
    return run.targets.read(spark, ingest.FACT_TABLE)


def ingest_lookup_error_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a batch ingest appends to error_cache."""
    run = _run_ingest(spark, folder)
    return run.targets.read(spark, ingest.ERROR_TABLE)


def ingest_invalid_payload_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a batch ingest appends to invalid_schema."""
    run = _run_ingest(spark, folder)
    return run.targets.read(spark, ingest.INVALID_TABLE)


def reconcile_ingest_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per message id: copies, validity, readings and their routes."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    return ingest.reconcile_routes(_messages(spark, folder), dimension)


def ingest_health_by_gateway_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and day: messages, invalid messages and routes of their readings."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    return ingest.ingest_health(_messages(spark, folder), dimension)


def reading_lateness_by_gateway_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and day: how far reading times trail message publication."""
    return ingest.reading_lateness(_messages(spark, folder))


def reconcile_publish_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per message id: what the publishers logged as sent against what arrived."""
    return reports.reconcile_publish_log(_messages(spark, folder), _table(spark, folder, "publish_log"))


def dead_letter_causes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and cause: rejected messages, and the readings lost with them."""
    return reports.dead_letter_causes(_messages(spark, folder), _table(spark, folder, "publish_log"))


def tag_hourly_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per known tag and hour: range, last value and time-weighted mean."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    return reports.tag_hourly_history(_messages(spark, folder), dimension)


def missed_tag_worklist_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag name that readings miss on: how many they are, and the tag probably meant."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    return reports.missed_tag_worklist(_messages(spark, folder), dimension)


def suggest_misspelt_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag name that readings miss on: the registered tags at most one edit away."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    return reports.suggest_misspelt_tags(_messages(spark, folder), dimension)


def tag_reporting_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered tag: first and last reading, and the longest gap between readings."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    return reports.tag_reporting_gaps(_messages(spark, folder), dimension)


#: The days, both included, that ``tag_value_distribution_job`` reports on.
DISTRIBUTION_DAYS = dt.date(2026, 5, 5), dt.date(2026, 5, 9)


def tag_value_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Median and outer percentiles of every tag over some days, from daily summaries."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    facts = ingest.fact_readings(_messages(spark, folder), dimension, "tag_name", "payload_timestamp", "value")
    summaries = DailySummaries(new_work_dir(spark, "summaries"))
    summaries.add(facts, "all")
    return summaries.between(spark, *DISTRIBUTION_DAYS, {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def redelivery_report_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and hour: messages delivered more than once, after the stream has been read to its end."""
    work = new_work_dir(spark, "redelivery")
    query, report = start_redelivery_stream(spark, table_path(folder, "telemetry_messages"), f"{work}/report", f"{work}/checkpoint")
    query.awaitTermination()
    return report.read(spark)


def latest_tag_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every known tag, after the message stream has been read to its end."""
    work = new_work_dir(spark, "latest-values")
    query, table = start_latest_values_stream(
        spark, table_path(folder, "telemetry_messages"), _table(spark, folder, "tag_entries"),
        f"{work}/values", f"{work}/checkpoint")
    query.awaitTermination()
    return table.read(spark)


# --- timestamps ----------------------------------------------------------------

def format_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reading times of device_readings in the wire format."""
    readings = _rows(spark, folder, "device_readings")
    return readings.select("reading_id", format_wire_time(F.col("ts")).alias("ts_text"))


def format_timestamps_relabelled_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reading times as +05:30 wall clock labelled UTC, as legacy producers sent them."""
    readings = _rows(spark, folder, "device_readings")
    return readings.select("reading_id", format_wire_time(F.col("ts"), shift_minutes=330).alias("ts_text"))


# --- more ingest runs --------------------------------------------------------

def create_output_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create the three output tables from their documents; report their columns."""
    schemas = resolve_output_schemas(_table(spark, folder, "schema_docs"))
    targets = ingest.IngestTargets.under(new_work_dir(spark, "tables"), schemas)
    targets.prepare(spark)
    rows = []
    for name in ingest.OUTPUT_TABLES:
        rows += describe_columns(name, existing_schema(spark, targets.paths[name]))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


# Messages published before this instant go to the first of two runs.
TWO_RUN_SPLIT = dt.datetime(2026, 5, 8, tzinfo=dt.timezone.utc)


def ingest_in_two_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two batch runs appending to the same tables; counts over the final tables."""
    messages = _messages(spark, folder)
    entries = _table(spark, folder, "tag_entries")
    docs = _table(spark, folder, "schema_docs")
    root = new_work_dir(spark, "ingest-two-runs")
    split = F.lit(TWO_RUN_SPLIT).cast("timestamp")
    ingest.run_ingest(spark, messages.filter(F.col("publish_time") < split), entries, docs, root)
    run = ingest.run_ingest(spark, messages.filter(~(F.col("publish_time") < split)), entries, docs, root)
    return ingest.count_rows_by_reason(spark, run.targets)


def ingest_messages_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest stream over the message table, run until the input is processed."""
    work = new_work_dir(spark, "ingest-stream")
    targets = run_ingest_stream(
        spark, table_path(folder, "telemetry_messages"), _table(spark, folder, "tag_entries"),
        _table(spark, folder, "schema_docs"), f"{work}/tables", f"{work}/checkpoint")
    return ingest.count_rows_by_reason(spark, targets)


# --- enrichment of flat readings ------------------------------------------------

def enrich_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every device reading looked up in the tag dimension."""
    dimension = load_tag_dimension(_table(spark, folder, "tag_entries"))
    return enrich_readings(_rows(spark, folder, "device_readings"), dimension)


# --- publishing -----------------------------------------------------------------

def publish_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """device_readings packed into envelopes, published, and read back."""
    out = new_work_dir(spark, "published-readings")
    publish.publish_readings(_rows(spark, folder, "device_readings"), out)
    return read_messages(spark, out).select(F.col("message_id").cast("bigint").alias("envelope_id"), "payload")


def publish_readings_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """device_readings read as a stream, published one complete envelope per message."""
    source = table_path(folder, "device_readings")
    work = new_work_dir(spark, "publish-stream")
    run_publish_stream(spark, source, spark.read.parquet(source).schema, work, f"{work}/messages")
    return read_messages(spark, f"{work}/messages").select(
        F.col("message_id").cast("bigint").alias("envelope_id"), "payload")


def publish_announced_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """device_readings and envelope_manifests read as streams; what was published and held of each envelope."""
    source = table_path(folder, "device_readings")
    work = new_work_dir(spark, "publish-announced")
    query, publisher = start_announced_stream(spark, source, table_path(folder, "envelope_manifests"),
                                              spark.read.parquet(source).schema, f"{work}/publisher", f"{work}/messages")
    query.awaitTermination()
    return account_for_envelopes(spark, _table(spark, folder, "envelope_manifests"), publisher)


#: Attributes that the original producer sends with every message.
PRODUCER_ATTRIBUTES = {"key1": "v1"}


def publish_readings_to_broker_job(spark: SparkSession, folder: str) -> DataFrame:
    """The broker record of every envelope of device_readings; ``publish.send_readings`` sends them."""
    return publish.readings_as_records(_rows(spark, folder, "device_readings"), PRODUCER_ATTRIBUTES)


def publish_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages copied to a new location and read back."""
    out = new_work_dir(spark, "published-messages")
    publish.copy_messages(spark, table_path(folder, "telemetry_messages"), out)
    return publish.published_messages(spark, out).select("payload", "attributes")


def roundtrip_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """device_readings packed into envelopes and decoded again."""
    return publish.roundtrip_readings(_rows(spark, folder, "device_readings"))


# --- JSON flattening ------------------------------------------------------------

def flatten_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf of every gateway status document."""
    return flatten_json(spark, _rows(spark, folder, "status_docs"), "doc_id", "body")


def flatten_event_props_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf of the events' JSON property column."""
    return flatten_json(spark, _rows(spark, folder, "events"), "event_id", "props")


def rebuild_status_docs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every gateway status document, put together from its leaf rows."""
    return rebuild_json(flatten_json_job(spark, folder), "doc_id")


def profile_status_docs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of all status documents: which types occur there, and how often."""
    return profile_json(flatten_json_job(spark, folder), "doc_id")


def gateway_status_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in each gateway's status from one document to the next."""
    return status_changes(spark, _rows(spark, folder, "status_docs"))



# --- independent SQL statements of what some jobs return ---------------------
# Standard SQL over the input tables (registered as views under their names),
# written for DuckDB; the test suite compares the jobs with them.

TAG_DIMENSION_SQL = r"""
WITH per_tag AS (
  SELECT tag_name, min(entry) AS entry FROM tag_entries GROUP BY tag_name
), fixed AS (
  SELECT tag_name, '[' || regexp_replace(entry, '"\s*=\s*', '":', 'g') || ']' AS arr FROM per_tag
), parsed AS (
  SELECT tag_name,
         CASE WHEN json_valid(arr) AND json_array_length(arr) = 1 AND json_type(arr, '$[0]') = 'OBJECT'
              THEN json_extract(arr, '$[0]') END AS j
  FROM fixed
), ids AS (
  SELECT tag_name, j,
         CASE WHEN json_type(j, '$.tid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.tid') AS DOUBLE) END AS tid,
         CASE WHEN json_type(j, '$.aid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.aid') AS DOUBLE) END AS aid
  FROM parsed
)
SELECT tag_name,
       CASE WHEN tid = floor(tid) AND tid BETWEEN -2147483648 AND 2147483647 THEN CAST(tid AS INTEGER) END AS tag_id,
       CASE WHEN aid = floor(aid) AND aid BETWEEN -2147483648 AND 2147483647 THEN CAST(aid AS INTEGER) END AS asset_id,
       coalesce(json_type(j, '$.is_alarm') = 'BOOLEAN' AND CAST(json_extract(j, '$.is_alarm') AS BOOLEAN), false) AS alarm
FROM ids
"""

ENRICHED_READINGS_SQL = f"""
WITH dim AS ({TAG_DIMENSION_SQL})
SELECT r.reading_id, r.tag_name, d.tag_id, d.asset_id, coalesce(d.alarm, false) AS alarm,
       CASE WHEN d.tag_id IS NULL OR d.asset_id IS NULL THEN 'Not Found in cache' ELSE '' END AS reason
FROM device_readings r LEFT JOIN dim d ON r.tag_name = d.tag_name
"""

WIRE_TIMES_SQL = """
SELECT reading_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_text
FROM device_readings
"""

RELABELLED_WIRE_TIMES_SQL = """
SELECT reading_id,
       strftime((ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_text
FROM device_readings
"""
