"""Physical plans: the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagtide import jobs
from tagtide.operators.dimension import load_tag_dimension
from tagtide.plans import ingest
from tagtide.session import new_work_dir, table_path
from tagtide.sources.messages import read_message_table


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _many_partitions(spark, folder):
    """The message table as a multi-file input, as large tables arrive."""
    work = new_work_dir(spark, "test-plans")
    read_message_table(spark, table_path(folder, "telemetry_messages")).repartition(16).write.parquet(work)
    return read_message_table(spark, work)


def test_ingest_plan_has_no_shuffle_for_large_inputs(spark, sf001):
    messages = _many_partitions(spark, sf001)
    dimension = load_tag_dimension(spark.read.parquet(table_path(sf001, "tag_entries")))
    plan = _plan(ingest.route_messages(messages, dimension))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # the message side is printed before the broadcast (dimension) side
    message_side = plan.split("BroadcastExchange")[0]
    assert "Exchange" not in message_side
    assert "FileScan parquet" in message_side


def test_small_input_is_spread(spark, sf001):
    messages = read_message_table(spark, table_path(sf001, "telemetry_messages"))
    dimension = load_tag_dimension(spark.read.parquet(table_path(sf001, "tag_entries")))
    routed = ingest.route_messages(messages, dimension)
    assert "RoundRobinPartitioning" in _plan(routed)


def test_split_filter_and_pruning_reach_the_scan(spark, sf001):
    messages = read_message_table(spark, table_path(sf001, "telemetry_messages"))
    early = messages.filter(F.col("publish_time") < F.lit("2026-05-08 00:00:00").cast("timestamp"))
    plan = _plan(early.select("message_id"))
    assert "PushedFilters: [IsNotNull(publish_time), LessThan(publish_time" in plan
    assert "ReadSchema: struct<message_id:string,publish_time:timestamp>" in plan


def test_counts_read_only_reason_columns(spark, sf0001):
    messages = read_message_table(spark, table_path(sf0001, "telemetry_messages"))
    run = ingest.run_ingest(spark, messages, spark.read.parquet(table_path(sf0001, "tag_entries")),
                            spark.read.parquet(table_path(sf0001, "schema_docs")), new_work_dir(spark, "test-counts"))
    plan = _plan(ingest.count_rows_by_reason(spark, run.targets))
    assert "ReadSchema: struct<reason:string>" in plan
    assert "ReadSchema: struct<>" in plan


def test_large_dimension_falls_back_to_a_shuffle_join_with_equal_results(spark, sf001, monkeypatch):
    from collections import Counter

    from tagtide.operators import dimension as dim_module
    messages = read_message_table(spark, table_path(sf001, "telemetry_messages"))
    entries = spark.read.parquet(table_path(sf001, "tag_entries"))
    broadcast_rows = Counter(map(repr, ingest.route_messages(messages, load_tag_dimension(entries))
                                 .drop("payload").collect()))
    monkeypatch.setattr(dim_module, "BROADCAST_MAX_TAGS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dimension = load_tag_dimension(entries)
        assert not dimension.broadcastable
        routed = ingest.route_messages(messages, dimension)
        assert "SortMergeJoin" in _plan(routed) or "ShuffledHashJoin" in _plan(routed)
        assert Counter(map(repr, routed.drop("payload").collect())) == broadcast_rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reporting_gaps_parse_each_time_once(spark, sf001):
    plan = jobs.tag_reporting_gaps_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
