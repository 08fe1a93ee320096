"""Readings whose tags are registered late, and runs that break off."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtide.plans import ingest, retry
from tagtide.session import new_work_dir, table_path
from tagtide.sources.messages import read_message_table


def _rows(spark, targets):
    """All rows of the three tables, without processing times."""
    state = targets.state(spark)
    return {n: Counter(map(repr, state.read(n, targets.schemas[n]).drop("created_timestamp", "timestamp").collect())) for n in ingest.OUTPUT_TABLES}


def test_retry_equals_one_ingest_with_all_tags(spark, sf0001, monkeypatch):
    messages = read_message_table(spark, table_path(sf0001, "telemetry_messages"))
    entries, docs = (spark.read.parquet(table_path(sf0001, n)) for n in ("tag_entries", "schema_docs"))
    whole = _rows(spark, ingest.run_ingest(spark, messages, entries, docs, new_work_dir(spark, "test-whole")).targets)
    few, root = entries.where(~F.col("tag_name").endswith(".SP")), new_work_dir(spark, "test-retry")
    for part in (0, 1):
        targets = ingest.run_ingest(spark, messages.where(F.crc32("message_id") % 2 == part), few, docs, root).targets
    before, begun = _rows(spark, targets), targets.read(spark, ingest.ERROR_TABLE)
    n = begun.count()
    assert before != whole and retry.retry_lookup_errors(spark, targets, few) == 0

    def broken(*args):
        raise RuntimeError("broken off")

    with monkeypatch.context() as patch:
        patch.setattr(retry, "record", broken)
        with pytest.raises(RuntimeError):
            retry.retry_lookup_errors(spark, targets, entries)
    assert _rows(spark, targets) == before
    assert retry.retry_lookup_errors(spark, targets, entries) == 2
    assert _rows(spark, targets) == whole
    assert retry.retry_lookup_errors(spark, targets, entries) == 0
    assert begun.count() == n  # a reader keeps the state that it began with
