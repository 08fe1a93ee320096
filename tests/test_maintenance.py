"""Merging small files of the output tables: rows, file sizes, readers, retries and broken-off runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtide.plans import ingest
from tagtide.plans.retry import retry_lookup_errors
from tagtide.session import new_work_dir
from tagtide.sources import compaction


def _rows(spark, targets, *without):
    state = targets.state(spark)
    return {n: Counter(map(repr, state.read(n, targets.schemas[n]).drop(*without).collect())) for n in ingest.OUTPUT_TABLES}


def _files(spark, targets):
    return {n: compaction.data_files(targets.read(spark, n)) for n in ingest.OUTPUT_TABLES}


def test_files_come_near_the_target_size(spark):
    root = new_work_dir(spark, "test-sizes")
    paths, log = {"t": f"{root}/t"}, f"{root}/log"
    rows = spark.range(60_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    for part in range(6):  # five small commits and a large one
        chosen = rows.where(F.col("id") % 100 == part) if part < 5 else rows.where(F.col("id") % 100 >= 5)
        compaction.write_commit(chosen.coalesce(1), paths["t"], f"c{part}")
        compaction.record(spark, log, f"c{part}", [("t", f"c{part}")])
    target = 500_000
    assert compaction.compact(spark, log, paths, {"t": rows.schema}, target)
    table = compaction.Snapshot(spark, log, paths).read("t", rows.schema)
    files = compaction.data_files(table)
    assert len(files) > 3 and all(target / 2 <= f.size <= 2 * target for f in files)
    assert table.exceptAll(rows).isEmpty() and table.count() == 60_000
    assert not compaction.compact(spark, log, paths, {"t": rows.schema}, target)


def test_small_files_are_merged_without_a_shuffle(spark, monkeypatch):
    root = new_work_dir(spark, "test-merge")
    paths, log, rows = {"t": f"{root}/t"}, f"{root}/log", spark.range(8_000)
    for part in range(8):
        compaction.write_commit(rows.where(F.col("id") % 8 == part).coalesce(1), paths["t"], f"c{part}")
        compaction.record(spark, log, f"c{part}", [("t", f"c{part}")])

    def refused(*args):
        raise AssertionError("rows were shuffled")

    with monkeypatch.context() as patch:
        patch.setattr(type(rows), "repartition", refused)
        assert compaction.compact(spark, log, paths, {"t": rows.schema})
    table = compaction.Snapshot(spark, log, paths).read("t", rows.schema)
    assert len(compaction.data_files(table)) == 1 and table.count() == 8_000 and table.exceptAll(rows).isEmpty()
