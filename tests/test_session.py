"""The shared work folder and table paths."""

from __future__ import annotations

from tagtide.session import new_work_dir, shared_root, table_path


def test_work_dirs_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")
    assert spark.sparkContext.getCheckpointDir()


def test_table_paths():
    assert table_path("/data/sf1/", "events") == "/data/sf1/events.parquet"
    assert table_path("s3a://bucket/tables", "tag_entries") == "s3a://bucket/tables/tag_entries.parquet"
