"""The command line runs the batch ingest and reports counts."""

from __future__ import annotations

from tagtide.__main__ import main
from tagtide.plans import ingest
from tagtide.operators.schema_docs import resolve_output_schemas
from tagtide.session import new_work_dir, table_path


def test_ingest_twice_with_one_run_id_then_counts(spark, sf0001, capsys):
    tables = new_work_dir(spark, "test-cli")
    args = ["ingest", "--messages", table_path(sf0001, "telemetry_messages"),
            "--tag-entries", table_path(sf0001, "tag_entries"),
            "--schema-docs", table_path(sf0001, "schema_docs"), "--tables", tables, "--run-id", "day-1"]
    assert main(args) == 0
    assert main(args) == 0
    assert "committed run-day-1" in capsys.readouterr().out
    targets = ingest.IngestTargets.under(
        tables, resolve_output_schemas(spark.read.parquet(table_path(sf0001, "schema_docs"))))
    fact = targets.read(spark, "fact_main").count()
    assert fact == ingest.count_rows_by_reason(spark, targets).filter("target_table = 'fact_main'").first().n_rows
    assert main(["counts", "--schema-docs", table_path(sf0001, "schema_docs"), "--tables", tables]) == 0
    assert "fact_main" in capsys.readouterr().out
