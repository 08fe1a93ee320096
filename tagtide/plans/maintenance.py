"""Upkeep of the output tables of the ingest job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tagtide.plans.ingest import ERROR_TABLE, FACT_TABLE, INVALID_TABLE, MISSED_SCHEMA, MISSED_TABLE, IngestTargets
from tagtide.sources.compaction import TARGET_BYTES, compact
from tagtide.sources.snapshots import replaced_folders


def compact_output_tables(spark: SparkSession, targets: IngestTargets, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the small files that runs and micro-batches leave behind; returns how many times files were replaced.

    Ingest and readers may go on meanwhile, but don't retry lookup errors at the same time:
    both replace commits.  Tables queried by name list their folders, so remove the replaced
    ones (``removable_folders``) before using them again.
    """
    schemas = {**targets.schemas, MISSED_TABLE: MISSED_SCHEMA}
    # A retry finds the errors of a reading by the name of its commit, so these two stay together.
    together = ((FACT_TABLE,), (ERROR_TABLE, MISSED_TABLE), (INVALID_TABLE,))
    return sum(compact(spark, targets.log, {name: targets.paths[name] for name in names}, schemas, target_bytes) for names in together)


def removable_folders(spark: SparkSession, targets: IngestTargets) -> list[str]:
    """Folders that no new reader needs; remove them with the storage's own tools once earlier readers are done."""
    return replaced_folders(spark, targets.log, targets.paths)
