"""Moving readings out of error_cache once their tags are registered."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.dimension import DEFAULT_ALARM_KEY, load_tag_dimension
from tagtide.operators.enrich import REASON_NOT_FOUND
from tagtide.operators.schema_docs import conform_to_schema
from tagtide.plans.ingest import (ERROR_TABLE, FACT_TABLE, MISSED_SCHEMA, MISSED_TABLE, IngestTargets, enrich_records, missed_rows,
                                  place, processing_instant, route, table_rows)
from tagtide.sources.snapshots import record
from tagtide.sources.tables import write_commit


def retry_lookup_errors(spark: SparkSession, targets: IngestTargets, tag_entries: DataFrame, now: dt.datetime | None = None,
                        alarm_key: str = DEFAULT_ALARM_KEY) -> int:
    """Judge every reading that missed the dimension again, from the value and time as received.

    Readings without a reason now move to fact_main; the others stay in error_cache under the
    reason that they have now.  Only commits with a reading whose tag is known now are written
    anew, and readers see all of the change at once: a retry that breaks off changes nothing.
    Run one retry at a time; ingest may go on meanwhile.  Returns how many commits were written anew.
    """
    state, dimension = targets.state(spark), load_tag_dimension(tag_entries, alarm_key)
    try:
        missed = state.read(MISSED_TABLE, MISSED_SCHEMA).withColumns({
            "run": F.element_at(F.split("_metadata.file_path", "/"), -2), "is_reading": F.lit(True), "payload": F.lit(None).cast("string")}
        ) if any(table == MISSED_TABLE for table, _ in state.folders or []) else None
        if missed is None:
            return 0
        judged = route(enrich_records(missed, dimension), carry=("run",))
        runs = [r.run for r in judged.where(F.col("reason") != REASON_NOT_FOUND).select("run").distinct().collect()]
        if not runs:
            return 0
        placed, name = place(judged.where(F.col("run").isin(runs))), f"retry-{uuid.uuid4().hex}"
        rows = {table: conform_to_schema(frame, targets.schemas[table])
                for table, frame in table_rows(placed, processing_instant(now)).items() if table in (FACT_TABLE, ERROR_TABLE)}
        errors = state.read(ERROR_TABLE, targets.schemas[ERROR_TABLE], only=runs)
        reason = F.col(f"`{errors.columns[1]}`")
        write_commit(rows[FACT_TABLE], targets.paths[FACT_TABLE], name)
        write_commit(rows[ERROR_TABLE].unionByName(errors.where(reason != REASON_NOT_FOUND)), targets.paths[ERROR_TABLE], name)
        write_commit(missed_rows(placed), targets.paths[MISSED_TABLE], name)
        record(spark, targets.log, name, [(table, name) for table in (FACT_TABLE, ERROR_TABLE, MISSED_TABLE)],
               [(table, run) for table in (ERROR_TABLE, MISSED_TABLE) for run in runs])
        return len(runs)
    finally:
        dimension.release()
