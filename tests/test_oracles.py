"""Jobs compared with independent SQL statements run on DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from tagtide import jobs

INPUT_TABLES = ["device_readings", "tag_entries", "events", "telemetry_messages", "schema_docs", "status_docs"]


def duck_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def spark_rows(frame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in frame.collect())


@pytest.mark.parametrize("job, sql", [
    (jobs.decode_tag_dimension_job, jobs.TAG_DIMENSION_SQL),
    (jobs.enrich_readings_job, jobs.ENRICHED_READINGS_SQL),
    (jobs.format_timestamps_job, jobs.WIRE_TIMES_SQL),
    (jobs.format_timestamps_relabelled_job, jobs.RELABELLED_WIRE_TIMES_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    assert spark_rows(job(spark, folder)) == duck_rows(folder, sql)
