"""Intermediate tables in the cluster's shared folder, and joins on keys that can be very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.session import new_work_dir

#: Rows that a Python worker is handed at a time while a table is written: with whole texts, more would fill its memory.
BATCH_ROWS = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Largest number of ids or keys sent to every executor, 16 bytes each; beyond it the join is shuffled.
BROADCAST_ROWS = 1_000_000
#: A key is common if more than one in so many rows has it; so there are fewer common keys than this.
COMMON = 1000


def stash(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared root and read it back.

    It cuts the lineage at a point that survives the loss of any executor, and
    later steps read only the columns they need.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, label)
    usual = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(BATCH_ROWS))
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, usual)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_small(frame: DataFrame) -> DataFrame:
    """``frame`` with a broadcast hint if its rows, counted, are few enough."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def join_common(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` to ``table`` on one column, whatever share of the rows has the same key.

    ``table`` has one row for each key, with a column ``n``: about how many of the
    ``rows`` have it.  Entries of common keys are broadcast, so their rows stay
    where they are; only the others are shuffled.  ``n`` isn't returned.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * COMMON > total
    often = F.broadcast(table.where(common).drop("n"))
    seldom = rows.where(F.col(key).isNotNull()).join(often.select(key), key, "left_anti").join(
        table.where(~common).drop("n"), key, "left")
    return rows.join(often, key).unionByName(seldom).unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
