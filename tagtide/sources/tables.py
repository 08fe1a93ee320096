"""Output tables stored as parquet folders, one sub-folder per commit.

A table is a folder; every batch run or streaming micro-batch writes its rows
into a sub-folder of its own (its *commit*).  This gives the two properties
the ingest job needs without a transactional table format:

* appends never touch existing rows: a run adds a new commit folder;
* a micro-batch that is run again (after a failure between write and
  checkpoint commit) rewrites exactly its own commit folder, so its rows
  appear once.  Spark's file committer stages files under ``_temporary``,
  which readers skip, so a write interrupted mid-way leaves nothing visible.

Creating a table writes an empty commit that carries the schema.  Tables are
read with ``recursiveFileLookup`` so that all commit folders are scanned.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableSchemaMismatch(ValueError):
    """Rows do not have the columns of the existing table."""


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All committed rows of a table folder."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def existing_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema of the table at ``path``, or None when there is no table."""
    try:
        return read_table(spark, path).schema
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        text = str(err)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_compatible(path: str, existing: T.StructType, incoming: T.StructType) -> None:
    """Raise ``TableSchemaMismatch`` unless names and types match in order."""
    if _shape(existing) != _shape(incoming):
        raise TableSchemaMismatch(
            f"table {path} has columns {_shape(existing)}, rows have {_shape(incoming)}")


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table carrying ``schema``."""
    spark.createDataFrame([], schema).write.parquet(f"{path.rstrip('/')}/created-{uuid.uuid4().hex}")


def prepare_tables(spark: SparkSession, tables: dict[str, tuple[str, T.StructType]],
                   create: bool = True) -> list[str]:
    """Check every table against its schema, then create the absent ones.

    ``tables`` maps a name to ``(path, schema)``.  All checks happen before
    any table is created, so a mismatch leaves every table untouched.
    Returns the names of the absent tables (created unless ``create`` is false).
    """
    absent = []
    for name, (path, schema) in tables.items():
        found = existing_schema(spark, path)
        if found is None:
            absent.append(name)
        else:
            check_compatible(path, found, schema)
    for name in absent if create else []:
        path, schema = tables[name]
        create_table(spark, path, schema)
    return absent


def write_commit(frame: DataFrame, path: str, commit: str, replace: bool = False) -> None:
    """Write ``frame`` as commit ``commit`` of the table at ``path``.

    With ``replace`` an existing commit of that name is rewritten (the
    idempotent form for replayed micro-batches); otherwise the commit must
    be new.
    """
    frame.write.mode("overwrite" if replace else "errorifexists").parquet(f"{path.rstrip('/')}/{commit}")
