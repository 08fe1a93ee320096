"""Output tables under names in the session's catalog.

A named table is an external table over a table folder (see ``sources.tables``):
its rows are written as commits of that folder, so a repeated run or micro-batch
still replaces only its own rows, and analysts query it by name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tagtide.sources.tables import TableSchemaMismatch, check_compatible


def _quoted(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def name_table(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType) -> str:
    """Make ``database.name`` the table folder at ``path``, creating the entry if absent; returns the quoted name.

    An existing table must have the same columns and lie in the same folder.
    """
    full = _quoted(database, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    if not spark.catalog.tableExists(full):
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet "
                  f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")
        return full
    check_compatible(full, spark.table(full).schema, schema)
    found = table_folder(spark, database, name)
    if _plain_path(found) != _plain_path(path):
        raise TableSchemaMismatch(f"table {full} lies in {found}, not in {path}")
    return full


def table_folder(spark: SparkSession, database: str, name: str) -> str:
    """The folder of a named table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(database, name)}")
    return details.where("col_name = 'Location'").first()["data_type"]


def _plain_path(path: str) -> str:
    """A path without the scheme of local files, which the catalog adds."""
    return path.removeprefix("file:").replace("///", "/").rstrip("/")


def refresh_tables(spark: SparkSession, names: list[str]) -> None:
    """Let this session see rows written to the named tables' folders since it last read them."""
    for name in names:
        spark.catalog.refreshTable(name)
