"""Which commits of several tables readers see, so that all tables change at once.

A run writes its rows as a commit folder in each table and then adds one entry to a log
that the tables share.  Readers look only into the folders that the log names, so a run is
visible in all tables or in none, and one that breaks off leaves nothing to be seen.  An
entry can also take folders away, when their rows have been written anew.  Folders aren't
deleted, so a reader goes on with the state that it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sources.tables import existing_schema, read_table, write_commit

_ENTRY = "table string, folder string, added boolean"


def is_recorded(spark: SparkSession, log: str, name: str) -> bool:
    """Whether the log has an entry of that name."""
    return existing_schema(spark, f"{log}/{name}") is not None


def record(spark: SparkSession, log: str, name: str, added: list[tuple[str, str]], removed: list[tuple[str, str]] = ()) -> None:
    """Add an entry of (table, folder) pairs to the log.  It is one file, so it appears whole; a second one of the same name is ignored."""
    if not is_recorded(spark, log, name):
        rows = [(*x, True) for x in added] + [(*x, False) for x in removed]
        write_commit(spark.createDataFrame(rows, _ENTRY).coalesce(1), log, name)


def start_log(spark: SparkSession, log: str, paths: dict[str, str]) -> None:
    """Begin the log unless there is one, with the commits that the tables have so far."""
    if existing_schema(spark, log) is None:
        tables = {name: read_table(spark, path) for name, path in paths.items() if existing_schema(spark, path) is not None}
        folders = {(name, file.rsplit("/", 2)[1]) for name, table in tables.items() for file in table.inputFiles()}
        record(spark, log, "start", sorted(folders))


class Snapshot:
    """The state of the tables at one moment."""

    def __init__(self, spark: SparkSession, log: str, paths: dict[str, str]):
        self.spark, self.paths, self.folders = spark, paths, None
        if existing_schema(spark, log) is not None:
            seen = read_table(spark, log).groupBy("table", "folder").agg(F.min("added").alias("seen")).where("seen")
            self.folders = [(r.table, r.folder) for r in seen.collect()]  # one for each commit, as the driver lists them anyway

    def read(self, name: str, schema: T.StructType, only: list[str] | None = None) -> DataFrame:
        """The rows of one table, or of some of its commits."""
        if self.folders is None:
            return read_table(self.spark, self.paths[name], schema)
        own = [f"{self.paths[name]}/{folder}" for table, folder in self.folders if table == name and (only is None or folder in only)]
        return self.spark.read.schema(schema).parquet(*own) if own else self.spark.createDataFrame([], schema)


def replaced_folders(spark: SparkSession, log: str, paths: dict[str, str]) -> list[str]:
    """Folders whose rows have been written anew.  They can be removed once no reader that began before is left."""
    if existing_schema(spark, log) is None:
        return []
    gone = read_table(spark, log).where("not added").select("table", "folder").distinct().collect()
    return sorted(f"{paths[r.table].rstrip('/')}/{r.folder}" for r in gone if r.table in paths)
