"""Merging the small files of tables into few large ones, while readers and writers go on.

The rows of small commits are written anew as one commit, and one entry in the log that the
tables share puts it in their place (see ``sources.snapshots``).  A compaction that breaks
off before that entry changes nothing, and a reader that began earlier keeps its files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sources.snapshots import Snapshot, record
from tagtide.sources.tables import write_commit

TARGET_BYTES = 128 << 20


@dataclass(frozen=True)
class DataFile:
    """A file with at least one row."""

    folder: str
    size: int
    rows: int


def data_files(rows: DataFrame) -> list[DataFile]:
    """The files that hold the rows of a table.  Only their footers are read; the driver lists them for any scan."""
    if not rows.inputFiles():
        return []
    files = rows.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path", "file_size")
    return [DataFile(r.file_path.split("/")[-2], r.file_size, r.n) for r in files.agg(F.count(F.lit(1)).alias("n")).collect()]


def _unfit(file: DataFile, target: int) -> bool:
    return not target / 2 <= file.size <= 2 * target


def is_compact(files: list[DataFile], target: int) -> bool:
    """Whether no file is above twice the target size, and at most one below half of it."""
    unfit = [file for file in files if _unfit(file, target)]
    return not unfit or len(unfit) == 1 and unfit[0].size < target


def _write_even(rows: DataFrame, path: str, folder: str, size: int, target: int) -> None:
    """Write rows that took ``size`` bytes so far as files near the target size.

    Small files are often larger together than their rows in one file; when that leaves files too
    small, they are written once more by the size that they have now.
    """
    partitions = rows.rdd.getNumPartitions()
    for attempt in range(3):
        wanted = max(1, round(size / target))
        # Many small files are read one after another into each new one.  Where that can't come out even, or
        # hasn't, rows are dealt out in turn, which takes a shuffle.
        even = rows.coalesce(wanted) if attempt == 0 and partitions >= 2 * wanted else rows.repartition(wanted)
        write_commit(even, path, folder, replace=True)
        files = data_files(rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{folder}"))
        if is_compact(files, target):
            return
        size = sum(file.size for file in files)


def compact(spark: SparkSession, log: str, paths: dict[str, str], schemas: dict[str, T.StructType],
            target: int = TARGET_BYTES) -> bool:
    """Merge the small files of tables, and split those above twice the target size; returns whether there was anything to do.

    All of ``paths`` are compacted together: a commit is written anew in every table or in
    none, so that its rows keep a folder of the same name in each.
    """
    state = Snapshot(spark, log, {name: path.rstrip("/") for name, path in paths.items()})
    files = {name: data_files(state.read(name, schemas[name])) for name in paths}
    if state.folders is None or all(is_compact(found, target) for found in files.values()):
        return False
    folders = {file.folder for found in files.values() for file in found if _unfit(file, target)}
    merged, added, removed = f"compact-{uuid.uuid4().hex}", [], []
    for name, found in files.items():
        filled = {file.folder for file in found}
        # commits without rows only cost time to list
        replaced = [folder for table, folder in state.folders if table == name and (folder in folders or folder not in filled)]
        if size := sum(file.size for file in found if file.folder in folders):
            _write_even(state.read(name, schemas[name], only=sorted(folders)), state.paths[name], merged, size, target)
            added.append((name, merged))
        removed += [(name, folder) for folder in replaced]
    record(spark, log, merged, added, removed)
    return True
