"""Looking readings up in a tag history: the asset that a tag belonged to when a reading was taken.

A tag's versions form one sorted array, in which the version in force is found by halving.  So the
lookup is a plain join on the tag name: broadcast while the history is small, and otherwise a
shuffle join whose hot tags adaptive execution splits, as no order among the readings is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Histories up to this many bytes are broadcast.
BROADCAST_MAX_BYTES = 64 << 20


class HistoryConflictError(ValueError):
    """A tag has two different versions that start at the same time."""


@dataclass
class TagHistory:
    """A checked history, one row per tag, and about how many bytes it takes."""

    frame: DataFrame
    size: int

    def for_join(self) -> DataFrame:
        return F.broadcast(self.frame) if self.size <= BROADCAST_MAX_BYTES else self.frame

    def release(self) -> None:
        self.frame.unpersist()


def load_tag_history(versions: DataFrame) -> TagHistory:
    """Check and cache ``tag_name, start, asset_id`` rows, any number per tag and in any order.

    A version holds from its start until the tag's next one.  Identical rows count once; two different
    ones of a tag with the same start raise ``HistoryConflictError``.  Rows without a tag name or a start are left out.
    """
    known = versions.where("tag_name is not null and start is not null")
    history = known.groupBy("tag_name").agg(F.sort_array(F.collect_set(F.struct("start", "asset_id"))).alias("versions")).select(
        "tag_name", F.col("versions.start").alias("starts"), F.col("versions.asset_id").alias("assets")).persist()
    conflict = F.size(F.array_distinct("starts")) < F.size("starts")
    found = history.agg(F.sum(F.octet_length("tag_name") + 16 * F.size("starts") + 64).alias("size"),
                        F.min(F.when(conflict, F.col("tag_name"))).alias("example")).first()
    if found.example is not None:
        history.unpersist()
        raise HistoryConflictError(f"tag {found.example!r} has different versions with the same start")
    return TagHistory(history, found.size or 0)


def _count_until(starts: Column, at: Column) -> Column:
    """How many elements of a sorted array aren't above ``at``, by halving."""
    powers = F.sequence(F.ceil(F.log2(F.size(starts) + 1)).cast("int"), F.lit(0))
    steps = F.transform(powers, lambda k: F.pow(F.lit(2.0), k).cast("int"))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(starts, n + step - 1) <= at, n + step).otherwise(n))


def with_asset_at(readings: DataFrame, history: TagHistory, time_col: str) -> DataFrame:
    """``readings`` with the ``asset_id`` of their tag's version in force at ``time_col``.

    Every reading stays, once.  The asset is null before a tag's first version, for tags without a
    history and for readings without a time.
    """
    kept = [F.col(f"r.`{name}`") for name in readings.columns if name != "asset_id"]
    joined = readings.alias("r").join(history.for_join().alias("h"), F.col("r.tag_name") == F.col("h.tag_name"), "left")
    return joined.select(*kept, F.get("h.assets", _count_until(F.col("h.starts"), F.col(f"r.`{time_col}`")) - 1).alias("asset_id"))
