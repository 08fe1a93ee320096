"""How the values of each tag are distributed over any span of days, from small stored summaries.

The table holds one summary per tag and UTC day: the number of values and a quantile sketch of
bounded size.  Summaries merge, so later readings are added without reading that day's again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.snapshots import Snapshot, is_recorded, record

#: Size of a sketch; ranks are then off by less than half a percent of the values, with near certainty.
SKETCH_SIZE = 1000
SCHEMA = "tag_name string, day date, n_values long, sketch binary"


class DailySummaries:
    """The summaries under ``path``.  Let one writer add to them at a time; readers may go on."""

    def __init__(self, path: str):
        self.paths, self.log = {"days": f"{path.rstrip('/')}/days"}, f"{path.rstrip('/')}/log"

    def _read(self, spark: SparkSession, wanted) -> tuple[DataFrame, list[str]]:
        """The summaries of the wanted days, and their folders."""
        state = Snapshot(spark, self.log, self.paths)
        folders = [folder for _, folder in state.folders or [] if wanted(dt.date.fromisoformat(folder.rsplit("=", 1)[1]))]
        return state.read("days", spark.createDataFrame([], SCHEMA).schema, only=folders) if folders else spark.createDataFrame([], SCHEMA), folders

    def add(self, facts: DataFrame, run: str) -> None:
        """Add ``tag_name, payload_timestamp, value`` rows; those without a value don't count.

        Only the days that occur are written anew.  A run that was added already is ignored, and
        one that broke off can be repeated under its name.
        """
        spark = facts.sparkSession
        if is_recorded(spark, self.log, run):
            return
        day = F.date_from_unix_date(F.floor(F.unix_seconds("payload_timestamp") / 86400).cast("int"))
        valued = facts.where("value is not null and payload_timestamp is not null").select(
            "tag_name", day.alias("day"), F.col("value").cast("double").alias("value"))
        fresh = valued.groupBy("tag_name", "day").agg(
            F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")).checkpoint()
        days = {r.day for r in fresh.select("day").distinct().collect()}
        stored, replaced = self._read(spark, days.__contains__)
        merged = _merge(fresh.unionByName(stored), "tag_name", "day")
        for_day = merged.withColumn("of", F.col("day")).repartition("of")
        for_day.write.mode("overwrite").partitionBy("of").parquet(f"{self.paths['days']}/{run}")
        record(spark, self.log, run, [("days", f"{run}/of={day}") for day in sorted(days)], [("days", folder) for folder in replaced])

    def between(self, spark: SparkSession, first: dt.date, last: dt.date, shares: dict[str, float]) -> DataFrame:
        """``tag_name, n_values`` and a column per share (such as ``p50=0.5``), over whole days, both included."""
        merged = _merge(self._read(spark, lambda day: first <= day <= last)[0], "tag_name")
        return merged.select("tag_name", "n_values", *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(float(share))).alias(name) for name, share in shares.items()))


def _merge(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
