"""Look up flat readings in the tag dimension.

A left equi-join on the exact tag name (case, blanks and Unicode as stored):
no reading is dropped or multiplied, because the dimension holds one row per
tag.  The dimension is broadcast when its checked size allows it, so the hot
tags of a plant never meet in one shuffle partition; beyond that size the
join shuffles and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.dimension import TagDimension

REASON_NOT_FOUND = "Not Found in cache"


def lookup_reason(tag_id: str = "tag_id", asset_id: str = "asset_id"):
    """``Not Found in cache`` when the tag id or asset id is null, else ''."""
    return (F.when(F.col(tag_id).isNull() | F.col(asset_id).isNull(), F.lit(REASON_NOT_FOUND))
            .otherwise(F.lit("")))


def enrich_readings(readings: DataFrame, dimension: TagDimension,
                    key: str = "reading_id", tag_col: str = "tag_name") -> DataFrame:
    """``<key>, tag_name, tag_id, asset_id, alarm, reason`` for every reading."""
    dim = dimension.for_join(F.col("tag_name").alias("_tag"), "tag_id", "asset_id", "alarm")
    joined = readings.select(key, tag_col).join(dim, F.col(tag_col) == F.col("_tag"), "left")
    return joined.select(
        key, F.col(tag_col).alias("tag_name"), "tag_id", "asset_id",
        F.coalesce(F.col("alarm"), F.lit(False)).alias("alarm"),
        lookup_reason().alias("reason"),
    )
