"""What changed in each gateway's status from one document to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.operators.jsontree import flatten_json


def _same_number(a: Column, b: Column) -> Column:
    """Whether two JSON numbers are equal by value, with all their digits unless one has an exponent."""
    def digits(text):
        short = F.regexp_replace(text, r"\.0*$|(\.\d*[1-9])0+$", "$1")
        return F.when(short == "-0", "0").otherwise(short)

    exponent = F.contains(F.lower(F.concat(a, b)), F.lit("e"))
    return F.when(exponent, a.try_cast("double") == b.try_cast("double")).otherwise(digits(a) == digits(b))


def _neighbours(docs: DataFrame) -> DataFrame:
    """``doc_id, gateway, following, has_previous`` of ``doc_id, gateway, received`` rows.

    Documents are ordered within a gateway's day, and only one row per day along its whole history,
    so a gateway with very many documents doesn't end in one task.
    """
    dated = docs.select("doc_id", "gateway", "received", F.floor(F.unix_seconds("received") / 86400).alias("day"))
    within, along = Window.partitionBy("gateway", "day").orderBy("received", "doc_id"), Window.partitionBy("gateway").orderBy("day")
    days = dated.groupBy("gateway", "day").agg(F.min(F.struct("received", "doc_id"))["doc_id"].alias("first")).select(
        "gateway", "day", F.lead("first").over(along).alias("next_day"), F.lag("first").over(along).isNotNull().alias("later_day"))
    ordered = dated.withColumns({"next": F.lead("doc_id").over(within), "later": F.lag("doc_id").over(within).isNotNull()})
    return ordered.join(days, ["gateway", "day"]).select(
        "doc_id", "gateway", F.coalesce("next", "next_day").alias("following"), (F.col("later") | F.col("later_day")).alias("has_previous"))


def status_changes(spark: SparkSession, status_docs: DataFrame) -> DataFrame:
    """One row per document and path whose leaf differs from the gateway's previous document.

    ``change`` is added, removed or changed.  Documents follow each other by ``received``, then
    ``doc_id``; those that aren't JSON are passed over.  Numbers are compared by value.
    """
    leaves = flatten_json(spark, status_docs, "doc_id", "body")
    docs = status_docs.select("doc_id", "gateway", "received").join(leaves.select("doc_id").distinct(), "doc_id", "left_semi")
    # every leaf counts for its own document, and as the older one for the next
    leaf = F.struct("type", "value")
    sides = F.array(F.struct(F.when(F.col("has_previous"), F.col("doc_id")).alias("doc"), leaf.alias("new"), F.lit(None).cast("struct<type:string,value:string>").alias("old")),
                    F.struct(F.col("following").alias("doc"), F.lit(None).cast("struct<type:string,value:string>").alias("new"), leaf.alias("old")))
    compared = leaves.join(_neighbours(docs), "doc_id").select("gateway", "path", F.inline(sides)).where("doc is not null").groupBy(
        "doc", "gateway", "path").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old"), F.col("new")
    same = (old["type"] == new["type"]) & F.when(new["type"] == "number", _same_number(old["value"], new["value"])).otherwise(
        old["value"].eqNullSafe(new["value"]))
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(~same, "changed")
    return compared.select(
        F.col("doc").alias("doc_id"), "gateway", "path", change.alias("change"), old["type"].alias("old_type"), old["value"].alias("old_value"),
        new["type"].alias("new_type"), new["value"].alias("new_value")).where("change is not null")
