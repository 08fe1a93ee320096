"""Prepare a corpus for training: filter, deduplicate and pack its documents.

Each stage takes the documents that the one before kept and returns those it
keeps, all columns included; the last returns the pieces of packed sequences.
Stages are written as Parquet and read again, so a failure costs one stage.

Filters decide on each row by itself: a doc_id can be missing, repeated, or stand
on different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import language, packing, quality
from tagtide.llm.near_duplicates import near_duplicates
from tagtide.llm.work import broadcast_small, stash
from tagtide.session import table_path

#: Quality score from which a document is kept: only what is likely bad goes.
LEAST_QUALITY = 0.5



def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of that column, which no other has.

    A row of a Parquet table is known by its file and its place there, so such a table isn't
    copied.  Anything else is stored first, so that every reader sees the same rows.
    """
    row = "row".ljust(1 + max(map(len, docs.columns)), "_")
    if not docs._jdf.queryExecution().analyzed().children().isEmpty() or not docs.inputFiles():
        docs = stash(docs, "rows")
    files = docs.select(F.col("_metadata.file_path").alias("file")).distinct().orderBy("file").toArrow()
    # One row for each file: no more than the driver holds to plan the scan.
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files["file"].to_pylist())), "number long, file string")
    placed = docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(row))
    named = placed.join(F.broadcast(numbers), F.col(row)["file_path"] == F.col("file"))
    return named.select(*(F.col(f"`{c}`") for c in docs.columns), (F.shiftleft("number", 40) + F.col(row)["row_index"]).alias(row)), row


def _without(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """The numbered documents whose number isn't in ``dropped``, without their numbers."""
    return rows.join(broadcast_small(dropped.select(row)), row, "left_anti").drop(row)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, doesn't reject; without labels, all."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    labels = stash(quality.sample_labels(labels), "labels")
    labelled = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(F.broadcast(labels.select("id")), "id")
    model = quality.fit_quality(quality.text_statistics(labelled, "id"), labels)
    return docs.where(quality.text_score(F.col("text"), model) >= LEAST_QUALITY)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; the table's own mark and the source count as evidence."""
    rows, row = _numbered(docs)
    found = language.identify_languages(rows, language.fit_letters(docs), row, declared_col="lang", host_col="source")
    return _without(rows, stash(found.where(F.col("language") == language.UNDETERMINED), "undetermined"), row)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, if any has one."""
    rows, row = _numbered(docs)
    groups = stash(near_duplicates(rows, row).select(row, "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select("doc_id", row), row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    return _without(rows, stash(groups.join(first, row, "left_anti"), "repeats"), row)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", no_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
