"""What each of several text filters removes, for every order in which they can run.

Every document gets one bit for each filter that it fails.  Copies are marked by a
semi-join of the documents with themselves, on a hash of the text, the text itself and a
smaller id.  How often each combination of bits occurs is all that's needed to tell what
any order of the filters would remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.work import join_common, stash

#: Copies of a text that one task compares with the first one, at most (about).
SLICE = 512

_MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails the filters A to D: short, repetitive, many capitals, special characters."""
    blanks = " \t\n\x0b\x0c\r"
    trimmed = F.btrim(text, F.lit(blanks))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": n < 50, "B": 100 * distinct < 65 * n, "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]")}


def copies(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Rows of ``marked`` whose text stands under a smaller id too.

    ``docs`` has ``id`` and ``text``, and ``marked`` has ``id`` and ``hash`` (of the text) of the same rows.
    """
    repeated = marked.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    repeated = stash(repeated.where("low < high").select("hash", "n", F.ceil(F.col("n") / SLICE).alias("slices")), "repeated")
    texts = join_common(docs.withColumn("hash", F.xxhash64("text")), repeated, "hash").where("slices is not null")
    first = texts.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max("slices").alias("slices"))
    first = first.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    own = texts.withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices"))).alias("own")
    found = own.join(first.alias("other"), F.expr(
        "own.hash = other.hash and own.slice = other.slice and own.text = other.text and other.first < own.id"), "left_semi")
    return found.select("id", "hash").distinct()


def _effects(letters: str) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Each order and step, and what a document counts there by its combination of bits, for every measure."""
    bits, combos = {x: 1 << i for i, x in enumerate(letters)}, np.arange(1 << len(letters))
    orders = ["".join(x) for x in permutations(letters)]
    steps, out = [], []
    for order in orders:
        before = 0
        for step, letter in enumerate(order, 1):
            fails, gone = combos & bits[letter] > 0, combos & before > 0
            # Of the orders of the filters that a document fails, each has this one first equally often.
            share = np.where(fails, len(orders) // np.maximum(np.bitwise_count(combos), 1), 0)
            removed = fails & ~gone
            out.append([~fails & ~gone, removed, fails & gone, combos == bits[letter], removed, removed, share])
            steps.append((order, step))
            before |= bits[letter]
    return steps, np.array(out, np.int64)


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None, copy_filter: str = "E",
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Effects of the filters in every part of the documents, order and step.

    ``failures`` gives a condition on the column ``text`` for each filter, named by one letter
    (``text_failures`` by default); ``copy_filter`` removes every text that stands under a smaller
    id too, whether that one is removed or not.  ``labels`` has the id, ``quality`` and ``toxic``.
    Returns ``part``, ``filter_order``, ``step`` and counts of documents: kept after the step,
    removed by it, failing it but removed before (redundant), failing nothing else
    (unique_fails), good and toxic ones removed, and those removed by this filter summed over
    all orders (shapley).

    A null text counts as empty and a null part as ''.  Each row is counted by itself.  One without
    an id has no labels and is no copy.  An id labelled twice is good or toxic if one label says so.
    """
    failures = text_failures(F.col("text")) if failures is None else failures
    letters = "".join(sorted([*failures, copy_filter]))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    failed = sum((F.when(failed, 1 << letters.index(x)).otherwise(0) for x, failed in failures.items()), F.lit(0))
    marked = stash(texts.select("id", "part", F.xxhash64("text").alias("hash"), failed.alias("bits")), "failures")

    # One row for each document, of all that is known about it.
    rows = marked.groupBy("id", "hash", "part", "bits").agg(F.count("*").alias("n"))
    found = copies(texts.select("id", "text"), marked.select("id", "hash")).withColumn("copy", F.lit(1 << letters.index(copy_filter)))
    named = rows.where("id is not null").join(found, ["id", "hash"], "left")
    good = labels.select(F.col(id_col).cast("long").alias("id"), "quality", "toxic").where("id is not null and (quality = 1 or toxic = 1)")
    good = good.groupBy("id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    rows = named.join(good, "id", "left").unionByName(rows.where("id is null"), allowMissingColumns=True)
    bits = (F.col("bits") + F.coalesce("copy", F.lit(0))).alias("bits")
    counts = rows.groupBy("part", bits).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good") == 1, F.col("n")).otherwise(0)).alias("good"),
                                            F.sum(F.when(F.col("bad") == 1, F.col("n")).otherwise(0)).alias("bad"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("bits", "n", "good", "bad")).alias("counts"))
    steps, effects = _effects(letters)
    names, numbers = pa.array([x for x, _ in steps]), pa.array([n for _, n in steps], pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = np.zeros((3, 1 << len(letters)), np.int64)
                for x in own:
                    n[:, x["bits"]] = x["n"], x["good"], x["bad"]
                weights = n[[0, 0, 0, 0, 1, 2, 0]]
                totals = (effects * weights).sum(axis=2)
                yield pa.record_batch([pa.array([part] * len(steps)), names, numbers, *map(pa.array, totals.T)],
                                      names=["part", "filter_order", "step", *_MEASURES])

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{x} long" for x in _MEASURES))
