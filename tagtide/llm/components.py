"""Connected components, of a table of links and of buckets whose links are still to be found."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.work import stash

#: Members compared with the rest of their bucket in the first round; each later round takes 16 times as many.
PIVOTS = 4
#: Members of a bucket that a task holds at a time in later rounds, about.
SLICE = 4096


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours, and itself, to the smallest of them.

    ``edges`` has columns ``u`` and ``v``.  The smallest neighbour is an
    aggregate with a partial step, so a node with very many links costs one row
    per task; only the join that brings it back sees them all, and that join
    can be split.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def _is_settled(edges: DataFrame) -> bool:
    """Every node has one link to a smaller one, which has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return not ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where(
        "down > 1 or down > 0 and up > 0").count()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has the columns ``a`` and ``b``; rows may repeat, point either
    way, or link a node with itself.  Returns ``node`` and ``component`` (the
    smallest node reachable) for every node whose component isn't itself.
    Each pass contracts towards the smallest nodes; the passes needed grow with
    the logarithm of the longest chain.
    """
    edges = stash(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        found = _to_smallest(large)
        small = found.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            found.select("u", F.col("m").alias("v"))).distinct()
        edges = stash(small, "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def cluster_buckets(members: DataFrame, confirm: Callable[[DataFrame], DataFrame],
                    describe: Callable[[DataFrame], DataFrame] | None = None,
                    may_link: Callable[[int, np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Components of the links that ``confirm`` finds between members of a bucket.

    ``members`` has ``key`` (the bucket) and ``id``; ``confirm`` gets candidate
    pairs (``a`` < ``b``) and returns those that are linked.  In each round, a few
    members of a bucket are compared with all others that aren't in their component
    yet, and then leave it.  A bucket is settled when its remaining members are in
    one component.  So thousands of near copies cost a few comparisons each, not one
    for each pair, and no link between components is missed.

    Members that nearly but not quite link would be compared with everyone.  After
    the first round, ``describe`` gives the ids still unsettled a column ``about`` (64-bit
    numbers, as many for each, in a binary), and ``may_link(key, about, other)`` says
    which of some members of a bucket to compare with another one.  It must be false only if another bucket
    brings the pair up or a link is ruled out.  Large buckets are dealt with in
    slices.  Returns ``node`` and ``component`` as ``connected_components`` does.
    """
    members, components, each = members.withColumn("component", F.col("id")), None, PIVOTS

    def paired(keys: tuple, rows: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        ids, components = rows["id"].to_numpy(), rows["component"].to_numpy()
        about = np.frombuffer(b"".join(rows["about"]), np.int64).reshape(len(rows), -1)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for pivot, component, own in zip(pivots["id"], pivots["component"], pivots["about"]):
            others = ids[(components != component) & may_link(keys[0], about, np.frombuffer(own, np.int64))]
            a.append(np.minimum(others, pivot))
            b.append(np.maximum(others, pivot))
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    while True:
        main = members.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                          F.mode("component", True).alias("main"),
                                          F.ceil(F.count("*") / SLICE).alias("slices")).where("lo < hi")
        unsettled = stash(members.join(main.select("key", "main", "slices"), "key"), "unsettled")
        if not unsettled.count():
            return members.select(F.col("id").alias("node"), "component").limit(0) if components is None else components
        order = Window.partitionBy("key").orderBy("id")
        pivots = unsettled.where("component <> main").withColumn("n", F.row_number().over(order)).where(F.col("n") <= each)
        if components is None or not describe:
            own = pivots.select("key", F.col("id").alias("pivot"), F.col("component").alias("own"))
            pairs = unsettled.join(own, "key").where("component <> own").select(
                F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        else:
            about = stash(describe(unsettled.select("id").distinct()), "about")
            rows = unsettled.withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")))
            sliced = pivots.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
            left, right = (x.join(about, "id").select("key", "slice", "id", "component", "about")
                           .toDF("key", "slice", "id", "component", "about").groupBy("key", "slice") for x in (rows, sliced))
            pairs = left.cogroup(right).applyInPandas(paired, "a long, b long")
        found = stash(confirm(pairs.distinct()).select("a", "b"), "links")
        if components is not None:
            found = found.unionByName(components.toDF("a", "b"))
        components = connected_components(found)
        members = (unsettled.join(pivots.select("key", "id"), ["key", "id"], "left_anti")
                   .join(components.select(F.col("node").alias("id"), F.col("component").alias("to")), "id", "left")
                   .select("key", "id", F.coalesce("to", "id").alias("component")))
        each *= 16
