"""Exact highest inner products without random access to the vectors.

The vectors are dealt into blocks.  In a block, each component has a list of the
vectors sorted by it, and a query reads every list from the end that its weight
prefers.  What has been read of a vector gives bounds for its score: an unread
component contributes no more than the value last read from its list, and no less
than the list's far end.  Reading goes on, deeper each time, until few vectors
have an upper bound that reaches the k-th best lower bound.  Only their scores are
then worked out.  All queries of a block read together, so the bounds are matrix
products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, and queries that read it at a time.
BLOCK = 8192
QUERIES = 2048
#: How deep the lists are read before each look at the bounds, as shares of their length.
DEPTHS = (1 / 16, 1 / 4, 1 / 2, 3 / 4, 9 / 10, 1)
#: Share of a block's vectors whose scores are worked out, at most, before reading has come to the end.
FEW = 1 / 16


def highest(vectors: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the vectors (row numbers) that can be among its k highest, and their scores.

    Both arrays hold whole numbers, a vector or query in each row.
    """
    n = len(vectors)
    exact = np.abs(vectors).max(initial=0).astype(float) * np.abs(queries).max(initial=0) * vectors.shape[1] < 2**53
    vectors, queries = (x.astype(np.float64 if exact else np.int64) for x in (vectors, queries))
    order = vectors.argsort(axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    ordered = np.take_along_axis(vectors, order, axis=0)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    waiting = np.arange(len(queries))
    found: dict[int, np.ndarray] = {}
    k = min(k, n)
    for depth in DEPTHS if n > 4 * k else DEPTHS[-1:]:
        read = max(1, int(depth * n))
        from_top, from_bottom = rank >= n - read, rank < read
        most = (np.where(from_top, vectors, ordered[n - read]) @ up[:, waiting]
                + np.where(from_bottom, vectors, ordered[read - 1]) @ down[:, waiting])
        least = (np.where(from_top, vectors, ordered[0]) @ up[:, waiting]
                 + np.where(from_bottom, vectors, ordered[-1]) @ down[:, waiting])
        bar = np.partition(least, n - k, axis=0)[n - k]
        able = most >= bar
        done = (able.sum(axis=0) <= max(k, FEW * n)) | (read == n)
        found.update((int(q), np.flatnonzero(able[:, i])) for i, q in enumerate(waiting) if done[i])
        waiting = waiting[~done]
        if not len(waiting):
            break
    for q in range(len(queries)):
        yield found[q], (vectors[found[q]] @ queries[q]).astype(np.int64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all vectors but itself.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers).  Only
    vectors of equal length are compared.  Ties go to the smaller id; a query with
    fewer than k others gets them all.  Rows with a null id or vector, or a null in
    the vector, take no part; rows that share an id are one vector.  Returns
    query_id, rank (from 1), id and score.
    """
    def usable(frame: DataFrame) -> DataFrame:
        return frame.where("id is not null and vector is not null and not exists(vector, x -> x is null)").select(
            F.col("id").cast("long"), F.col("vector").cast("array<long>"), F.size("vector").alias("width")).dropDuplicates(["id"])

    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // BLOCK))
    groups = max(1, -(-queries.count() // QUERIES))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row once in its own part, for every part of the other side."""
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(left) and len(right):
            left = left.sort_values("id")
            ids = left["id"].to_numpy()
            results = highest(np.stack(left["vector"]), np.stack(right["vector"]), k + 1)
            for query, (rows, scores) in zip(right["id"], results):
                other = ids[rows] != query
                rows, scores = ids[rows][other], scores[other]
                best = np.lexsort((rows, -scores))[:k]
                parts.append(pd.DataFrame({"query_id": query, "id": rows[best], "score": scores[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    keys = ["width", "block", "part"]
    best = dealt(vectors, "block", blocks, "part", groups).groupBy(keys).cogroup(
        dealt(queries, "part", groups, "block", blocks).groupBy(keys)).applyInPandas(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
