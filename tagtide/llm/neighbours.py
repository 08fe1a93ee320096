"""Fingerprints of documents in the order of their ids, each beside the one after it.

They show how likeness answers to an edit of known size: each document is compared
with an edited version that may take text from the next document, and with the
next document itself.

Ids are cut into ranges; the first document of each range is copied to the range
before, so each range can be read by itself, in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.edit_fingerprints import fingerprints, likeness

#: Documents, and about how many characters, that a task holds at a time.
HELD_DOCS, HELD_CHARS = 1000, 2_000_000
#: Rows without an id come after all others.
_LAST = 2**63 - 1


def _compare(line: list[tuple[int | None, str]], edit: Callable[[str, str], str]) -> pa.RecordBatch:
    """One row for each document of ``line`` but the last."""
    texts = [text for _, text in line]
    edited = [edit(text, following) for text, following in pairwise(texts)]
    own, changed = fingerprints(texts), fingerprints(edited)
    return pa.record_batch({
        "doc_id": pa.array([doc for doc, _ in line[:-1]], pa.int64()),
        "n_chars": pa.array(list(map(len, texts[:-1])), pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
        "fingerprint": pa.array(own[:-1]), "edited_fingerprint": pa.array(changed), "next_fingerprint": pa.array(own[1:]),
        "near_edited": pa.array(list(map(likeness, own, changed)), pa.float64()),
        "near_next": pa.array(list(map(likeness, own, own[1:])), pa.float64())})


def compare_neighbours(docs: DataFrame, edit: Callable[[str, str], str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and ``edit(text, next text)``, and tell how alike they are.

    Returns the id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    next_fingerprint, near_edited and near_next of every row.  The last document is
    followed by the first.  A null text is an empty one; rows without an id come
    after all others, and repeated rows follow each other.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("key"))
    cuts = np.array(sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts))))

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys, "right"))

    heads = sorted((r.key, r.part) for r in rows.groupBy(part_of("key").alias("part")).agg(F.min("key").alias("key")).collect())
    before = {key: heads[i - 1][1] for i, (key, _) in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        return pd.Series([[p] if i not in before else [p, before[i]]
                          for i, p in zip(keys, np.searchsorted(cuts, keys, "right").tolist())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line: list[tuple[int | None, str]] = []
        chars = 0
        for batch in batches:
            for doc, text, copied in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if copied and not line:  # a repeated row of the next range's first document
                    continue
                line.append((doc, text.as_py() or ""))
                chars += len(line[-1][1])
                if len(line) > 1 and (copied or len(line) > HELD_DOCS or chars > HELD_CHARS):
                    yield _compare(line, edit)
                    line = [] if copied else line[-1:]
                    chars = sum(len(held) for _, held in line)

    placed = rows.select("doc_id", "text", "key", F.posexplode(places("key")).alias("copied", "part"))
    dealt = placed.repartition(parts, "part").sortWithinPartitions("part", "copied", "key").select("doc_id", "text", "copied")
    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                 "next_fingerprint string, near_edited double, near_next double").withColumnRenamed("doc_id", id_col)
