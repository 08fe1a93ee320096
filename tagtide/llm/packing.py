"""Pack documents into sequences of a fixed number of tokens, as few as possible.

Texts are tokenized once; each becomes pieces of at most the sequence's size.
Only a document longer than that is cut.  The pieces' lengths are dealt by hash
to shards of bounded size, and each shard is packed by itself:

* full pieces are sequences of their own;
* the large ones of the rest are put, by size, into groups of equal count and
  rounded up to the largest of their group, so few sizes remain.  A linear
  program, solved by column generation, finds how often to use each combination
  of sizes that fits a sequence;
* each combination is filled with pieces of its groups, the last place with the
  longest piece that still fits;
* what remains, small pieces above all, goes where it fits best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.tokens import library_encoder, tokenizer_path
from tagtide.llm.work import stash

CAPACITY = 2048
END_ID = 0
#: Pieces packed together; a shard leaves at most one sequence part empty.
SHARD_PIECES = 50_000
#: Size groups of the linear program, and the share of a sequence up to which a piece is small.
GROUPS = 30
SMALL = 1 / 16

_PIECE = "id long, piece int, start long, length long, ids_crc32 long"


def combinations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[float, np.ndarray]]:
    """How often to use which combination of sizes so that all counts are covered by the fewest sequences.

    The solution of the linear program: (times, number of each size) pairs.  A
    new combination enters as long as one is worth more than a sequence at the
    current prices; the most valuable one is an unbounded knapsack.
    """
    basis = np.diag(np.maximum(capacity // sizes, 1)).astype(float)
    for _ in range(40 * len(sizes)):
        inverse = np.linalg.inv(basis)
        prices = inverse.sum(axis=0)
        worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = sizes <= room
            value = np.where(fits, prices + worth[np.maximum(room - sizes, 0)], -1)
            best = int(value.argmax())
            if value[best] > worth[room - 1] + 1e-12:
                worth[room], choice[room] = value[best], best
            else:
                worth[room], choice[room] = worth[room - 1], -1
        if worth[capacity] <= 1 + 1e-6:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        now, change = inverse @ counts, inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(change > 1e-9, np.maximum(now, 0) / change, np.inf)
        basis[:, int(ratio.argmin())] = column
    return list(zip(np.linalg.solve(basis, counts), basis.T))


class _ByLength:
    """Things kept by a length from 0 to the capacity; a bit set finds the nearest length."""

    def __init__(self, capacity: int):
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.some = 0

    def add(self, length: int, thing: int) -> None:
        self.at[length].append(thing)
        self.some |= 1 << length

    def take(self, length: int) -> int:
        thing = self.at[length].pop()
        if not self.at[length]:
            self.some &= ~(1 << length)
        return thing

    def longest(self, most: int) -> int:
        """The greatest length up to ``most``, or -1."""
        return (self.some & ((2 << most) - 1)).bit_length() - 1

    def shortest(self, least: int) -> int:
        """The smallest length from ``least``, or -1."""
        above = self.some >> least
        return least + (above & -above).bit_length() - 1 if above else -1


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (1 to ``capacity``)."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []

    def put(item: int, into: int) -> None:
        sequence[item], offset[item] = into, capacity - room[into]
        room[into] -= int(lengths[item])

    waiting = _ByLength(capacity)
    for item in np.argsort(lengths, kind="stable")[::-1].tolist():
        if lengths[item] == capacity:
            room.append(capacity)
            put(item, len(room) - 1)
        else:
            waiting.add(int(lengths[item]), item)
    small = int(capacity * SMALL)
    large = np.sort(lengths[(lengths > small) & (lengths < capacity)])[::-1]
    if len(large):
        groups = np.array_split(large, min(GROUPS, len(large)))
        sizes, where = np.unique([g[0] for g in groups], return_inverse=True)
        counts = np.bincount(where.ravel(), [len(g) for g in groups])
        below = dict(zip(sizes.tolist(), [small, *sizes[:-1].tolist()]))
        for times, column in combinations(sizes, counts, capacity):
            places = np.repeat(sizes, column.round().astype(int))[::-1].tolist()
            for _ in range(int(times + 1e-6)):
                left, chosen = capacity, []
                for place, size in enumerate(places):
                    length = waiting.longest(left if place == len(places) - 1 else min(size, left))
                    if length <= below[size]:  # the group is used up
                        break
                    chosen.append((length, waiting.take(length)))
                    left -= length
                if len(chosen) < len(places):
                    for length, item in chosen:
                        waiting.add(length, item)
                    break
                room.append(capacity)
                for _, item in chosen:
                    put(item, len(room) - 1)
    open_ = _ByLength(capacity)
    for i, left in enumerate(room):
        open_.add(left, i)
    while (length := waiting.longest(capacity)) > 0:
        item, left = waiting.take(length), open_.shortest(length)
        if left < 0:
            room.append(capacity)
            into = len(room) - 1
        else:
            into = open_.take(left)
        put(item, into)
        open_.add(room[into], into)
    return sequence, offset


def token_pieces(docs: DataFrame, id_col: str, text_col: str, path: str, capacity: int) -> DataFrame:
    """The pieces of every document: place, length and checksum of their ids, the end id included."""
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, _PIECE)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns one row for each piece: the id, piece (from 0), start (the document's
    ids before it), length, ids_crc32, sequence_id and offset (its place there,
    without gaps).  A null text is an empty one, whose only token is the end id;
    repeated rows and rows with a null id are packed like any others.
    """
    # A number of its own for each piece, fixed as it is stored: equal rows and rows without an id spread over all shards.
    pieces = stash(token_pieces(docs, id_col, text_col, path or tokenizer_path("word_bpe_49k.json"), capacity).withColumn(
        "number", F.monotonically_increasing_id()), "pieces")
    shards = max(1, round(pieces.count() / SHARD_PIECES))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        sequence, rows["offset"] = pack(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = sequence * shards + rows["shard"]
        return rows[["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    shard = F.pmod(F.xxhash64("number"), F.lit(shards))
    return pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(
        run, f"{_PIECE}, sequence_id long, offset long").withColumnRenamed("id", id_col)
