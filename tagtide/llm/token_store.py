"""Token ids in files that locate every document in little more than its bits.

A file holds the ids of its documents, one after another in ascending order of
document id, each with an end id.  After the ids come two non-decreasing
sequences in Elias-Fano code: where each document begins, and its document id.
Elias-Fano splits each number: the low bits are stored as they are, the high
bits as a one at position (high + index) of a bit string.  With every 64th one's
position noted, ``EliasFano.select`` finds any number by reading a few bytes.
Readers fetch the ids of some documents at a time, never a whole file.

Layout: ids (little-endian, 16 or 32 bits), the sections, a JSON footer, and the
footer's length in the last four bytes.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.tokens import library_encoder, tokenizer_path
from tagtide.llm.work import stash
from tagtide.session import new_work_dir

END_ID = 0
#: Every how manieth one of the high bits has its position noted.
NOTED = 64
#: Ids after which a file is closed, at the next document's end: 256 MB at two bytes each.
FILE_IDS = 1 << 27
#: Documents read at a time.
READ_DOCS = 1000


@dataclass
class EliasFano:
    """A non-decreasing sequence of ``n`` numbers from 0."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    noted: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::NOTED].astype("<u8"))

    def _lows(self, first: int, count: int) -> np.ndarray:
        begin, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[begin // 8:-(-end // 8)], bitorder="little")[begin % 8:][:end - begin]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def numbers(self, first: int, count: int) -> np.ndarray:
        """``count`` numbers from the ``first``-th on, from the few bytes that hold them."""
        if not count:
            return np.zeros(0, np.int64)
        at, wanted = int(self.noted[first // NOTED]), first % NOTED + count
        byte, window = at // 8, wanted
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + window], bitorder="little")) + 8 * byte
            ones = ones[ones >= at]
            if len(ones) >= wanted:
                high = ones[wanted - count:wanted] - np.arange(first, first + count)
                return (high << self.low_bits) | self._lows(first, count)
            window *= 4

    def select(self, i: int) -> int:
        """The i-th number."""
        return int(self.numbers(i, 1)[0])


class TokenFile:
    """An open file of token ids: its two sequences are in memory, ids are read where they stand."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        length = int.from_bytes(file.read_at(4, size - 4), "little")
        footer = json.loads(file.read_at(length, size - 4 - length))
        self.first_id, self.n_docs, self.id_bytes = footer["first_id"], footer["n_docs"], footer["id_bytes"]
        at = footer["n_tokens"] * self.id_bytes

        def sequence(name: str) -> EliasFano:
            nonlocal at
            n, low_bits, *sizes = footer[name]
            parts = []
            for count, kind in zip(sizes, ("u1", "u1", "<u8")):
                parts.append(np.frombuffer(file.read_at(count * np.dtype(kind).itemsize, at), kind))
                at += parts[-1].nbytes
            return EliasFano(n, low_bits, *parts)

        self.starts, self.doc_ids = sequence("starts"), sequence("doc_ids")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from one place of the file to another."""
        return np.frombuffer(self.file.read_at((end - start) * self.id_bytes, start * self.id_bytes), f"<u{self.id_bytes}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document, its end id included."""
        return self.ids(*self.starts.numbers(i, 2).tolist())


class _Writer:
    """Writes one file; ``close`` returns its line in the list of files."""

    def __init__(self, folder: str, number: int, id_bytes: int):
        self.part, self.id_bytes = TaskContext.get().partitionId(), id_bytes
        self.path = f"{folder}/part-{self.part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
        store, inner = fs.FileSystem.from_uri(self.path)
        store.create_dir(os.path.dirname(inner), recursive=True)
        self.file = store.open_output_stream(inner)
        self.starts, self.doc_ids = [0], []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.file.write(ids.astype(f"<u{self.id_bytes}").tobytes())
        self.starts.append(self.starts[-1] + len(ids))
        self.doc_ids.append(doc_id)

    def close(self) -> pa.RecordBatch:
        n_docs, n_tokens, first = len(self.doc_ids), self.starts[-1], self.doc_ids[0]
        footer = {"id_bytes": self.id_bytes, "n_tokens": n_tokens, "n_docs": n_docs, "first_id": first}
        for name, values in (("starts", np.array(self.starts)), ("doc_ids", np.array(self.doc_ids) - first)):
            code = EliasFano.encode(values)
            for part in (code.low, code.high, code.noted):
                self.file.write(part.tobytes())
            footer[name] = [code.n, code.low_bits, len(code.low), len(code.high), len(code.noted)]
        text = json.dumps(footer).encode()
        self.file.write(text + len(text).to_bytes(4, "little"))
        self.file.close()
        return pa.record_batch([pa.array([self.part], pa.int64()), pa.array([self.path]), pa.array([n_docs], pa.int64()),
                                pa.array([n_tokens], pa.int64())], names=["part", "path", "n_docs", "n_tokens"])


def _write_files(folder: str, tokenizer: str, id_bytes: int, file_ids: int):
    """Write the documents of a task, which come in order of their id, to files of about ``file_ids`` ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        file, written = None, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = file or _Writer(folder, written, id_bytes)
                file.add(doc_id, np.frombuffer(encoder.encode(text.as_py()) + end, "<u4"))
                if file.starts[-1] >= file_ids:
                    yield file.close()
                    file, written = None, written + 1
        if file:
            yield file.close()
    return run


def write_token_files(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                      path: str | None = None, ranges: int | None = None, id_bytes: int = 2, file_ids: int = FILE_IDS) -> DataFrame:
    """Tokenize ``docs`` into files under ``folder``, a path or URI that all executors reach.

    ``folder`` is a new one under the shared root unless given.  ``ranges`` is how
    many ranges of document ids are written at once (the session's shuffle partitions
    unless given); each goes to as many files of about ``file_ids`` ids as it takes,
    cut between documents.  ``id_bytes`` is 2 for vocabularies up to 65,536 ids, else 4.  A null text is an empty one, with only
    the end id.  Rows with a null id are left out, since nothing could look them
    up; rows that share an id all stay.  Returns the list of files: part, path,
    n_docs, n_tokens and start (the ids in the files before it).  A task that is
    run again writes a new file; only listed files count.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = folder or new_work_dir(spark, "tokens")
    listed = stash(rows.repartitionByRange(ranges, "id").sortWithinPartitions("id").mapInArrow(
        _write_files(folder, path or tokenizer_path("byte_bpe_50k.json"), id_bytes, file_ids),
        "part long, path string, n_docs long, n_tokens long"), "token-files")
    return listed.withColumn("start", F.expr("coalesce(sum(n_tokens) over (order by part, path rows between unbounded preceding and 1 preceding), 0)"))


def read_token_files(listed: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document in the files that ``listed`` names.

    Returns doc_id, start (the ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers) and, unless
    switched off, ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as stream:
                    file = TokenFile(stream)
                    for at in range(0, file.n_docs, READ_DOCS):
                        count = min(READ_DOCS, file.n_docs - at)
                        cuts = file.starts.numbers(at, count + 1)
                        held = file.ids(int(cuts[0]), int(cuts[-1]))
                        ids = [held[a:b].astype("<u4").tobytes() for a, b in pairwise((cuts - cuts[0]).tolist())]
                        columns = {"doc_id": pa.array(file.doc_ids.numbers(at, count) + file.first_id), "start": pa.array(base + cuts[:-1]),
                                   "n_tokens": pa.array(np.diff(cuts)), "ids_crc32": pa.array(list(map(zlib.crc32, ids)), pa.int64())}
                        yield pa.record_batch(columns | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

    tasks = listed.sparkSession.sparkContext.defaultParallelism * 4
    return listed.select("path", "start").repartition(tasks).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
