"""Near-duplicate documents by HyperMinHash registers over word shingles.

One pass over the texts hashes every document's distinct shingles into 256
registers: the leading bits of a shingle's hash choose a register, and the
register stores the leading-zero count and ten mantissa bits of the smallest
remainder that fell into it (16 bits in all).  A register that no shingle
reached copies one that some did, by a fixed order of its own, so short
documents have full signatures too.  Only one key for each band of six registers
is kept of every document.  The texts of those that share a band with another
set are read again, and their registers and whole sets are stored to compare.

Two sets that are 0.8 alike agree on a given band with probability 0.26, and
on none of the 42 bands with probability 3e-6.  Documents with equal sets are
one node from the start.  Buckets of documents that agree on a band are settled
by ``cluster_buckets``, a few comparisons for each document; documents with too many
shingles of their own to be linked with one another aren't compared.  A comparison first estimates the similarity from the registers,
corrected for chance collisions, and confirms on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.components import cluster_buckets
from tagtide.llm.shingles import mix, shingle_sets
from tagtide.llm.work import broadcast_small, join_common, stash

REGISTERS = 256
MANTISSA_BITS = 10
BAND = 6
BANDS = REGISTERS // BAND
#: Bytes kept of each shingle hash in a stored set: two sets share a hash by chance once in ten million pairs.
STORED = 5

_SKETCH = pa.schema({"id": pa.int64(), "n_shingles": pa.int64(), "set_key": pa.int64(), "bands": pa.list_(pa.int64())})
_WHOLE = pa.schema({"id": pa.int64(), "bands": pa.list_(pa.int64()), "registers": pa.binary(), "hashes": pa.binary()})
_BORROW = np.array([np.random.default_rng(i).permutation(REGISTERS) for i in range(REGISTERS)])
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, (BANDS, BAND), np.uint64) * np.uint64(2) + np.uint64(1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty, sorted set of hashes."""
    bucket = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = ((hashes[first] << np.uint64(8)) >> np.uint64(11)) | np.uint64(1)
    # A float's exponent is the leading-zero count, and its top fraction bits are the mantissa.
    packed = (rest.astype(np.float64).view(np.int64) >> (52 - MANTISSA_BITS)) & 0xFFFF
    out, reached = np.zeros(REGISTERS, np.uint16), np.zeros(REGISTERS, bool)
    out[bucket[first]] = packed
    reached[bucket[first]] = True
    if len(first) < REGISTERS:
        empty = np.flatnonzero(~reached)
        order = _BORROW[empty]
        out[empty] = out[order[np.arange(len(empty)), reached[order].argmax(axis=1)]]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    parts = signature[:BANDS * BAND].reshape(BANDS, BAND).astype(np.uint64) + np.uint64(1)
    return mix((parts * _MULTIPLIERS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> tuple[float, float]:
    """Jaccard similarity by the registers, and its standard error near 0.8.

    Registers of different minima agree by chance with a probability that
    follows from the set sizes and the mantissa bits; it is taken out.
    """
    chance = np.log(2) * n_a * n_b / ((n_a + n_b) ** 2 * 2**MANTISSA_BITS)
    reached = REGISTERS * (1 - np.exp(-min(n_a, n_b) / REGISTERS))
    return ((a == b).mean() - chance) / (1 - chance), 0.4 / np.sqrt(max(reached, 1))


def _of_texts(width: int, row: Callable[[np.ndarray], tuple], empty: tuple, schema: pa.Schema):
    """Rows of ``schema``: the id of each text and what ``row`` says of its shingle set, or ``empty``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [row(hashes) if len(hashes) else empty for hashes in shingle_sets(part.column(1), width)]
                columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), list(schema)[1:])]
                yield pa.record_batch([part.column(0), *columns], schema=schema)
    return run


def _sketch(hashes: np.ndarray) -> tuple:
    key = mix(hashes + np.uint64(len(hashes))).sum(dtype=np.uint64).astype(np.int64)
    return len(hashes), int(key), band_keys(registers(hashes))


def _whole(hashes: np.ndarray) -> tuple:
    signature = registers(hashes)
    stored = hashes.view(np.uint8).reshape(-1, 8)[:, 8 - STORED:]
    return band_keys(signature), signature.tobytes(), stored.tobytes()


def _stored_set(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // STORED, 8), np.uint8)
    wide[:, 8 - STORED:] = np.frombuffer(data, np.uint8).reshape(-1, STORED)
    return wide.view(np.uint64).ravel()


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each hash of each set."""
    for batch in batches:
        for doc, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            hashes = _stored_set(data.as_py()).view(np.int64)
            yield pa.record_batch([pa.array(np.full(len(hashes), doc)), pa.array(hashes)], names=["id", "hash"])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set, as 64-bit numbers: its bands, its size, and its hashes that aren't its alone, counted in parts of their range."""
    for batch in batches:
        about = []
        for bands, data, alone in zip(batch.column(1), batch.column(2), batch.column(3)):
            hashes, own = _stored_set(data.as_py()), np.array(alone.as_py() or [], np.int64).view(np.uint64)
            every, lone = (np.bincount((x >> np.uint64(57)).astype(np.int64), minlength=128) for x in (hashes, own))
            about.append(np.concatenate([bands.as_py(), [len(hashes)], every - lone]).astype(np.int64).tobytes())
        yield pa.record_batch([batch.column(0), pa.array(about, pa.binary())], names=["id", "about"])


def _confirm(percent: int):
    """Keep the pairs whose sets are alike enough; rows carry both sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for ra, rb, sa, sb in zip(*(batch.column(i) for i in range(2, 6))):
                sa, sb = sa.as_py(), sb.as_py()
                n_a, n_b = len(sa) // STORED, len(sb) // STORED
                linked = 100 * min(n_a, n_b) >= percent * max(n_a, n_b)
                if linked:
                    guess, error = estimated_similarity(np.frombuffer(ra.as_py(), np.uint16),
                                                        np.frombuffer(rb.as_py(), np.uint16), n_a, n_b)
                    linked = guess >= percent / 100 - 6 * error
                if linked:
                    shared = len(np.intersect1d(_stored_set(sa), _stored_set(sb), assume_unique=True))
                    linked = 100 * shared >= percent * (n_a + n_b - shared)
                keep.append(linked)
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike.

    Returns, for every row of ``docs``: the id under its own name, n_shingles
    (size of the set), component_id (the smallest id that links lead to) and
    kept (whether the document is that one).  Null and blank texts have no
    shingles and are linked with nothing.  Rows with a null id take no part:
    their component_id is null, and they are kept.  Rows of one id are one
    document; each is returned.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = stash(texts.mapInArrow(_of_texts(width, _sketch, (0, None, None), _SKETCH),
                                    "id long, n_shingles long, set_key long, bands array<long>"), "sketches")
    full = sketch.where("id is not null and n_shingles > 0")

    # Buckets with two different sets or more, and their members: for equal sets, the smallest id.
    banded = full.select(F.explode("bands").alias("key"), "set_key", "id")
    shared = stash(banded.groupBy("key").agg(F.min("set_key").alias("lo"), F.max("set_key").alias("hi"))
                   .where("lo < hi").select("key"), "buckets")
    members = stash(banded.join(broadcast_small(shared), "key").groupBy("key", "set_key").agg(F.min("id").alias("id"))
                    .select("key", "id"), "members")
    wanted = stash(members.select("id").distinct(), "candidates")
    sets = stash(texts.join(broadcast_small(wanted), "id").select("id", "text").mapInArrow(
        _of_texts(width, _whole, (None, None, None), _WHOLE),
        "id long, bands array<long>, registers binary, hashes binary")
        .where("hashes is not null").dropDuplicates(["id"]), "sets")

    side = [sets.select(F.col("id").alias(x), F.col("registers").alias(f"r{x}"), F.col("hashes").alias(f"s{x}"))
            for x in "ab"]

    def confirm(pairs: DataFrame) -> DataFrame:
        both = pairs.join(side[0], "a").join(side[1], "b").select("a", "b", "ra", "rb", "sa", "sb")
        return both.mapInArrow(_confirm(percent), "a long, b long")

    def describe(ids: DataFrame) -> DataFrame:
        """Bands, size of the set, and how much another document in ``ids`` has too, by part of the hash range."""
        own = stash(sets.join(broadcast_small(ids), "id").select("id", "bands", "hashes"), "unsettled-sets")
        alone = own.select("id", "hashes").mapInArrow(_exploded, "id long, hash long").groupBy("hash").agg(
            F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(
            F.collect_list("hash").alias("alone"))
        return own.join(alone, "id", "left").select("id", "bands", "hashes", "alone").mapInArrow(
            _described, "id long, about binary")

    def may_link(key: int, theirs: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The sets can share enough, and this is the first of the pair's common buckets."""
        most = np.minimum(theirs[:, BANDS + 1:], own[BANDS + 1:]).sum(axis=1)
        able = 100 * most >= percent * (theirs[:, BANDS] + own[BANDS] - most)
        common = theirs[:, :BANDS] == own[:BANDS]
        return able & (theirs[np.arange(len(theirs)), common.argmax(axis=1)] == key)

    components = cluster_buckets(members, confirm, describe, may_link)

    classes = full.groupBy("set_key").agg(F.min("id").alias("node"), F.count("*").alias("n"))
    classes = stash(classes.join(components, "node", "left").select(
        "set_key", "n", F.coalesce("component", "node").alias("component_id")), "classes")
    keyed = sketch.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set_key")).alias("set_key"))
    return join_common(keyed, classes, "set_key").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
