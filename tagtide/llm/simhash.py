"""Near-duplicate documents by the Hamming distance of 64-bit SimHash fingerprints.

A fingerprint has the bits that over half of a text's shingle hashes have.  Two
fingerprints that differ in at most ``distance`` bits agree on one of ``distance`` + 1
blocks of bits, so each fingerprint is dealt to one group for each block, by what it has
there.  Groups that come out too large are dealt again by blocks of their other bits.

Within a group, an index finds the links.  Fingerprints are sorted by their rank in
Gray order, which brings similar ones together, and four neighbours at a time form a
node.  A node holds the bits that all of its fingerprints share, less those that the node
above it holds.  A search adds up the differences from the top down, and leaves a whole
node as soon as there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.components import connected_components
from tagtide.llm.work import join_common, stash

#: Fingerprints that a group has on average.
GROUP = 1024
#: Size from which a group is dealt again.
MOST = 1 << 17
#: Children of a node of the index.
FAN = 4
#: Pairs of a query and a fingerprint that are open at a time, at most.
OPEN = 1 << 23
#: Bytes of text hashed at a time.
WINDOW = 1 << 20

_BLANK = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_ALL = (1 << 64) - 1


def _words(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    at = 0
    while at < len(data):
        end = data.rfind(b" ", at, at + WINDOW) + 1 if at + WINDOW < len(data) else len(data)
        if not end:  # one word longer than the window
            end = data.find(b" ", at + WINDOW) + 1 or len(data)
        yield data[at:end].split()
        at = end


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the text's shingles of ``width`` words, repeats included.

    A-Z count as lower case.  A text of fewer words is one shingle; without words the
    fingerprint is 0.
    """
    ones, n, words = np.zeros(64, np.int64), 0, []
    for more in _words((text or "").encode().translate(_BLANK).lower()):
        words += more
        if len(words) >= width:
            hashes = [xxhash.xxh64_intdigest(b" ".join(x), 42) for x in zip(*(words[i:] for i in range(width)))]
            ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            n += len(hashes)
            words = words[len(words) - width + 1:]
    if words and not n:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Shared bits of the nodes, from the top down to the codes: which bits, their values, and the last code under each."""
    every, some, last = codes, codes, np.arange(len(codes))
    levels = [(np.full(len(codes), _ALL, np.uint64), codes, last)]
    while len(every) > 1:
        cuts = np.arange(0, len(every), FAN)
        every, some = np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)
        last = last[np.minimum(cuts + FAN, len(last)) - 1]
        levels.append((~(every ^ some), every, last))
    levels.reverse()
    for at in range(len(levels) - 1, 0, -1):  # what the node above holds needn't be compared again
        mask, values, last = levels[at]
        levels[at] = (mask & ~levels[at - 1][0][np.arange(len(mask)) // FAN], values, last)
    return levels


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Bring the ends of every link under the smallest root, in place."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        if (low == high).all():
            return
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def link_codes(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each of the codes, sorted in Gray order, the first one that links of at most ``distance`` bits lead to.

    Nodes whose codes are all in the component of the code searched for are left
    too, so a large cluster of similar codes doesn't cost a step for each pair.
    """
    roots, levels = np.arange(len(codes)), _levels(codes)
    at, most = 0, max(16, OPEN // max(1, len(codes)))
    step = min(64, most)
    while at < len(codes):
        query = np.arange(at, min(at + step, len(codes)))
        node, far = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint8)
        single = [roots]  # the one component under each node, or -1
        for _ in levels[1:]:
            cuts = np.arange(0, len(single[-1]), FAN)
            low, high = np.minimum.reduceat(single[-1], cuts), np.maximum.reduceat(single[-1], cuts)
            single.append(np.where(low == high, low, -1))
        for depth, ((mask, values, last), own) in enumerate(zip(levels, reversed(single))):
            if depth:
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                query, far = np.repeat(query, FAN), np.repeat(far, FAN)
                real = node < len(mask)
                node, query, far = node[real], query[real], far[real]
            far = far + np.bitwise_count((codes[query] ^ values[node]) & mask[node])
            near = (far <= distance) & (last[node] > query) & (own[node] != roots[query])
            node, query, far = node[near], query[near], far[near]
        _unite(roots, query, node)
        at, step = at + step, min(step * 4, most)
    return roots


def _dealt(codes: DataFrame, distance: int, size: int) -> DataFrame:
    """``mask``, ``code``: each code with the bits on which its group agrees, for every group that it is in."""
    blocks, bits = distance + 1, max(0, int(np.ceil(np.log2(max(1, codes.count()) / size))))
    wide = 64 // blocks
    masks = [((1 << min(bits, wide)) - 1) << (i * wide) for i in range(blocks)]
    return codes.select(F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"), "code")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _finer(mask: int, distance: int) -> list[int]:
    """``mask`` with each of ``distance`` + 1 blocks of the bits that it lacks."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [_signed(mask & _ALL | sum(1 << i for i in free[part::distance + 1])) for part in range(distance + 1)]


def linked_codes(codes: DataFrame, distance: int = 4, size: int = GROUP, most: int = MOST) -> DataFrame:
    """Component of the 64-bit numbers ``code`` under links of at most ``distance`` differing bits.

    The codes are distinct.  Returns ``node`` and ``component`` (the smallest code reachable)
    for those whose component isn't themselves.
    """
    dealt, links = _dealt(codes, distance, size), None
    group = F.col("code").bitwiseAND(F.col("mask")).alias("value")

    def search(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["code"].to_numpy().view(np.uint64)
        own = own[np.argsort(gray_rank(own))]
        first = link_codes(own, distance)
        linked = first != np.arange(len(own))
        return pd.DataFrame({"a": own[first[linked]].view(np.int64), "b": own[linked].view(np.int64)})

    while True:
        dealt = stash(dealt.select("mask", "code", group), "groups")
        large = stash(dealt.groupBy("mask", "value").count().where((F.col("count") > most) & (F.col("mask") != -1))
                      .select("mask", "value"), "large-groups")
        masks = [r.mask for r in large.select("mask").distinct().collect()]  # a few for each time that groups were dealt
        settled = dealt.join(large, ["mask", "value"], "left_anti") if masks else dealt
        found = settled.groupBy("mask", "value").applyInPandas(search, "a long, b long")
        links = found if links is None else links.unionByName(found)
        if not masks:
            return connected_components(links)
        finer = F.create_map(*(x for m in masks for x in (F.lit(m), F.array(*map(F.lit, _finer(m, distance))))))
        dealt = dealt.join(large, ["mask", "value"]).select(F.explode(finer[F.col("mask")]).alias("mask"), "code")


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                         distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    Returns, for every row of ``docs``: the id under its own name, ``fingerprint`` (16 hex
    digits) and ``component_id`` (the smallest id that links lead to).  Null and blank
    texts have fingerprint 0 and are linked like any other.  Rows without an id take part;
    a group of only such rows has a null component_id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(x.as_py(), width) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], names=["id", "code"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = stash(texts.mapInArrow(run, "id long, code long"), "fingerprints")
    codes = stash(marked.groupBy("code").agg(F.min("id").alias("first"), F.count("*").alias("n")), "codes")
    components = linked_codes(codes.select("code"), distance).toDF("code", "component")
    codes = stash(codes.join(components, "code", "left").withColumn("component", F.coalesce("component", "code")), "components")
    least = codes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = join_common(marked, codes.join(least, "component").select("code", "n", "component_id"), "code")
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
