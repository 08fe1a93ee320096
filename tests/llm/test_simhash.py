"""Fingerprints and their groups against all pairs.  All texts here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tagtide.llm import simhash
from tagtide.session import table_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain_fingerprint(text):
    words = WORD.findall((text or "").translate(LOW))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(codes, distance):
    """First code that each leads to, by comparing all pairs."""
    roots = np.arange(len(codes))
    for i in range(len(codes)):
        near = np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= distance)
        simhash._unite(roots, np.full(len(near), i), near)
    return roots


def _clustered(r, n, near):
    """Codes of which ``near`` stand a few bits from the first."""
    codes = r.integers(0, 2**64, n, np.uint64, endpoint=False)
    for i in range(1, near):
        for bit in r.integers(0, 64, r.integers(0, 8)):
            codes[i] = codes[0 if bit % 2 else i - 1] ^ np.uint64(1 << int(bit))
    return np.unique(codes)


@pytest.mark.parametrize("n, near, distance", [(1, 0, 4), (6, 4, 4), (1500, 700, 4), (1500, 1400, 2), (700, 300, 0)])
def test_index_finds_every_link(n, near, distance):
    codes = _clustered(np.random.default_rng(n), n, near)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert (simhash.link_codes(codes, distance) == _components(codes, distance)).all()


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(4096, dtype=np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert (np.bitwise_count(codes[1:] ^ codes[:-1]) == 1).all()


@pytest.mark.parametrize("most", [1 << 17, 200])
def test_large_groups_are_dealt_again(spark, most):
    codes = _clustered(np.random.default_rng(3), 900, 600)
    signed = codes.view(np.int64)
    frame = spark.createDataFrame([(int(c),) for c in signed], "code long")
    got = {r.node: r.component for r in simhash.linked_codes(frame, size=100, most=most).collect()}
    roots = _components(codes, 4)
    least = {root: signed[roots == root].min() for root in np.unique(roots)}
    assert all(got.get(c, c) == least[root] for c, root in zip(signed.tolist(), roots))


def test_similar_fingerprints_equal_all_pairs(spark, sf0001):
    r = random.Random(8)
    texts = [x.text for x in spark.read.parquet(table_path(sf0001, "documents")).orderBy("doc_id").collect()]
    words = [f"w{r.randrange(999)}" for _ in range(400)]
    for _ in range(60):
        own = list(words)
        own[r.randrange(400)] = f"new{r.random()}"
        texts.append(" ".join(own))
    texts += [None, "", " \n\t", "One", "one", "ONE two three", "one two three four", "É é ı", "x" * 3000, "Same text"] + ["same TEXT"] * 200
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    got = simhash.similar_fingerprints(docs).orderBy("doc_id").collect()
    want = np.array([_plain_fingerprint(t) for t in texts], np.uint64)
    assert [x.fingerprint for x in got] == [f"{c:016x}" for c in want.tolist()]
    assert [x.component_id for x in got] == _components(want, 4).tolist()


def test_long_texts_are_read_in_windows(monkeypatch):
    text = " ".join(f"w{i % 77}" for i in range(3000)) + "  " + "y" * 900 + " end"
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "WINDOW", 50)
    assert simhash.fingerprint(text) == whole == _plain_fingerprint(text)


def test_missing_ids_repeats_and_empty_tables(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "alone here"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash.similar_fingerprints(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id or 0) for r in got) == [
        (False, 3, 3), (False, 7, 7), (False, 7, 7), (True, 0, 0), (True, 0, 7), (True, 0, 7)]
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0
