"""Runs of repeated words against a plain search.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tagtide.llm import repetitions


def _plain_runs(words, least=24, times=3):
    """Every stretch that keeps a period, by trying each one."""
    out = []
    for q in range(1, len(words) // times + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        at = 0
        while at < len(same):
            end = same.index(False, at)
            if end > at and end - at + q >= max(least, times * q):
                own = words[at:end + q]
                if not any(own[p:] == own[:-p] for p in range(1, q)):
                    out.append((at, end - at + q, q))
            at = end + 1
    return sorted(out, key=lambda x: (x[0], x[2]))


def _collapsed(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _text(r):
    """Words at random, periodic in places."""
    out, kinds = [], r.choice([1, 2, 3, 5, 50])
    while len(out) < r.choice([0, 1, 10, 60, 150]):
        unit = [f"W{r.randrange(kinds)}" for _ in range(r.randint(1, 12))]
        out += unit * r.choice([1, 1, 3, 5, 9]) + unit[:r.randrange(len(unit) + 1)]
    return out


def test_runs_equal_a_plain_search():
    r = random.Random(0)
    for _ in range(250):
        texts = [_text(r) for _ in range(r.randint(1, 6))]
        texts += texts[:r.randrange(2)]
        least = r.choice([24, 10, 3])
        numbers = {w: i for i, w in enumerate({w for t in texts for w in t})}
        cuts = np.cumsum([0] + [len(t) for t in texts])
        got = repetitions.runs(np.array([numbers[w] for t in texts for w in t], np.int64), cuts, least)
        want = [(a + cut, a + cut + n, q) for t, cut in zip(texts, cuts.tolist()) for a, n, q in _plain_runs(t, least)]
        assert [tuple(x) for x in got.tolist()] == want


def test_long_texts_with_very_many_repeats():
    words = np.tile(np.repeat(np.arange(500), 30), 5)
    got = repetitions.runs(words, np.array([0, len(words)]))
    assert len(got) == 2501 and got[:2].tolist() == [[0, 30, 1], [0, len(words), 15000]]


def test_repeated_runs_of_documents(spark):
    r = random.Random(1)
    texts = [None, "", " \t\n", "one", " a b\x0bb \n" * 9, "É é " * 20, "Same same " * 13, "x" * 5000, "no\x1cbreak " * 24]
    texts += [r.choice([" ", "\n", "  "]).join(_text(r)) for _ in range(60)]
    docs = spark.createDataFrame([(i if i % 7 else None, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = repetitions.repeated_runs(docs)
    rows = sorted(found.collect(), key=lambda x: (x.doc_id is None, x.doc_id))
    order = [i for i in range(len(texts)) if i % 7]
    for row, i in zip(rows, order):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        want = _plain_runs(words)
        assert row.doc_id == i and [tuple(x) for x in row.runs] == want and row.collapsed == _collapsed(words, want)
    described = {x.doc_id: x for x in repetitions.describe_runs(found).where("doc_id is not null").collect()}
    for row in rows[:len(order)]:
        got, own = described[row.doc_id], [tuple(x) for x in row.runs]
        best = min(own, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (got.n_runs, got.start, got.length, got.period) == (len(own), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if own else None)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in own).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
    assert len(rows) == len(texts) and repetitions.repeated_runs(docs.limit(0)).count() == 0
