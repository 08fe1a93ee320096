"""Neighbouring documents against plain Python, on whole and on odd tables."""

from __future__ import annotations

import hashlib

import pytest

from tagtide.llm import neighbours
from tagtide.llm.edit_fingerprints import fingerprints, likeness
from tagtide.session import table_path


def _joining():
    """An edit that Spark's workers get by value, as they can't import this module."""
    return lambda text, following: text[1:] + following[:5]


_joined = _joining()


def _want(rows):
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    texts = [text or "" for _, text in rows]
    edited = [_joined(a, b) for a, b in zip(texts, texts[1:] + texts[:1])]
    own, changed = fingerprints(texts), fingerprints(edited)
    return [(doc, len(text), hashlib.sha256(new.encode()).hexdigest(), a, b, c, likeness(a, b), likeness(a, c))
            for (doc, _), text, new, a, b, c in zip(rows, texts, edited, own, changed, own[1:] + own[:1])]


@pytest.mark.parametrize("held", [2, 1000])
def test_whole_table(spark, sf0001, monkeypatch, held):
    monkeypatch.setattr(neighbours, "HELD_DOCS", held)
    docs = spark.read.parquet(table_path(sf0001, "documents"))
    want = _want([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert sorted(tuple(r) for r in neighbours.compare_neighbours(docs, _joined).collect()) == want


@pytest.mark.parametrize("rows", [
    [], [(7, "alone")], [(None, "no id")], [(2, None), (1, ""), (3, "x" * 100_000), (None, "no id")],
    [(1, "same"), (1, "same"), (2, "other"), (2, "other"), (2, "other")]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "key")
    got = neighbours.compare_neighbours(docs, _joined, id_col="key").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _want(rows)))
