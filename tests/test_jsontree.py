"""Flattening schemaless JSON documents, checked against a plain recursive walk."""

from __future__ import annotations

import json
from collections import Counter

from tagtide.operators.jsontree import flatten_json
from tagtide.session import table_path


def _reject_constant(name):
    raise ValueError(name)


def _leaves(node, path="$"):
    if isinstance(node, dict):
        if not node:
            yield path, "object", "{}"
        for key, value in node.items():
            escaped = key.replace("\\", "\\\\").replace("'", "\\'")
            yield from _leaves(value, f"{path}['{escaped}']")
    elif isinstance(node, list):
        if not node:
            yield path, "array", "[]"
        for i, value in enumerate(node):
            yield from _leaves(value, f"{path}[{i}]")
    elif isinstance(node, str):
        yield path, "string", node
    elif isinstance(node, bool):
        yield path, "boolean", "true" if node else "false"
    elif node is None:
        yield path, "null", None
    else:
        yield path, "number", node


def _expected(rows):
    out = Counter()
    for doc_id, body in rows:
        if not body:
            continue
        try:
            doc = json.loads(body, parse_constant=_reject_constant)
        except ValueError:
            continue
        for path, kind, value in _leaves(doc):
            out[(doc_id, path, kind, float(value) if kind == "number" else value)] += 1
    return out


def _got(frame, id_col):
    return Counter((r[id_col], r.path, r.type, float(r.value) if r.type == "number" else r.value)
                   for r in frame.collect())


def test_edge_cases(spark):
    # made-up documents for the test
    docs = [(1, '{"a":1,"b":[true,null,"x"],"c":{},"d":[],"a":2}'), (2, "42"), (3, '"str\\u00fc"'),
            (4, '{"k\'q":{"x\\\\y":1.50}}'), (5, '{"a":1'), (6, "{'a':1}"), (7, "{a:1}"), (8, ""),
            (9, None), (10, '{"a":1} x'), (11, '[[],[{}],{"":null}]'), (12, '{"a":1}\n'),
            (13, '{"a":/*c*/1}'), (14, "[1]]"), (15, '{"a.b":{"with space":-0.5e2}}')]
    frame = spark.createDataFrame(docs, "doc_id long, body string")
    assert _got(flatten_json(spark, frame, "doc_id", "body"), "doc_id") == _expected(docs)


def test_status_documents(spark, dirty_dir):
    docs = spark.read.parquet(table_path(dirty_dir, "status_docs")).select("doc_id", "body")
    got = _got(flatten_json(spark, docs, "doc_id", "body"), "doc_id")
    assert got == _expected([tuple(r) for r in docs.collect()])


def test_event_props(spark, dirty_dir):
    events = spark.read.parquet(table_path(dirty_dir, "events")).select("event_id", "props")
    got = _got(flatten_json(spark, events, "event_id", "props"), "event_id")
    assert got == _expected([tuple(r) for r in events.collect()])


def test_deep_documents(spark):
    # made-up documents nested deeper than the default recursion limit
    docs = [(1, "[" * 150 + "1" + "]" * 150), (2, '{"a":' * 120 + "true" + "}" * 120)]
    frame = spark.createDataFrame(docs, "doc_id long, body string")
    assert _got(flatten_json(spark, frame, "doc_id", "body"), "doc_id") == _expected(docs)
