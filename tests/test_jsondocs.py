"""Documents rebuilt from leaf rows and summed up by structure, against plain walks over the parsed JSON."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtide import jobs
from tagtide.operators.jsondocs import profile_json, rebuild_json
from tagtide.operators.jsontree import flatten_json
from tagtide.session import new_work_dir, table_path

# made-up documents for the test
ODD = [r'{"a":{"x":[1,[2,3],{"y":null}]},"b.c":"q\"uote\\ \n","d\'s [0]":{},"e":[]}', "42", '"text"', "null", "[]", "{}", r'{"\\\'":1,"":[{"":2}]}'.replace(r"\'", "'"),
       '{"k":1,"k":2.50}', "[[[]],[{}],0,1,2,3,4,5,6,7,8,9,10,11]", '{"line\\nbreak":{"\\u00fc\\\\":true}}', "[" * 14 + "1" + "]" * 14, '{"a":1', "", None]


def _parsed(rows):
    docs = {}
    for doc_id, body in rows:
        try:
            docs[doc_id] = json.loads(body or "", parse_constant=lambda name: 1 / 0)
        except (ValueError, ZeroDivisionError):
            pass
    return docs


def _same(a, b):
    """Equal JSON values; true is not 1."""
    return json.dumps(a, sort_keys=True) == json.dumps(b, sort_keys=True) or a == b


def _nodes(node, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(node), "number")
    if isinstance(node, dict):
        for key, value in node.items():
            escaped = key.replace("\\", "\\\\").replace("'", "\\'")
            yield from _nodes(value, f"{path}['{escaped}']")
    elif isinstance(node, list):
        for value in node:
            yield from _nodes(value, f"{path}[*]")


def _profile(docs):
    types, in_docs, values = defaultdict(set), Counter(), Counter()
    for doc in docs.values():
        nodes = list(_nodes(doc))
        for path, kind in nodes:
            types[path].add(kind)
            values[path] += 1
        in_docs.update({path for path, _ in nodes})
    return {p: (sorted(types[p]), in_docs[p], values[p], in_docs[p] / len(docs)) for p in types}


def _check(spark, frame):
    docs = _parsed([tuple(r) for r in frame.select("doc_id", "body").collect()])
    work = new_work_dir(spark, "test-leaves")
    flatten_json(spark, frame, "doc_id", "body").write.parquet(work)
    leaves = spark.read.parquet(work)
    # in another order, and every row twice
    shuffled = leaves.union(leaves).orderBy(F.xxhash64("path", "doc_id"))
    built = rebuild_json(shuffled, "doc_id").checkpoint()
    got = {r.doc_id: json.loads(r.body) for r in built.collect()}
    assert got.keys() == docs.keys() and all(_same(got[i], docs[i]) for i in docs)
    assert Counter(flatten_json(spark, built, "doc_id", "body").collect()) == Counter(leaves.collect())
    assert {r.path: tuple(r)[1:] for r in profile_json(shuffled, "doc_id").collect()} == _profile(docs)


def test_odd_documents(spark):
    _check(spark, spark.createDataFrame(list(enumerate(ODD)), "doc_id long, body string"))


def test_status_documents(spark, dirty_dir):
    _check(spark, spark.read.parquet(table_path(dirty_dir, "status_docs")))


def test_jobs(spark, sf0001):
    assert jobs.rebuild_status_docs_job(spark, sf0001).columns == ["doc_id", "body"]
    assert jobs.profile_status_docs_job(spark, sf0001).where("path = '$'").first().doc_share == 1


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, path string, type string, value string")
    assert rebuild_json(none, "doc_id").count() == profile_json(none, "doc_id").count() == 0


def test_rows_that_fit_into_no_document(spark):
    # made-up rows: a number at a path that another row passes through
    rows = spark.createDataFrame([(1, "$['a']", "number", "1"), (1, "$['a'][0]", "number", "2")], "doc_id long, path string, type string, value string")
    with pytest.raises(Exception, match="fit into no JSON document: 1"):
        rebuild_json(rows, "doc_id").collect()
