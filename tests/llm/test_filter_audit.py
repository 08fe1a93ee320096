"""The filter audit against running every order of the filters.  All texts here are made up for the tests."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from tagtide.llm import filter_audit
from tagtide.session import table_path


def _failures(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copied}
    return {x for x, failed in found.items() if failed}


def _plain_audit(rows, labels):
    first = {}
    for doc, text, _ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    docs = [(part or "", _failures(text or "", doc is not None and first[text or ""] < doc), labels.get(doc, (0, 0)))
            for doc, text, part in rows]
    out, shapley = {}, {}
    for part in {p for p, _, _ in docs}:
        own = [(failed, marks) for p, failed, marks in docs if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, x in enumerate(order, 1):
                gone = [d for d in left if x in d[0]]
                failing = sum(x in failed for failed, _ in own)
                left = [d for d in left if x not in d[0]]
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(f == {x} for f, _ in own),
                                                   sum(m[0] == 1 for _, m in gone), sum(m[1] == 1 for _, m in gone))
                shapley[part, x] = shapley.get((part, x), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def _check(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("hash", F.lit("x"))
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(x.part, x.filter_order, x.step): tuple(x)[3:] for x in filter_audit.audit_filters(docs, marks).collect()}
    assert got == _plain_audit(rows, labels)


def test_audit_equals_running_the_filters(spark, sf0001):
    rows = [(x.doc_id, x.text, x.source) for x in spark.read.parquet(table_path(sf0001, "documents")).collect()]
    labels = {x.doc_id: (x.quality, x.toxic) for x in spark.read.parquet(table_path(sf0001, "labels")).collect()}
    _check(spark, rows, labels)


def test_many_copies_and_odd_rows(spark):
    rows = [(i, "the same text " * 20, "hot") for i in range(3000)] + [(i, f"text {i}", "hot") for i in range(3000, 3050)]
    rows += [(9000, None, None), (9001, "", ""), (9002, " \n", None), (None, "the same text " * 20, "hot"), (None, None, None),
             (0, "the same text " * 20, "hot"), (3000, "the same text " * 20, "x"), (9003, "ABC | É" * 99, "x"), (9004, "The same text " * 20, "x")]
    _check(spark, rows, {0: (1, 0), 5: (1, 1), 9001: (0, 1), 9003: (1, None), 77777: (1, 1)})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
