"""Changes between a gateway's status documents, against a plain comparison of their leaves."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from tagtide.operators.jsontree import flatten_json
from tagtide.plans.status import status_changes
from tagtide.session import table_path


def _plain(leaf):
    return (leaf[0], Decimal(leaf[1])) if leaf and leaf[0] == "number" else leaf


def _check(spark, docs):
    leaves = defaultdict(dict)
    for r in flatten_json(spark, docs, "doc_id", "body").collect():
        leaves[r.doc_id][r.path] = r.type, r.value
    want, last = set(), {}
    for r in sorted(docs.collect(), key=lambda r: (r.received, r.doc_id)):
        if r.doc_id in leaves:
            new = leaves[r.doc_id]
            if r.gateway in last:
                old = leaves[last[r.gateway]]
                for path in old.keys() | new.keys():
                    a, b = old.get(path), new.get(path)
                    if _plain(a) != _plain(b):
                        want.add((r.doc_id, r.gateway, path, "changed" if a and b else "added" if b else "removed", *(a or (None, None)), *(b or (None, None))))
            last[r.gateway] = r.doc_id
    got = [tuple(r) for r in status_changes(spark, docs).collect()]
    assert set(got) == want and len(got) == len(want)
    return want


def test_status_documents(spark, sf001):
    assert _check(spark, spark.read.parquet(table_path(sf001, "status_docs")))


def test_small_documents(spark):
    # made-up documents for the test
    bodies = ['{"a":1,"b":[1,2],"c":null}', '{"a":1.0,"b":[1],"c":null}', '{"a"', None, '{"a":"1","b":[],"c":9007199254740993}',
              '{"a":"1","b":[],"c":9007199254740992}', "{}", "{}", '{"a":-0.0,"b":1e2,"c":0.10}', '{"a":0,"b":100,"c":0.1}']
    rows = [(i, f"g{g}", dt.datetime(2026, 5, 4) + dt.timedelta(hours=9 * (i // 2)), body) for g in (0, 1) for i, body in enumerate(bodies, 100 * g)]
    found = _check(spark, spark.createDataFrame(rows, "doc_id long, gateway string, received timestamp, body string"))
    assert not [row for row in found if row[0] % 100 in (7, 9)]
