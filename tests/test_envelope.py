"""Message bodies: validation, decoding and unnesting."""

from __future__ import annotations

import pytest


from relaxed_json import body_is_valid as brute_force_is_valid
from tagtide.operators.envelope import decode_envelopes, explode_readings, validate_payloads
from tagtide.sources.messages import read_message_table
from tagtide.session import table_path

# Made-up (body, valid) pairs for the test, covering each rule of the body check.
BODY_CASES = [
    ('{"ABC":[{"q":192,"v":542,"ts":"2023-07-14T08:41:57.309Z"}]}', True),
    ("{}", True), ('{"ABC":[]}', True), ('{"ABC":[{}]}', True), ('{"ABC":[{"q":1,"x":9}]}', True),
    ('{"ABC":[{"q":"192","v":"1.5"}]}', True), ('{"ABC":[{"q":192.0}]}', True),
    ('{"ABC":[{"ts":123}]}', True), ('{"ABC":[{"q":1,"q":2}]}', True),
    ("{'ABC':[{'q':1}]}", True), ("{ABC:[{q:1}]}", True), ('{"ABC":[/*c*/{"q":1}]}', True),
    ('  {"ABC":[]}\n ', True), ('{"ABC":[{"q":1}]}\n// note', True),
    ('{"ABC":[{"ts":{"a":1}}]}', True), ('{"ABC":[{"q":2147483647,"v":-0.0}]}', True),
    ('{"ABC":[{"q":null,"v":null,"ts":null}]}', True), ('{"ABC":[{"v":1e-9,"ts":1715000000000}]}', True),
    ("", False), ("null", False), ("hello", False), ("42", False), ("true", False), ('"text"', False),
    ('[{"ABC":[{"q":1}]}]', False), ('{"ABC":[{"q":1}', False), ('{"ABC":[{"q":1}]} x', False),
    ('{"ABC":[]}{"DEF":[]}', False), ('{"ABC":[]},{"DEF":[]}', False), ('{"ABC":[]}]', False),
    ('{"ABC":[]},{"DEF":[]}]', False), ('{"ABC":null}', False), ('{"ABC":{"q":1}}', False),
    ('{"ABC":[1]}', False), ('{"ABC":[{"q":1}],"DEF":5}', False),
    ('{"ABC":[{"q":1}],"ABC":[{"q":2}]}', False), ('{"A\\u0042C":[],"ABC":[]}', False),
    ('{"ABC":[{"q":1.5}]}', False), ('{"ABC":[{"q":3000000000}]}', False), ('{"ABC":[{"q":-2147483649}]}', False),
    ('{"ABC":[{"q":"x"}]}', False), ('{"ABC":[{"q":true}]}', False), ('{"ABC":[{"q":[1]}]}', False),
    ('{"ABC":[{"v":NaN}]}', False), ('{"ABC":[{"v":"NaN"}]}', False), ('{"ABC":[{"v":1e400}]}', False),
    ('{"ABC":[{"v":Infinity}]}', False), ('{"ABC":[{"v":"Infinity"}]}', False), ('{"ABC":[{"v":true}]}', False),
    ('{"ABC":[null]}', False), ('{"ABC":[{"q":1},]}', False), ("[]", False), ('[["ABC",[{"q":1}]]]', False),
    ('{"ABC"=[{"q"=1}]}', False), ('{"ABC":[{"ts":abc}]}', False), ('{"ABC":[]} /* open', False),
    # trailing text that ends like a wrapped body, and number forms of Java
    ('{"A":[{"q":1}]},{"~end-of-body~":[]}] junk {"B":', False), ('{"ABC":[{"q":"192d"}]}', False),
    ('{"ABC":[{"v":"21.5F"}]}', False), ('{"ABC":[{"v":"0x1p3"}]}', False),
    # whole numbers at the length where their shape no longer tells that they fit
    ('{"ABC":[{"q":999999999},{"q":-999999999},{"q":"2000000000"},{"q":"0000000000007"}]}', True),
    ('{"ABC":[{"q":9999999999}]}', False), ('{"ABC":[{"q":"-"}]}', False), ('{"ABC":[{"v":"1.5.2"}]}', False),
    (None, False),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(str(i), None if body is None else body.encode("utf-8")) for i, (body, _) in enumerate(BODY_CASES)]
    return spark.createDataFrame(rows, "message_id string, data binary")


def test_body_rule_on_edge_cases(cases):
    got = {r.message_id: r.is_valid for r in validate_payloads(cases).collect()}
    expected = {str(i): ok for i, (_, ok) in enumerate(BODY_CASES)}
    wrong = {BODY_CASES[int(k)][0]: got[k] for k in expected if got[k] != expected[k]}
    assert not wrong


def test_brute_force_checker_agrees_with_cases():
    wrong = [b for b, ok in BODY_CASES if brute_force_is_valid(b) != ok]
    assert not wrong


def test_invalid_utf8_fails(spark):
    # made-up bodies for the test: a stray continuation byte, and a valid one
    rows = [("bad", b'\xff{"ABC":[]}'), ("bad2", b'{"A\xffC":[]}'), ("good", '{"Ä":[]}'.encode())]
    df = spark.createDataFrame(rows, "message_id string, data binary")
    got = {r.message_id: r.is_valid for r in validate_payloads(df).collect()}
    assert got == {"bad": False, "bad2": False, "good": True}


def test_validation_matches_brute_force_on_message_table(spark, dirty_dir):
    messages = read_message_table(spark, table_path(dirty_dir, "telemetry_messages"))
    got = {(r.message_id, r.is_valid) for r in validate_payloads(messages).collect()}
    expected = set()
    for r in messages.select("message_id", "data").collect():
        try:
            text = None if r.data is None else bytes(r.data).decode("utf-8")
        except UnicodeDecodeError:
            text = None
        expected.add((r.message_id, brute_force_is_valid(text)))
    assert got == expected


def test_decode_types_and_order(spark):
    rows = [("m1", b'{"B":[{"q":"7","v":"2.5","ts":5},{"ts":"x","q":192.0}],"A":[{"u":1}]}'),
            ("m2", b'{"B":[{"q":1.5}]}')]
    df = spark.createDataFrame(rows, "message_id string, data binary")
    out = decode_envelopes(df).collect()
    assert [r.message_id for r in out] == ["m1"]
    env = out[0].envelope
    assert sorted(env) == ["A", "B"]
    assert [tuple(x) for x in env["B"]] == [(7, 2.5, "5"), (192, None, "x")]
    assert [tuple(x) for x in env["A"]] == [(None, None, None)]


def test_explode_keeps_repeats_and_positions(spark):
    body = b'{"T":[{"q":1},{"q":1}],"U":[]}'
    df = spark.createDataFrame([("m", body), ("m", body), ("e", b"{}")], "message_id string, data binary")
    out = sorted(tuple(r) for r in explode_readings(df).collect())
    assert out == [("m", "T", 0, 1, None, None)] * 2 + [("m", "T", 1, 1, None, None)] * 2


def test_explode_counts_on_message_table(spark, dirty_dir):
    from relaxed_json import Obj, parse
    messages = read_message_table(spark, table_path(dirty_dir, "telemetry_messages"))
    n = explode_readings(messages).count()
    expected = 0
    for r in messages.select("data").collect():
        try:
            text = None if r.data is None else bytes(r.data).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if brute_force_is_valid(text):
            env = parse(text)
            assert isinstance(env, Obj)
            expected += sum(len(v) for _, v in env)
    assert n == expected


def test_body_parsed_once_in_plan(spark, sf001):
    from tagtide.plans.ingest import message_records
    messages = read_message_table(spark, table_path(sf001, "telemetry_messages"))
    plan = message_records(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
