"""Reports and current values, against plain Python on whole tables and small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tagtide import jobs
from tagtide.operators.dimension import load_tag_dimension
from tagtide.plans import ingest, reports
from tagtide.session import new_work_dir, table_path
from tagtide.sources.messages import read_message_table
from tagtide.streaming.latest import start_latest_values_stream

HOUR = dt.timedelta(hours=1)
MESSAGE = "message_id string, data binary, publish_time timestamp, ordering_key string"


def _lowest(value):
    return (value is not None, value or 0)


@pytest.fixture(scope="module")
def facts(spark, sf0001):
    return jobs.ingest_fact_rows_job(spark, sf0001).collect()


def test_hourly_history(spark, sf0001, facts):
    at = defaultdict(dict)
    for r in facts:
        if r.value is not None:
            held = at[r.tag_name]
            held[r.payload_timestamp] = max(r.value, held.get(r.payload_timestamp, r.value))
    want = {}
    for tag, readings in at.items():
        times = sorted(readings)
        for hour in {t.replace(minute=0, second=0, microsecond=0) for t in times}:
            inside = [t for t in times if hour <= t < hour + HOUR]
            # every stretch of the hour in which one value held
            edges = [(max(t, hour), min(after, hour + HOUR), readings[t])
                     for t, after in zip(times, times[1:] + [hour + HOUR]) if after > hour and t < hour + HOUR]
            seconds = sum((b - a).total_seconds() for a, b, _ in edges)
            values = [readings[t] for t in inside]
            want[tag, hour] = (len(inside), min(values), max(values), values[-1],
                               sum((b - a).total_seconds() * float(v) for a, b, v in edges) / seconds)
    got = {(r.tag_name, r.hour): tuple(r)[2:] for r in jobs.tag_hourly_history_job(spark, sf0001).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    for key, row in want.items():
        assert got[key][:4] == row[:4]
        assert got[key][4] == pytest.approx(row[4], rel=1e-9, abs=1e-9)


def test_latest_values_in_any_order_and_after_a_repeated_batch(spark, sf0001, facts):
    want = {}
    for r in facts:
        key = (r.payload_timestamp, _lowest(r.value), _lowest(r.quality))
        if r.tag_name not in want or key > want[r.tag_name][0]:
            want[r.tag_name] = key, (int(r.tag_id), int(r.asset_id), r.alarm, r.value,
                                     None if r.quality is None else int(r.quality), r.payload_timestamp)
    work = new_work_dir(spark, "test-latest")
    rows = read_message_table(spark, table_path(sf0001, "telemetry_messages"))
    rows.repartition(3, "message_id").write.parquet(f"{work}/source")
    entries = spark.read.parquet(table_path(sf0001, "tag_entries"))
    query, table = start_latest_values_stream(spark, f"{work}/source", entries, f"{work}/values", f"{work}/checkpoint",
                                              max_files_per_trigger=1)
    query.awaitTermination()
    expected = {tag: row for tag, (_, row) in want.items()}
    assert {r.tag_name: tuple(r)[1:] for r in table.read(spark).collect()} == expected
    table(rows, 2)  # the last micro-batch once more
    assert {r.tag_name: tuple(r)[1:] for r in table.read(spark).collect()} == expected
    # a new checkpoint on the same table, and only a few messages: every tag keeps its newest value
    rows.limit(5).write.parquet(f"{work}/more")
    query, table = start_latest_values_stream(spark, f"{work}/more", entries, f"{work}/values", f"{work}/new-checkpoint")
    query.awaitTermination()
    assert {r.tag_name: tuple(r)[1:] for r in table.read(spark).collect()} == expected


def test_publish_log_statuses(spark):
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    two = b'{"A":[{"q":1}],"B":[{"q":2}]}'
    # made-up messages and log lines for the test
    messages = spark.createDataFrame(
        [("whole", two, now, "g1"), ("whole", two, now, "g1"), ("few", two, now, "g1"), ("many", two, now, "g1"),
         ("broken", b'{"A":', now, "g1"), ("broken-unlogged", None, now, "g2"), ("unlogged", b"{}", now, "")], MESSAGE)
    log = spark.createDataFrame([("whole", "g0", 2), ("whole", "g0", 2), ("few", "g1", 3), ("many", "g1", 1),
                                 ("broken", "g1", 1), ("gone", "g3", 4)], "message_id string, gateway string, n_readings int")
    got = {r.message_id: tuple(r)[1:] for r in reports.reconcile_publish_log(messages, log).collect()}
    assert got == {"whole": ("g0", 2, 2, 2, "complete"), "few": ("g1", 3, 1, 2, "short"), "many": ("g1", 1, 1, 2, "over"),
                   "broken": ("g1", 1, 1, 0, "invalid"), "broken-unlogged": ("g2", None, 1, 0, "invalid"),
                   "unlogged": ("", None, 1, 0, "unlogged"), "gone": ("g3", 4, 0, None, "lost")}


def test_dead_letter_causes(spark):
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    # deliberately damaged bodies, made up for the test
    bodies = {
        "no data": [None], "not UTF-8": [b'{"A\xff":[]}', b"\xc3"],
        "malformed": [b"", b"null", b"[]", b"5", b'{"A":[{"q":1}]', b"{} {}", b"{},{}", b'{"A"=[]}', b'{"A":[{"q":1},]}',
                      b'{"A":[{"v":NaN}]}', b'{"A":[],"A":[],}'],
        "repeated tag": [b'{"A":[],"A":[]}', b'{"A":5,"A":[{"q":"x"}]}'],
        "not readings": [b'{"A":5}', b'{"A":null}', b'{"A":[null]}', b'{"A":"[{}]"}', b'{"A":[[{"q":1}]]}', b'{"A":[{"q":"x"}],"B":{}}'],
        "bad q": [b'{"A":[{"q":1.5}]}', b'{"A":[{"v":"x"}],"B":[{"q":[1]}]}', b'{"A":[{"q":3000000000}]}'],
        "bad v": [b'{"A":[{"q":1,"v":"x"}]}', b'{"A":[{"v":1e999}]}', b'{"A":[{"v":{}}]}'],
    }
    for cause, texts in bodies.items():
        rows = [(str(i), text, now, "g") for i, text in enumerate(texts)]
        got = reports.dead_letter_causes(spark.createDataFrame([*rows, rows[0], ("fine", b'{"A":[{"q":1}]}', now, "g")], MESSAGE),
                                         spark.createDataFrame([("0", 3), ("0", 3), ("fine", 9)], "message_id string, n_readings int"))
        assert [tuple(r) for r in got.collect()] == [("g", cause, len(texts), len(texts) + 1, 3)]


def test_dead_letter_causes_add_up(spark, dirty_dir):
    rows = spark.read.parquet(table_path(dirty_dir, "telemetry_messages")).select("message_id", "ordering_key").collect()
    invalid = {r.message_id for r in jobs.validate_payloads_job(spark, dirty_dir).collect() if not r.is_valid}
    announced = {r.message_id: r.n_readings for r in spark.read.parquet(table_path(dirty_dir, "publish_log")).collect()}
    gateways = {r.message_id: r.ordering_key for r in rows if r.message_id in invalid}
    want = defaultdict(lambda: [0, 0, 0])
    for message, gateway in gateways.items():
        want[gateway][0] += 1
        want[gateway][2] += announced.get(message, 0)
    for r in rows:
        if r.message_id in invalid:
            want[r.ordering_key][1] += 1
    got = defaultdict(lambda: [0, 0, 0])
    for r in jobs.dead_letter_causes_job(spark, dirty_dir).collect():
        got[r.gateway] = [a + b for a, b in zip(got[r.gateway], (r.n_messages, r.n_rows, r.lost_readings))]
    assert got == want


def test_publish_log_covers_both_tables(spark, sf0001):
    got = jobs.reconcile_publish_log_job(spark, sf0001).collect()
    messages = [r.message_id for r in spark.read.parquet(table_path(sf0001, "telemetry_messages")).collect()]
    logged = {r.message_id for r in spark.read.parquet(table_path(sf0001, "publish_log")).collect()}
    assert Counter(r.message_id for r in got) == Counter(set(messages) | logged)
    assert sum(r.copies for r in got) == len(messages)
    readings = Counter(r.message_id for r in jobs.explode_readings_job(spark, sf0001).collect())
    assert all(r.received == readings[r.message_id] / r.copies for r in got if r.copies)


def test_missed_tags(spark):
    early, late = (dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc) for day in (4, 5))
    ids = '{"tid":7,"aid":8}'
    # made-up tags and messages for the test
    dimension = load_tag_dimension(spark.createDataFrame(
        [("Pump", ids), ("FAN", ids), ("Fan", ids), ("noid", "{}")], "tag_name string, entry string"))
    messages = spark.createDataFrame(
        [("1", b'{"pump ":[{"q":1},{"q":2}],"Pump":[{"q":1}]}', late, "g1"), ("2", b'{"pump ":[{"q":1}]}', early, ""),
         ("3", b'{"fan":[{"q":1}],"noid":[{"q":1}]}', early, "g2")], MESSAGE)
    got = {r.tag_name: tuple(r)[1:] for r in reports.missed_tag_worklist(messages, dimension).collect()}
    one = (1, 1, early.replace(tzinfo=None), early.replace(tzinfo=None))
    assert got == {"pump ": (3, 1, early.replace(tzinfo=None), late.replace(tzinfo=None), False, "Pump"),
                   "fan": (*one, False, None), "noid": (*one, True, None)}


def test_missed_tags_add_up(spark, sf0001):
    errors = jobs.ingest_lookup_error_rows_job(spark, sf0001).where("reason = 'Not Found in cache'")
    want = Counter(r.tag_name for r in errors.collect())
    got = jobs.missed_tag_worklist_job(spark, sf0001).collect()
    assert {r.tag_name: r.n_readings for r in got} == want
    assert any(r.likely_tag for r in got) and any(r.has_entry for r in got)


def test_tables_by_name_take_a_repeated_run_once(spark, sf0001):
    root = new_work_dir(spark, "test-named")
    database = root.rsplit("/", 1)[1].replace("-", "_")
    inputs = [spark.read.parquet(table_path(sf0001, name)) for name in ("telemetry_messages", "tag_entries", "schema_docs")]
    for run_id in ("a", "b", "b"):
        run = ingest.run_ingest(spark, *inputs, root, run_id=run_id)
        run.targets.name_in(spark, database)
        count = spark.table(f"`{database}`.fact_main").count()
        assert count == run.targets.read(spark, ingest.FACT_TABLE).count()
    assert spark.table(f"`{database}`.invalid_schema").columns == ["payload", "timestamp", "reason"]
    once = jobs.ingest_fact_rows_job(spark, sf0001).count()
    assert count == 2 * once


def test_broker_records_hold_the_published_envelopes(spark, sf0001):
    records = jobs.publish_readings_to_broker_job(spark, sf0001)
    assert records.columns == ["envelope_id", "value", "headers"]
    got = {r.envelope_id: (bytes(r.value).decode(), [(h.key, bytes(h.value)) for h in r.headers]) for r in records.collect()}
    published = jobs.publish_readings_job(spark, sf0001).collect()
    assert got == {r.envelope_id: (r.payload, [("key1", b"v1")]) for r in published}
