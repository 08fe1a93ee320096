"""Decoding, time parsing and body text compared with plain Python on whole tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from relaxed_json import Number, Obj, body_is_valid, parse
from tagtide import jobs
from tagtide.session import table_path
from tagtide.sources.messages import read_message_table

UTC = dt.timezone.utc


def _texts(spark, folder):
    rows = read_message_table(spark, table_path(folder, "telemetry_messages")).select("message_id", "data").collect()
    out = []
    for r in rows:
        try:
            text = None if r.data is None else bytes(r.data).decode("utf-8")
        except UnicodeDecodeError:
            text = None
        out.append((r.message_id, text, r.data))
    return out


def _compact(value):
    if isinstance(value, Number):
        return value.text
    if isinstance(value, Obj):
        return "{" + ",".join(f'"{k}":{_compact(v)}' for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    if value is True or value is False:
        return "true" if value else "false"
    return None if value is None else value


def _number(value):
    return None if value is None else float(value.text if isinstance(value, Number) else value)


def test_decoded_envelopes(spark, dirty_dir):
    expected = Counter()
    for message_id, text, _ in _texts(spark, dirty_dir):
        if not body_is_valid(text):
            continue
        envelope = []
        for tag, readings in parse(text):
            items = []
            for reading in readings:
                fields = dict(reading)
                q = _number(fields.get("q"))
                items.append((None if q is None else int(q), _number(fields.get("v")),
                              _compact(fields.get("ts")) if not isinstance(fields.get("ts"), str) else fields["ts"]))
            envelope.append((tag, tuple(items)))
        expected[(message_id, tuple(sorted(envelope)))] += 1
    got = Counter()
    for r in jobs.decode_envelopes_job(spark, dirty_dir).collect():
        envelope = tuple(sorted((tag, tuple(tuple(x) for x in items)) for tag, items in r.envelope.items()))
        got[(r.message_id, envelope)] += 1
    assert got == expected


_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?)?$")


def _parse_time(text):
    m = _TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "").ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone[0] in "+-":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value.replace(tzinfo=None)


def test_reading_times(spark, dirty_dir):
    got = {r.ts_text: (r.is_valid, r.payload_timestamp) for r in jobs.check_timestamps_job(spark, dirty_dir).collect()}
    expected = {}
    for _, text, _ in _texts(spark, dirty_dir):
        if body_is_valid(text):
            for _, readings in parse(text):
                for reading in readings:
                    ts = dict(reading).get("ts")
                    if ts is not None:
                        ts = ts if isinstance(ts, str) else _compact(ts)
                        parsed = _parse_time(ts)
                        expected[ts] = (parsed is not None, parsed)
    assert got == expected


def test_body_text(spark, dirty_dir):
    expected = Counter((m, None if data is None else bytes(data).decode("utf-8", "replace"))
                       for m, _, data in _texts(spark, dirty_dir))
    got = Counter((r.message_id, r.payload) for r in jobs.read_messages_job(spark, dirty_dir).collect())
    assert got == expected
