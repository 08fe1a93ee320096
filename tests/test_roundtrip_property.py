"""Packing then decoding returns the readings, for generated readings."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagtide.plans.publish import roundtrip_readings

UTC = dt.timezone.utc

# tag names with quotes, backslashes, blanks, control and non-ASCII characters
tags = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=12)
values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
qualities = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1, 1, 2), max_value=dt.datetime(9999, 12, 30)))
readings = st.lists(st.tuples(st.integers(min_value=0, max_value=5), tags, qualities, values, times),
                    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings)
def test_pack_then_decode_is_identity(spark, rows):
    table = [(i, env, tag, q, v, None if ts is None else ts.replace(tzinfo=UTC))
             for i, (env, tag, q, v, ts) in enumerate(rows)]
    frame = spark.createDataFrame(
        table, "reading_id long, envelope_id long, tag_name string, q int, v double, ts timestamp")
    got = Counter(tuple(r) for r in roundtrip_readings(frame).collect())

    def expected(env, tag, q, v, ts):
        if v is not None and not math.isfinite(v):
            v = None
        if ts is not None:
            ts = ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        return (env, tag, q, v, ts)

    assert got == Counter(expected(*r) for r in rows)
