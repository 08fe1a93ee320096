"""Reading-time parsing and the wire format."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagtide.functions.timestamps import format_wire_time, parse_reading_time
from tagtide.session import table_path

UTC = dt.timezone.utc

# Made-up reading-time texts for the test, with the instant each denotes (None: invalid).
TIME_CASES = [
    ("2022-02-10T00:31:13.123Z", dt.datetime(2022, 2, 10, 0, 31, 13, 123000)),
    ("2022-02-10T00:31:13.123+05:30", dt.datetime(2022, 2, 9, 19, 1, 13, 123000)),
    ("2026-05-04T10:00:00.123+05:30", dt.datetime(2026, 5, 4, 4, 30, 0, 123000)),
    ("2026-05-04T10:00:00-00:00", dt.datetime(2026, 5, 4, 10, 0)),
    ("2022-02-10", dt.datetime(2022, 2, 10)),
    ("2023-07-14 08:41:57.309 UTC", dt.datetime(2023, 7, 14, 8, 41, 57, 309000)),
    ("2026-05-04 10:00:00.123", dt.datetime(2026, 5, 4, 10, 0, 0, 123000)),
    ("2026-05-04T10:00:00.123456Z", dt.datetime(2026, 5, 4, 10, 0, 0, 123456)),
    ("2024-02-29T23:59:59Z", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2022", None), ("2022-W06-4", None), ("2022-041", None), ("T10:00", None),
    ("2022-02-30T00:00:00Z", None), ("2023-02-29", None), ("not-a-time", None), ("", None),
    ("05/06/2026 10:00", None), ("1715000000000", None), ("2026-05-04T24:00:00Z", None),
    ("2026-05-04T10:00:60Z", None), ("2026-05-04T10:00:00.1234567Z", None),
    (" 2026-05-04T10:00:00Z", None), ("2026-05-04T10:00:00Z ", None), ("2026-05-04Z", None),
    ("2026-05-04T10:00Z", None), ("2026-05-04  10:00:00", None), (None, None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIME_CASES)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_reading_time(F.col("t")).alias("p")).collect()}
    wrong = {TIME_CASES[i][0]: got[i] for i in got if got[i] != TIME_CASES[i][1]}
    assert not wrong


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2026-05-04T10:00:00+02:00",), ("2026-05-04",)], "t string")
    expr = F.date_format(parse_reading_time(F.col("t")), "yyyy-MM-dd HH:mm")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [r[0] for r in df.select(F.unix_seconds(parse_reading_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = [r[0] for r in df.select(F.unix_seconds(parse_reading_time(F.col("t")))).collect()]
    assert shifted == utc
    assert [r[0] for r in df.select(expr).collect()] == ["2026-05-04 08:00", "2026-05-04 00:00"]


def test_wire_format_truncates_and_ignores_session_zone(spark):
    rows = [(dt.datetime(2026, 5, 4, 0, 0, 0, 123999, tzinfo=UTC),), (dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r[0] for r in df.select(format_wire_time(F.col("ts"))).collect()]
        relabelled = [r[0] for r in df.select(format_wire_time(F.col("ts"), 330)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-05-04T00:00:00.123Z", "1969-12-31T23:59:59.999Z", None]
    assert relabelled == ["2026-05-04T05:30:00.123Z", "1970-01-01T05:29:59.999Z", None]


def test_wire_text_reads_back_as_truncated_time(spark, sf001):
    readings = spark.read.parquet(table_path(sf001, "device_readings"))
    text = format_wire_time(F.col("ts"))
    back = readings.select(
        F.col("ts"), parse_reading_time(text).alias("back"),
        parse_reading_time(format_wire_time(F.col("ts"), 330)).alias("relabelled"))
    truncated = F.timestamp_micros(F.floor(F.unix_micros("ts") / 1000) * 1000)
    bad = back.filter(F.col("ts").isNotNull() & (
        ~(F.col("back") == truncated)
        | ~(F.col("relabelled") == truncated + F.expr("INTERVAL 330 MINUTES"))))
    assert bad.count() == 0
    assert back.filter(F.col("ts").isNull() & F.col("back").isNotNull()).count() == 0


def test_far_dates_and_trailing_breaks(spark):
    texts = spark.createDataFrame([("2026-05-04T10:00:00+05:30\n",), ("2026-05-04\n",)], "t string")
    assert texts.select(parse_reading_time(F.col("t")).alias("t")).where("t is not null").count() == 0
    times = ["9999-12-31 23:59:59.999999", "1500-03-01 23:59:59.999999", "2400-01-01 23:59:59.999999"]
    frame = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp(F.concat("t", F.lit("Z"))).alias("t"))
    assert [r[0] for r in frame.select(format_wire_time(F.col("t"))).collect()] == [
        t.replace(" ", "T")[:-3] + "Z" for t in times]


def test_each_invalid_byte_is_replaced(spark):
    from tagtide.sources.messages import body_text
    # byte strings made up for the test
    cases = {b"a\xe2\x82b": "a��b", "é€😀".encode() + b"\xff": "é€😀�", b"\xf0\x9f\x98": "�" * 3,
             b"\xc3\xa9\xa9": "é�", b"ok": "ok"}
    frame = spark.createDataFrame([(k,) for k in cases], "data binary")
    assert [r[0] for r in frame.select(body_text(F.col("data"))).collect()] == list(cases.values())
