"""Tag histories, gaps, value distributions, misspelt tags and redeliveries, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtide import jobs
from tagtide.operators.asof import HistoryConflictError, load_tag_history, with_asset_at
from tagtide.operators.dimension import load_tag_dimension
from tagtide.plans.distribution import DailySummaries
from tagtide.plans.reports import suggest_misspelt_tags
from tagtide.session import new_work_dir, table_path
from tagtide.sources.messages import read_message_table
from tagtide.streaming.redelivery import start_redelivery_stream

DAY = dt.datetime(2026, 5, 4)
VERSION = "tag_name string, start timestamp, asset_id long"


@pytest.fixture(scope="module")
def facts(spark, sf0001):
    return jobs.ingest_fact_rows_job(spark, sf0001).collect()


def test_asset_at_reading_time(spark):
    # made-up histories of 0 to 40 versions, and readings at, before and after their starts
    draw = random.Random(1)
    versions = {f"t{n}": sorted(draw.sample(range(100), n)) for n in (*range(10), 40)}
    rows = [(tag, DAY + dt.timedelta(hours=h), h * 10) for tag, hours in versions.items() for h in hours]
    draw.shuffle(rows)
    readings = [(tag, DAY + dt.timedelta(minutes=30 * m)) for tag in (*versions, "unknown") for m in range(-2, 202)] * 2 + [("t3", None), (None, DAY)]
    history = load_tag_history(spark.createDataFrame(rows + rows[:5], VERSION))
    got = with_asset_at(spark.createDataFrame(readings, "tag_name string, at timestamp"), history, "at")
    want = Counter()
    for tag, at in readings:
        hours = versions.get(tag, []) if at else []
        n = bisect_right(hours, (at - DAY) / dt.timedelta(hours=1)) if at else 0
        want[tag, at, hours[n - 1] * 10 if n else None] += 1
    assert Counter(map(tuple, got.collect())) == want
    history.release()


def test_conflicting_and_empty_histories(spark):
    with pytest.raises(HistoryConflictError, match="'a'"):
        load_tag_history(spark.createDataFrame([("a", DAY, 1), ("a", DAY, None)], VERSION))
    nothing = load_tag_history(spark.createDataFrame([], VERSION))
    assert with_asset_at(spark.createDataFrame([("a", DAY)], "tag_name string, at timestamp"), nothing, "at").first().asset_id is None


def test_reporting_gaps(spark, sf0001, facts):
    times = defaultdict(set)
    for r in facts:
        times[r.tag_name].add(r.payload_timestamp)
    want = {}
    for r in jobs.decode_tag_dimension_job(spark, sf0001).where("tag_id is not null and asset_id is not null").collect():
        at = sorted(times[r.tag_name])
        gap = max(zip(at, at[1:]), key=lambda pair: (pair[1] - pair[0], -pair[0].timestamp()), default=(None, None))
        want[r.tag_name] = (r.asset_id, len(at), at[0] if at else None, at[-1] if at else None, *gap)
    assert {r.tag_name: tuple(r)[1:] for r in jobs.tag_reporting_gaps_job(spark, sf0001).collect()} == want


def _check_ranks(got, values, shares):
    assert {r.tag_name: r.n_values for r in got} == {tag: len(found) for tag, found in values.items()}
    for r in got:
        found = sorted(values[r.tag_name])
        for name, share in shares.items():
            assert r[name] in found
            assert bisect_left(found, r[name]) / len(found) <= share + 0.01 and bisect_right(found, r[name]) / len(found) >= share - 0.01


def test_value_distribution(spark, sf0001, facts):
    values, (first, last) = defaultdict(list), jobs.DISTRIBUTION_DAYS
    for r in facts:
        if r.value is not None and first <= r.payload_timestamp.date() <= last:
            values[r.tag_name].append(float(r.value))
    _check_ranks(jobs.tag_value_distribution_job(spark, sf0001).collect(), values, {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def test_later_facts_join_stored_summaries(spark):
    # a made-up tag with many values a day, added in three runs
    rows = spark.range(90_000).select(F.lit("busy").alias("tag_name"), F.timestamp_seconds(1_777_852_800 + F.col("id") % 3 * 86_400).alias("payload_timestamp"),
                                      F.pmod(F.xxhash64("id"), F.lit(1_000_003)).cast("decimal(38,9)").alias("value"))
    summaries = DailySummaries(new_work_dir(spark, "test-summaries"))
    for run in (0, 1, 2, 1):
        summaries.add(rows.where(F.col("value") % 3 == run), f"run-{run}")
    summaries.add(rows.limit(0), "none")
    shares = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    found = {"busy": [float(r.value) for r in rows.where("payload_timestamp < timestamp'2026-05-06 00:00:00'").collect()]}
    got = summaries.between(spark, dt.date(2026, 5, 4), dt.date(2026, 5, 5), shares)
    _check_ranks(got.collect(), found, shares)
    stored, folders = summaries._read(spark, lambda day: True)
    assert stored.count() == len(folders) == 3 and stored.agg(F.max(F.length("sketch"))).first()[0] < 40_000


def _one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] + a[differ[1]] == b[differ[1]] + b[differ[0]]


def _check_suggestions(got, missed, tags):
    want = set()
    for name, n in missed.items():
        for tag in tags:
            a, b = (text.strip(" \t\r\n").lower() for text in (name, tag))
            if a == b or _one_edit_apart(a, b):
                want.add((name, tag, int(a != b), n))
    assert set(map(tuple, got)) == want and len(got) == len(want)
    return want


def test_misspelt_tags(spark, dirty_dir):
    missed = {r.tag_name: r.n_readings for r in jobs.missed_tag_worklist_job(spark, dirty_dir).collect()}
    tags = [r.tag_name for r in jobs.decode_tag_dimension_job(spark, dirty_dir).where("tag_id is not null and asset_id is not null").collect()]
    assert _check_suggestions(jobs.suggest_misspelt_tags_job(spark, dirty_dir).collect(), missed, tags)


def test_misspelt_tags_of_few_letters(spark):
    # made-up names: all texts of up to three letters against a few tags
    letters = ["", "a", "b", "\U0001f600"]
    names = sorted({x + y + z for x in letters for y in letters for z in letters})
    tags = ["a", "ab", "aB ", "b\U0001f600a", "aab", "abab"]
    dimension = load_tag_dimension(spark.createDataFrame([(tag, '{"tid":1,"aid":1}') for tag in tags], "tag_name string, entry string"))
    body = "{" + ",".join(f'"{name}":[{{"q":1}}]' for name in names) + "}"
    messages = spark.createDataFrame([("1", body.encode(), DAY, "g")], "message_id string, data binary, publish_time timestamp, ordering_key string")
    _check_suggestions(suggest_misspelt_tags(messages, dimension).collect(), {name: 1 for name in names if name not in tags}, tags)


def test_redeliveries(spark, sf0001):
    work = new_work_dir(spark, "test-redelivery")
    messages = read_message_table(spark, table_path(sf0001, "telemetry_messages"))
    # copies arrive in different micro-batches
    messages.repartition(3).write.parquet(f"{work}/source")
    times, keys = Counter(), {}
    for r in messages.select("message_id", "ordering_key", "publish_time").collect():
        times[r.message_id] += 1
        keys[r.message_id] = r.ordering_key, r.publish_time.replace(minute=0, second=0, microsecond=0)
    groups = defaultdict(list)
    for message, n in times.items():
        groups[keys[message]].append(n)
    want = {key: (len(ns), sum(n > 1 for n in ns), sum(ns) - len(ns), max(ns)) for key, ns in groups.items()}
    query, report = start_redelivery_stream(spark, f"{work}/source", f"{work}/report", f"{work}/checkpoint", max_files_per_trigger=1)
    query.awaitTermination()
    report(messages, 1)  # an old micro-batch again
    assert {(r.gateway, r.hour): tuple(r)[2:] for r in report.read(spark).collect()} == want
    assert sum(row[0] + row[2] for row in want.values()) == messages.count()
