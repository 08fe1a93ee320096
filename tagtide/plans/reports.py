"""Reports over ingested messages: what publishers sent, how tags developed, which tags are missing.

All of them work on the decoded messages directly, so they need no output
table.  Every aggregation over readings has a map-side partial step: one tag or
gateway that sends a large share of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions import envelope as env
from tagtide.operators.dimension import TagDimension
from tagtide.operators.enrich import REASON_NOT_FOUND
from tagtide.operators.envelope import judge
from tagtide.plans.ingest import fact_readings, route_messages
from tagtide.sources.messages import body_is_utf8

HOUR_MICROS = 3_600_000_000


def reconcile_publish_log(messages: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Per message id in either table: what was announced, what arrived, and a status.

    ``status`` is the first that applies: ``lost`` (logged, never arrived),
    ``invalid`` (the body is no valid envelope), ``unlogged``, ``short`` or
    ``over`` (fewer or more readings than announced), ``complete``.  Rows of one
    id within a table are copies; they show in ``copies`` only.
    """
    sizes = F.transform(F.map_values(env.raw_envelope(F.col("_parsed"))), F.size)
    readings = F.aggregate(sizes, F.lit(0), lambda total, n: total + n)
    arrived = judge(messages, ("ordering_key",)).select(
        "message_id", "ordering_key", F.col("_valid").alias("valid"),
        F.when(F.col("_valid"), readings).otherwise(0).alias("received"))
    arrived = arrived.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ordering_key").alias("ordering_key"),
        F.min("valid").alias("valid"), F.max("received").alias("received"))
    logged = publish_log.groupBy("message_id").agg(
        F.min("gateway").alias("gateway"), F.min("n_readings").cast("int").alias("announced"), F.lit(True).alias("logged"))
    status = (F.when(F.col("copies").isNull(), "lost").when(~F.col("valid"), "invalid")
              .when(F.col("logged").isNull(), "unlogged")
              .when(F.col("received") < F.col("announced"), "short")
              .when(F.col("received") > F.col("announced"), "over").otherwise("complete"))
    return logged.join(arrived, "message_id", "full").select(
        "message_id", F.when(F.col("logged"), F.col("gateway")).otherwise(F.col("ordering_key")).alias("gateway"),
        "announced", F.coalesce("copies", F.lit(0)).alias("copies"), "received", status.alias("status"))


def dead_letter_causes(messages: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Why each gateway's messages were rejected, and how many readings that cost.

    One row per gateway (ordering key, '' when none) and cause, the first that applies:
    ``no data``, ``not UTF-8``, ``malformed`` (not exactly one JSON object), ``repeated tag``,
    ``not readings`` (a tag without an array of objects), ``bad q``, ``bad v``.  ``n_rows``
    counts rows, redeliveries included, and ``n_messages`` distinct ids; ``lost_readings`` is
    what the publishers' log announced for these, each counted once.

    Only rejected bodies are parsed a second time, to tell their causes apart.
    """
    judged = judge(messages, ("data", "ordering_key"))
    # A generator, as a filter on the flag would be pushed below the first parse and repeat it.
    rejected = F.when(~F.col("_valid"), F.array(F.struct("payload", "_parsed")))
    letters = judged.select("message_id", F.coalesce("ordering_key", F.lit("")).alias("gateway"), "data", F.inline(rejected))
    letters = letters.withColumn("_loose", env.parse_body(F.col("payload"), env.LOOSE_TYPE))
    cause = (F.when(F.col("data").isNull(), "no data").when(~body_is_utf8(F.col("data")), "not UTF-8")
             .otherwise(env.rejection_cause(F.col("_parsed"), F.col("_loose"))))
    by_message = letters.groupBy("message_id", "gateway", cause.alias("cause")).agg(F.count(F.lit(1)).alias("n"))
    logged = publish_log.groupBy("message_id").agg(F.min("n_readings").alias("announced"))
    return by_message.join(logged, "message_id", "left").groupBy("gateway", "cause").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("n").alias("n_rows"),
        F.coalesce(F.sum("announced"), F.lit(0)).alias("lost_readings"))


def tag_hourly_history(messages: DataFrame, dimension: TagDimension) -> DataFrame:
    """Per known tag and UTC hour with a reading: range, last value and time-weighted mean.

    A value holds until the tag's next reading, so the value in force when an
    hour starts counts for its first part; the hour of a tag's first reading
    is weighed from that reading on.  Readings without a value are ignored, and
    of several at one instant the largest value counts.

    Within an hour the readings are ordered in a window of that tag and hour;
    only one row per tag and hour is ordered along the tag's whole history, so a
    tag with very many readings doesn't end in one task.
    """
    facts = fact_readings(messages, dimension, "tag_name", "payload_timestamp", "value").where("value is not null")
    at = F.unix_micros("payload_timestamp")
    instants = facts.select("tag_name", (at - F.pmod(at, F.lit(HOUR_MICROS))).alias("start"), at.alias("at"), "value")
    instants = instants.groupBy("tag_name", "start", "at").agg(F.max("value").alias("value"))

    end = F.col("start") + HOUR_MICROS
    following = F.lead("at").over(Window.partitionBy("tag_name", "start").orderBy("at"))
    held = instants.withColumn("held", F.coalesce(following, end) - F.col("at"))
    hours = held.groupBy("tag_name", "start").agg(
        F.count(F.lit(1)).alias("n_instants"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max_by("value", "at").alias("last_value"), F.min("at").alias("first_at"),
        F.sum(F.col("value").cast("double") * F.col("held")).alias("weighted"))

    before = F.lag("last_value").over(Window.partitionBy("tag_name").orderBy("start"))
    lead_in = F.col("first_at") - F.col("start")
    mean = (F.when(F.col("before").isNull(), F.col("weighted") / (HOUR_MICROS - lead_in))
            .otherwise((F.col("weighted") + F.col("before").cast("double") * lead_in) / HOUR_MICROS))
    return hours.withColumn("before", before).select(
        "tag_name", F.timestamp_micros("start").alias("hour"), "n_instants", "min_value", "max_value", "last_value",
        mean.alias("mean_value"))


def _plain_name(name):
    """A tag name without white space at its ends, in lower case."""
    return F.lower(F.btrim(name, F.lit(" \t\r\n")))


def missed_tag_worklist(messages: DataFrame, dimension: TagDimension) -> DataFrame:
    """Per tag name that readings miss on: how many, from where and when, and the tag probably meant.

    ``has_entry`` tells names whose entry lacks an id from unknown ones.
    ``likely_tag`` is the only usable tag of the same name but for case and white
    space at its ends; null when there is none, or more than one.
    """
    carry = ("ordering_key", "publish_time")
    missed = route_messages(messages, dimension, carry).where(F.col("reason") == REASON_NOT_FOUND)
    # Gateway by gateway first: distinct gateways are then counted without keeping a set of them.
    by_gateway = missed.groupBy("tag_name", "ordering_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("publish_time").alias("first"), F.max("publish_time").alias("last"))
    names = by_gateway.groupBy("tag_name").agg(
        F.sum("n").alias("n_readings"), F.count(F.when(F.col("ordering_key") != "", 1)).alias("n_gateways"),
        F.min("first").alias("first_published"), F.max("last").alias("last_published"))

    known = dimension.for_join("tag_name", F.lit(True).alias("has_entry"))
    usable = dimension.frame.where("tag_id is not null and asset_id is not null")
    likely = usable.groupBy(_plain_name(F.col("tag_name")).alias("plain")).agg(
        F.count(F.lit(1)).alias("n"), F.min("tag_name").alias("likely_tag")).where("n = 1").drop("n")
    return names.join(known, "tag_name", "left").withColumn("plain", _plain_name(F.col("tag_name"))).join(
        likely, "plain", "left").select(
        "tag_name", "n_readings", "n_gateways", "first_published", "last_published",
        F.coalesce("has_entry", F.lit(False)).alias("has_entry"), "likely_tag")


def _spellings(name):
    """Hashes of a name and of the name without each of its characters: names one edit apart have one in common."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.char_length(name)), lambda i: F.xxhash64(F.when(i == 0, name).otherwise(
        F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, F.char_length(name)))))))


def suggest_misspelt_tags(messages: DataFrame, dimension: TagDimension) -> DataFrame:
    """``tag_name, candidate, edits, n_readings``: registered tags that a missed name may be a typing error of.

    Names are compared without white space at their ends and in lower case.  Up to one edit is
    allowed: a character inserted, deleted or replaced, or two neighbours swapped.  Names meet on
    a shared spelling (see ``_spellings``), so no name is compared with all tags.
    """
    missed = missed_tag_worklist(messages, dimension).select("tag_name", "n_readings", _plain_name(F.col("tag_name")).alias("a"))
    usable = dimension.frame.where("tag_id is not null and asset_id is not null").select(
        F.col("tag_name").alias("candidate"), _plain_name(F.col("tag_name")).alias("b"))
    pairs = missed.withColumn("spelling", F.explode(_spellings(F.col("a")))).join(
        usable.withColumn("spelling", F.explode(_spellings(F.col("b")))), "spelling").drop("spelling").dropDuplicates(["tag_name", "candidate"])

    a, b = F.col("a"), F.col("b")
    swapped = F.exists(F.sequence(F.lit(1), F.char_length(a)), lambda i: F.concat(
        a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.char_length(a))) == b)
    edits = F.when(a == b, 0).when(F.levenshtein(a, b, 1) == 1, 1).when((F.char_length(a) == F.char_length(b)) & swapped, 1)
    return pairs.select("tag_name", "candidate", edits.alias("edits"), "n_readings").where("edits is not null")


DAY_MICROS = 24 * HOUR_MICROS


def tag_reporting_gaps(messages: DataFrame, dimension: TagDimension) -> DataFrame:
    """Per registered tag with both ids: how often and when it reported, and its longest silence.

    Reading times are ordered within a tag's hour, one row per hour within its day, and one row per
    day along its whole history, so a tag with very many readings doesn't end in one task.  Of equally
    long gaps the earliest counts.
    """
    facts = fact_readings(messages, dimension, "tag_name", "payload_timestamp")
    instants = facts.select("tag_name", F.unix_micros("payload_timestamp").alias("first")).distinct()

    def gap(start, end):
        """Sorts by length, then earliest first."""
        return F.struct((end - start).alias("length"), (-start).alias("earlier"))

    spans = instants.select("tag_name", "first", F.col("first").alias("last"), F.lit(1).cast("long").alias("n"),
                            F.lit(None).cast("struct<length:long,earlier:long>").alias("gap"))
    for length in (HOUR_MICROS, DAY_MICROS, None):
        keys = ["tag_name", "span"] if length else ["tag_name"]
        if length:
            spans = spans.withColumn("span", F.floor(F.col("first") / length))
        before = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
        between = F.when(F.col("before").isNotNull(), gap(F.col("before"), F.col("first")))
        spans = spans.withColumn("before", before).groupBy(*keys).agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
            F.max(F.greatest("gap", between)).alias("gap"))
    registered = dimension.frame.where("tag_id is not null and asset_id is not null").select("tag_name", "asset_id")
    return registered.join(spans, "tag_name", "left").select(
        "tag_name", "asset_id", F.coalesce("n", F.lit(0)).alias("n_instants"),
        F.timestamp_micros("first").alias("first_reading"), F.timestamp_micros("last").alias("last_reading"),
        F.timestamp_micros(-F.col("gap.earlier")).alias("gap_start"),
        F.timestamp_micros(F.col("gap.length") - F.col("gap.earlier")).alias("gap_end"))
