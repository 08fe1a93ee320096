"""Validate, decode and unnest message bodies.

All three are narrow transformations (no shuffle): each input row is judged
and expanded on its own, so they scale with the number of input partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions import envelope as env
from tagtide.sources.messages import spread, with_body_text


def judge(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Message rows with the body parsed once (``_parsed``) and judged (``_valid``).

    Keeps ``message_id``, the ``carry`` columns and ``payload``.  The parse
    is referenced by the check and by later steps, so the optimizer keeps it
    in a projection of its own instead of inlining it per use.
    """
    rows = with_body_text(spread(messages))
    parsed = rows.select("message_id", *carry, "payload", "body_ok",
                         env.parse_body(F.col("payload")).alias("_parsed"))
    return parsed.select("message_id", *carry, "payload", "_parsed",
                         (F.col("body_ok") & env.body_is_valid(F.col("_parsed"))).alias("_valid"))


def unnest(judged: DataFrame, carry: tuple[str, ...] = (), dead_letters: bool = False) -> DataFrame:
    """One row per reading of valid bodies, with Spark's own generators.

    ``explode`` over the envelope map gives one row per tag, ``posexplode``
    over its array one row per reading with its position.  Readings keep
    their raw text fields (``_raw``).  With ``dead_letters`` every invalid
    body yields one row with a null reading and its body text in ``payload``;
    otherwise it yields nothing.
    """
    envelope = env.raw_envelope(F.col("_parsed"))
    chosen = F.when(F.col("_valid"), envelope)
    if dead_letters:
        chosen = chosen.otherwise(env.dead_letter_envelope())
    keep_payload = F.when(~F.col("_valid"), F.col("payload")).alias("payload")
    per_tag = judged.select("message_id", *carry, "_valid", keep_payload,
                            F.explode(chosen).alias("tag_name", "_readings"))
    return per_tag.select("message_id", *carry, "_valid", "payload", "tag_name",
                          F.posexplode("_readings").alias("position", "_raw"))


def validate_payloads(messages: DataFrame) -> DataFrame:
    """``message_id, is_valid`` for every message row, repeats included.

    A row is valid when its body is present, valid UTF-8 and exactly one
    well-formed envelope (see ``functions.envelope.body_is_valid``).
    """
    return judge(messages).select("message_id", F.col("_valid").alias("is_valid"))


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """``message_id, envelope`` for each valid row: tag -> typed readings."""
    # A generator instead of a filter: a filter on the validity flag would be
    # pushed below the projection and parse the body a second time.
    decoded = F.when(F.col("_valid"), F.array(F.struct(env.typed_envelope(F.col("_parsed")).alias("envelope"))))
    return judge(messages).select("message_id", F.inline(decoded))


def explode_readings(messages: DataFrame) -> DataFrame:
    """``message_id, tag_name, position, q, v, ts``: one row per reading of valid rows."""
    readings = unnest(judge(messages))
    return readings.select(
        "message_id", "tag_name", "position",
        env.reading_quality(F.col("_raw.q")).alias("q"),
        env.reading_value(F.col("_raw.v")).alias("v"),
        F.col("_raw.ts").alias("ts"),
    )
