"""Column expressions for message envelopes.

A message body is a JSON object from tag name to an array of readings
``{"q": quality, "v": value, "ts": time text}``.  The body is parsed once
with ``from_json``; reading fields are taken as text so that validation can
tell a numeric string from a number that does not fit, which a typed parse
would silently turn into null.

Two properties of Spark's JSON reader shape the parse:

* text after the first complete value is ignored, so the body is wrapped as
  ``[<body>\\n,<end marker>]`` and must come back as exactly two elements with
  the marker last (the newline closes a trailing ``//`` comment).  The marker is
  drawn anew by every process, so no body can hold it;
* a map keeps every occurrence of a repeated key, so a repeated tag is found
  by comparing the key count with the distinct key count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relaxed syntax accepted in bodies: single quotes, bare field names and
# comments.  NaN / Infinity tokens are refused.
BODY_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowComments": "true",
    "allowNonNumericNumbers": "false",
}

RAW_READING_TYPE = "struct<q:string,v:string,ts:string>"
RAW_ENVELOPE_TYPE = f"map<string,array<{RAW_READING_TYPE}>>"
READING_TYPE = "struct<q:int,v:double,ts:string>"
ENVELOPE_TYPE = f"map<string,array<{READING_TYPE}>>"

END_MARKER = f"~end-{uuid.uuid4().hex}~"
_WRAPPED_TYPE = f"array<{RAW_ENVELOPE_TYPE}>"
#: Takes any value for a tag, as text.
LOOSE_TYPE = "array<map<string,string>>"


def parse_body(payload: Column, wrapped_type: str = _WRAPPED_TYPE) -> Column:
    """Parse body text into ``array<envelope>``: the body, then the end marker."""
    wrapped = F.concat(F.lit("["), payload, F.lit('\n,{"' + END_MARKER + '":[]}]'))
    return F.from_json(wrapped, wrapped_type, BODY_JSON_OPTIONS)


def raw_envelope(parsed: Column) -> Column:
    """The envelope (tag -> raw readings) of a parsed body."""
    return F.get(parsed, 0)


def _number(text: Column) -> Column:
    """Numeric text as a double; a cast alone would take Java forms such as ``192d`` and ``0x1p3``."""
    return F.when(F.translate(text, "dDfFxX", "") == text, text.try_cast("double"))


def _whole_int(text: Column) -> Column:
    """Numeric text of a whole number within 32 bits; never null.

    The checked cast to int keeps the range and drops any fraction, so a
    number equal to its int cast is whole and fits (``192.0`` does, ``1.5``,
    ``3000000000`` and NaN do not).
    """
    number = _number(text)
    return F.coalesce(number.try_cast("int") == number, F.lit(False))


def _finite(text: Column) -> Column:
    """Numeric text of a finite number; never null (NaN is above infinity in Spark's order)."""
    return F.coalesce(F.abs(_number(text)) < F.lit(float("inf")), F.lit(False))


def reading_is_valid(raw: Column) -> Column:
    """A present reading whose q is absent or a 32-bit whole number and v absent or finite."""
    return (raw.isNotNull()
            & (raw["q"].isNull() | _whole_int(raw["q"]))
            & (raw["v"].isNull() | _finite(raw["v"])))


def _is_one_object(parsed: Column) -> Column:
    """The parsed body is exactly one object; null or false otherwise."""
    return ((F.size(parsed) == 2)
            & (F.map_keys(F.get(parsed, 1)) == F.array(F.lit(END_MARKER)))
            & raw_envelope(parsed).isNotNull())


def _tags_differ(parsed: Column) -> Column:
    envelope = raw_envelope(parsed)
    return F.size(F.array_distinct(F.map_keys(envelope))) == F.size(envelope)


def body_is_valid(parsed: Column) -> Column:
    """True when the parsed body is exactly one well-formed envelope; never null."""
    envelope = raw_envelope(parsed)
    checks = (
        _is_one_object(parsed)
        & _tags_differ(parsed)
        & F.forall(F.map_values(envelope),
                   lambda readings: readings.isNotNull() & F.forall(readings, reading_is_valid))
    )
    return F.coalesce(checks, F.lit(False))


def rejection_cause(parsed: Column, loose: Column) -> Column:
    """Why the text of an invalid body was refused: the first cause that applies.

    ``loose`` is the same text parsed as ``LOOSE_TYPE``, which takes any value for a
    tag: it tells broken syntax from values that are no readings, where the
    strict parse is null for both.
    """
    readings = F.flatten(F.map_values(raw_envelope(parsed)))  # null if any tag's array is
    all_objects = readings.isNotNull() & F.forall(readings, lambda raw: raw.isNotNull())
    bad_q = F.exists(readings, lambda raw: raw["q"].isNotNull() & ~_whole_int(raw["q"]))
    return (F.when(~F.coalesce(_is_one_object(loose), F.lit(False)), "malformed")
            .when(~_tags_differ(loose), "repeated tag")
            .when(~F.coalesce(all_objects, F.lit(False)), "not readings")
            .when(bad_q, "bad q").otherwise("bad v"))


def dead_letter_envelope() -> Column:
    """A one-entry envelope holding one null reading: the single record of an invalid body."""
    return F.create_map(F.lit(""), F.array(F.lit(None).cast(RAW_READING_TYPE)))


def reading_quality(raw_q: Column) -> Column:
    """Quality as an int, from a number or numeric text (``"192"``, ``192.0``)."""
    return raw_q.try_cast("double").try_cast("int")


def reading_value(raw_v: Column) -> Column:
    """Value as a double, from a number or numeric text."""
    return raw_v.try_cast("double")


def typed_reading(raw: Column) -> Column:
    return F.struct(reading_quality(raw["q"]).alias("q"),
                    reading_value(raw["v"]).alias("v"),
                    raw["ts"].alias("ts"))


def typed_envelope(parsed: Column) -> Column:
    """The envelope with typed readings, ``map<string, array<struct<q,v,ts>>>``."""
    return F.transform_values(raw_envelope(parsed),
                              lambda _tag, readings: F.transform(readings, typed_reading))
