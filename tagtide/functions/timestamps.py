"""Reading-time text: parse the forms messages carry, render the wire form.

Both directions are plain column expressions, so they run inside whole-stage
code generation and never depend on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, optionally followed by 'T' or one space and a time of day
# with 1 to 6 fractional digits, optionally followed by 'Z', ' UTC' or an
# offset +HH:mm / -HH:mm.  Anything else (week dates, ordinal dates, bare
# years, bare times, epoch numbers, surrounding blanks) is rejected.
READING_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?)?\z"
)

# The message wire format: UTC with milliseconds and a literal Z.
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_MICROS_PER_DAY = 86_400_000_000


def parse_reading_time(text: Column) -> Column:
    """The UTC instant a reading-time text denotes, or null when unacceptable.

    A missing zone means UTC, an offset is subtracted, a date alone is
    midnight.  Calendar and clock validity (30 February, hour 24, second 60)
    is left to Spark's strict datetime parser, which yields null for them.

    One regular-expression match checks the shape; since a matching text has
    its parts at fixed places, they are then cut out with plain substring
    operations and reassembled as ``yyyy-MM-ddTHH:mm:ss.ffffff+HH:mm``, whose
    explicit offset makes the result independent of the session time zone.
    """
    rest = F.substring(text, 20, 64)  # after yyyy-MM-ddTHH:mm:ss: fraction and zone
    rest_len = F.length(rest)
    zone_len = (F.when(rest.endswith("Z"), F.lit(1))
                .when(rest.endswith(" UTC"), F.lit(4))
                .when((rest_len >= 6) & F.substring(rest, -6, 1).isin("+", "-"), F.lit(6))
                .otherwise(F.lit(0)))
    fraction = F.when(rest.startswith("."), rest.substr(F.lit(2), rest_len - zone_len - 1)).otherwise(F.lit(""))
    offset = F.when(zone_len == 6, rest.substr(rest_len - 5, F.lit(6))).otherwise(F.lit("+00:00"))
    clock = F.when(F.length(text) > 10, F.substring(text, 12, 8)).otherwise(F.lit("00:00:00"))
    normalised = F.concat(F.substring(text, 1, 10), F.lit("T"), clock, F.lit("."),
                          F.rpad(fraction, 6, "0"), offset)
    # The string-to-timestamp cast reads this ISO form without a formatter and
    # yields null for impossible dates and clock times.
    return F.when(text.rlike(READING_TIME_PATTERN), normalised.try_cast("timestamp"))


def format_wire_time(ts: Column, shift_minutes: int = 0) -> Column:
    """Render an instant as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` in UTC.

    The fraction is truncated to milliseconds.  ``shift_minutes`` moves the
    wall clock shown while keeping the ``Z`` label; 330 reproduces messages of
    producers that printed +05:30 local time and labelled it UTC.  ``ts`` is
    referred to several times, so pass a column, not a costly expression.
    """
    micros = F.unix_micros(ts) + F.lit(shift_minutes * 60_000_000)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    day = (micros - of_day) / F.lit(_MICROS_PER_DAY)  # exact: a day's microseconds are a multiple of 8192
    text = F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(of_day / 3_600_000_000),
        F.floor(of_day / 60_000_000) % 60,
        F.floor(of_day / 1_000_000) % 60,
        F.floor(of_day / 1_000) % 1000,
    )
    # format_string prints a null argument as the text "null"
    return F.when(ts.isNotNull(), text)
