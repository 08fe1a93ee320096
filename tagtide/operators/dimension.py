"""The tag dimension: raw ``(tag_name, entry)`` rows to a typed lookup table.

Entries are JSON text holding ``tid`` (tag id), ``aid`` (asset id) and an
alarm flag.  Many entries write ``"is_alarm"=true``; an ``=`` after a field
name (with any blanks around it) is read as ``:``.  The result has one row
per tag name, exactly as stored (no trimming, no case folding), and the job
refuses a dimension that gives one tag two different entries, because the
lookup would then multiply readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.session import shared_root

DEFAULT_ALARM_KEY = "is_alarm"
# Field name the legacy job read the alarm flag from; no entry carries it, so
# every alarm comes out false.  Kept to reproduce old fact tables.
LEGACY_ALARM_KEY = "ia_alarm"

# Tags beyond this count are joined with a shuffle instead of a broadcast.
BROADCAST_MAX_TAGS = 1_000_000

_INT_MIN = -2_147_483_648
_INT_MAX = 2_147_483_647


class DimensionConflictError(ValueError):
    """A tag name appears with two different entries."""


def _whole_int(number: Column) -> Column:
    return F.when((number == F.floor(number)) & number.between(_INT_MIN, _INT_MAX),
                  number.cast("int"))


def parse_entry(entry: Column, alarm_key: str = DEFAULT_ALARM_KEY) -> Column:
    """The fields of one raw entry, ``struct<tid double, aid double, <alarm_key> boolean>``.

    Null when the entry is null or unreadable.
    """
    fixed = F.regexp_replace(entry, r'"\s*=\s*', '":')
    # The one-element array wrapper makes any syntax error (truncation,
    # trailing text) null the whole entry instead of keeping a partial row.
    schema = f"array<struct<tid:double,aid:double,`{alarm_key}`:boolean>>"
    parsed = F.from_json(F.concat(F.lit("["), fixed, F.lit("]")), schema)
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def decode_entry(fields: Column, alarm_key: str = DEFAULT_ALARM_KEY) -> Column:
    """``struct<tag_id int, asset_id int, alarm boolean>`` of parsed entry fields.

    Ids are kept when they are whole numbers within signed 32 bits; the alarm
    is true only for JSON ``true``.  A null or unreadable entry gives null ids
    and a false alarm.
    """
    return F.struct(
        _whole_int(fields["tid"]).alias("tag_id"),
        _whole_int(fields["aid"]).alias("asset_id"),
        F.coalesce(fields[alarm_key], F.lit(False)).alias("alarm"),
    )


def decode_tag_dimension(tag_entries: DataFrame, alarm_key: str = DEFAULT_ALARM_KEY) -> DataFrame:
    """``tag_name, tag_id, asset_id, alarm, conflict``: one row per tag name.

    ``conflict`` is true when the tag's rows hold more than one distinct entry
    (null counts as an entry).  The aggregation keeps O(1) state per tag.
    """
    per_tag = tag_entries.groupBy("tag_name").agg(
        F.min("entry").alias("entry"),
        ((F.max("entry") != F.min("entry"))
         | ((F.count("entry") > 0) & (F.count("entry") < F.count(F.lit(1))))).alias("conflict"),
    )
    # parsed in a projection of its own: each field reads the parse
    parsed = per_tag.select("tag_name", parse_entry(F.col("entry"), alarm_key).alias("_fields"),
                            F.coalesce("conflict", F.lit(False)).alias("conflict"))
    decoded = parsed.select("tag_name", decode_entry(F.col("_fields"), alarm_key).alias("d"), "conflict")
    return decoded.select("tag_name", "d.tag_id", "d.asset_id", "d.alarm", "conflict")


@dataclass
class TagDimension:
    """A checked, materialised dimension and its size."""

    frame: DataFrame
    n_tags: int
    materialised: DataFrame | None = None

    @property
    def broadcastable(self) -> bool:
        return self.n_tags <= BROADCAST_MAX_TAGS

    def for_join(self, *columns) -> DataFrame:
        """The dimension (``columns`` of it) hinted for a broadcast join when its size allows it."""
        frame = self.frame.select(*columns) if columns else self.frame
        return F.broadcast(frame) if self.broadcastable else frame

    def release(self) -> None:
        (self.materialised or self.frame).unpersist()


def load_tag_dimension(tag_entries: DataFrame, alarm_key: str = DEFAULT_ALARM_KEY,
                       reliable: bool = False) -> TagDimension:
    """Decode, check and materialise the dimension with one action.

    Raises ``DimensionConflictError`` when a tag has two different entries.
    With ``reliable`` the table is checkpointed to the shared checkpoint
    folder (for long-running streams); otherwise it is cached.
    """
    decoded = decode_tag_dimension(tag_entries, alarm_key)
    if reliable:
        shared_root(tag_entries.sparkSession)  # makes sure the checkpoint folder is known
        decoded = decoded.checkpoint(eager=True)
    else:
        decoded = decoded.persist()
    stats = decoded.agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(F.col("conflict"), 1)).alias("conflicts")).first()
    if stats["conflicts"]:
        examples = [r["tag_name"] for r in decoded.filter("conflict").select("tag_name").take(5)]
        decoded.unpersist()
        raise DimensionConflictError(
            f"{stats['conflicts']} tag(s) have more than one entry, e.g. {examples}")
    frame = decoded.drop("conflict")
    return TagDimension(frame=frame, n_tags=int(stats["n"]), materialised=decoded)
