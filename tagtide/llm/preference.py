"""Format pairs of a chosen and a rejected conversation for preference training.

Both conversations usually start with the same turns.  The longest common run of
turns is rendered once as the prompt; the rest of each is a completion, in
segments that say whether a model learns from them.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Role whose words are learnt.
LEARNT_ROLE = "assistant"


def collect_turns(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of role and text in order of turn."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return conversations.groupBy(id_col).agg(turns.alias("turns")).select(
        id_col, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _said(turn: Column) -> Column:
    """A turn's text; whatever looks like a marker of the format is set apart by a blank."""
    return F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    role = F.replace(F.coalesce(turn["role"], F.lit("unknown")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _masked(turns: Column) -> Column:
    """Segments of text; ``learnt`` is true for what the assistant says and the end of its turn."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("learnt")),
        F.struct(F.concat(_said(t), F.lit("<|end|>\n")).alias("text"),
                 F.coalesce(t["role"] == LEARNT_ROLE, F.lit(False)).alias("learnt")))))


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected") -> DataFrame:
    """Prompt and masked completions of every pair.

    ``pairs`` has two arrays of turns (structs of role and text).  Returns the
    id, n_shared (turns in the prompt), prompt, and chosen and rejected: arrays of
    segments (text, learnt).  Turns are equal if role and text are, nulls included.
    A null array is an empty conversation; if one conversation starts with all of
    the other, or both are the same, the shorter completion has no segments.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    chosen, rejected = F.coalesce(chosen_col, none), F.coalesce(rejected_col, none)
    rows = pairs.select(F.col(id_col), chosen.alias("c"), rejected.alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, False)
    shorter = F.least(F.size("c"), F.size("r"))
    rows = rows.withColumn("n_shared", F.when(first > 0, F.least(first - 1, shorter)).otherwise(shorter).cast("int"))

    def after(name: str) -> Column:
        return F.slice(name, F.col("n_shared") + 1, F.greatest(F.size(name) - F.col("n_shared"), F.lit(0)))

    prompt = F.array_join(F.transform(F.slice("c", F.lit(1), F.col("n_shared")),
                                      lambda t: F.concat(_head(t), _said(t), F.lit("<|end|>\n"))), "")
    return rows.select(id_col, "n_shared", prompt.alias("prompt"), _masked(after("c")).alias("chosen"),
                       _masked(after("r")).alias("rejected"))
