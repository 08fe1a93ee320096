"""Place documents on shards through a table that the shards fill in turns.

Every shard has its own order of preference over the slots of a table of prime
size, given by an offset and a step that follow from its name.  The shards take
turns; each claims the first slot of its order that is still free.  So all get
the same number of slots (one more or less), and a shard that comes or goes
moves little besides its own documents.  A document's key is hashed to a slot.
The table has a fixed size, whatever the data, so every executor gets a copy,
and placing a document is one look-up without a shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, at least a hundred times the number of shards.
SLOTS = 65_537


def slot_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the shard (its place in ``shards``) that owns each slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots // 100:
        raise ValueError(f"give 1 to {slots // 100} shards with different names")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "little") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "little") % (slots - 1) + 1 for d in digests]
    owner, free = np.full(slots, -1), slots
    while free:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place_on_shards(docs: DataFrame, shards: list[str], key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name out of ``shards``) to every row of ``docs``.

    They depend on the key and the shards' names alone: rows with equal keys go
    together, those with a null key too.  Columns of ``docs`` that have these
    names are replaced.
    """
    owner = slot_table(shards, slots)
    table = docs.sparkSession.createDataFrame(pd.DataFrame({"slot": np.arange(slots), "shard": [shards[i] for i in owner]}))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(slots)))
    return placed.join(F.broadcast(table), "slot").select(*docs.drop("slot", "shard").columns, "slot", "shard")
