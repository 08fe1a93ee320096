"""Fingerprints that tell how much of a text was edited.

A random walk reads a text: at each step it writes down the character it stands
on, and a coin that depends on the step and the character says whether it moves
on.  All texts share the coins.  Two walks fall out of step at an edit and soon
find back, so a small edit distance becomes a small Hamming distance between what
the walks wrote, wherever characters were inserted or removed.

A fingerprint samples 256 places of what was written, four hashed bits each.  The
places follow from the length alone and mostly stay when it changes a little.
Texts agree on a place by chance once in sixteen; ``likeness`` takes that out.

To find similar texts, walks also start anew at places that the characters there
determine, and read a short stretch each.  An edit disturbs only the stretches it
falls into, however long the text is and however many edits there are elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.components import cluster_buckets
from tagtide.llm.shingles import mix
from tagtide.llm.work import stash

SAMPLES = 256
#: Sampled places that make a band, and bands of a fingerprint.
BAND, BANDS = 8, 48
#: Places of a text where walks start anew, and the characters that determine one.
PLACES, GRAM = 64, 8
#: Steps of such a walk (it reads about half as many characters), and of further ones in texts of up to ``SHORT`` characters.
STRETCH, SHORT_STRETCH, SHORT = 40, 16, 400
#: Cells that a text's runs of three characters are counted in.
_CELLS = 256

#: Steps after which the coins repeat, and kinds of characters that have coins of their own.
_STEPS, _KINDS = 8192, 64
#: Characters (padding included) that walk together.
_TOGETHER = 1 << 20
#: Characters whose steps are added up at a time.
_BLOCK = 1 << 16


def _stays() -> np.ndarray:
    """For each kind of character and step, how many steps the walk stays, this one included."""
    moves = np.random.default_rng(3).integers(0, 2, (_KINDS, _STEPS), np.uint8).astype(bool)
    moves[:, -1] = True
    at = np.where(moves, np.arange(_STEPS), _STEPS)
    after = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1]
    return (after - np.arange(_STEPS) + 1).astype(np.uint8).ravel()  # at most 255: so long a row of equal coins isn't drawn


def _places() -> np.ndarray:
    """For each sample, falling places; the first one within a length is its place there.

    Each place is drawn evenly from those below the one before, so a sample's place
    is even over any length, and stays the same for most lengths close to it.
    """
    draws = np.random.default_rng(4).random((80, SAMPLES))
    places = np.floor(np.cumprod(draws, axis=0) * 2.0**40).astype(np.int64)
    places[-1] = 0
    return places.T.copy()


_STAYS, _PLACES = _stays(), _places()
_MOVES = np.random.default_rng(6).integers(0, 2, (_KINDS, STRETCH))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BANDS = np.random.default_rng(5).permuted(np.tile(np.arange(SAMPLES), (BANDS, 1)), axis=1)[:, :BAND]


def _walk(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text (code points), how many steps the walk stays on each character.

    Texts of similar length walk together, a window of characters at a time, so a
    very long text needs little more than the byte for each character returned.
    """
    out: list[np.ndarray] = [np.zeros(0, np.uint8)] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t)), key=lambda i: -len(texts[i]))
    at = 0
    while at < len(order):
        longest = len(texts[order[at]])
        own = order[at:at + max(1, _TOGETHER // longest)]
        at += len(own)
        stays = np.zeros((longest, len(own)), np.uint8)
        now = np.zeros(len(own), np.int64)
        window = max(1, _TOGETHER // len(own))
        for first in range(0, longest, window):
            kinds = np.zeros((min(window, longest - first), len(own)), np.int64)
            for column, i in enumerate(own):
                part = texts[i][first:first + window]
                kinds[:len(part), column] = (part * np.uint32(2654435761) >> np.uint32(26)).astype(np.int64) * _STEPS
            for kind, stay in zip(kinds, stays[first:first + window]):
                stay[:] = _STAYS[kind + (now & (_STEPS - 1))]
                now += stay
        for column, i in enumerate(own):
            out[i] = stays[:len(texts[i]), column].copy()
    return out


def _written(text: np.ndarray, stays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sampled places of what the walk wrote, and the character at each."""
    starts = np.append(0, np.cumsum(np.add.reduceat(stays, np.arange(0, len(stays), _BLOCK), dtype=np.int64)))
    place = _PLACES[np.arange(SAMPLES), (_PLACES < starts[-1]).argmax(axis=1)]
    block = np.searchsorted(starts, place, "right") - 1
    out = np.zeros(SAMPLES, np.uint64)
    for i in np.unique(block):
        inside = block == i
        ends = np.cumsum(stays[i * _BLOCK:(i + 1) * _BLOCK], dtype=np.int64)
        out[inside] = text[i * _BLOCK + np.searchsorted(ends, place[inside] - starts[i], "right")]
    return place, out


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text: a hexadecimal digit for each sample; empty for null and empty texts."""
    codes = [np.frombuffer((t or "").encode("utf-32-le"), np.uint32) for t in texts]
    out = []
    for text, stays in zip(codes, _walk(codes)):
        if not len(text):
            out.append("")
            continue
        place, written = _written(text, stays)
        bits = mix((place.astype(np.uint64) << np.uint64(21)) + written + np.uint64(1)) >> np.uint64(60)
        out.append("".join(map("0123456789abcdef".__getitem__, bits.tolist())))
    return out


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _grams(text: np.ndarray, width: int, n: int) -> np.ndarray:
    """Hashes of the first ``n`` runs of ``width`` characters."""
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * _FACTOR + text[i:i + n] + np.uint64(1)
    return mix(out)


def stretches(text: str) -> np.ndarray:
    """A key for each stretch that a walk reads from one of the text's places.

    The places are those where the next characters have the smallest hashes, so
    texts that share a stretch mostly start a walk in it at the same character.
    """
    codes = _codes(text)
    padded = np.concatenate([codes, np.zeros(STRETCH + GRAM, np.uint32)]).astype(np.uint64)
    kinds = (padded.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(26)).astype(np.int64)
    starts = np.unique(_grams(padded, GRAM, len(codes)), return_index=True)[1][:PLACES]
    keys = []
    for steps in (STRETCH, SHORT_STRETCH) if len(codes) <= SHORT else (STRETCH,):
        at, written = starts, np.full(len(starts), steps, np.uint64)
        for step in range(steps):
            written = written * _FACTOR + padded[at]
            at = at + _MOVES[kinds[at], step]
        keys.append(mix(written).view(np.int64))
    return np.unique(np.concatenate(keys))


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys = stretches(text.as_py())
            yield pa.record_batch([pa.array(keys), pa.array(np.full(len(keys), doc))], names=["key", "id"])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text, as 64-bit numbers: its length, and its runs of three characters, counted in cells."""
    for batch in batches:
        about = []
        for text in batch.column(1):
            codes = _codes(text.as_py())
            cells = (_grams(codes, 3, max(0, len(codes) - 2)) % np.uint64(_CELLS)).astype(np.int64)
            about.append(np.append(len(codes), np.bincount(cells, minlength=_CELLS)).astype(np.int64).tobytes())
        yield pa.record_batch([batch.column(0), pa.array(about, pa.binary())], names=["id", "about"])


def likeness(a: str, b: str) -> float:
    """Share of two texts that is alike, by their fingerprints: 1 for equal ones, about 0 for unrelated ones."""
    if not a or not b:
        return float(a == b)
    x, y = (np.frombuffer(s.encode(), np.uint8) for s in (a, b))
    return max(0.0, float(((x == y).mean() - 1 / 16) / (1 - 1 / 16)))


def fingerprint_columns(frame: DataFrame, texts: dict[str, str], alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``texts`` maps names of new columns to text columns, and ``alike`` maps names of
    further ones to the two fingerprints whose likeness they get.  The other columns
    stay; new ones replace those of the same name.  Every row is returned.
    """
    alike = alike or {}
    used = set(texts.values())
    kept = [f for f in frame.schema.fields if f.name not in used | texts.keys() | alike.keys()]
    wanted = frame.select(*(F.col(f"`{f.name}`") for f in kept), *(F.col(f"`{c}`") for c in texts.values()))
    names = [f.name for f in kept] + [*texts, *alike]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                made = {name: fingerprints(part.column(len(kept) + i).to_pylist()) for i, name in enumerate(texts)}
                shares = [pa.array(list(map(likeness, made[a], made[b])), pa.float64()) for a, b in alike.values()]
                yield pa.record_batch([*part.columns[:len(kept)], *map(pa.array, made.values()), *shares], names=names)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{n}` string" for n in texts]
                       + [f"`{n}` double" for n in alike])
    return wanted.mapInArrow(run, schema)


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 90) -> DataFrame:
    """Group texts whose edit distance is at most 100 - ``percent`` % of the longer one's length.

    Returns the id, fingerprint and class_id (the smallest id that links lead to)
    of every row.  Texts that share a stretch, or whose fingerprints agree on one of
    48 bands of eight sampled places, are compared, and confirmed by their edit
    distance: a pair that differs in a tenth, spread over the text, is found in
    nearly all cases.  Null and empty texts and rows
    with a null id are linked with nothing.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = stash(fingerprint_columns(own.withColumn("source", F.col("text")), {"fingerprint": "source"}), "fingerprints")
    usable = marked.where("id is not null and fingerprint <> ''")
    same = usable.groupBy(F.sha2("text", 256).alias("text_key")).agg(F.min("id").alias("node"))
    bands = F.array(*(F.xxhash64(F.lit(i), *(F.substring("fingerprint", int(p) + 1, 1) for p in places))
                      for i, places in enumerate(_BANDS)))
    chosen = usable.join(same.select(F.col("node").alias("id")).distinct(), "id")
    members = stash(chosen.select(F.explode(bands).alias("key"), "id").unionByName(
        chosen.select("id", "text").mapInArrow(_stretch_rows, "key long, id long")).distinct(), "members")
    texts = usable.select("id", "text").dropDuplicates(["id"])

    def confirm(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
        most = f"cast(greatest(length(ta), length(tb)) * {100 - percent} / 100 as int)"
        return both.where(f"abs(length(ta) - length(tb)) <= {most} and levenshtein(ta, tb) <= {most}")

    def describe(ids: DataFrame) -> DataFrame:
        return texts.join(ids, "id").select("id", "text").mapInArrow(_described, "id long, about binary")

    def may_link(key: int, theirs: np.ndarray, own: np.ndarray) -> np.ndarray:
        """An edit changes at most three runs of three characters into others."""
        most = np.maximum(theirs[:, 0], own[0]) * (100 - percent) // 100
        return (abs(theirs[:, 0] - own[0]) <= most) & (abs(theirs[:, 1:] - own[1:]).sum(axis=1) <= 6 * most)

    components = cluster_buckets(members, confirm, describe, may_link)
    classes = same.join(components, "node", "left").select("text_key", F.coalesce("component", "node").alias("class_id"))
    keyed = marked.withColumn("text_key", F.when(F.col("id").isNotNull(), F.sha2("text", 256)))
    return keyed.join(classes, "text_key", "left").select(
        F.col("id").alias(id_col), "fingerprint", F.coalesce("class_id", "id").alias("class_id"))
