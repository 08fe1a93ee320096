"""Runs of repeated words, found on a grammar of the texts.

A run is a stretch of words that repeats with a period: words so far apart are the same.
The word numbers of many texts are compressed together by Re-Pair: pairs of neighbours
that occur more than once become symbols of their own, again and again, until none is
left.  What remains of each text is then joined in pairs up to a single symbol.

A run lies within some symbol's words and crosses the boundary between its two halves,
so each symbol is searched for runs across that boundary, once, however often it occurs.
The runs found are carried over to every place where the symbol stands, and those that are
part of a longer run, or have a shorter period, are dropped.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of texts compressed together; a longer text is compressed by itself.
TOGETHER = 1 << 19

_RUN = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]


def _numbered(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 in place of the distinct values."""
    return np.unique(values, return_inverse=True)[1]


def _chosen(pairs: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places of the pairs of neighbours to replace: repeated ones, each more frequent than those it overlaps.

    ``pairs`` are numbers of pairs, and ``texts`` says whether both symbols are of one text.
    Without repeated pairs, neighbours are joined two by two.
    """
    counts = np.bincount(pairs[texts], minlength=int(pairs.max(initial=-1)) + 1)
    weight = np.where(texts, counts[pairs], 0)
    # Equally frequent pairs go in a random order, or a row of them would be replaced one at a time.
    order = np.random.default_rng(len(pairs)).permutation(len(counts))
    weight = np.where(weight > 1, weight * len(counts) + order[pairs], -1)
    if weight.max(initial=-1) < 0:
        starts = np.flatnonzero(np.concatenate(([True], ~texts)))
        place = np.arange(len(texts)) - np.repeat(starts, np.diff(starts, append=len(texts) + 1))[:len(texts)]
        return np.flatnonzero(texts & (place % 2 == 0))
    before, after = np.concatenate(([-1], weight[:-1])), np.concatenate((weight[1:], [-1]))
    top = (weight >= before) & (weight >= after) & (weight >= 0)
    # A symbol in a row of its own makes equal pairs that overlap: take every other one.
    fresh = top & ~(np.concatenate(([False], top[:-1])) & (weight == before))
    starts = np.maximum.accumulate(np.where(fresh, np.arange(len(top)), 0))
    return np.flatnonzero(top & ((np.arange(len(top)) - starts) % 2 == 0))


def _same(words: np.ndarray, a: int, b: int, most: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` on are the same, going by ``step`` (1 or -1), at most ``most``."""
    found, size = 0, 32
    while found < most:
        n = min(size, most - found)
        x, y = (words[p:p + n] if step > 0 else words[p - n + 1:p + 1][::-1] for p in (a, b))
        differs = x != y
        if differs.any():
            return found + int(differs.argmax())
        a, b, found, size = a + step * n, b + step * n, found + n, size * 4
    return most


def _across(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, least: int, times: int
            ) -> list[tuple[int, int, int, int]]:
    """Runs within ``start`` to ``end`` that have words on both sides of ``middle``: number of the symbol, start, end, period.

    At least half of a run lies on one side.  The first and last words that must be the
    same there rule out nearly all periods at once.
    """
    out, half = [], times / 2
    for step, room in ((1, end - middle), (-1, middle - start)):
        longest = np.minimum((room / half).astype(np.int64), (end - start) // times)
        longest[room < least / 2] = 0
        which = np.repeat(np.arange(len(room)), longest)
        period = np.arange(len(which)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
        edge = middle[which] if step > 0 else middle[which] - 1
        own = np.maximum(np.ceil(period * half), np.ceil(least / 2)).astype(np.int64) - period - 1
        fits = own + period < room[which]
        which, period, edge, own = which[fits], period[fits], edge[fits], own[fits]
        for share in (0, 1, 0.5):
            place = edge + step * (own * share).astype(np.int64)
            same = words[place] == words[place + step * period]
            which, period, edge, own = which[same], period[same], edge[same], own[same]
        symbol, skipped = -1, 0
        for x, q in zip(which.tolist(), period.tolist()):
            if x != symbol:
                symbol, skipped = x, 0
            if q <= skipped:
                continue
            a, b, c = int(start[x]), int(middle[x]), int(end[x])
            if step > 0:
                last = b + q + _same(words, b, b + q, c - b - q, 1)
                first = b - _same(words, b - 1, b + q - 1, b - a, -1)
                reach = last - b
            else:
                first = b - q - _same(words, b - 1, b - 1 - q, b - q - a, -1)
                last = b + _same(words, b, b - q, c - b, 1)
                reach = b - first
            if last - first >= max(least, times * q):
                out.append((x, first, last, q))
                skipped = reach - q  # longer periods within this reach are multiples of this one
    return out


def _longest(found: np.ndarray) -> np.ndarray:
    """Rows of start, end, period without those that lie within another one of the same or a shorter period."""
    found = found[np.lexsort((found[:, 0], found[:, 0] - found[:, 1], found[:, 2]))]
    starts, ends, keep = [], [], []  # of the rows kept that lie in no other one kept, in order
    for row, (start, end, _) in enumerate(found.tolist()):
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        keep.append(row)
        at, over = bisect_left(starts, start), bisect_right(ends, end)
        starts[at:over], ends[at:over] = [start], [end]
    found = found[keep]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs(words: np.ndarray, cuts: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """All runs of at least ``least`` words and ``times`` (3 or more) periods, as rows of start, end and smallest period.

    ``words`` are the word numbers of all texts, and text i is ``words[cuts[i]:cuts[i + 1]]``.
    """
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    start, length, symbols, found = np.arange(len(words)), np.ones(len(words), np.int64), words.astype(np.int64), []
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            break
        pairs = _numbered(symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:])
        left = _chosen(pairs, inside)
        which = _numbered(pairs[left])
        first = np.zeros(which.max() + 1, np.int64)
        first[which[::-1]] = left[::-1]
        begin, middle, end = start[first], start[first + 1], start[first + 1] + length[first + 1]
        long = np.flatnonzero(end - begin >= max(least, times))
        across = _across(words, begin[long], middle[long], end[long], least, times)
        if across:
            symbol, a, b, period = np.array(across).T
            symbol = long[symbol]
            order = np.argsort(which, kind="stable")
            counts = np.bincount(which)
            times_each = counts[symbol]
            place = np.repeat(np.cumsum(counts)[symbol] - times_each, times_each)
            place += np.arange(len(place)) - np.repeat(np.cumsum(times_each) - times_each, times_each)
            moved = start[left[order[place]]] - np.repeat(begin[symbol], times_each)
            found.append(np.stack([np.repeat(a, times_each) + moved, np.repeat(b, times_each) + moved,
                                   np.repeat(period, times_each)], axis=1))
        symbols[left] = symbols.max() + 1 + which
        length[left] += length[left + 1]
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        symbols, start, length, text = symbols[keep], start[keep], length[keep], text[keep]
        if symbols.max() >> 31:
            symbols = _numbered(symbols)
    return _longest(np.concatenate(found)) if found else np.zeros((0, 3), np.int64)


def _lists(values: pa.Array, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)


def _of_texts(texts: pa.Array, least: int, times: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repeats."""
    split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words, cuts = split.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))))
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # blanks at the ends of a text make empty words
    words, cuts = words.filter(pa.array(real)), np.concatenate(([0], np.cumsum(real)))[cuts]
    found = runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), cuts, least, times)
    begin, end, period = found.T
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, begin + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats[:-1]) == 0
    collapsed = _lists(words.filter(pa.array(kept)), np.concatenate(([0], np.cumsum(kept)))[cuts])
    own = np.searchsorted(begin, cuts)
    rows = pa.StructArray.from_arrays([begin - cuts[np.searchsorted(cuts, begin, "right") - 1], end - begin, period],
                                      fields=_RUN)
    return _lists(rows, own), pc.binary_join(collapsed, " ")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """The runs of every text, and the text with only the first period of each.

    Returns, for every row of ``docs``: the id, ``runs`` (start, length and smallest period, in words,
    by start and period) and ``collapsed`` (the words left, joined by one blank).  Runs have at
    least ``least`` words and ``times`` periods, and can't be extended.  Words are separated by blanks
    and ``\\t\\n\\v\\f\\r``, and case counts.  Null and blank texts have no runs and collapse to an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(size // TOGETHER, prepend=-1, append=-1))
            for at, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                part = batch.slice(at, end - at)
                yield pa.record_batch([part.column(0), *_of_texts(part.column(1), least, times)], names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
                           ).withColumnRenamed("id", id_col)


def describe_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """How many runs each text has, the one with the most periods, and digests of all runs and of the collapsed text."""
    best = F.expr("aggregate(slice(runs, 2, size(runs)), runs[0], (best, r) -> "
                  "if(r.length * best.period > best.length * r.period, r, best))")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    rows = found.select(id_col, F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, best).alias("best"),
                        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
                        .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select(id_col, "n_runs", "best.start", "best.length", "best.period",
                       F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")
