"""Distinct word shingles of whole texts as sorted 64-bit hashes, with numpy.

Words are the runs of bytes other than blank and ``\\t\\n\\v\\f\\r`` in the UTF-8
text, with A-Z in lower case.  Every word and every shingle is hashed to 64
bits; a text's shingle set is the sorted array of its distinct hashes.  A text
of fewer words than the shingle width has one shingle, its whole word
sequence; a null text or one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; it bounds the working memory, not the text.
WINDOW = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240607).integers(1, 2**63, 256, np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.random.default_rng(7).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, WINDOW + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), WINDOW + 1)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of one text."""
    parts, at = [], 0
    while at < len(data):
        end = min(len(data), at + WINDOW)
        if end < len(data):
            blanks = np.flatnonzero(_SPACE[data[at:end]])
            if len(blanks):
                end = at + int(blanks[-1]) + 1
            else:  # a word longer than the window: hash it whole, without the tables
                more = np.flatnonzero(_SPACE[data[end:]])
                end = end + int(more[0]) if len(more) else len(data)
        parts.append(_hash_window(data[at:end], np.zeros(1, np.int64))[0])
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _hash_window(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words; a word ends where a text starts."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers, inverses = _POWERS, _INVERSES
    if n > WINDOW:
        powers, inverses = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = text_starts[text_starts < n]
    starts[cuts] = inside[cuts]
    ends = np.empty(n, bool)
    ends[:-1] = inside[:-1] & (~inside[1:] | starts[1:])
    ends[-1] = inside[-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[:n], out=total[1:])
    return mix((total[last + 1] - total[first]) * inverses[first]), first


def _shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes, sorted, of the shingles of one text's words."""
    if not len(words):
        return words
    k = min(width, len(words))
    n = len(words) - k + 1
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total += words[j:j + n] * _STEP[j % 64] + np.uint64(j // 64)
    return np.unique(mix(total))


def texts_and_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes and the word hashes of each text, in order."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + WINDOW, "right")) - 1)
        if at[end] - at[row] > WINDOW:  # one long text
            yield data[at[row]:at[end]], _word_hashes(data[at[row]:at[end]])
        else:
            begins = at[row:end] - at[row]
            hashes, first = _hash_window(data[at[row]:at[end]], begins)
            cuts = np.append(np.searchsorted(first, begins), len(hashes))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                yield data[at[row + i]:at[row + i + 1]], hashes[a:b]
        row = end


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, in order."""
    for _, words in texts_and_words(texts):
        yield _shingle_hashes(words, width)
