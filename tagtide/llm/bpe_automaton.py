"""Byte-pair encoding by a deterministic automaton instead of repeated merging.

A word is encoded correctly exactly if each of its tokens may follow the one
before.  Start with an automaton in which every symbol may follow every other.
Each merge of a and b, in order of rank, puts a gadget into it: after a, the arc
b goes away, and wherever a could be followed by b, there is now an arc for the
joined token ab.  A new token leaves to where b led, and starts where a started,
so whether an arc stands between two tokens follows from their parts and from
the merges made earlier; an arc is traced through the gadgets once, and
then it stays in a table.

To encode a word, walk it letter by letter.  The automaton is deterministic:
exactly one token can end at each letter, the one with an open arc from the token
that ends where it starts.  The tokens on the way back from the word's end are its
code.  To decode, emit the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.tokens import Remembered, TextEncoder, tokenizer_path

#: Arcs that one Python worker keeps at most before it starts afresh.
KEPT = 1_000_000


class Automaton:
    """The automaton of a vocabulary (token to id) and its merges in order of rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.ids, self.word_end = vocabulary, word_end
        self.labels = {i: token for token, i in vocabulary.items()}
        self.rank = {(vocabulary[a], vocabulary[b]): n for n, (a, b) in enumerate(merges)}
        self.made = {vocabulary[a + b]: (n, vocabulary[a], vocabulary[b]) for n, (a, b) in enumerate(merges)}
        self.inner = self._tails(t for t in vocabulary if not word_end or not t.endswith(word_end))
        self.final = self._tails(t for t in vocabulary if t.endswith(word_end)) if word_end else self.inner
        self.arcs = Remembered(lambda arc: self._trace(arc >> 32, arc & 0xFFFFFFFF))

    def _tails(self, tokens: Iterable[str]) -> dict[str, int]:
        """The ends of tokens, without the mark of a word's end: the id where it is a whole token, else -1."""
        tails: dict[str, int] = {}
        for token in tokens:
            letters = token.removesuffix(self.word_end)
            for start in range(1, len(letters)):
                tails.setdefault(letters[start:], -1)
            tails[letters] = self.ids[token]
        return tails

    def _trace(self, a: int, b: int) -> bool:
        """Undo the merges of both tokens, the latest first; no earlier merge may have joined their edges.

        Of equal merges the left one is made first.
        """
        earliest = len(self.rank)
        while True:
            if self.rank.get((a, b), earliest) < earliest:
                return False
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a and (not made_b or made_a[0] > made_b[0]):
                earliest, a = made_a[0], made_a[2]
            elif made_b:
                earliest, b = made_b[0] + 1, made_b[1]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """The token ids of one pre-split word."""
        if len(self.arcs) > KEPT:
            self.arcs.clear()
        arcs, token_of, n = self.arcs, self.inner.get, len(word)
        last, begin = [0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            if end == n:
                token_of = self.final.get
            for start in range(end - 1, -1, -1):
                token = token_of(word[start:end])
                if token is None:
                    raise ValueError(f"the vocabulary has no symbol for {word[end - 1]!r}")
                if token >= 0 and (not start or arcs[last[start] << 32 | token]):
                    last[end], begin[end] = token, start
                    break
        out = []
        while n:
            out.append(last[n])
            n = begin[n]
        return out[::-1]


@lru_cache(1)
def automaton_encoder(path: str) -> tuple[TextEncoder, dict[int, str]]:
    """A text encoder that runs on the automaton of a tokenizer file, and the label of each id."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    automaton = Automaton(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]],
                          model["end_of_word_suffix"] or "")
    encoder = TextEncoder(path, lambda word: array("I", automaton.encode(word)).tobytes())
    labels = automaton.labels | {int.from_bytes(i, "little"): text for text, i in encoder.specials.items()}
    return encoder, labels


def decode(ids: bytes, labels: dict[int, str]) -> str:
    """The labels of little-endian unsigned 32-bit ids, with blanks between."""
    return " ".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None,
             digests_only: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    ``path`` is a tokenizer file of a model with word ends and no decoder of its
    own.  Returns the id, n_tokens, ids (binary, little-endian unsigned 32 bits)
    and decoded; with ``digests_only``, ids_sha256 and decoded_sha256 in place of
    the last two.  A null text is an empty one: no ids, and "" decoded.
    """
    path = path or tokenizer_path("word_bpe_49k.json")
    names = ["ids_sha256", "decoded_sha256"] if digests_only else ["ids", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, labels = automaton_encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, ids, texts = [], [], []
                for text in part.column(1):
                    encoded = encoder.encode(text.as_py())
                    decoded = decode(encoded, labels)
                    counts.append(len(encoded) // 4)
                    ids.append(hashlib.sha256(encoded).hexdigest() if digests_only else encoded)
                    texts.append(hashlib.sha256(decoded.encode()).hexdigest() if digests_only else decoded)
                yield pa.record_batch([part.column(0), pa.array(counts, pa.int64()),
                                       pa.array(ids, pa.string() if digests_only else pa.binary()),
                                       pa.array(texts, pa.string())], names=[id_col, "n_tokens", *names])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, {names[0]} {'string' if digests_only else 'binary'}, {names[1]} string")
