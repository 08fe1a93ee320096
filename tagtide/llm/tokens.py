"""Token ids of whole texts, through caches of their blank-separated chunks.

A tokenizer encodes a text piece by piece, and no piece reaches over a blank
that a visible character follows.  So a text can be cut there: the ids of each
chunk are remembered, and a new chunk is split into pieces, of which only the
new ones go through the merges of the ``tokenizers`` library's model.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Chunks and pieces that one Python worker collects before it lets go of those not met since the last time.
CACHED_CHUNKS = 50_000
#: Finding the ids of a piece costs far more than putting a chunk together.
CACHED_PIECES = 200_000
#: With the library's merges a piece is found quickly, and workers keep what they remember while other steps run.
LIBRARY_PIECES = 50_000

#: Latin letters and signs up to here have no combining marks, so their normal form is themselves.
_PLAIN = "ɏ"
#: How byte-level models split a text.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BEFORE_WORD = regex.compile(r" (?=\S)")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_AS_LETTERS = str.maketrans({chr(b): letter for b, letter in byte_letters().items()})


def as_letters(text: str) -> str:
    """A text's UTF-8 bytes, each as its letter."""
    return text.encode().decode("latin-1").translate(_AS_LETTERS)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` is TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """A dictionary that works out missing values, or takes them from an ``earlier`` one."""

    def __init__(self, find: Callable, earlier: dict | None = None):
        super().__init__()
        self.find, self.earlier = find, earlier or {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.find(key)
        self[key] = value
        return value

    def renewed(self) -> Remembered:
        """An empty one that still knows what this one collected, but nothing from before."""
        self.earlier = {}
        return Remembered(self.find, self)


class _UnevenBlanks(Exception):
    """White space beside a blank: the text can't be cut at every blank."""


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids.

    ``encode_piece`` gives the ids of one piece (in letters that stand for
    bytes); without it, the library's merges do.  Text beyond plain Latin is first
    normalised by the tokenizer file's own rules.
    """

    def __init__(self, path: str, encode_piece: Callable[[str], bytes] | None = None, most_pieces: int | None = None):
        with open(path, encoding="utf-8") as file:
            split = (json.load(file)["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {})
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = {t.content: array("I", [i]).tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.keeps_blanks = not split
        self.pattern = regex.compile(split.get("Regex", _BYTE_LEVEL))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        if not encode_piece:
            model = self.tokenizer.model

            def encode_piece(piece: str) -> bytes:
                return array("I", [t.id for t in model.tokenize(piece)]).tobytes()

        self.most_pieces = most_pieces or CACHED_PIECES
        self.pieces = Remembered(lambda piece: encode_piece(as_letters(piece)))
        self.chunks = Remembered(self._encode_chunk)

    def _encode_chunk(self, chunk: str | tuple[str]) -> bytes:
        """A chunk has a blank before it, but for the first of a text, which comes in a tuple."""
        if self.keeps_blanks:
            if isinstance(chunk, tuple):
                chunk = chunk[0]
            elif not chunk or chunk[0].isspace():
                raise _UnevenBlanks
            else:
                chunk = " " + chunk
        return self._encode_run(chunk)

    def _encode_run(self, text: str) -> bytes:
        if self.tokenizer.normalizer:
            text = text.lower() if text.isascii() or max(text) <= _PLAIN else self.tokenizer.normalizer.normalize_str(text)
        word = text[1:] if text[:1] == " " and self.keeps_blanks else text
        if word.isalpha():
            return self.pieces[text]
        if word[:-1].isalpha() and word[-1] in ".,":
            return self.pieces[text[:-1]] + self.pieces[word[-1]]
        return b"".join([self.pieces[p] for p in self.pattern.findall(text)])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null is an empty text."""
        if not text:
            return b""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks = self.chunks.renewed()
        if len(self.pieces) > self.most_pieces:
            self.pieces = self.pieces.renewed()
        if self.cut and any(s in text for s in self.specials):
            return b"".join(self.specials.get(part) or self._encode_run(part) for part in self.cut.split(text) if part)
        chunks = text.split(" ")
        if self.keeps_blanks:
            chunks[0] = (chunks[0],)
        try:
            return b"".join(map(self.chunks.__getitem__, chunks))
        except _UnevenBlanks:
            first, *rest = _BEFORE_WORD.split(text)
            return self._encode_run(first) + b"".join([self._encode_run(" " + chunk) for chunk in rest])


@lru_cache(2)
def library_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file with the library's merges, one for each Python worker."""
    return TextEncoder(path, most_pieces=LIBRARY_PIECES)
