"""A small, independent parser for the relaxed JSON accepted in message bodies.

Used only to check the Spark validator by brute force: standard JSON plus
single-quoted strings, bare field names and ``/* */`` or ``//`` comments;
no NaN/Infinity, no trailing commas, no ``=``.  Objects come back as lists of
``(key, value)`` pairs so repeated keys stay visible.
"""

from __future__ import annotations

import json
import re

_NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
_BARE = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")


class RelaxedJSONError(ValueError):
    pass


class Number:
    def __init__(self, text: str):
        self.text = text

    @property
    def value(self) -> float:
        return float(self.text)


class Obj(list):
    """An object, as its ``(key, value)`` pairs in text order."""


class _Parser:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def fail(self, why: str):
        raise RelaxedJSONError(f"{why} at {self.i}")

    def blank(self):
        s = self.s
        while self.i < len(s):
            c = s[self.i]
            if c in " \t\r\n":
                self.i += 1
            elif s.startswith("/*", self.i):
                end = s.find("*/", self.i + 2)
                if end < 0:
                    self.fail("open comment")
                self.i = end + 2
            elif s.startswith("//", self.i):
                end = s.find("\n", self.i)
                self.i = len(s) if end < 0 else end + 1
            else:
                break

    def value(self):
        self.blank()
        if self.i >= len(self.s):
            self.fail("end of text")
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string()
        m = _NUMBER.match(self.s, self.i)
        if m and m.group(0):
            self.i = m.end()
            return Number(m.group(0))
        for word, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        self.fail("unexpected character")

    def string(self):
        quote = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                self.fail("open string")
            c = self.s[self.i]
            if c == quote:
                self.i += 1
                return "".join(out)
            if c == "\\":
                nxt = self.s[self.i + 1: self.i + 2]
                if nxt == "u":
                    out.append(json.loads('"' + self.s[self.i:self.i + 6] + '"'))
                    self.i += 6
                    continue
                mapping = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f",
                           "n": "\n", "r": "\r", "t": "\t"}
                if nxt not in mapping:
                    self.fail("bad escape")
                out.append(mapping[nxt])
                self.i += 2
                continue
            if ord(c) < 32:
                self.fail("control character in string")
            out.append(c)
            self.i += 1

    def key(self):
        self.blank()
        c = self.s[self.i: self.i + 1]
        if c in ("'", '"'):
            return self.string()
        m = _BARE.match(self.s, self.i)
        if not m:
            self.fail("bad key")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        self.i += 1
        pairs = Obj()
        self.blank()
        if self.s[self.i: self.i + 1] == "}":
            self.i += 1
            return pairs
        while True:
            k = self.key()
            self.blank()
            if self.s[self.i: self.i + 1] != ":":
                self.fail("expected colon")
            self.i += 1
            pairs.append((k, self.value()))
            self.blank()
            c = self.s[self.i: self.i + 1]
            self.i += 1
            if c == "}":
                return pairs
            if c != ",":
                self.fail("expected comma")

    def arr(self):
        self.i += 1
        items = []
        self.blank()
        if self.s[self.i: self.i + 1] == "]":
            self.i += 1
            return items
        while True:
            items.append(self.value())
            self.blank()
            c = self.s[self.i: self.i + 1]
            self.i += 1
            if c == "]":
                return items
            if c != ",":
                self.fail("expected comma")


def parse(text: str):
    p = _Parser(text)
    v = p.value()
    p.blank()
    if p.i != len(text):
        p.fail("text after the value")
    return v


def _whole_int(v) -> bool:
    if isinstance(v, bool) or v is None:
        return False
    try:
        x = float(v.text if isinstance(v, Number) else v)
    except (ValueError, TypeError):
        return False
    return x == x and abs(x) != float("inf") and x == int(x) and -2**31 <= x <= 2**31 - 1


def _finite(v) -> bool:
    if isinstance(v, bool) or v is None:
        return False
    try:
        x = float(v.text if isinstance(v, Number) else v)
    except (ValueError, TypeError):
        return False
    return x == x and abs(x) != float("inf")


def body_is_valid(text) -> bool:
    """The message-body rule, decided independently of Spark."""
    if text is None:
        return False
    try:
        env = parse(text)
    except (RelaxedJSONError, IndexError, ValueError):
        return False
    if not isinstance(env, Obj):
        return False
    keys = [k for k, _ in env]
    if len(set(keys)) != len(keys):
        return False
    for _, readings in env:
        if not isinstance(readings, list) or isinstance(readings, Obj):
            return False
        for r in readings:
            if not isinstance(r, Obj):
                return False
            fields = dict(r)
            if fields.get("q") is not None and not _whole_int(fields["q"]):
                return False
            if fields.get("v") is not None and not _finite(fields["v"]):
                return False
    return True
