"""Language identification that weighs a text against what its source claims.

For each document four kinds of evidence are multiplied:

* how likely its letters are in each language (letter pairs, learnt from
  documents whose language is known);
* the language its markup declares, by how often that declaration stands on
  texts of each language;
* the suffix of its address, likewise;
* the languages of its host: the host's own counts, smoothed towards those of
  its domain, which are smoothed towards all documents.

The counts are grouped sums of the probabilities that the texts alone give, and
leave out the document in question.  ``und`` (undetermined) stands beside the
languages for text that fits none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.shingles import texts_and_words
from tagtide.llm.work import stash

#: Distinct texts of each language used to learn its letter pairs, at most (about): a sample by hash of the text.
TRAINING_TEXTS = 20_000
#: Most that a pair unseen in a language counts there, as a share of what it counts for ``und``: a
#: language known from a few words must not take the texts that fit none.
UNSEEN = 1 / 4
#: Languages whose pairs a task counts at a time.
_COUNTED = 64
#: Letter pairs that a text's evidence counts for at most: neighbouring pairs aren't independent.
MOST_PAIRS = 100
#: Documents that a parent level (domain, all) counts for in a host's prior.
PARENT_WEIGHT = 5.0
UNDETERMINED = "und"

_LETTER = np.full(256, 0x20, np.uint16)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_LETTER[0x80:] = range(0x80, 0x100)


@dataclass
class LetterModel:
    """Log probability of each pair of bytes by language; the last language is ``und``."""

    languages: list[str]
    log_pairs: np.ndarray


def _pairs(data: np.ndarray) -> np.ndarray:
    """Pairs of neighbouring letters, in lower case; whatever isn't a letter is a blank."""
    letters = _LETTER[data]
    pairs = (letters[:-1] << np.uint16(8)) | letters[1:]
    return pairs[pairs != 0x2020]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, (data, _) in zip(batch.column(0).to_pylist(), texts_and_words(batch.column(1))):
            if language not in counts:
                if len(counts) == _COUNTED:
                    yield from _counted(counts)
                    counts.clear()
                counts[language] = np.zeros(1 << 16, np.int64)
            counts[language] += np.bincount(_pairs(data), minlength=1 << 16)
    yield from _counted(counts)


def _counted(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for language, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.record_batch([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                              names=["language", "pair", "n"])


def fit_letters(docs: DataFrame, text_col: str = "text", language_col: str = "lang",
                most: int = TRAINING_TEXTS) -> LetterModel:
    """Learn the letter pairs of every language from about ``most`` distinct texts of each.

    However rare a language is among the documents, it takes part if any of its
    texts has a letter.  Null and empty texts and copies don't count, nor do
    documents marked as undetermined.
    """
    known = docs.select(F.col(language_col).alias("language"), F.col(text_col).alias("text")).where(
        F.col("text").isNotNull() & (F.col("text") != "") & ~F.col("language").isin("", UNDETERMINED)
    ).withColumn("key", F.xxhash64("text"))
    parts = 10**15  # of the range of hashes
    shares = known.groupBy("language").agg(
        (F.least(F.lit(1.0), most / F.approx_count_distinct("key", 0.02)) * parts).cast("long").alias("below"))
    picked = known.join(F.broadcast(shares), "language").where(F.pmod("key", F.lit(parts)) < F.col("below"))
    counts = picked.dropDuplicates(["language", "key"]).select("language", "text").mapInArrow(
        _count_pairs, "language string, pair long, n long").groupBy("language", "pair").agg(F.sum("n").alias("n"))
    found = {language: own for language, own in counts.toPandas().groupby("language")}
    languages = sorted(found)
    out = np.full((len(languages) + 1, 1 << 16), 1 / 4096, np.float32)
    for i, language in enumerate(languages):
        n = np.zeros(1 << 16)
        n[found[language]["pair"]] = found[language]["n"]
        share = (n + 0.05) / (n.sum() + 0.05 * 4096)
        out[i] = np.where(n > 0, share, np.minimum(share, UNSEEN / 4096))
    return LetterModel([*languages, UNDETERMINED], np.log(out, out=out))


def _text_evidence(model: LetterModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(model.languages)))
            for i, (data, _) in enumerate(texts_and_words(batch.column(0))):
                pairs = _pairs(data)
                if len(pairs):
                    counts = np.bincount(pairs, minlength=1 << 16)
                    seen = np.flatnonzero(counts)
                    rows[i] = model.log_pairs[:, seen] @ counts[seen] * min(1, MOST_PAIRS / len(pairs))
                else:
                    rows[i, :-1] = -MOST_PAIRS  # no letter at all: undetermined
            yield pa.record_batch([*batch.columns[1:], *(pa.array(list(x), pa.list_(pa.float64())) for x in (rows, _normal(rows)))],
                                  names=[*batch.schema.names[1:], "text_log", "p"])
    return run


def _normal(logs: np.ndarray) -> np.ndarray:
    """Probabilities from a row of log weights for each document."""
    weights = np.exp(logs - logs.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _combine(languages: list[str], total: np.ndarray):
    """Weigh the text's evidence with the counts of its keys, all without the document itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def numbers(name: str) -> np.ndarray:
                return np.array([x or [0.0] * len(languages) for x in batch.column(name).to_pylist()]).reshape(-1, len(languages))

            logs, own = numbers("text_log"), numbers("p")
            others = {key: np.maximum(numbers(f"n_{key}") - own, 0) for key in ("declared", "suffix", "domain", "host")}
            prior = (total + 1) / (total.sum() + len(total))
            for level in ("domain", "host"):
                prior = (others[level] + PARENT_WEIGHT * prior) / (others[level].sum(axis=1, keepdims=True) + PARENT_WEIGHT)
            combined = logs + np.log(prior)
            for key in ("declared", "suffix"):
                known = batch.column(f"n_{key}").is_valid().to_numpy(zero_copy_only=False)
                combined += np.where(known[:, None], np.log((others[key] + 1) / (total + 20)), 0)
            share = _normal(combined)
            yield pa.record_batch([batch.column("id"), pa.array([languages[i] for i in share.argmax(axis=1)], pa.string()),
                                   pa.array(share.max(axis=1), pa.float64()),
                                   pa.array([languages[i] for i in own.argmax(axis=1)], pa.string())],
                                  names=["id", "language", "confidence", "text_language"])
    return run


def identify_languages(docs: DataFrame, model: LetterModel, id_col: str = "doc_id", text_col: str = "text",
                       declared_col: str | None = None, suffix_col: str | None = None,
                       domain_col: str | None = None, host_col: str | None = None) -> DataFrame:
    """The language of every document: its id, language, confidence and text_language.

    ``confidence`` is the language's share of the combined evidence, and
    ``text_language`` what the text alone says.  Columns that aren't named, and
    nulls in those that are, are no evidence either way.  A text without a
    letter (null and empty ones too) is ``und``.  Every row is returned, repeated
    ones too, with its id as it is.
    """
    def column(name: str | None) -> Column:
        return F.col(name).cast("string") if name else F.lit(None).cast("string")

    keys = {"declared": declared_col, "suffix": suffix_col, "domain": domain_col, "host": host_col}
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"),
                       *(column(c).alias(k) for k, c in keys.items()))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    n = len(model.languages)
    rows = stash(rows.mapInArrow(_text_evidence(model), f"{kept}, text_log array<double>, p array<double>"), "evidence")

    def sums(frame: DataFrame, name: str) -> DataFrame:
        return frame.agg(F.array(*(F.sum(F.col("p")[i]) for i in range(n))).alias(name))

    total = np.array([x or 0.0 for x in sums(rows, "n_all").first()["n_all"]])
    for key, name in keys.items():
        if name:
            rows = rows.join(sums(rows.where(F.col(key).isNotNull()).groupBy(key), f"n_{key}"), key, "left")
        else:
            rows = rows.withColumn(f"n_{key}", F.lit(None).cast("array<double>"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text_log", "p", *(f"n_{key}" for key in keys)).mapInArrow(
        _combine(model.languages, total), f"id {id_type}, language string, confidence double, text_language string"
    ).withColumnRenamed("id", id_col)


def page_evidence(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Text, declared language, address suffix, domain and host of raw web pages."""
    html, host = F.col(html_col), F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    named = F.when(host != "", host)
    labels = F.split(named, r"\.")
    declared = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return pages.select(F.col(id_col), text.alias("text"), F.when(declared != "", declared).alias("declared"),
                        F.element_at(labels, -1).alias("suffix"),
                        F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
                        named.alias("host"))
