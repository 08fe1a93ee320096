"""A quality score for documents: boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.boosting import Trees, fit
from tagtide.llm.shingles import texts_and_words
from tagtide.llm.work import stash

#: Labelled documents used to fit the trees, at most (about): a sample by hash of the id.
TRAINING_ROWS = 50_000

_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",", b"!?",
          b"|", b"#$%&*", b"@", b":/=", b"-_", b"'\"", b"<>{}[]()", bytes(range(0x80, 0x100))]
_OF_KIND = np.array([[b in kind for kind in _KINDS] for b in range(256)], float)


def statistics(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Statistics of one text from its bytes and word hashes; zeros where there is no text.

    Shares of the kinds of characters, the length, words per line and bytes per
    word, how many words are distinct, how often the most frequent word stands
    and how often a word follows itself.
    """
    out = np.zeros(len(_KINDS) + 7)
    if not len(data):
        return out
    kinds = np.bincount(data, minlength=256) @ _OF_KIND
    out[:len(_KINDS)] = kinds / len(data)
    out[-7] = np.log1p(len(data))
    if len(words):
        counts = np.unique(words, return_counts=True)[1]
        out[-6:] = (len(data) / len(words), len(words) / (kinds[4] + 1), len(counts) / len(words),
                    len(counts) / np.sqrt(len(words)), counts.max() / len(words),
                    (words[1:] == words[:-1]).sum() / len(words))
    return out


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(*x) for x in texts_and_words(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["id", "stats"])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``stats`` (an array of statistics) of every document's whole text, stored once."""
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return stash(texts.mapInArrow(_statistics_of, "id long, stats array<double>"), "statistics")


def sample_labels(labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """About ``most`` of the labelled documents, picked by a hash of their id.

    ``labels`` has ``id`` and ``label`` (0 or 1; other values and nulls are left out).
    """
    labels = labels.where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    share = min(1.0, most / max(1, labels.count()))
    return labels.where((F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)))


def fit_quality(stats: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on a sample of the labelled documents, whose statistics come to the driver.

    Of rows with the same id one is used.  Without any labelled document, every text scores 0.5.
    """
    rows = stats.join(sample_labels(labels, most), "id").groupBy("id", "label").agg(F.min("stats").alias("stats"))
    rows = rows.toArrow().sort_by("id")
    if not rows.num_rows:
        return fit(np.zeros((0, 1)), np.zeros(0))
    return fit(np.array(rows["stats"].to_pylist()), rows["label"].to_numpy().astype(float))


def text_score(text: Column, model: Trees) -> Column:
    """The score of a text, for use in a filter: no row has to be found again by its id."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [statistics(*x) for x in texts_and_words(texts)]
        return pa.array(model.score(np.array(rows)) if rows else [], pa.float64())
    return score(text)


def score_quality(stats: DataFrame, model: Trees) -> DataFrame:
    """``id`` and ``score`` (0 to 1) for every row of ``stats``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.record_batch([batch.column(0), pa.array(model.score(rows))], names=["id", "score"])
    return stats.select("id", "stats").mapInArrow(run, "id long, score double")
