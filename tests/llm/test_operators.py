"""The training-data operators against brute force, round trips and held-out labels.

All texts, vectors and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtide.llm import (bpe_automaton, edit_fingerprints, language, near_duplicates, packing, preference, quality,
                         sharding, token_store, tokens, top_vectors)
from tagtide.llm.boosting import fit
from tagtide.session import table_path

ODD_TEXTS = [None, "", " ", "one", "two words", "a  b   c ", "\n\n x", "tab\tand\nbreaks \n", "é É İ Σας", "<|endoftext|> <|startoftext|>",
             "it's we'll  's", "word " * 40_000, "x" * 50_000, "!!!! ???? 12345", "中文 한국어 😀", "one", "one"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None, None), (3, "one", "en", "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")


def _alike(texts, width, percent):
    """Component of each text by comparing all pairs."""
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root, sets


def test_near_duplicates_equal_all_pairs(spark):
    r = random.Random(3)
    base = [[r.choice("abcdefghij") * r.randint(1, 5) for _ in range(n)] for n in (5, 9, 40, 120, 300)]
    texts = ["", None, "ABC def ghi jkl", "abc DEF ghi jkl"]
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            own = list(words)
            for _ in range(edits):
                own[r.randrange(len(own))] = f"new{r.random()}"
            texts.append(" ".join(own))
    want, sets = _alike(texts, 5, 80)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == want
    assert [r.n_shingles for r in got] == list(map(len, sets))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_miss_groups_keep_their_links(spark):
    """Many copies of one text, of which some are linked only through a few others."""
    r = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for edits in [r.randint(0, 9) for _ in range(60)]:
        own = list(words)
        for _ in range(edits):
            own[r.randrange(200)] = f"n{r.random()}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [x.component_id for x in near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()]
    assert got == _alike(texts, 5, 80)[0]


def test_top_vectors_equal_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = r.integers(-300, 300, (600, 16))
    vectors[100:300] = vectors[0]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + [(None, [1] * 16), (900, None), (901, [None] * 16), (902, [1, 2])], "id long, vector array<long>")
    got = top_vectors.top_inner_products(frame, frame.where("id % 50 = 0"), 10).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 600, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert [tuple(x) for x in got] == want


def test_bounds_of_a_large_block_lose_nothing():
    r = np.random.default_rng(2)
    vectors, queries = r.integers(-500, 500, (3000, 4)), r.integers(-500, 500, (20, 4))
    for query, (rows, scores) in zip(queries, top_vectors.highest(vectors, queries, 5)):
        assert np.sort(scores)[-5:].tolist() == np.sort(vectors @ query)[-5:].tolist()
        assert scores.tolist() == (vectors[rows] @ query).tolist()


def test_reading_stops_before_all_scores_are_worked_out():
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(2000, 64)) * 128).astype(int)
    for query, (rows, scores) in zip(vectors[:20], top_vectors.highest(vectors, vectors[:20], 11)):
        assert len(rows) <= 2000 / 16
        assert np.sort(scores)[-11:].tolist() == np.sort(vectors @ query)[-11:].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoders_equal_the_library(spark, sf0001, name):
    path = tokens.tokenizer_path(name)
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(table_path(sf0001, "documents")).limit(60).collect()]
    r = random.Random(1)
    texts += ["".join(r.choice([" ", "a", "B", "'s", "1", ".", "\t", "\n", "́", "中", "aa", "!"]) for _ in range(12)) for _ in range(500)]
    want = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [tokens.library_encoder(path).encode(t) for t in texts] == want
    if name.startswith("word"):
        encoder, labels = bpe_automaton.automaton_encoder(path)
        assert [encoder.encode(t) for t in texts] == want
        assert all(bpe_automaton.decode(w, labels) == library.decode(np.frombuffer(w, "<u4").tolist(), skip_special_tokens=False)
                   for w in want)


def test_encoder_lets_go_of_words_no_longer_met(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_CHUNKS", 50)
    monkeypatch.setattr(tokens, "CACHED_PIECES", 50)
    found = []
    encoder = tokens.TextEncoder(tokens.tokenizer_path("word_bpe_49k.json"), lambda piece: found.append(piece) or bytes(4))
    for i in range(500):
        encoder.encode(f"some common {chr(97 + i // 26)}{chr(97 + i % 26)}")
    assert sum("common" in piece for piece in found) == 1
    for kept in (encoder.chunks, encoder.pieces):
        assert len(kept) + len(kept.earlier) < 120 and not kept.earlier.earlier


def test_a_worker_holds_a_vocabulary_once_and_few_pieces(monkeypatch):
    class Counted:
        files = []

        @classmethod
        def from_file(cls, path):
            cls.files.append(path)
            return Tokenizer.from_file(path)

    monkeypatch.setattr(tokens, "Tokenizer", Counted)
    path = tokens.tokenizer_path("word_bpe_49k.json")
    encoder = tokens.library_encoder.__wrapped__(path)
    assert Counted.files == [path]
    for start in range(0, 120_000, 1000):
        encoder.encode(" ".join("".join(chr(97 + int(d)) for d in str(i)) for i in range(start, start + 1000)))
    assert len(encoder.pieces) + len(encoder.pieces.earlier) < 110_000


def test_packing_places_every_token_once(spark, sf0001, odd_docs):
    docs = spark.read.parquet(table_path(sf0001, "documents")).select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    rows = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    used = rows.groupby("sequence_id")["length"]
    assert ((used.cumsum() - rows["length"]) == rows["offset"]).all() and used.sum().max() <= 2048
    assert used.ngroups <= 1.02 * rows["length"].sum() / 2048 + 1
    encoder = tokens.library_encoder(tokens.tokenizer_path("word_bpe_49k.json"))
    want = Counter()
    for doc_id, text in docs.collect():
        ids = encoder.encode(text) + bytes(4)
        for piece, at in enumerate(range(0, len(ids), 4 * 2048)):
            part = ids[at:at + 4 * 2048]
            want[doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)] += 1
    doc_ids = rows["doc_id"].astype(object).where(rows["doc_id"].notna(), None)
    assert Counter(zip(doc_ids, rows["piece"], rows["start"], rows["length"], rows["ids_crc32"])) == want


def test_packing_spreads_copies_without_an_id(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 200)
    rows = packing.pack_documents(spark.range(2000).selectExpr("cast(null as long) doc_id", "'the same text' text")).toPandas()
    shards = (rows["sequence_id"] % 10).value_counts()
    assert len(rows) == 2000 and len(shards) == 10 and shards.max() < 300


@pytest.mark.parametrize("file_ids", [1, 60, token_store.FILE_IDS])
def test_token_files_return_every_document(spark, odd_docs, file_ids):
    listed = token_store.write_token_files(odd_docs, ranges=3, file_ids=file_ids)
    assert file_ids > 1 or [r.n_docs for r in listed.collect()] == [1] * odd_docs.where("doc_id is not null").count()
    got = token_store.read_token_files(listed).orderBy("start").collect()
    encoder = tokens.library_encoder(tokens.tokenizer_path("byte_bpe_50k.json"))
    docs = odd_docs.where("doc_id is not null").orderBy("doc_id").collect()
    want = [encoder.encode(r.text) + bytes(4) for r in docs]
    assert [r.doc_id for r in got] == [r.doc_id for r in docs]
    assert Counter(bytes(r.ids) for r in got) == Counter(want)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in got)


def test_elias_fano_selects_every_number():
    r = np.random.default_rng(1)
    for values in (np.sort(r.integers(0, 10**9, 1000)), np.zeros(5, np.int64), np.arange(300), np.array([0, 2**40])):
        code = token_store.EliasFano.encode(values)
        assert values.tolist() == [code.select(i) for i in range(len(values))]
        for first, count in ((0, len(values)), (1, len(values) - 1), (len(values) // 2, 1), (len(values) // 3, len(values) // 2), (0, 0)):
            assert code.numbers(first, count).tolist() == values[first:first + count].tolist()


def test_quality_on_held_out_labels(spark, sf001):
    stats = quality.text_statistics(spark.read.parquet(table_path(sf001, "documents")))
    labels = spark.read.parquet(table_path(sf001, "labels")).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = quality.fit_quality(stats, labels.where("id % 3 <> 0"))
    rows = quality.score_quality(stats, model).join(labels.where("id % 3 = 0"), "id").toPandas()
    assert ((rows["score"] >= 0.5) == (rows["label"] == 1)).mean() > 0.95


def test_trees_learn_a_rule_and_one_kind_of_label():
    rows = np.random.default_rng(1).random((2000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    assert ((fit(rows[:1500], labels[:1500]).score(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95
    assert fit(rows, np.ones(2000)).score(rows).min() > 0.9


def test_languages(spark, sf001, odd_docs):
    docs = spark.read.parquet(table_path(sf001, "documents"))
    model = language.fit_letters(docs)
    found = language.identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("language = lang").count() >= 0.97 * docs.count()
    odd = language.identify_languages(odd_docs, model, declared_col="lang", host_col="source").collect()
    assert len(odd) == odd_docs.count()
    assert {r.language for r in odd if r.doc_id in (0, 1, 2)} == {"und"}


def test_rare_languages_take_part(spark):
    """Two Greek and three Finnish texts among thousands of others, many of them copies or null."""
    r = random.Random(4)
    words = {"en": "the and of with that was from have this which their would there been".split(),
             "fi": "ja on ei että hän mutta kuin niin myös ovat joka sitten yhdessä päivää".split(),
             "el": "και το της είναι από για στην αυτό που δεν θα τους όταν ήταν".split()}

    def text(language):
        return " ".join(r.choice(words[language]) for _ in range(80))

    rows = [(text("en"), "en") for _ in range(4000)] + [("the same text", "en")] * 3000 + [(None, "en")] * 3000
    rows += [(text("el"), "el") for _ in range(2)] + [(text("fi"), "fi") for _ in range(3)] + [("xqzj", "und"), ("ab", "tiny")]
    model = language.fit_letters(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["el", "en", "fi", "tiny", "und"]
    noise = "".join(r.choice("bcdfghjklmnpqrstvwxz") for _ in range(300))
    new = [text("en")] * 2000 + [text("el"), text("fi"), noise + " ab"]
    found = language.identify_languages(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model)
    assert [x.language for x in found.where("doc_id >= 1999").orderBy("doc_id").collect()] == ["en", "el", "fi", "und"]


def test_sources_decide_what_a_text_leaves_open(spark, sf001):
    model = language.fit_letters(spark.read.parquet(table_path(sf001, "documents")))
    german = "der die und ist nicht mit einer von zu keit lich schung"
    rows = [(i, german, "german.example") for i in range(40)] + [(100, "er", "german.example"), (101, "er", None)]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, host string"), model,
                                        host_col="host").where("doc_id = 100").first()
    assert found.language == "de"


def test_fingerprints(spark):
    r = random.Random(1)
    text = "".join(r.choice("abcdefgh ") for _ in range(3000))
    edited, other = text[:1000] + "xyz" + text[1010:], "".join(r.choice("abcdefgh ") for _ in range(3000))
    a, b, c, d, e = edit_fingerprints.fingerprints([text, edited, other, text, ""])
    assert a == d and e == "" and edit_fingerprints.likeness(a, a) == 1
    assert edit_fingerprints.likeness(a, b) > 0.85 > 0.2 > edit_fingerprints.likeness(a, c)
    docs = spark.createDataFrame([(5, text), (2, edited), (7, other), (9, text), (1, ""), (3, None), (None, text)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in edit_fingerprints.similar_texts(docs).collect()}
    assert got == {5: 2, 2: 2, 7: 7, 9: 2, 1: 1, 3: 3, None: None}


def _edited(r, text, edits):
    """``text`` with so many single characters replaced, removed or inserted, spread over it."""
    out = list(text)
    for i in r.sample(range(len(text)), edits):
        out[i] = r.choice([r.choice("abcdefgh "), "", out[i] + r.choice("abcdefgh ")])
    return "".join(out)


def test_similar_texts_with_edits_all_over(spark):
    """Every pair is within the distance by how it was made; the texts of different pairs are unrelated."""
    r = random.Random(2)
    texts = []
    for length in (300, 3000, 6000):
        for percent in (1, 3, 5, 7, 9, 10):
            for _ in range(3):
                text = "".join(r.choice("abcdefgh ") for _ in range(length))
                texts += [text, _edited(r, text, int(length * percent / 100))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.class_id for x in edit_fingerprints.similar_texts(docs).collect()}
    assert all(got[i] in (i, i - i % 2) for i in got)
    assert sum(got[i] == i - 1 for i in range(1, len(texts), 2)) >= 0.98 * len(texts) / 2


def test_shards_are_even_and_stable(spark, odd_docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_table(names, 10_007), sharding.slot_table(names[:-1], 10_007)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert (before != after).mean() < 0.2
    placed = sharding.place_on_shards(odd_docs, names, slots=10_007)
    assert placed.count() == odd_docs.count()
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()


def test_preferences(spark):
    turn = "array<struct<role:string,text:string>>"
    u, a, b = ("user", "hi"), ("assistant", "yes <|end|>"), ("assistant", None)
    rows = [(1, [u, a], [u, b]), (2, [u, a], [u, a]), (3, [u], [u, a]), (4, None, [a]), (5, [], None)]
    got = {r.pair_id: r for r in preference.format_preferences(
        spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")).collect()}
    assert [got[i].n_shared for i in range(1, 6)] == [1, 2, 1, 0, 0]
    assert got[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\n", False), ("yes < |end|><|end|>\n", True)]
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert got[2].chosen == got[2].rejected == got[3].chosen == []


def test_odd_and_empty_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert near_duplicates.near_duplicates(docs).count() == n
        assert quality.text_statistics(docs).count() == n
        assert packing.pack_documents(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        assert edit_fingerprints.similar_texts(docs).count() == n
        digests = bpe_automaton.tokenize(docs, digests_only=True).collect()
        assert len(digests) == n
        assert all(r.ids_sha256 == hashlib.sha256(b"").hexdigest() for r in digests if r.doc_id in (0, 1, 2))
        assert token_store.read_token_files(token_store.write_token_files(docs)).count() == docs.where("doc_id is not null").count()
