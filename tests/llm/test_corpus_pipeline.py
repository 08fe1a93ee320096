"""The filters of the corpus pipeline on rows whose ids are missing, repeated or shared.

The added texts are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tagtide.session import table_path


def _docs(spark, folder, rows):
    """``rows`` of (doc_id, text) as documents with the columns of the table in ``folder``."""
    table = spark.read.parquet(table_path(folder, "documents"))
    own = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("made-up")})
    return own.select(*(F.col(f.name).cast(f.dataType) if f.name in own.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in table.schema))


def _kept(frame):
    return Counter((r.doc_id, r.text) for r in frame.select("doc_id", "text").collect())


def test_copies_go_whatever_their_ids(spark, sf0001):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "green", "blue"))
    rows = [(9, one), (7, one), (7, one), (None, one), (None, two), (None, two), (5, three), (5, two + " more")]
    docs = _docs(spark, sf0001, rows)
    got = corpus_pipeline.no_near_duplicates(spark, docs, sf0001)
    assert got.columns == docs.columns
    assert _kept(got) == Counter([(7, one), (5, three), (5, two + " more")])


def test_each_row_is_judged_by_its_own_text(spark, sf001):
    table = spark.read.parquet(table_path(sf001, "documents"))
    good = corpus_pipeline.good_quality(spark, table, sf001).where("lang = 'en'").orderBy("doc_id").first().text
    bad = "$$$ ### 1234 !!!! " * 40
    more = _docs(spark, sf001, [(-1, good), (-1, bad), (None, good), (None, bad), (-2, good), (-2, good)])
    want = Counter({(-1, good): 1, (None, good): 1, (-2, good): 2})
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.known_language):
        if stage is corpus_pipeline.known_language:
            more = more.withColumn("text", F.when(F.col("text") == bad, "1234 5678").otherwise(F.col("text")))
        got = stage(spark, table.unionByName(more), sf001)
        assert _kept(got.where("doc_id is null or doc_id < 0")) == want


def test_extra_columns_keep_their_names_and_values(spark, sf0001):
    docs = spark.read.parquet(table_path(sf0001, "documents"))
    wide = docs.withColumns({"row": F.lit("mine"), "stage_row": F.col("doc_id"), "id": F.lit(None).cast("string"), "a.b": F.lit(1)})
    for _, stage in corpus_pipeline.STAGES[:3]:
        got = stage(spark, wide, sf0001)
        assert got.columns == wide.columns and got.where("`row` = 'mine' and stage_row = doc_id").count() == got.count() > 0
        assert _kept(got) == _kept(stage(spark, docs, sf0001))
