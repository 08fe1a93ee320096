"""Ready-made jobs over a folder of tables, one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import (bpe_automaton, filter_audit, language, near_duplicates, packing, quality, sharding, simhash,
                         token_store, top_vectors)
from tagtide.session import table_path

#: Score from which a document counts as good.
GOOD = 0.7
#: Shards that training readers are given.
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    model = language.fit_letters(_table(spark, folder, "documents"))
    evidence = language.page_evidence(_table(spark, folder, "pages"))
    return language.identify_languages(evidence, model, "page_id", declared_col="declared", suffix_col="suffix",
                                       domain_col="domain", host_col="host")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    stats = quality.text_statistics(_table(spark, folder, "documents"))
    held_out = F.crc32(F.col("id").cast("string")) % 4 == 2
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = quality.score_quality(stats, quality.fit_quality(stats, labels.where(~held_out)))
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest inner products for every hundredth embedding, on components in 1/1024."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = _table(spark, folder, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_vectors.top_inner_products(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    return sharding.place_on_shards(_table(spark, folder, "documents").select("doc_id"), SHARDS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded by the tokenization automaton, as digests."""
    return bpe_automaton.tokenize(_table(spark, folder, "documents"), digests_only=True)


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from token files."""
    return token_store.read_token_files(token_store.write_token_files(_table(spark, folder, "documents")), with_ids=False)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source of documents, in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of those that differ in four bits or fewer."""
    return simhash.similar_fingerprints(_table(spark, folder, "documents"))
