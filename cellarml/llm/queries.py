"""Jobs over a folder of tables: each reads `documents` or `embeddings` whole and
returns one result table.  Texts come as (doc_id, text, lang, source), labels as
(doc_id, quality, toxic), vectors as (vec_id, embedding)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.bpe import encoding_digests, read_tokenizer
from cellarml.llm.graph import nearest_by_graph
from cellarml.llm.jaccard import join_similar
from cellarml.llm.language import identify_languages, learn_languages
from cellarml.llm.mixture import mix_sources
from cellarml.llm.quality import learn_quality, score_quality
from cellarml.llm.segments import nearest_by_product
from cellarml.llm.shards import assign_shards
from cellarml.llm.toxicity import score_toxicity
from cellarml.llm.vectors import finite
from cellarml.llm.warc import read_archive, write_archive
from cellarml.sources.storage import new_work_dir
from cellarml.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def id_fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by the exact product of
    components in steps of 1/1024."""

    def steps(x: Column) -> Column:
        scaled = x.cast("double") * 1024  # from 2**52 on, every double is a whole number
        return F.when(finite(x), F.when(F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")).otherwise(scaled))

    return nearest_by_product(read_table(spark, tables_dir, "embeddings"), F.transform("embedding", steps), F.col("vec_id") % 100 == 0, k=10)


def graph_vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth one."""
    return nearest_by_graph(read_table(spark, tables_dir, "embeddings"), "embedding", F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of learning."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(id_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(documents, labels, threshold=0.7)
    return scores.select("doc_id", (id_fold(3) == 1).alias("held_out"), "score", "predicted", "evidence")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose texts share four fifths of their five-word shingles."""
    return join_similar(read_table(spark, tables_dir, "documents"), threshold=0.8)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of learning."""
    documents = read_table(spark, tables_dir, "documents")
    labels = documents.where(id_fold(4) != 2).select("doc_id", F.col("lang").alias("label"))
    found = identify_languages(documents, learn_languages(documents, labels))
    return found.select("doc_id", (id_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2 and 1 in turn and
    repeat at most three times."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "whole", "part")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of learning."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(id_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(documents, learn_quality(documents, labels), threshold=0.3)
    return scores.select("doc_id", (id_fold(5) == 0).alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(read_table(spark, tables_dir, "documents"), read_tokenizer(f"{folder}/{WORD_TOKENIZER}"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 equal shards, and its shard if there were 17."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), "doc_id", "text", [1.0] * 16)
    return placed.withColumn("law", F.lit("key")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as a WARC archive and return what its records say of them."""
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).drop("payload")
