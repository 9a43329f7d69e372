"""Prepare a corpus for training: drop poor and wordless documents, keep one of
each group of near copies, mix the sources, and encode the result.

Each stage takes (spark, docs, tables_dir) and returns documents in the columns
of the table `documents`, the last one token ids.  `run` writes every stage's
result to the shared folder and reads it again, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.bpe import encode_texts, read_tokenizer
from cellarml.llm.jaccard import keep_one_of_each
from cellarml.llm.language import label_languages, learn_languages
from cellarml.llm.mixture import repeat_documents
from cellarml.llm.quality import keep_good, learn_quality
from cellarml.llm.queries import WORD_TOKENIZER
from cellarml.sources.storage import new_work_dir
from cellarml.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the nearest labelled ones do not speak against."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return keep_good(docs, learn_quality(read_table(spark, tables_dir, "documents"), labels), threshold=0.3)


def set_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Correct each document's language; documents without a letter go."""
    known = read_table(spark, tables_dir, "documents")
    return label_languages(docs, learn_languages(known, known.select("doc_id", F.col("lang").alias("label"))))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat the sources' documents up to three times, towards weights 5, 2 and 1."""
    return repeat_documents(docs, weights=(5, 2, 1), max_epochs=3)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokenizer = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{WORD_TOKENIZER}")
    return encode_texts(docs, tokenizer).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", drop_poor),
    ("language", set_language),
    ("near copies", drop_copies),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the prepared corpus."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
