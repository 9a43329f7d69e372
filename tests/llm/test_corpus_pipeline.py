"""The whole corpus pipeline on small made-up tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, label int"


def test_pipeline_on_odd_and_on_no_documents(spark, scratch):
    draw = random.Random(2)
    words = {k: ["".join(draw.choice(letters) for _ in range(5)) for _ in range(300)] for k, letters in {"a": "abcdefgh", "b": "stuvwxyz"}.items()}
    poor = lambda i: i % 5 == 0
    text = lambda i, k: " ".join(draw.choice(words[k]) for _ in range(60)) + " spam buy now" * 15 * poor(i)
    rows = [(i, text(i, "ab"[i % 2]), "ab"[i % 2], ["s", "t", None][i % 3], None, 0.5, 1) for i in range(400)]
    good = rows[1]
    rows += [(500, good[1], *good[2:]), (501, f"{good[1]} end", *good[2:]), good]  # a copy, a near copy, a repeated row
    rows += [(600, None, None, None, None, None, None), (601, "", "a", "s", 0, 0.0, 0), (602, "?! 12", "b", "t", 5, 0.0, 0), (None, rows[2][1], *rows[2][2:])]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    documents.write.parquet(f"{scratch}/odd/documents.parquet")
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 5 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{scratch}/odd/labels.parquet")
    stages, docs = {}, documents
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, f"{scratch}/odd").write.parquet(f"{scratch}/stages/{name}")
        docs = spark.read.parquet(f"{scratch}/stages/{name}")
        assert name == "tokens" or docs.columns == documents.columns
        stages[name] = [r.doc_id for r in docs.collect()]
    wanted = {i for i in range(400) if not poor(i)}
    assert len(wanted - set(stages["quality"])) <= 4 and len({i for i in range(400) if poor(i)} & set(stages["quality"])) <= 4
    assert not {600, 601, 602} & set(stages["language"])
    assert len({1, 500, 501} & set(stages["near copies"])) == 1 and stages["near copies"].count(1) == 1
    assert docs.where("n_tokens = 0").count() == 0 and docs.count() == len(stages["mixture"]) > 0

    documents.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    labels.limit(0).write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
