from pyspark.ml.feature import StringIndexer

from cellarml.operators.labels import encode_labels, fit_labels, label_dictionary


def test_ties_are_broken_by_text_order(spark):
    df = spark.createDataFrame([(9,), (10,), (9,), (10,), (5,)], "q int")
    rows = label_dictionary(df, "q").orderBy("class_index").collect()
    assert [(r["class_value"], r["class_index"], r["n_rows"]) for r in rows] == [(10, 0, 2), (9, 1, 2), (5, 2, 1)]


def test_dictionary_equals_string_indexer_order(spark):
    values = [1, 6, 10, 9, 1, 6, 10, 9, 5, 5, 5, 2]
    df = spark.createDataFrame([(v,) for v in values], "q int")
    assert fit_labels(df, "q") == StringIndexer(inputCol="q", outputCol="i").fit(df).labels


def test_nulls_are_not_a_class(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (2,), (2,)], "q int")
    assert fit_labels(df, "q") == ["2", "1"]


def test_encoding_never_refits(spark):
    train = spark.createDataFrame([(5,), (5,), (5,), (6,), (6,)], "q int")
    labels = fit_labels(train, "q")
    # The scoring side has 6 more often than 5 and an unseen 2.
    score = spark.createDataFrame([(6,), (6,), (6,), (5,), (2,), (None,)], "q int")
    out = [r["class_index"] for r in encode_labels(score, labels, "q").collect()]
    assert out == [1, 1, 1, 0, None, None]
