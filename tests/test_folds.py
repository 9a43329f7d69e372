import math

from pyspark.sql import functions as F

from cellarml.functions.folds import hashed_fold, key_fold


def test_key_folds_keep_every_load_of_a_sample_together(spark):
    df = spark.createDataFrame([(i % 50, i) for i in range(300)], "sample_id long, load long")
    folds = df.withColumn("fold", key_fold("sample_id", 3))
    per_sample = folds.groupBy("sample_id").agg(F.countDistinct("fold").alias("n")).where("n > 1")
    assert per_sample.count() == 0
    assert {r[0] for r in folds.select("fold").distinct().collect()} == {0, 1, 2}


def test_hashed_folds_do_not_depend_on_partitioning(spark):
    rows = [(float(i % 17), None if i % 5 == 0 else float(i % 3), math.nan if i % 7 == 0 else 1.0) for i in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    one = df.coalesce(1).withColumn("fold", hashed_fold(["a", "b", "c"])).groupBy("a", "b", "c", "fold").count()
    seven = df.repartition(7).withColumn("fold", hashed_fold(["a", "b", "c"])).groupBy("a", "b", "c", "fold").count()
    assert one.exceptAll(seven).count() == 0 and seven.exceptAll(one).count() == 0
    # identical rows share a fold
    tuples = seven.groupBy("a", "b", "c").agg(F.countDistinct("fold").alias("n"))
    assert tuples.where("n > 1").count() == 0


def test_negative_zero_and_integer_types_share_a_fold(spark):
    df = spark.createDataFrame([(0.0, 3), (-0.0, 3)], "a double, b int")
    assert df.select(hashed_fold(["a", "b"]).alias("f")).distinct().count() == 1
