import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cellarml.operators import models
from cellarml.operators.ranking import rank_by_share
from cellarml.plans import review
from cellarml.sources.tables import FEATURES, LAB_SAMPLES_SCHEMA


def test_ranks_match_a_plain_sort_in_a_hot_group_with_ties(spark):
    rng = random.Random(5)
    rows = [(i, 5 if i % 10 else 6, rng.choice([0.0, 0.25, 0.2501, rng.random(), 1.0])) for i in range(600)]
    df = spark.createDataFrame(rows, "sample_id long, quality int, p double")
    got = {r["sample_id"]: r["place"] for r in rank_by_share(df, "quality", "p", "sample_id", "place", steps=8).collect()}
    for grade in (5, 6):
        ordered = sorted((p, i) for i, q, p in rows if q == grade)
        assert [got[i] for _, i in ordered] == list(range(1, len(ordered) + 1))


def test_calibration_bins_include_their_lower_bound(spark):
    rows = [(0.3, True), (0.29999999999999993, False), (0.7, True), (1.0, True), (0.95, False)]
    found = review.calibration(spark.createDataFrame(rows, "c double, ok boolean"), "c", "ok").collect()
    assert {r["bin"]: (r["n_samples"], r["accuracy"]) for r in found} == {2: (1, 0.0), 3: (1, 1.0), 7: (1, 1.0), 9: (2, 0.5)}


@pytest.fixture(scope="module")
def quarter_tables(spark, tmp_path_factory):
    """Made-up samples of two quarters whose alcohol decides the grade; those of
    the second are loaded while it runs.  Sample 0 is corrected in the second."""
    rng = random.Random(9)

    def row(i, month, grade, loaded_month):
        values = [rng.random() for _ in FEATURES[:-1]] + [grade * 2 + rng.random()]
        at = [datetime(2024, m, 15, tzinfo=timezone.utc) for m in (month, loaded_month)]
        return (i, 1, "red", *values, grade, *at, None)

    rows = [row(i, 2 if i < 60 else 5, 5 + i % 2, 2 if i < 60 else 5) for i in range(90)]
    rows += [row(0, 2, 6, 5), rows[7], (500, 1, "red", None, *rows[1][4:])]
    folder = str(tmp_path_factory.mktemp("quarters"))
    spark.createDataFrame(rows, LAB_SAMPLES_SCHEMA).write.parquet(f"{folder}/lab_samples.parquet")
    return folder


def test_each_quarter_is_scored_by_what_was_known_before(spark, quarter_tables):
    first, second = sorted(review.walk_forward_job(spark, quarter_tables).collect())
    assert (str(first["quarter"]), first["n_train"], first["n_valid"], first["weighted_f1"]) == ("2024-01-01", 0, 60, None)
    assert (str(second["quarter"]), second["n_train"], second["n_valid"]) == ("2024-04-01", 60, 30)
    assert second["weighted_f1"] > 0.9


def test_a_wrong_grade_ranks_first_for_review(spark, quarter_tables, scratch):
    found = review.grade_review_job(spark, quarter_tables, f"{scratch}/review").collect()
    assert len(found) == 90 and all(0.0 <= r["grade_probability"] <= 1.0 for r in found)
    for grade in (5, 6):
        ranks = sorted((r["grade_probability"], r["sample_id"], r["review_rank"]) for r in found if r["quality"] == grade)
        assert [r[2] for r in ranks] == list(range(1, len(ranks) + 1))
