"""Approximate reports checked against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from cellarml.plans import quality
from cellarml.sources.tables import FEATURES, read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_quantiles_are_within_rank_error(spark, folder):
    lab = read_table(spark, folder, "lab_samples")
    result = quality.approx_feature_quantiles(spark, folder).collect()
    assert len(result) == 5 * len(FEATURES)
    for r in result:
        v = F.col(r["feature"])
        present = lab.where(v.isNotNull() & ~F.isnan(v))
        counts = present.agg(
            F.count("*").alias("n"), F.count_if(v < r["value"]).alias("below"), F.count_if(v <= r["value"]).alias("at")
        ).first()
        n = counts["n"]
        assert counts["below"] <= (r["q"] + 0.001) * n
        assert counts["at"] >= (r["q"] - 0.001) * n
        assert present.where(v == r["value"]).count() > 0


def test_distinct_samples_within_tolerance_and_exact_when_small(spark, folder):
    lab = read_table(spark, folder, "lab_samples")
    exact = {
        r["winery_id"]: (r["n"], r["d"])
        for r in lab.groupBy("winery_id").agg(F.count("*").alias("n"), F.countDistinct("sample_id").alias("d")).collect()
    }
    result = quality.approx_distinct_samples(spark, folder).collect()
    assert {r["winery_id"] for r in result} == set(exact)
    for r in result:
        n, d = exact[r["winery_id"]]
        assert r["n_rows"] == n
        if d < 100:
            assert r["n_samples"] == d
        else:
            assert abs(r["n_samples"] - d) <= 0.05 * d


def test_heavy_producers(spark, folder):
    lab = read_table(spark, folder, "lab_samples")
    total = lab.count()
    shares = {r[0]: r[1] / total for r in lab.groupBy("winery_id").count().collect()}
    reported = {r["winery_id"]: r["est_share"] for r in quality.approx_heavy_producers(spark, folder).collect()}
    assert {w for w, s in shares.items() if s >= 0.05} <= set(reported)
    assert all(shares[w] >= 0.04 and abs(s - shares[w]) <= 0.01 for w, s in reported.items())
