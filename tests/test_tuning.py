import random

import pytest

from cellarml.functions.folds import key_fold
from cellarml.operators import tuning


def test_grid_expansion_numbers_candidates(spark):
    grid = spark.createDataFrame(
        [
            ("boosted", "step_size", 0.2),
            ("boosted", "max_depth", 3.0),
            ("boosted", "max_depth", 2.0),
            ("boosted", "step_size", 0.1),
            ("boosted", "step_size", 0.1),
            ("forest", "num_trees", 10.0),
        ],
        "family string, param string, value double",
    )
    cands = tuning.expand_grid(grid)
    boosted = [c for c in cands if c.family == "boosted"]
    assert [(c.candidate_id, c.params["max_depth"], c.params["step_size"]) for c in boosted] == [
        (1, 2.0, 0.1),
        (2, 2.0, 0.2),
        (3, 3.0, 0.1),
        (4, 3.0, 0.2),
    ]
    assert [c.params for c in cands if c.family == "forest"] == [{"num_trees": 10.0}]


def test_cross_validation_with_a_singleton_class(spark):
    rng = random.Random(3)
    rows = []
    for i in range(240):
        y = rng.choice([1, 2])
        rows.append((i, y * 1.0 + rng.gauss(0, 0.3), y))
    rows.append((999, 9.0, 3))  # one row of a third class
    df = spark.createDataFrame(rows, "sample_id long, x double, q int").withColumn("fold", key_fold("sample_id", 3))
    cands = [tuning.Candidate("boosted", 1, {"max_depth": 2, "max_iter": 3, "step_size": 0.3})]
    scores = tuning.fold_scores(df, "q", ["x"], "boosted", cands, "fold", 3, parallelism=3, inner_parallelism=3)
    assert sorted((c, f) for c, f, _, _ in scores) == [(1, 0), (1, 1), (1, 2)]
    assert all(0.0 <= f1 <= 1.0 for *_, f1 in scores)
    assert sum(n for _, _, n, _ in scores) == len(rows)
    summary = tuning.summarise(
        spark,
        spark.createDataFrame(scores, "candidate_id int, fold int, n_rows long, weighted_f1 double"),
        tuning.grid_table(spark, cands),
    ).first()
    assert summary["rank"] == 1 and summary["mean_f1"] == pytest.approx(sum(s[3] for s in scores) / 3)


def test_any_table_and_family_can_be_tuned(spark, scratch):
    from cellarml.functions.folds import hashed_fold
    from cellarml.operators import models

    rng = random.Random(8)
    rows = [(y + rng.gauss(0, 0.2), rng.random(), y) for y in (1, 2, 3) * 60]
    df = spark.createDataFrame(rows, "x double, z double, kind int").withColumn("fold", hashed_fold(["x", "z", "kind"]))
    candidates = tuning.combine("forest", {"num_trees": [3, 2], "max_depth": [2]})
    assert [c.params for c in candidates] == [{"max_depth": 2, "num_trees": 2}, {"max_depth": 2, "num_trees": 3}]
    found = tuning.tune(df, "kind", ["x", "z"], candidates, "fold", 3, f"{scratch}/forest").collect()
    assert [r["rank"] for r in found] == [1, 2] and found[0]["mean_f1"] >= found[1]["mean_f1"] > 0.5
    saved = models.load_model(f"{scratch}/forest")
    assert models.classifier_stage(saved).getNumTrees == found[0]["num_trees"]


@pytest.fixture
def graded(spark):
    rng = random.Random(5)
    rows = [(i, y + rng.gauss(0, 0.8), rng.random(), y) for i, y in enumerate((1, 2, 3) * 60)]
    return spark.createDataFrame(rows, "id long, x double, z double, kind int").withColumn("fold", key_fold("id", 2))


def test_stages_of_a_long_fit_equal_separate_fits(graded):
    candidates = tuning.combine("boosted", {"max_depth": [2], "max_iter": [2, 4, 6], "step_size": [0.3]})
    assert [[c.params["max_iter"] for c in g] for g in tuning.shared_fits("boosted", candidates)] == [[2, 4, 6]]
    together = tuning.fold_scores(graded, "kind", ["x", "z"], "boosted", candidates, "fold", 2)
    apart = [s for c in candidates for s in tuning.fold_scores(graded, "kind", ["x", "z"], "boosted", [c], "fold", 2)]
    assert together == sorted(apart) and len({f1 for *_, f1 in together}) > 2


def test_a_stopped_search_repeats_no_finished_fit(graded, scratch, monkeypatch):
    from cellarml.operators import models

    candidates = tuning.combine("forest", {"num_trees": [1, 2, 3], "max_depth": [2]})
    train, fits = models.train, []

    def stopping(*args, **kwargs):
        if len(fits) == 4:
            raise RuntimeError("stopped for the test")
        fits.append(args)
        return train(*args, **kwargs)

    search = lambda: tuning.fold_scores(graded, "kind", ["x", "z"], "forest", candidates, "fold", 2, parallelism=1, ledger=f"{scratch}/ledger")
    monkeypatch.setattr(models, "train", stopping)
    with pytest.raises(RuntimeError):
        search()
    monkeypatch.setattr(models, "train", lambda *args, **kwargs: fits.append(args) or train(*args, **kwargs))
    scores = search()
    assert len(fits) == 6 == len(scores)
    assert search() == scores and len(fits) == 6
    assert scores == tuning.fold_scores(graded, "kind", ["x", "z"], "forest", candidates, "fold", 2)
