import random

import pytest

from cellarml.operators import models
from cellarml.plans.files import evaluate_files_job, score_file_job, train_files_job


def write_file(path, header, rows, sep=";"):
    path.write_text(header + "\n" + "\n".join(sep.join(str(v) for v in r) for r in rows) + "\n")


def samples(n, seed, weights):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        target = rng.choices([5, 6, 7], weights)[0]
        out.append((round(target * 1.5 + rng.gauss(0, 0.3), 3), int(target * 10 + rng.gauss(0, 3)), target))
    return out


def test_train_and_evaluate_files(spark, tmp_path, scratch):
    train = tmp_path / "train.csv"
    valid = tmp_path / "valid.csv"
    # Over-quoted header in training; reordered columns, an extra column and
    # classes 5 and 6 swapped in frequency for validation.
    write_file(train, '"""""col a"""";""""col b"""";""""quality"""""', samples(400, 1, [5, 4, 1]))
    rows = [(q, "x", b, a) for a, b, q in samples(200, 2, [4, 5, 1])]
    write_file(valid, "quality;note;col b;col a", rows)
    report = train_files_job(spark, str(train), str(valid), f"{scratch}/model", family="forest").first()
    assert report["n_valid"] == 200 and report["weighted_f1"] > 0.8
    model = models.load_model(f"{scratch}/model")
    assert models.describe(model).labels == ["5", "6", "7"]
    again = evaluate_files_job(spark, str(valid), f"{scratch}/model").first()
    assert again["weighted_f1"] == pytest.approx(report["weighted_f1"], abs=1e-12)
    scored = score_file_job(spark, str(valid), f"{scratch}/model")
    assert scored.count() == 200 and scored.where("predicted_quality IS NULL").count() == 0
