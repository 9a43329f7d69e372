"""Publishing, comparing and refreshing models on small made-up and the smallest tables."""

import random

import pytest

from cellarml.operators import models, publishing


def test_readers_get_a_whole_model_while_another_is_saved(spark, scratch):
    rows = [(float(y) + i % 3 / 10, y) for i, y in enumerate((1, 2) * 30)]
    table = spark.createDataFrame(rows, "x double, kind int")
    first, second = (models.train(table, "kind", ["x"], "forest", {"num_trees": n}) for n in (1, 2))
    trees = lambda: models.classifier_stage(publishing.load_live(spark, scratch)).getNumTrees
    with pytest.raises(Exception):
        trees()
    publishing.publish(spark, publishing.save_version(first, scratch), scratch)
    folder = publishing.save_version(second, scratch)
    assert trees() == 1  # saved, but not published yet
    publishing.publish(spark, folder, scratch)
    assert trees() == 2
    publishing.publish(spark, folder, scratch)
    assert trees() == 2
