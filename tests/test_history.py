import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellarml.operators import history
from cellarml.sources.tables import LAB_SAMPLES_SCHEMA
from cellarml.streaming.samples import curated, merge_deliveries

T = [dt.datetime(2025, 1, d) for d in range(1, 10)]


def sample(sample_id, loaded_at, quality, alcohol=10.0, measured_at=None):
    values = {f.name: None for f in LAB_SAMPLES_SCHEMA.fields}
    values.update(
        sample_id=sample_id,
        winery_id=1,
        color="red",
        alcohol=alcohol,
        quality=quality,
        measured_at=measured_at or T[0],
        loaded_at=loaded_at,
    )
    return tuple(values[f.name] for f in LAB_SAMPLES_SCHEMA.fields)


# Made-up deliveries: sample 1 has a double delivery and a correction that
# changes its grade; sample 2 a correction to a null grade; sample 3 one load.
ROWS = [
    sample(1, T[1], 5),
    sample(1, T[1], 5),
    sample(1, T[4], 6, alcohol=11.0),
    sample(2, T[2], 7),
    sample(2, T[3], None),
    sample(3, T[5], 4),
]


def test_distinct_deliveries_and_corrections(spark):
    df = spark.createDataFrame(ROWS, LAB_SAMPLES_SCHEMA)
    assert history.distinct_deliveries(df).count() == 5
    corrected = {r["sample_id"]: r for r in history.corrected_keys(df).collect()}
    assert set(corrected) == {1, 2}
    assert (corrected[1]["first_quality"], corrected[1]["last_quality"], corrected[1]["quality_changed"]) == (5, 6, True)
    assert corrected[2]["last_quality"] is None and corrected[2]["quality_changed"] is True
    assert corrected[1]["n_loads"] == 2


def test_latest_per_key(spark):
    df = spark.createDataFrame(ROWS, LAB_SAMPLES_SCHEMA)
    latest = {r["sample_id"]: r for r in history.latest_per_key(df).collect()}
    assert latest[1]["quality"] == 6 and latest[1]["alcohol"] == 11.0 and latest[1]["n_loads"] == 2
    assert latest[2]["quality"] is None and latest[2]["n_loads"] == 2


def test_merge_is_idempotent_and_order_independent(spark, scratch, tmp_path):
    df = spark.createDataFrame(ROWS, LAB_SAMPLES_SCHEMA)
    newer = df.where(F.col("loaded_at") >= T[4])
    older = df.where(F.col("loaded_at") < T[4])
    # The newer batch arrives first, then the older one twice (a replay).
    merge_deliveries(spark, newer, scratch, 0)
    merge_deliveries(spark, older, scratch, 1)
    merge_deliveries(spark, older, scratch, 1)
    merge_deliveries(spark, df, scratch, 2)  # re-applying everything adds nothing
    result = curated(spark, scratch)
    expected = history.latest_per_key(df)
    assert result.count() == 3
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_batched_and_single_merge_agree(spark, small_tables, tmp_path):
    from cellarml.streaming.samples import merge_sample_corrections_job

    one = merge_sample_corrections_job(spark, small_tables, str(tmp_path / "one"), batch_by=None)
    many = merge_sample_corrections_job(spark, small_tables, str(tmp_path / "many"), batch_by="quarter")
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).count() == 0


def test_a_stopped_merge_resumes(spark, small_tables, tmp_path, monkeypatch):
    from cellarml.streaming import samples

    whole = samples.merge_sample_corrections_job(spark, small_tables, str(tmp_path / "whole"), batch_by=None)
    merge, applied = samples.merge_deliveries, []

    def stopping(spark, batch, table_dir, batch_id):
        if batch_id == 2 and applied.count(2) == 0:
            applied.append(2)
            raise RuntimeError("stopped for the test")
        applied.append(batch_id)
        merge(spark, batch, table_dir, batch_id)

    monkeypatch.setattr(samples, "merge_deliveries", stopping)
    with pytest.raises(RuntimeError):
        samples.merge_sample_corrections_job(spark, small_tables, str(tmp_path / "parts"))
    resumed = samples.merge_sample_corrections_job(spark, small_tables, str(tmp_path / "parts"))
    assert applied == [0, 1, 2, 0, 1, 2] and resumed.count() == whole.count()
    assert resumed.exceptAll(whole).count() == 0
