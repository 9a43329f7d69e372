import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cellarml.operators import models
from cellarml.plans.samples import fit_family
from cellarml.sources.tables import stream_table
from cellarml.streaming import samples, uploads


def split_table(source_dir, name, target_dir, parts, order):
    """Copy a table into ``parts`` files in ``order`` order, as deliveries."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    folder = target_dir / f"{name}.parquet"
    folder.mkdir()
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), folder / f"part-{i:05d}.parquet")


@pytest.fixture
def request_parts(small_tables, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    split_table(small_tables, "scoring_requests", landing, 4, "received_at")
    return landing


def test_holdout_f1_stream_equals_batch(spark, small_tables, tmp_path, scratch):
    from cellarml.streaming import samples

    landing = tmp_path / "holdout"
    landing.mkdir()
    split_table(small_tables, "holdout_samples", landing, 3, "loaded_at")
    model = fit_family(spark, small_tables, "logistic")
    source = stream_table(spark, str(landing), "holdout_samples", max_files_per_trigger=1)
    streamed = samples.daily_f1(spark, samples.holdout_confusion_stream(spark, source, model, scratch))
    batch = samples.batch_daily_f1(spark, small_tables, model)
    a = sorted((r["day"], r["n_rows"], round(r["weighted_f1"], 9)) for r in streamed.collect())
    b = sorted((r["day"], r["n_rows"], round(r["weighted_f1"], 9)) for r in batch.collect())
    assert a == b and len(a) > 0


@pytest.fixture(scope="module")
def saved_grader(spark, small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("grader") / "model")
    return models.save_model(fit_family(spark, small_tables, "logistic"), folder)


@pytest.mark.parametrize(
    "job, table, order",
    [
        (lambda s, t, m, o: samples.stream_holdout_f1(s, t, m, o), "holdout_samples", "loaded_at"),
        (lambda s, t, m, o: samples.stream_sample_upsert(s, t, o), "lab_samples", "loaded_at"),
        (lambda s, t, m, o: uploads.stream_lab_file_ingest(s, t, o), "lab_files", "received_at"),
    ],
)
def test_a_backlog_of_small_files_is_one_batch(spark, small_tables, tmp_path, scratch, saved_grader, job, table, order):
    split_table(small_tables, table, tmp_path, 6, order)
    assert job(spark, str(tmp_path), saved_grader, scratch).count() > 0
    commits = [name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()]
    assert commits == ["0"]
