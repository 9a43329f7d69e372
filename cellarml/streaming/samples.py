"""Keeping a curated latest-version-per-sample table, in batches or as a
stream, and evaluating a model continuously on labelled holdout loads.

The curated table is kept as a log of distinct deliveries: each applied batch
adds the (sample_id, loaded_at) deliveries not seen in any other batch, in its
own ``batch_id`` partition.  Re-applying a batch rewrites that partition with
the same rows, so it changes nothing; a batch never removes what another
wrote.  The curated rows are the delivery with the greatest loaded_at per
sample plus the count of distinct deliveries -- an aggregate that does not
depend on batching or arrival order, so an older load can never replace a
newer one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.columns import all_present
from cellarml.functions.time import utc_date, utc_month
from cellarml.operators import history, metrics, models
from cellarml.plans.jobs import saved_model_path
from cellarml.sources.storage import new_work_dir
from cellarml.sources.tables import FEATURES, LAB_SAMPLES_SCHEMA, LABEL, read_table, stream_table
from cellarml.streaming import sinks

KEY = ["sample_id", "loaded_at"]


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


LOAD_MONTH = "load_month"


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_batches(
        spark, f"{table_dir.rstrip('/')}/deliveries", _ddl(LAB_SAMPLES_SCHEMA), f"{LOAD_MONTH} date"
    )


def merge_deliveries(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Upsert one batch of sample loads into the delivery log.

    The log is partitioned by batch and by UTC month of loaded_at, and a
    delivery is identified by (sample_id, loaded_at); so only log partitions
    of the months this batch loads can already hold one of its deliveries,
    and the anti-join reads just those instead of the whole log."""
    incoming = history.distinct_deliveries(batch.select(*LAB_SAMPLES_SCHEMA.fieldNames())).withColumn(
        LOAD_MONTH, utc_month(F.col("loaded_at"))
    ).persist()
    try:
        # A batch spans a bounded number of calendar months.
        months = [r[0] for r in incoming.select(LOAD_MONTH).distinct().collect()]
        earlier = _log(spark, table_dir).where((F.col(sinks.BATCH) != batch_id) & F.col(LOAD_MONTH).isin(months))
        fresh = incoming.join(earlier.select(*KEY, LOAD_MONTH), [*KEY, LOAD_MONTH], "left_anti")
        sinks.write_batch(fresh, f"{table_dir.rstrip('/')}/deliveries", batch_id, also_by=[LOAD_MONTH])
    finally:
        incoming.unpersist()


def curated(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per sample: its latest delivery and the number of deliveries."""
    return history.latest_per_key(_log(spark, table_dir).drop(sinks.BATCH, LOAD_MONTH))


def merge_sample_corrections_job(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, batch_by: str | None = "year"
) -> DataFrame:
    """Merge lab_samples into the curated table, then write and return the
    curated snapshot.  The loads of each ``batch_by`` (a ``date_trunc`` unit) are
    a batch, in increasing order of loaded_at; None merges all at once.  The result is
    the same, also when a stopped job starts again in the same ``table_dir``."""
    table_dir = table_dir or new_work_dir(spark, "curated_samples")
    lab = read_table(spark, tables_dir, "lab_samples")
    if batch_by is None:
        merge_deliveries(spark, lab, table_dir, 0)
    else:
        period = F.date_trunc(batch_by, F.col("loaded_at"))
        # The batch boundaries are a handful of calendar periods.
        starts = [r[0] for r in lab.select(period.alias("p")).distinct().orderBy("p").collect()]
        for i, start in enumerate(starts):
            merge_deliveries(spark, lab.where(period == F.lit(start)), table_dir, i)
    snapshot = f"{table_dir.rstrip('/')}/snapshot"
    curated(spark, table_dir).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def upsert_stream(spark: SparkSession, source: DataFrame, table_dir: str) -> str:
    """Merge every micro-batch of sample loads into the curated table."""
    checkpoint = f"{table_dir.rstrip('/')}/checkpoint"
    query = (
        source.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: merge_deliveries(spark, df, table_dir, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    sinks.run_available(query)
    return table_dir


def stream_sample_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    table_dir = table_dir or new_work_dir(spark, "curated_stream")
    source = stream_table(spark, tables_dir, "lab_samples")
    upsert_stream(spark, source, table_dir)
    return curated(spark, table_dir).select("sample_id", LABEL, "loaded_at", "n_loads")


CONFUSION_SCHEMA = "day date, y int, p int, n long"
def holdout_confusion_stream(spark: SparkSession, source: DataFrame, model: PipelineModel, out_dir: str) -> str:
    """Confusion counts per UTC day of measurement, kept current in the
    stream: valid labelled loads are scored in the streaming plan, each sample
    counts once however late it loads, and day windows stay open."""
    table = f"{out_dir.rstrip('/')}/confusion"
    checkpoint = f"{out_dir.rstrip('/')}/checkpoint"
    rows = source.where(all_present(FEATURES) & F.col(LABEL).isNotNull())
    rows = rows.dropDuplicates(["sample_id"])
    scored = models.score(model, rows, prediction="__predicted")
    counts = scored.groupBy(
        F.window("measured_at", "1 day").alias("w"), F.col(LABEL).alias("y"), F.col("__predicted").alias("p")
    ).agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(utc_date(F.col("w.start")).alias("day"), "y", "p", "n")
    query = (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: sinks.write_batch(df, table, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    sinks.run_available(query)
    return table


def daily_f1(spark: SparkSession, table: str) -> DataFrame:
    """Per-day weighted F1 from the latest confusion counts of the stream."""
    counts = sinks.latest_per_key(sinks.read_batches(spark, table, CONFUSION_SCHEMA), ["day", "y", "p"])
    return metrics.weighted_f1(counts, "y", "p", by=["day"], weight="n").select("day", "n_rows", "weighted_f1")


def stream_holdout_f1(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    model = models.load_model(saved_model_path(spark, tables_dir, model_dir))
    out_dir = out_dir or new_work_dir(spark, "holdout_stream")
    source = stream_table(spark, tables_dir, "holdout_samples")
    return daily_f1(spark, holdout_confusion_stream(spark, source, model, out_dir))


def batch_daily_f1(spark: SparkSession, tables_dir: str, model: PipelineModel) -> DataFrame:
    """The same per-day result computed over the whole table at once."""
    rows = read_table(spark, tables_dir, "holdout_samples")
    rows = rows.where(all_present(FEATURES) & F.col(LABEL).isNotNull()).dropDuplicates(["sample_id"])
    scored = models.score(model, rows, prediction="__predicted").withColumn("day", utc_date(F.col("measured_at")))
    return metrics.weighted_f1(scored, LABEL, "__predicted", by=["day"]).select("day", "n_rows", "weighted_f1")


# DuckDB SQL stating the curated table over the whole table; the test suite
# compares the batch and streaming upserts with it.
MERGE_SAMPLE_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM lab_samples),
n AS (SELECT sample_id, count(*) AS n_loads, max(loaded_at) AS last FROM d GROUP BY sample_id)
SELECT d.*, n.n_loads FROM d JOIN n ON d.sample_id = n.sample_id AND d.loaded_at = n.last
"""

STREAM_SAMPLE_UPSERT_SQL = f"""
SELECT sample_id, quality, loaded_at, n_loads FROM ({MERGE_SAMPLE_CORRECTIONS_SQL})
"""
