"""Ingesting raw upload lines as they arrive.

Lines of one file may be split over micro-batches, and its header may come
in an earlier batch than its data lines.  Parsed headers are kept as state in
a log table (one small row per file).  Each micro-batch parses the data lines
whose header is known -- its own and those left pending by the previous batch
-- with exactly the batch ingest's rules, and carries the rest forward as
pending.  Every output is written to the batch's own partition, so a replayed
batch rewrites the same rows and nothing is lost or doubled across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.sources import uploads
from cellarml.sources.storage import new_work_dir
from cellarml.sources.tables import stream_table
from cellarml.streaming import sinks

LINE_SCHEMA = "file_id long, line_no int, file_name string, received_at timestamp, text string, cr boolean, blank boolean"


def _header_schema(spark: SparkSession) -> str:
    empty = spark.createDataFrame([], LINE_SCHEMA)
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in uploads.headers(empty).schema.fields)


def ingest_batch(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> None:
    out = out_dir.rstrip("/")
    line_rows = uploads.lines(batch)
    sinks.write_batch(uploads.headers(line_rows), f"{out}/headers", batch_id)
    known = sinks.read_batches(spark, f"{out}/headers", _header_schema(spark)).where(
        F.col(sinks.BATCH) <= batch_id
    ).drop(sinks.BATCH)
    pending_log = sinks.read_batches(spark, f"{out}/pending", LINE_SCHEMA)
    previous = pending_log.where(F.col(sinks.BATCH) == batch_id - 1).drop(sinks.BATCH)
    candidates = line_rows.where((F.col("line_no") > 1) & ~F.col("blank")).unionByName(previous)
    waiting = candidates.join(known.select("file_id"), "file_id", "left_anti")
    classified = uploads.classify(uploads.data_lines(candidates, known)).persist()
    try:
        sinks.write_batch(uploads.typed_rows(classified), f"{out}/rows", batch_id)
        sinks.write_batch(uploads.quarantine(classified), f"{out}/quarantine", batch_id)
    finally:
        classified.unpersist()
    sinks.write_batch(waiting, f"{out}/pending", batch_id)


def ingest_stream(spark: SparkSession, source: DataFrame, out_dir: str) -> str:
    query = (
        source.writeStream.option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
        .foreachBatch(lambda df, batch_id: ingest_batch(spark, df, out_dir, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    sinks.run_available(query)
    return out_dir


def stream_lab_file_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "upload_stream")
    ingest_stream(spark, stream_table(spark, tables_dir, "lab_files"), out_dir)
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/rows")
    return rows.select("file_id", "line_no", "quality", "alcohol")
