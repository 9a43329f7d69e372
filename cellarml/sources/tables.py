"""Named input tables and their explicit schemas.

Every job reads its inputs with a declared schema instead of inferring one, so
a scan never needs an extra pass and a drifted file fails loudly instead of
silently changing types.  Tables live as ``<name>.parquet`` under a tables
folder that the caller passes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven physicochemical measurements, in training order.  A feature
# vector always holds them in this order, whatever the source column order.
FEATURES: tuple[str, ...] = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

LABEL = "quality"

_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


LAB_SAMPLES_SCHEMA = _fields(
    ("sample_id", _L),
    ("winery_id", _L),
    ("color", _S),
    *[(f, _D) for f in FEATURES],
    ("quality", _I),
    ("measured_at", _TS),
    ("loaded_at", _TS),
    ("analyst_note", _S),
)

# The holdout lab system writes its columns in another order and rounds the
# two sulfur dioxide measurements to integers.
HOLDOUT_SAMPLES_SCHEMA = _fields(
    ("sample_id", _L),
    ("quality", _I),
    ("color", _S),
    *[(f, _I if f.endswith("sulfur_dioxide") else _D) for f in reversed(FEATURES)],
    ("winery_id", _L),
    ("lab_code", _S),
    ("measured_at", _TS),
    ("loaded_at", _TS),
)

SCORING_REQUESTS_SCHEMA = _fields(
    ("request_id", _L),
    ("received_at", _TS),
    ("submitted_at", _TS),
    ("sample_id", _L),
    ("winery_id", _L),
    ("channel", _S),
    *[(f, _D) for f in reversed(FEATURES)],
    ("color", _S),
    ("client_ref", _S),
)

LAB_FILES_SCHEMA = _fields(
    ("file_id", _L),
    ("line_no", _I),
    ("file_name", _S),
    ("received_at", _TS),
    ("line", _S),
)

SEARCH_GRID_SCHEMA = _fields(("family", _S), ("param", _S), ("value", _D))

SCHEMAS: dict[str, T.StructType] = {
    "lab_samples": LAB_SAMPLES_SCHEMA,
    "holdout_samples": HOLDOUT_SAMPLES_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "lab_files": LAB_FILES_SCHEMA,
    "search_grid": SEARCH_GRID_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; known tables are read with their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


# Every micro-batch has a fixed cost and reads or loads what earlier ones kept, so a backlog of
# many files is taken in batches of this size and not file by file.
BATCH_BYTES = 1 << 30


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open a named table as a file stream.

    The table may be one file or a folder of part files; parts added to the
    folder are picked up by later micro-batches.  A micro-batch takes about
    ``BATCH_BYTES`` of files, or ``max_files_per_trigger`` files if that is given.
    """
    schema = SCHEMAS.get(name)
    if schema is None:
        schema = spark.read.parquet(table_path(tables_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # As a pattern, the path may name a file; a plain path would have to be a folder.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")
