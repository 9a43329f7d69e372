import datetime as dt

import pytest
from pyspark.sql import functions as F
from cellarml.sources.tables import LAB_FILES_SCHEMA
from cellarml.streaming.uploads import ingest_batch

FEATURE_HEADER = (
    "fixed acidity;volatile acidity;citric acid;residual sugar;chlorides;free sulfur dioxide;"
    "total sulfur dioxide;density;pH;sulphates;alcohol"
)
# An invented measurement.
GOOD = "6.2;0.31;0.4;2.6;0.052;17;63;0.9941;3.27;0.48;10.9"
T0 = dt.datetime(2025, 1, 1)


def upload(file_id, lines, name="uploads/x.txt"):
    return [(file_id, i + 1, name, T0, text) for i, text in enumerate(lines)]


# Made-up uploads covering header styles, line endings and bad tokens.
FILES = [
    upload(1, [FEATURE_HEADER + ";quality", GOOD + ";5", GOOD + ";5", "", "6,2;0,31;0,4;2,6;0,052;17;63;0,9941;3,27;0,48;10,9;5"]),
    upload(
        2,
        [
            '"""""color"""";""""' + '"""";""""'.join(FEATURE_HEADER.split(";")) + '"""";""""quality"""""\r',
            " White ;" + GOOD + ";6\r",
            "red;" + GOOD.replace("0.052", "NA") + ";6\r",
            "red;" + GOOD + ";6.0\r",
            "red;" + GOOD + ";6.5\r",
            "red;" + GOOD + "\r",
        ],
    ),
    upload(3, [FEATURE_HEADER.replace(";", ","), GOOD.replace(";", ","), GOOD.replace(";", ",") + ",extra", ""], "u/y.csv"),
    upload(4, [" Color , Fixed Acidity , Quality ", "red,1.5,7", ",,", "red,#N/A,7", "  "], "u/z.csv"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([row for f in FILES for row in f], LAB_FILES_SCHEMA)


def test_stream_ingest_waits_for_a_late_header(spark, raw, scratch):
    data = raw.where(F.col("line_no") > 1)
    header = raw.where(F.col("line_no") == 1)
    ingest_batch(spark, data, scratch, 0)
    assert spark.read.parquet(f"{scratch}/rows").count() == 0 if _exists(spark, f"{scratch}/rows") else True
    ingest_batch(spark, header, scratch, 1)
    assert spark.read.parquet(f"{scratch}/rows").count() == 5


def _exists(spark, path):
    try:
        spark.read.parquet(path)
        return True
    except Exception:
        return False
