"""Builders for small hand-made tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CENTRE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("lab_id_default", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("labware_class", T.StringType()),
        T.StructField("barcode_field", T.StringType()),
        T.StructField("barcode_regex", T.StringType()),
        T.StructField("consolidated_regex", T.StringType()),
        T.StructField("surveillance_regex", T.StringType()),
        T.StructField("unconsolidated_regex", T.StringType()),
        T.StructField("ignored_files", T.ArrayType(T.StringType())),
        T.StructField("skip_unconsolidated", T.BooleanType()),
        T.StructField("scheduled", T.BooleanType()),
        T.StructField("feedback_prefix", T.StringType()),
        T.StructField("centre_order", T.IntegerType()),
    ]
)
BARCODE_REGEX = r"^[\W_]*([\w-]*)_([A-Z]\d{0,1}\d)[\W_]*$"


def centres(spark: SparkSession) -> DataFrame:
    """Two invented centres: one file-fed (skipping unconsolidated files), one message-fed."""
    rows = [
        (
            "Alpha", "ALPH", "AL", "SFTP", "Box_96", "RNA ID", BARCODE_REGEX, r"^AL\d+\.csv$",
            r"^[a-z]{2}-[a-z]{3}-\d+\.csv$", r"^AL_report_(\d{6}_\d{4}).*\.csv$", ["AL_skip.csv"], True, True,
            "feedback.alph", 1,
        ),
        (
            "Beta", "BETA", "BT", "RabbitMQ", "Box_96", "RNA ID", BARCODE_REGEX, r"^BT\d+\.csv$",
            r"^[a-z]{2}-[a-z]{3}-\d+\.csv$", r"^BT_report_(\d{6}_\d{4}).*\.csv$", [], True, True, "feedback.beta", 2,
        ),
    ]
    return spark.createDataFrame(rows, CENTRE_SCHEMA)


FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("centre_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()), T.StructField("text", T.StringType())]
)


def report(spark: SparkSession, files: dict[int, tuple[str, str, list[str]]]) -> tuple[DataFrame, DataFrame]:
    """report_files and report_lines from {file_id: (centre, file_name, lines)}."""
    when = dt.datetime(2021, 2, 27, 12, 0)
    frows = [(fid, centre, name, when + dt.timedelta(minutes=fid)) for fid, (centre, name, _) in files.items()]
    lrows = [(fid, i + 1, text) for fid, (_, _, lines) in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(frows, FILES_SCHEMA), spark.createDataFrame(lrows, LINES_SCHEMA)


def by_line(df: DataFrame, *cols: str) -> dict[tuple[int, int], tuple]:
    """Rows keyed by (file_id, line_number)."""
    return {(r["file_id"], r["line_number"]): tuple(r[c] for c in cols) for r in df.collect()}
