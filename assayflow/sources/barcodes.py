"""Plate-barcode lists: one-column CSV files naming the plates a backfill should touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.columns import strip

HEADER = "barcode"


def barcode_list(lines: DataFrame, column: str = "value") -> DataFrame:
    """Distinct barcodes from the lines of a barcode list: lines trimmed, blank lines and the header line skipped."""
    value = strip(F.col(column))
    return lines.select(value.alias("barcode")).filter((F.col("barcode") != "") & (F.col("barcode") != HEADER)).distinct()


def read_barcode_list(spark: SparkSession, path: str) -> DataFrame:
    """Barcodes from a one-column CSV file (or folder of them) with header 'barcode'."""
    return barcode_list(spark.read.text(path))


def select_by_barcode_list(samples: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Stored samples on the listed plates."""
    return samples.join(barcodes.select(F.col("barcode").alias("plate_barcode")), "plate_barcode", "left_semi")
