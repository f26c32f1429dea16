"""Reading and writing the warehouse table as Parquet.

Reads take a predicate and a column list, so filters reach the Parquet scan (row groups are skipped on their
statistics) and only the named columns are decoded. Writes cluster rows by RNA id: rows are range-partitioned and
sorted on it, so each file covers one narrow band of RNA ids and a later lookup by RNA id opens few files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_warehouse(
    spark: SparkSession, location: str, predicate: Column | str | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Warehouse rows at `location` that satisfy `predicate`, with only `columns` (all when None)."""
    df = spark.read.parquet(location)
    if predicate is not None:
        df = df.filter(predicate)
    if columns:
        df = df.select(*columns)
    return df


def write_warehouse(
    rows: DataFrame,
    location: str,
    mode: str = "overwrite",
    partitions: int | None = None,
    max_records_per_file: int = 1_000_000,
) -> None:
    """Write warehouse rows to `location`, range-clustered and sorted by (rna_id, created_at).

    `partitions` sets the number of RNA-id bands (the session's shuffle partitions when None); a band larger than
    `max_records_per_file` rows is split over several files.
    """
    keys = [F.col("rna_id"), F.col("created_at")]
    clustered = rows.repartitionByRange(partitions, *keys) if partitions else rows.repartitionByRange(*keys)
    (
        clustered.sortWithinPartitions("rna_id", "created_at")
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .parquet(location)
    )


def file_bands(spark: SparkSession, location: str) -> DataFrame:
    """Per written file: its rows, current rows and the band of RNA ids it covers."""
    df = spark.read.parquet(location)
    return df.groupBy(F.input_file_name().alias("file")).agg(
        F.count("*").alias("rows"),
        F.count_if("is_current").alias("current_rows"),
        F.min("rna_id").alias("first_rna_id"),
        F.max("rna_id").alias("last_rna_id"),
    )
