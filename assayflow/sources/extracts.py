"""Monthly extracts of the warehouse: one partition per UTC month of creation, replaced month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month() -> Column:
    """First day of the month in which a row was created."""
    return F.trunc("created_at", "month")


def write_extracts(warehouse: DataFrame, path: str) -> None:
    """Write the rows' months under `path`. Months already there are replaced when `warehouse` has rows of them, else left alone.

    A month is split over several tasks where it is large.
    """
    dealt = warehouse.withColumn("month", month()).hint("rebalance", "month")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """All extracts as one table; a filter on `month` reads only the months that it names."""
    return spark.read.parquet(path)


def refresh_extracts(warehouse: DataFrame, changed: DataFrame, path: str) -> None:
    """Write again the months of the `changed` rows, from the whole `warehouse`."""
    months = changed.select(month().alias("month")).distinct()
    write_extracts(warehouse.withColumn("month", month()).join(months, "month", "left_semi").drop("month"), path)
