"""Reading and writing the Parquet snapshots the jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayflow.session import BASE_CONF, UNION_PARTITIONING

# Tables of the sample-tracking domain, one Parquet snapshot each.
DOMAIN_TABLES = (
    "centres",
    "report_files",
    "report_lines",
    "plate_messages",
    "stored_samples",
    "source_plates",
    "warehouse_samples",
    "priorities",
    "pick_plates",
    "pick_wells",
    "lims_samples",
    "pick_events",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one snapshot `<folder>/<name>.parquet`.

    Jobs may get a session that was built elsewhere, so the setting that keeps aggregates over unions right is made here too.
    """
    spark.conf.set(UNION_PARTITIONING, BASE_CONF[UNION_PARTITIONING])
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """Lazy access to the snapshots of one folder: `Tables(spark, folder).stored_samples`."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder with some tables swapped for new states."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a table state as Parquet; jobs write each next state to a new folder and never overwrite their input."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append rows to the table at `path` and return the table."""
    write_snapshot(df, path, partition_by, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _filesystem(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system holds it (local, HDFS or an object store)."""
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


def stream_table(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream: a folder of part files, to which more may come, or one file."""
    fs, jpath = _filesystem(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(jpath)]
