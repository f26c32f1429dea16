"""Spark session settings shared by jobs and tests."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"

# Settings every job relies on: UTC timestamps, adaptive execution with skew handling.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Judging report rows is CPU-heavy per byte, so let adaptive execution keep smaller partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Off, since Spark 4.1 can otherwise aggregate a union of shuffled frames without a shuffle and leave groups split.
    UNION_PARTITIONING: "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "assayflow", driver_memory: str = "8g"
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (driver memory applies to a new local JVM)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings that can change on a live session."""
    for key, value in BASE_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, as named by spark.checkpoint.dir.

    Executors on other machines must see this folder, so a session on a cluster that names none is an error. A session
    that runs inside one process gets a fresh local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="assayflow-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def _hadoop_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the session's checkpoint folder and read it back.

    Later stages then start from the written table instead of recomputing the plan; the table is computed once,
    survives the loss of executors, and later reads prune its columns. It is deleted when the application ends; tables
    that are needed only within one job belong to a `Scratch`.
    """
    spark = df.sparkSession
    folder = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(folder)
    fs, path = _hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


class Scratch:
    """Intermediate tables of one job: `with Scratch(spark) as scratch: t = scratch.keep(df)`.

    Tables lie in the shared checkpoint folder and are deleted when the block ends, so what the block returns must not
    read them; pass the final frame through `cut_lineage` before leaving.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = os.path.join(checkpoint_dir(spark), "scratch", uuid.uuid4().hex)
        self._tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a frame once and return a frame that reads the written table."""
        folder = self.place()
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def place(self) -> str:
        """A new folder for files of another kind; it is deleted with the tables."""
        self._tables += 1
        return os.path.join(self.folder, f"t{self._tables}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        if self._tables:
            fs, path = _hadoop_path(self.spark, self.folder)
            fs.delete(path, True)
