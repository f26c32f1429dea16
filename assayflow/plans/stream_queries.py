"""Streaming queries: each runs its stream to completion over the folder's table (available-now trigger) and
returns the final result. Stream state and checkpoints live in a fresh folder under the session's checkpoint
folder (spark.checkpoint.dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from assayflow.session import checkpoint_dir
from assayflow.sources.tables import Tables
from assayflow.streaming import messages as message_streams
from assayflow.streaming import reports as report_streams

RUN_TIME = "2021-03-01 00:00:00"


def _run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def issue_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running issue counts per centre and code as report files stream in."""
    root = _run_folder(spark, "issue-counts")
    files = report_streams.report_file_stream(spark, os.path.join(folder, "report_files.parquet"))
    state = report_streams.run_issue_counts(
        spark, files, Tables(spark, folder), RUN_TIME, os.path.join(root, "state"), os.path.join(root, "checkpoint")
    )
    return report_streams.issue_counts(state)


def report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental report ingest with priority propagation per trigger: one row per handled file."""
    root = _run_folder(spark, "report-stream")
    files = report_streams.report_file_stream(spark, os.path.join(folder, "report_files.parquet"))
    state = report_streams.run_report_ingest(
        spark, files, Tables(spark, folder), RUN_TIME, os.path.join(root, "state"), os.path.join(root, "checkpoint")
    )
    return report_streams.ingest_results(state)


def create_plate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Create-plate messages processed as a stream: feedback per create message."""
    root = _run_folder(spark, "create-plate-stream")
    feed = message_streams.message_stream(spark, os.path.join(folder, "plate_messages.parquet"))
    state = message_streams.run_create_plates(
        spark, feed, Tables(spark, folder), RUN_TIME, os.path.join(root, "state"), os.path.join(root, "checkpoint")
    )
    return message_streams.create_feedback(state)


def update_sample_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Update-sample messages processed as a stream: feedback per update message."""
    root = _run_folder(spark, "update-sample-stream")
    feed = message_streams.message_stream(spark, os.path.join(folder, "plate_messages.parquet"))
    state = message_streams.run_update_samples(
        spark, feed, Tables(spark, folder), os.path.join(root, "state"), os.path.join(root, "checkpoint")
    )
    return message_streams.update_feedback(state)
