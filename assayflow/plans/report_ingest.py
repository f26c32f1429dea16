"""Report-ingest queries: lineage, plates, ids, inserts, issue summaries, import records, the file ledger and the
end-to-end run. Each function takes a Spark session and the folder holding the table snapshots.

Two candidate sets appear: a scheduled run handles files of scheduled file-fed centres; file triage on its own
(states, ledger, per-step views) covers every file of a file-fed centre.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.columns import utc
from assayflow.operators import files as file_ops
from assayflow.operators import samples, validate
from assayflow.plans.report_flow import ReportFlow
from assayflow.plans.report_runs import CentreRuns, DailyRuns
from assayflow.session import checkpoint_dir
from assayflow.sources.reports import whole_records
from assayflow.sources.tables import Tables, append_table

RUN_TIME = "2021-03-01 00:00:00"


def scheduled_run(spark: SparkSession, folder: str) -> ReportFlow:
    """The scheduled ingest run: lab id required in headers, no file-age limit."""
    return ReportFlow(Tables(spark, folder), RUN_TIME, add_lab_id=False, scheduled_only=True, max_age_days=None)


def triage_run(spark: SparkSession, folder: str, with_store_steps: bool = True) -> ReportFlow:
    """Every file of a file-fed centre, triaged by name and content."""
    return ReportFlow(Tables(spark, folder), RUN_TIME, scheduled_only=False, with_store_steps=with_store_steps)


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows with lineage for every valid record of every report file."""
    t = Tables(spark, folder)
    valid = validate.validated_records(t.report_files, whole_records(t.report_lines), t.centres).filter(F.col("status") == "valid")
    names = file_ops.classify_files(t.report_files, t.centres).select("file_id", "file_name_date")
    rows = samples.stamp_lineage(valid.join(names, "file_id", "left"), RUN_TIME)
    return rows.select(
        "file_id", "sample_id", "root_sample_id", "rna_id", "result", "lab_id", "date_tested", "plate_barcode",
        "coordinate", "source", "file_name", "file_name_date", "line_number", "created_at", "updated_at",
    )


def assign_source_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plate owner, newness, keep decision and plate UUID for each valid row of a newly read file."""
    return triage_run(spark, folder).plated.select(
        "file_id", "line_number", "plate_barcode", "owner_lab_id", "is_new_plate", "kept", "plate_uuid"
    )


def assign_consortium_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consortium id per kept row, or not served when the pool cannot serve its whole file."""
    return triage_run(spark, folder).identified.select("file_id", "line_number", "served", "consortium_id")


def insert_new_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Insert decision per served row, with duplicate codes 6 and 7."""
    return triage_run(spark, folder).inserts.select("file_id", "line_number", "inserted", "code")


def summarise_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issue counts, severities and examples per file and code of the scheduled run."""
    return scheduled_run(spark, folder).summary


def daily_report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What a scheduled run at every midnight found and did, per run and centre, over the whole history of the drop folders.

    The stores, the quarantine, the import records and the ledger as the last run leaves them are written first.
    """
    out = os.path.join(checkpoint_dir(spark), "daily-runs", uuid.uuid4().hex)
    return spark.read.parquet(DailyRuns(Tables(spark, folder), RUN_TIME).write(out)["run_results"])


def _all_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Import records of the scheduled run and of a run of its own for every other centre, with each file's checksum."""
    triage = triage_run(spark, folder, with_store_steps=False)
    log = CentreRuns(Tables(spark, folder), RUN_TIME).import_log.select("file_id", "number_of_records", "codes")
    return triage.handled.select("file_id", "centre_name", "file_name", "md5").join(log, "file_id", "left")


def import_log(spark: SparkSession, folder: str) -> DataFrame:
    """One import record per file read or refused: rows inserted and issue codes, from the scheduled run or its centre's own.

    The records are appended to the imports table beside the job's intermediate tables.
    """
    records = _all_imports(spark, folder).select(
        "file_id",
        "centre_name",
        F.col("file_name").alias("input_name"),
        F.coalesce(F.col("number_of_records"), F.lit(0)).cast("long").alias("number_of_records"),
        F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes"),
        utc(RUN_TIME).alias("date"),
    )
    return append_table(records, os.path.join(checkpoint_dir(spark), "imports", uuid.uuid4().hex))


def record_file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger row per file read or refused: outcome, checksum and archive name, appended to a ledger partitioned by outcome."""
    failing = F.array(*[F.lit(str(c)) for c, s in rules.SEVERITY.items() if s in rules.FAILING_SEVERITIES])
    failed = F.coalesce(F.arrays_overlap("codes", failing), F.lit(False))
    ledger = _all_imports(spark, folder).select(
        "centre_name",
        "md5",
        "file_id",
        "file_name",
        F.when(failed, F.lit("errors")).otherwise(F.lit("successes")).alias("outcome"),
        F.concat_ws("_", F.date_format(utc(RUN_TIME), "yyMMdd_HHmm"), "file_name", "md5").alias("archive_name"),
        utc(RUN_TIME).alias("processed_at"),
    )
    return append_table(ledger, os.path.join(checkpoint_dir(spark), "ledger", uuid.uuid4().hex), partition_by=["outcome"])


def ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run end to end: per handled file, its state, rows inserted and outcome.

    The next state of every store, the quarantine, the import records and the file ledger are written to a new folder beside the
    job's intermediate tables before the result is returned.
    """
    out = os.path.join(checkpoint_dir(spark), "ingest", uuid.uuid4().hex)
    return spark.read.parquet(scheduled_run(spark, folder).write(out)["ingest_results"])


def warehouse_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch keys of the scheduled run that the warehouse merge did not apply, because their sample id, consortium
    id or sample UUID already belongs to another key's warehouse row; one row per key and clashing column."""
    _, conflicts = scheduled_run(spark, folder).warehouse_merge
    return conflicts.select(
        F.col("__k_root_sample_id").alias("root_sample_id"),
        F.col("__k_rna_id").alias("rna_id"),
        F.col("__k_result").alias("result"),
        "clash_on",
        "value",
    )


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every report record of the scheduled run that was not stored: its file, line, first code and the step that
    refused it (row check, plate owner, id pool, stored duplicate)."""
    run = scheduled_run(spark, folder)
    names = run.read_files.select("file_id", "centre_name", "file_name")
    return run.quarantine.join(names, "file_id", "left").select(
        "centre_name", "file_id", "file_name", "line_number", "status", "code", "step"
    )


def pick_list_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Plates of the scheduled run whose pick-list write failed whole, with the reason and the samples involved."""
    return scheduled_run(spark, folder).pick_list_failures
