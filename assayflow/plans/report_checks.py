"""Report-file queries: reading, header conformance, row checks, de-duplication and per-plate acceptance.

Each function takes a Spark session and the folder holding the table snapshots, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions import classifier, rules
from assayflow.operators import files as file_ops
from assayflow.operators import validate
from assayflow.sources import reports
from assayflow.sources.tables import Tables

RUN_TIME = "2021-03-01 00:00:00"


def _checked(spark: SparkSession, folder: str, add_lab_id: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    recs = validate.layout_records(t.report_files, reports.whole_records(t.report_lines), t.centres, add_lab_id).filter("accepted")
    return validate.judge_records(recs, add_lab_id)


def scan_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of all readable report files, each with its own file's header cells."""
    t = Tables(spark, folder)
    return reports.scan_reports(t.report_files, reports.whole_records(t.report_lines))


def conform_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned header per file with lines, whether all required columns are present, and which are missing."""
    t = Tables(spark, folder)
    lay = validate.file_layouts(t.report_files, reports.whole_records(t.report_lines), t.centres, add_lab_id=False)
    return lay.select("file_id", F.col("clean_header").alias("header"), "accepted", "missing")


def project_known_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The seven core values of each record, trimmed, and the file's unexpected columns (issue 13)."""
    df = _checked(spark, folder)
    return df.select("file_id", "line_number", *rules.CORE_COLUMNS.values(), "unexpected_columns")


def extract_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve channel values of each record, from loosely spelled channel headers."""
    df = _checked(spark, folder)
    return df.select("file_id", "line_number", *validate.CHANNEL_FIELDS)


def default_lab_id(spark: SparkSession, folder: str) -> DataFrame:
    """Lab id per record with the centre default filled in when absent or empty (issue 12)."""
    df = _checked(spark, folder, add_lab_id=True)
    return df.select("file_id", "line_number", "lab_id", F.col("lab_defaulted").alias("defaulted"))


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Blank records, missing root id, result or barcode field; placeholder wells set aside."""
    df = _checked(spark, folder)
    status = (
        F.when(F.col("required_code").isNotNull(), F.lit("reject"))
        .when(F.col("placeholder"), F.lit("drop"))
        .otherwise(F.lit("pass"))
    )
    return df.select("file_id", "line_number", status.alias("status"), F.col("required_code").alias("code"))


def check_cq_values(spark: SparkSession, folder: str) -> DataFrame:
    """Cq syntax (19) and range (20) per record, with the exact decimal values when both pass."""
    df = _checked(spark, folder)
    return df.select(
        "file_id",
        "line_number",
        F.col("cq_code").alias("code"),
        *[F.col(f"ch{n}_cq_value").alias(f"ch{n}_cq") for n in rules.CHANNELS],
    )


def conform_test_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Test date per record as a UTC timestamp, or issue 27."""
    df = _checked(spark, folder)
    return df.select("file_id", "line_number", F.col("date_tested_ts").alias("date_tested"), F.col("date_code").alias("code"))


def check_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Result (16), channel target (17) and channel result (18) against the allow-lists."""
    df = _checked(spark, folder)
    return df.select("file_id", "line_number", F.col("vocab_code").alias("code"))


def check_result_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Positive records whose channel results hold no positive (21)."""
    df = _checked(spark, folder)
    return df.select("file_id", "line_number", F.col("consistency_code").alias("code"))


def locate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Plate barcode and padded well from the centre's barcode pattern, or issue 9."""
    df = _checked(spark, folder)
    return df.select("file_id", "line_number", "plate_barcode", "coordinate", F.col("barcode_code").alias("code"))


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return validate.validated_records(t.report_files, reports.whole_records(t.report_lines), t.centres, add_lab_id=False)


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per record: valid, rejected with its first failing code, or dropped; plus non-rejecting notes."""
    return _validated(spark, folder).select("file_id", "line_number", "status", "code", "notes")


def dedupe_within_file(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each record repeats the key of an earlier fully valid record of its file."""
    return _validated(spark, folder).select("file_id", "line_number", "is_duplicate")


def accepted_per_plate(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records and wells fit to pick per centre and plate, from the report files alone."""
    df = _validated(spark, folder).filter(F.upper("data_source") == rules.FILE_FED.upper()).filter(F.col("status") == "valid")
    fit = classifier.filtered_positive(
        rules.CURRENT_RULE_VERSION,
        F.col("result"),
        F.col("root_sample_id"),
        F.col("ch1_cq_value"),
        F.col("ch2_cq_value"),
        F.col("ch3_cq_value"),
    )
    return df.groupBy("centre_name", "plate_barcode").agg(
        F.count("*").alias("accepted"), F.count_if(fit).alias("fit_to_pick")
    )


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report files a scheduled run considers, with the ten-day age limit at the run time."""
    t = Tables(spark, folder)
    return file_ops.discover_files(t.report_files, t.centres, RUN_TIME, max_age_days=10)


def classify_files(spark: SparkSession, folder: str) -> DataFrame:
    """File-name classification of every file of a file-fed centre."""
    t = Tables(spark, folder)
    return file_ops.classify_files(t.report_files, t.centres).select(
        "file_id", "centre_name", "file_name", "is_consolidated", "is_unconsolidated", "file_name_date"
    )


def file_states(spark: SparkSession, folder: str) -> DataFrame:
    """Triage state and checksum of every classified file."""
    t = Tables(spark, folder)
    cands = file_ops.classify_files(t.report_files, t.centres)
    return file_ops.file_states(cands, t.report_lines).select("file_id", "md5", "state")


def duplicate_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of byte-identical report files."""
    t = Tables(spark, folder)
    return file_ops.duplicate_report_files(t.report_files, t.report_lines)
