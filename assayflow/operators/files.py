"""Triage of report files: which files a run considers, what their names say, and whether to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.columns import utc
from assayflow.sources.reports import file_checksums

FILE_ORDER = ["centre_order", "file_name", "file_id"]


def _file_fed(centres: DataFrame) -> DataFrame:
    return centres.filter(F.upper("data_source") == rules.FILE_FED.upper())


def discover_files(files: DataFrame, centres: DataFrame, run_time: str, max_age_days: int | None = 10) -> DataFrame:
    """Files of scheduled file-fed centres named exactly '*.csv', optionally modified within `max_age_days`."""
    qualifying = (
        _file_fed(centres).filter(F.col("scheduled")).select(F.col("name").alias("centre_name"), "centre_order")
    )
    out = files.join(qualifying, "centre_name").filter(F.col("file_name").endswith(".csv"))
    if max_age_days is not None:
        out = out.filter(F.col("modified_at") > utc(run_time) - F.make_dt_interval(F.lit(max_age_days)))
    return out.select("file_id", "centre_name", "file_name", "modified_at", "centre_order")


def _anchored(pattern_col: str) -> F.Column:
    return F.concat(F.lit("^(?:"), F.col(pattern_col), F.lit(")"))


def classify_files(files: DataFrame, centres: DataFrame) -> DataFrame:
    """Files of file-fed centres whose name matches one of the centre's patterns, with consolidation flags and
    the date embedded in the name."""
    cdim = (
        _file_fed(centres).select(
            F.col("name").alias("centre_name"),
            "consolidated_regex",
            "surveillance_regex",
            "unconsolidated_regex",
            "centre_order",
            "ignored_files",
            "skip_unconsolidated",
        )
    )
    df = files.join(cdim, "centre_name")
    name = F.col("file_name")
    consolidated = F.regexp_like(name, _anchored("consolidated_regex")) | F.regexp_like(name, _anchored("surveillance_regex"))
    unconsolidated = F.regexp_like(name, _anchored("unconsolidated_regex"))
    stamp = F.regexp_extract(name, rules.FILE_NAME_DATE_PATTERN, 1)
    return (
        df.withColumn("is_consolidated", F.coalesce(consolidated, F.lit(False)))
        .withColumn("is_unconsolidated", F.coalesce(unconsolidated, F.lit(False)))
        .filter(F.col("is_consolidated") | F.col("is_unconsolidated"))
        .withColumn("file_name_date", F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyMMdd_HHmm"))))
    )


ARRIVAL_ORDER = ["modified_at", "file_id"]


def file_states(
    candidates: DataFrame,
    lines: DataFrame,
    seen: DataFrame | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """State per candidate file: 'ignored', 'copy' (content seen earlier at the centre), 'refused', or 'new'.

    `candidates` are classified files (with centre columns). The first non-ignored file per (centre, checksum) in
    `order` (run order by default) is the original; it is found with an aggregate and joined back. `seen` holds
    (centre_name, md5) of content handled by earlier runs or triggers, which makes any file with it a copy.
    """
    order = order or FILE_ORDER
    sums = file_checksums(candidates.select("file_id"), lines)
    df = candidates.join(sums, "file_id")
    df = df.withColumn("ignored", F.coalesce(F.array_contains("ignored_files", F.col("file_name")), F.lit(False)))
    firsts = (
        df.filter(~F.col("ignored"))
        .groupBy("centre_name", "md5")
        .agg(F.min(F.struct(*order, F.col("file_id").alias("__id"))).alias("__first"))
        .select("centre_name", "md5", F.col("__first.__id").alias("__first_id"))
    )
    df = df.join(firsts, ["centre_name", "md5"], "left")
    if seen is not None:
        earlier = seen.select("centre_name", "md5").distinct().withColumn("__seen", F.lit(True))
        df = df.join(earlier, ["centre_name", "md5"], "left")
    else:
        df = df.withColumn("__seen", F.lit(None).cast("boolean"))
    state = (
        F.when(F.col("ignored"), F.lit("ignored"))
        .when(F.coalesce(F.col("__seen"), F.lit(False)), F.lit("copy"))
        .when(F.col("__first_id") != F.col("file_id"), F.lit("copy"))
        .when(F.col("is_unconsolidated") & ~F.col("is_consolidated") & F.col("skip_unconsolidated"), F.lit("refused"))
        .otherwise(F.lit("new"))
    )
    return df.withColumn("state", state).drop("__first_id", "ignored", "__seen")


def duplicate_report_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Checksums shared by two or more files, with counts, the earliest file and all file ids."""
    df = files.join(file_checksums(files.select("file_id"), lines), "file_id")
    return (
        df.groupBy("md5")
        .agg(
            F.count("*").alias("files"),
            F.countDistinct("centre_name").alias("centres"),
            F.min(F.struct("modified_at", "file_id")).alias("__first"),
            F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        )
        .filter(F.col("files") >= 2)
        .select("md5", "files", "centres", F.col("__first.file_id").alias("first_file_id"), "file_ids")
    )
