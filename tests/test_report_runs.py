"""Runs in sequence: the ledger, plates, ids and stores pass from run to run. All files and rows are made up here."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from assayflow.functions.digests import digest_groups
from assayflow.plans.report_flow import ReportFlow
from assayflow.plans.report_runs import CentreRuns, DailyRuns
from assayflow.sources.tables import Tables
from tests.conftest import data_dir
from tests.helpers import CENTRE_SCHEMA, FILES_SCHEMA, LINES_SCHEMA, centres

HEADER = "Root Sample ID,Viral Prep ID,RNA ID,RNA-PCR ID,Result,Date Tested,Lab ID"
LAST = "2021-01-06 00:00:00"


def row(root: str, plate: str, well: str, lab: str = "AL", result: str = "Negative") -> str:
    return f"{root},V,{plate}_{well},P,{result},2021-01-01 10:00:00 UTC,{lab}"


ONE = [HEADER, row("R1", "PLATE1", "A01"), row("R2", "PLATE1", "A02", result="Positive")]
TWO = [HEADER, row("R1", "PLATE1", "A01"), row("R3", "PLATE1", "A03"), row("R4", "PLATE2", "A01", lab="XX")]
# file_id: centre, name, modified at, lines. The order of names is against that of the runs.
FILES = {
    1: ("Alpha", "AL9.csv", dt.datetime(2021, 1, 1, 12), ONE),
    2: ("Alpha", "AL1.csv", dt.datetime(2021, 1, 3), TWO),  # at midnight: found by the run of that moment
    3: ("Alpha", "AL0.csv", dt.datetime(2021, 1, 3, 9), ONE),  # read before under another name
    4: ("Alpha", "AL_report_210104_1000.csv", dt.datetime(2021, 1, 4, 10), [HEADER]),  # refused
    5: ("Alpha", "AL_report_210105_1000.csv", dt.datetime(2021, 1, 5, 10), [HEADER]),  # the same again
    6: ("Alpha", "AL_skip.csv", dt.datetime(2021, 1, 5, 10), ONE),
    7: ("Alpha", "AL5.csv", dt.datetime(2021, 1, 6, 0, 0, 1), ONE),  # after the last run
    8: ("Alpha", "AL7.csv.bak", dt.datetime(2021, 1, 4), ONE),
    9: ("Gamma", "AL2.csv", dt.datetime(2021, 1, 4), [HEADER, row("R2", "PLATE1", "A02", result="Positive"), row("R9", "PLATE2", "A09")]),
}


@pytest.fixture(scope="module")
def tables(spark):
    stores = Tables(spark, data_dir("sf0.001"))
    alpha = centres(spark).first().asDict()
    patterns = {"consolidated_regex": r"^AL\d+\.csv", "unconsolidated_regex": r"^AL_(report|skip).*\.csv$"}
    rows = [alpha | patterns, alpha | patterns | {"name": "Gamma", "scheduled": False, "centre_order": 0, "prefix": "GAMM"}]
    files = spark.createDataFrame([(i, c, n, at) for i, (c, n, at, _) in FILES.items()], FILES_SCHEMA)
    lines = spark.createDataFrame([(i, k + 1, text) for i, (*_, x) in FILES.items() for k, text in enumerate(x)], LINES_SCHEMA)
    none = {n: stores.get(n).limit(0) for n in ("stored_samples", "source_plates", "warehouse_samples", "pick_plates", "pick_wells")}
    return stores.replace(centres=spark.createDataFrame([tuple(r[f.name] for f in CENTRE_SCHEMA) for r in rows], CENTRE_SCHEMA), report_files=files, report_lines=lines, **none)


def test_every_run_reads_only_what_is_new(spark, tables, tmp_path):
    paths = DailyRuns(tables, LAST).write(str(tmp_path))
    found = {(r.run_date.day, r.centre_name): tuple(r)[2:] for r in spark.read.parquet(paths["run_results"]).collect()}
    # found, read, copied, refused, ignored, rows inserted
    assert found == {
        (2, "Alpha"): (1, 1, 0, 0, 0, 2),
        (3, "Alpha"): (2, 1, 1, 0, 0, 2),
        (4, "Alpha"): (3, 0, 3, 0, 0, 0),
        (5, "Alpha"): (4, 0, 3, 1, 0, 0),
        (6, "Alpha"): (6, 0, 5, 0, 1, 0),
    }
    stored = {r.root_sample_id: r for r in spark.read.parquet(paths["stored_samples"]).collect()}
    assert {k: r.created_at.day for k, r in stored.items()} == {"R1": 2, "R2": 2, "R3": 3, "R4": 3}
    assert [stored[k].consortium_id for k in ("R1", "R2")] == ["ALPH-N000001", "ALPH-N000002"]
    assert stored["R3"].consortium_id == "ALPH-N000004"  # the third went to the repeated R1
    plates = {r.barcode: (r.lab_id, r.created_at.day) for r in spark.read.parquet(paths["source_plates"]).collect()}
    assert plates == {"PLATE1": ("AL", 2), "PLATE2": ("XX", 3)}
    ledger = {r.file_id: (r.outcome, r.processed_at.day, r.archive_name[:11]) for r in spark.read.parquet(paths["file_ledger"]).collect()}
    assert ledger == {1: ("successes", 2, "210102_0000"), 2: ("successes", 3, "210103_0000"), 4: ("errors", 5, "210105_0000")}
    assert {r.file_id for r in spark.read.parquet(paths["imports"]).collect()} == set(ledger)


def test_unscheduled_centres_run_after_the_scheduled_ones(tables):
    run = CentreRuns(tables, LAST)
    log = {r.file_id: (r.number_of_records, r.codes) for r in run.import_log.collect()}
    # Alpha reads AL0 first, whatever the days; Gamma then finds R2 stored.
    assert log == {3: (2, []), 2: (2, ["6"]), 4: (0, ["34"]), 9: (1, ["6"])}
    assert ReportFlow(tables, LAST).import_log.filter("file_id = 9").isEmpty()


def test_digests_of_groups_span_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(k % 3 or None, k, None if k % 5 == 0 else f"ü{k}") for k in range(100)]
        found = digest_groups(spark.createDataFrame(rows, "file int, line int, text string"), "file", ["line"], "text", "md5", "\n").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {g: hashlib.md5("\n".join(t or "" for f, _, t in rows if f == g).encode()).hexdigest() for g in (None, 1, 2)}
    assert {r.file: r.digest for r in found} == expected and len(found) == 3
