"""The report stream keeps its stores as per-trigger changes; in one trigger it ends where the batch jobs end."""

from __future__ import annotations

import os
import tempfile

from assayflow.operators import backfill
from assayflow.plans.report_flow import ReportFlow
from assayflow.sources.tables import Tables
from assayflow.streaming import reports as report_streams
from tests.conftest import data_dir

RUN = "2021-03-01 00:00:00"


def same_rows(a, b):
    cols = b.columns
    key = lambda r: tuple((v is None, str(v)) for v in r)
    return sorted(map(tuple, a.select(*cols).collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_one_trigger_equals_batch_ingest_then_propagation(spark):
    folder = data_dir("sf0.001")
    tables = Tables(spark, folder)
    root = tempfile.mkdtemp(prefix="report-stream-")
    files = report_streams.report_file_stream(spark, f"{folder}/report_files.parquet")
    state = report_streams.run_report_ingest(
        spark, files, tables, RUN, os.path.join(root, "state"), os.path.join(root, "checkpoint")
    )
    assert len(state.committed()) == 1
    streamed = report_streams.final_stores(state, tables)

    seen = spark.createDataFrame([], report_streams.LEDGER_SCHEMA)
    flow = ReportFlow(tables, RUN, scheduled_only=True, seen=seen, arrival_order=True)
    wh, _ = flow.warehouse_merge
    wells, _, plates = flow.pick_list
    prio, changes, _ = backfill.propagate_priorities(
        tables.priorities, flow.next_samples, wh, plates.drop("outcome"), wells, tables.centres, RUN
    )
    assert same_rows(streamed["stored_samples"], flow.next_samples)
    assert same_rows(streamed["source_plates"], flow.next_source_plates)
    assert same_rows(streamed["warehouse_samples"], changes.warehouse)
    assert same_rows(streamed["pick_plates"], changes.pick_plates)
    assert same_rows(streamed["pick_wells"].distinct(), changes.pick_wells.distinct())
    assert same_rows(streamed["priorities"], prio)
