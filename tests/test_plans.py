"""Physical plans stay on the JVM and never pair rows: no Python UDFs, no cartesian products."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from assayflow.functions.digests import digest_groups
from assayflow.operators import validate
from assayflow.plans import backfill_queries, message_queries, report_checks, report_ingest, store_queries

PLANNED = [
    report_checks.validate_rows,
    report_checks.accepted_per_plate,
    report_ingest.stamp_lineage,
    store_queries.upsert_warehouse,
    store_queries.upsert_pick_wells,
    store_queries.picked_samples,
    message_queries.apply_updates,
    message_queries.create_feedback,
]


@pytest.mark.parametrize("fn", PLANNED, ids=[f.__name__ for f in PLANNED])
def test_plan_has_no_python_udf_or_cartesian(spark, fn):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = fn(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_scans_prune_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = store_queries.current_flag_audit(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rna_id:string,is_current:boolean>" in plan


def test_warehouse_read_pushes_filters_to_the_scan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = store_queries.read_warehouse(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(is_current), IsNotNull(result), EqualTo(is_current,true), EqualTo(result,Positive)]" in plan
    assert (
        "ReadSchema: struct<id:bigint,root_sample_id:string,rna_id:string,plate_barcode:string,coordinate:string,"
        "result:string,filtered_positive:boolean,updated_at:timestamp,is_current:boolean>" in plan
    )


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_issues_are_gathered_once(spark, sf001):
    run = report_ingest.scheduled_run(spark, sf001)
    for df in (run.summary, run.outcomes, run.import_log):
        assert "fully_valid" not in _plan(df)


def test_store_steps_carry_only_what_they_decide_by(spark, sf001):
    run = report_ingest.scheduled_run(spark, sf001)
    details = ["coordinate", "viral_prep_id", "rna_pcr_id", "ch1_target", "ch1_cq"]
    for step in (run.plated, run.identified, run.inserts):
        assert not set(details) & set(step.columns)

    judged = validate.validated_records(run.to_judge, run.record_lines, run.t.centres)
    read = judged.withColumn("ch1_cq", F.col("ch1_cq_value")).join(run.inserts.filter("inserted").select("file_id", "line_number"), ["file_id", "line_number"])
    columns = ["file_name", "line_number", "root_sample_id", *details]
    stored = run.new_samples.select(*columns).collect()
    assert stored and sorted(stored, key=str) == sorted(read.select(*columns).collect(), key=str)


def test_records_are_not_shuffled_for_few_repeats(spark, sf001):
    assert "hashpartitioning" not in _plan(report_checks.validate_rows(spark, sf001))


def test_copies_of_lines_are_dropped_without_a_second_shuffle(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 2, "b"), (2, 1, "a")], "file int, line int, text string")
    found = digest_groups(rows, "file", ["line"], "text", "md5", "\n", distinct=True)
    assert _plan(found).count("Exchange hashpartitioning") == 1
    assert {r.file: r.digest for r in found.collect()} == {1: hashlib.md5(b"a\nb").hexdigest(), 2: hashlib.md5(b"a").hexdigest()}


def test_uuid_backfill_checks_plates_once(spark, sf001, monkeypatch):
    seen = {}
    monkeypatch.setattr(backfill_queries, "_done", lambda spark, changes, report, **more: seen.update(vars(changes), report=report, **more))
    backfill_queries.backfill_uuids(spark, sf001)
    plans = {name: _plan(df) for name, df in seen.items() if df is not None}
    assert len(plans) == 5 and not any("bool_and" in p or "__w" in p for p in plans.values())


def test_record_cells_are_trimmed_once(spark):
    """Not once per check and header that reads them: trimming is most of the work of judging a record."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = report_checks.check_vocabularies(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("trim(") < 12
