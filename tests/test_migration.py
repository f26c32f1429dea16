"""Migration of legacy plates: each reason that blocks a sample on small rows, and the written stores on whole tables."""

from __future__ import annotations

from collections import Counter

from assayflow.operators.migration import judge_legacy
from assayflow.plans import backfill_queries
from assayflow.sources import tables
from assayflow.sources.tables import read_table
from tests.oracle import normalise
from tests.test_backfill_jobs import written
from tests.test_merges import frame, sample, schemas


def test_each_reason_blocks(spark, schemas):
    legacy = [
        sample("a1", "R1", "x", plate="free"),
        sample("a2", "R2", "x", plate="free", sample_uuid="u2"),
        sample("a3", "R3", "x", plate="free", sample_uuid="u3"),  # another UUID in the warehouse
        sample("a4", "R4", "x", plate="free", sample_uuid="u4"),  # a stored sample has it
        sample("a5", "R1", "x", plate="free"),  # same key as a1
        sample("a6", "R6", "x", plate="free", lab_id=None),  # same key as a stored sample
        sample("b1", "R7", "x", plate="known"),
        sample("c1", "R8", "x", plate="two", plate_uuid="p1"),
        sample("c2", "R9", "x", plate="two", plate_uuid="p2"),
        sample("d1", "R10", "x", plate="shares", plate_uuid="p3"),
        sample("e1", "R11", "x", plate="keeps"),
        sample("e2", "R12", "x", plate="keeps", plate_uuid="p4"),
    ]
    rows = [dict(sample("a3", "R3", "x", sample_uuid="other"), id=1), dict(sample("a1", "R1", "x", sample_uuid="u1"), id=2)]
    stored = [sample("s1", "S", "x", sample_uuid="u4"), sample("s2", "R6", "x", lab_id=None)]
    plates = spark.createDataFrame([("known", "p0"), ("else", "p3")], "barcode string, plate_uuid string")
    s = schemas["stored_samples"]
    judged = judge_legacy(frame(spark, s, legacy), frame(spark, schemas["warehouse_samples"], rows), frame(spark, s, stored), plates)
    found = {r.sample_id: (r.kept_sample_uuid, r.kept_plate_uuid, r.blocked_by) for r in judged.collect()}
    assert found == {
        "a1": ("u1", None, None), "a2": ("u2", None, None), "a3": (None, None, "uuid"), "a4": ("u4", None, "uuid"),
        "a5": (None, None, "key"), "a6": (None, None, "key"), "b1": (None, None, "plate"), "c1": (None, None, "plate"),
        "c2": (None, None, "plate"), "d1": (None, "p3", "plate"), "e1": (None, "p4", None), "e2": (None, "p4", None),
    }


def test_second_run_changes_nothing(spark, sf01, written, monkeypatch):
    report = backfill_queries.migrate_legacy_plates(spark, sf01).collect()
    moved = {r.sample_id: r for r in report if r.blocked_by is None}
    assert moved and len(report) == read_table(spark, sf01, "legacy_samples").count()
    assert all(r.sample_uuid is None and r.plate_uuid is None and r.filtered_positive is None for r in report if r.blocked_by)
    assert max(Counter(r.sample_uuid for r in moved.values()).values()) == 1
    assert len({(r.plate_barcode, r.plate_uuid) for r in moved.values()}) == len({r.plate_uuid for r in moved.values()})
    names = {"samples": "stored_samples", "warehouse": "warehouse_samples"}
    first = {names.get(k, k): spark.read.parquet(v) for k, v in written.items() if k not in ("report", "details")}
    known = {r.sample_id for r in read_table(spark, sf01, "stored_samples").select("sample_id").collect()}
    assert {r.sample_id for r in first["stored_samples"].select("sample_id").collect()} == known | set(moved)
    assert spark.read.parquet(written["details"]).count() == len(report) - len(moved)

    monkeypatch.setattr(backfill_queries, "Tables", lambda s, f: tables.Tables(s, f, first))
    again = backfill_queries.migrate_legacy_plates(spark, sf01)
    assert again.filter("blocked_by is null").count() == 0
    for name, path in written.items():
        if name not in ("report", "details"):
            before = first[names.get(name, name)]
            assert normalise(spark.read.parquet(path).select(*before.columns).collect()) == normalise(before.collect()), name
