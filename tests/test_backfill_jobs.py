"""Backfill jobs write the next state of the tables they change; checked on small rows and on written snapshots."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from assayflow.operators import backfill
from assayflow.plans import backfill_queries
from assayflow.sources.tables import read_table
from tests.test_merges import RUN, frame, sample, schemas


@pytest.fixture
def written(monkeypatch):
    """The paths of the tables that a job writes."""
    paths: dict[str, str] = {}
    write = backfill_queries.write_changes
    monkeypatch.setattr(backfill_queries, "write_changes", lambda *args: paths.update(write(*args)) or paths)
    return paths


def test_classification_changes_only_rows_in_scope(spark, schemas):
    stored = frame(spark, schemas["stored_samples"], [sample("s1", "R1", "P1_A01"), sample("s2", "R2", "P1_A02", well="A02")])
    rows = frame(spark, schemas["warehouse_samples"], [dict(sample(f"s{i}", f"R{i}", f"P1_A0{i}"), id=i, is_current=i == 2) for i in (1, 2)])
    classified = backfill.classify_in_scope(stored.filter("sample_id = 's1'"), "v3", RUN)
    changes = backfill.apply_classification(stored, rows, classified, RUN)
    samples = {r.sample_id: r for r in changes.samples.collect()}
    assert (samples["s1"].filtered_positive, samples["s1"].filtered_positive_version) == (True, "v3")
    assert samples["s1"].updated_at == samples["s2"].updated_at and samples["s2"].filtered_positive is None
    after = {r.sample_id: r for r in changes.warehouse.collect()}
    assert after["s1"].filtered_positive and not after["s1"].is_current and after["s1"].updated_at > after["s2"].updated_at
    again = backfill.apply_classification(changes.samples, changes.warehouse, classified, RUN)
    assert sorted(again.samples.collect()) == sorted(samples.values()) and sorted(again.warehouse.collect()) == sorted(after.values())


def test_relinking_keeps_settled_rows(spark, schemas):
    rows = frame(spark, schemas["warehouse_samples"], [dict(sample(s, f"R{i}", f"P1_A0{i}"), id=i) for i, s in ((1, "old"), (2, "s2"), (3, None))])
    links = [("s1", "relinked", 1), ("s0", "relinked", 1), ("s2", "unchanged", 2), ("s9", "relinked", 2), ("s5", "several", None)]
    after = backfill.relink(rows, spark.createDataFrame(links, "sample_id string, outcome string, warehouse_id long"))
    assert {r.id: r.sample_id for r in after.collect()} == {1: "s0", 2: "s2", 3: None}


def test_two_requests_for_one_sample_are_one(spark, schemas, sf001):
    stored = frame(spark, schemas["stored_samples"], [sample("s1", "R1", "P1_A01")])
    requests = spark.createDataFrame(
        [("s1", True, False, False), ("s1", False, True, False), ("gone", True, False, False)],
        read_table(spark, sf001, "priorities").schema,
    )
    none = [frame(spark, schemas[name], []) for name in ("warehouse_samples", "pick_plates", "centres")]
    out, changes, _ = backfill.priority_changes(requests, stored, *none, RUN)
    row = changes.warehouse.collect()
    assert [(r.sample_id, r.must_sequence, r.preferentially_sequence) for r in row] == [("s1", True, True)]
    assert sorted((r.sample_id, r.processed) for r in out.collect()) == [("gone", False), ("s1", True), ("s1", True)]


def test_repaired_uuids_are_written(spark, sf001, written):
    report = {r.sample_id: r for r in backfill_queries.repair_uuids_since(spark, sf001).collect()}
    before = {r.sample_id: r.sample_uuid for r in read_table(spark, sf001, "stored_samples").collect()}
    after = {r.sample_id: r.sample_uuid for r in spark.read.parquet(written["samples"]).collect()}
    assert report and after == before | {i: r.new_uuid for i, r in report.items()}
    assert {"pick_plates", "pick_wells"} <= set(written)


def test_priorities_reach_the_written_tables(spark, sf001, written):
    before = read_table(spark, sf001, "priorities")
    result = backfill_queries.propagate_priorities(spark, sf001)
    assert result.count() == before.count() and set(written) == {"warehouse", "pick_plates", "pick_wells", "priorities"}
    done = result.filter("processed").join(before.filter("not processed"), "sample_id", "left_semi").select("sample_id").distinct()
    flags = before.filter("not processed").groupBy("sample_id").agg(F.max("must_sequence").alias("asked"))
    rows = spark.read.parquet(written["warehouse"]).select("sample_id", "must_sequence")
    reached = done.join(flags, "sample_id").join(rows, "sample_id").filter("must_sequence <=> asked").select("sample_id").distinct()
    assert reached.count() == done.count() > 0


def test_replayed_samples_are_written_to_the_warehouse(spark, sf001, written):
    result = backfill_queries.backfill_warehouse(spark, sf001)
    before = read_table(spark, sf001, "warehouse_samples")
    after = spark.read.parquet(written["warehouse"])
    assert set(written) == {"warehouse"} and after.columns == before.columns and result.count() == after.count() > 0
    assert before.select("id").exceptAll(after.select("id")).isEmpty()


@pytest.fixture
def legacy_plate(spark, schemas, sf001, tmp_path):
    """A folder of tables: plate P1 without UUIDs in the sample store, and P2, which has them."""
    stored = [sample("s1", "R1", "P1_A01"), sample("s2", "R2", "P1_A02", well="A02"),
              sample("s3", "R3", "P2_A01", plate="P2", sample_uuid="u3", plate_uuid="p2")]

    def build(warehouse_uuids):
        rows = [dict(s, id=i, is_current=True) for i, s in enumerate(stored)]
        rows[0] |= warehouse_uuids
        frame(spark, schemas["stored_samples"], stored).write.parquet(f"{tmp_path}/stored_samples.parquet")
        frame(spark, schemas["warehouse_samples"], rows).write.parquet(f"{tmp_path}/warehouse_samples.parquet")
        read_table(spark, sf001, "source_plates").limit(0).write.parquet(f"{tmp_path}/source_plates.parquet")
        return str(tmp_path)

    return build


def _uuids(spark, path):
    return {r.sample_id: (r.sample_uuid, r.plate_uuid) for r in spark.read.parquet(path).collect()}


def test_legacy_plates_get_the_same_uuids_in_both_stores(spark, legacy_plate, written):
    report = backfill_queries.backfill_uuids(spark, legacy_plate({})).collect()
    assert [tuple(r) for r in report] == [("P1", "AL", 2, 2)]
    samples = _uuids(spark, written["samples"])
    assert samples == _uuids(spark, written["warehouse"]) and samples["s3"] == ("u3", "p2")
    plate = [(r.barcode, r.plate_uuid) for r in spark.read.parquet(written["source_plates"]).collect()]
    assert plate == [("P1", samples["s1"][1])] and samples["s1"][1] == samples["s2"][1]
    assert None not in {samples["s1"][0], samples["s2"][0]} and samples["s1"][0] != samples["s2"][0]


def test_warehouse_uuids_are_copied_to_the_store(spark, legacy_plate, written):
    folder = legacy_plate({"sample_uuid": "u1", "plate_uuid": "p1"})
    report = {r.sample_id: r.uuid_updated for r in backfill_queries.copy_uuids_by_plate(spark, folder).collect()}
    assert report == {"s1": True, "s2": None}
    assert _uuids(spark, written["samples"]) == {"s1": ("u1", "p1"), "s2": (None, None), "s3": ("u3", "p2")}


def test_pick_list_backfill_writes_every_store_and_settles(spark, sf01, written, tmp_path):
    # Made up for the test: a third of the samples lose their UUID, and half of the plates their registration.
    lost = F.when(F.crc32("sample_id") % 3 != 0, F.col("sample_uuid"))
    given = {name: read_table(spark, sf01, name) for name in ("centres", "lims_samples", "pick_events", "warehouse_samples", "pick_plates", "pick_wells")}
    given["stored_samples"] = read_table(spark, sf01, "stored_samples").withColumn("sample_uuid", lost)
    given["source_plates"] = read_table(spark, sf01, "source_plates").filter(F.crc32("barcode") % 2 == 0)

    def run(name, tables):
        for table, df in tables.items():
            df.write.parquet(str(tmp_path / name / f"{table}.parquet"))
        report = backfill_queries.backfill_pick_list(spark, str(tmp_path / name)).collect()
        return {r.sample_id: r for r in report}, dict(written)

    report, first = run("first", given)
    before = {r.sample_id: r for r in given["stored_samples"].collect()}
    after = {r.sample_id: r for r in spark.read.parquet(first["samples"]).collect()}
    assert set(after) == set(before)
    assert {r.uuid_filled for r in report.values()} == {r.new_plate for r in report.values()} == {True, False}
    for i, row in after.items():
        known = report.get(i, before[i])
        assert (row.sample_uuid, row.plate_uuid) == (known.sample_uuid, known.plate_uuid)
        assert i not in report or (row.sample_uuid and row.plate_uuid and report[i].uuid_filled == (before[i].sample_uuid is None))
    plates = {r.barcode: r.plate_uuid for r in spark.read.parquet(first["source_plates"]).collect()}
    assert all(plates[after[i].plate_barcode] == r.plate_uuid for i, r in report.items())

    states = {"stored_samples": "samples", "warehouse_samples": "warehouse"} | {n: n for n in ("source_plates", "pick_plates", "pick_wells")}
    again, second = run("again", given | {name: spark.read.parquet(first[state]) for name, state in states.items()})
    assert all((r.sample_uuid, r.plate_uuid) == (report[i].sample_uuid, report[i].plate_uuid) for i, r in again.items())
    # A robot's pick names a warehouse row, so a sample that had none before can turn out to be picked now. No other may leave.
    events = {str(uuid.UUID(bytes=bytes(r.subject_uuid))) for r in given["pick_events"].filter("subject_uuid is not null").collect()}
    warehoused = {r.sample_uuid for r in given["warehouse_samples"].collect()}
    assert again and {report[i].sample_uuid for i in set(report) - set(again)} <= events - warehoused
    assert not any(r.uuid_filled or r.new_plate for r in again.values())
    for state in ("samples", "source_plates", "pick_plates", "pick_wells"):
        assert set(spark.read.parquet(second[state]).collect()) == set(spark.read.parquet(first[state]).collect())


def test_reclassification_counts_its_changes(spark, sf001, written):
    report = {r.sample_id: r for r in backfill_queries.reclassify_unpicked(spark, sf001).collect()}
    before = {r.sample_id: (r.filtered_positive, r.filtered_positive_version) for r in read_table(spark, sf001, "stored_samples").collect()}
    changed = sum(before[i] != (r.filtered_positive, r.filtered_positive_version) for i, r in report.items())
    assert tuple(spark.read.parquet(written["details"]).first()) == (len(report), changed)
