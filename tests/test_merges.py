"""Warehouse merge conflicts and whole-plate pick-list failures, on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from assayflow.operators import picklist, warehouse
from assayflow.sources.tables import read_table
from tests.conftest import data_dir

RUN = "2021-03-01 00:00:00"
T0 = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def schemas(spark):
    folder = data_dir("sf0.001")
    return {name: read_table(spark, folder, name).schema for name in ("stored_samples", "warehouse_samples", "pick_plates", "centres")}


def frame(spark, schema, rows):
    """Rows given as partial dicts; every other column is null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def sample(sid, root, rna, result="Positive", plate="P1", well="A01", minutes=0, **extra):
    row = {
        "sample_id": sid, "root_sample_id": root, "rna_id": rna, "result": result, "plate_barcode": plate,
        "coordinate": well, "source": "Alpha", "lab_id": "AL", "created_at": T0 + dt.timedelta(minutes=minutes),
        "updated_at": T0 + dt.timedelta(minutes=minutes),
    }
    row.update(extra)
    return row


def test_touched_rows_are_found_without_moving_whole_rows(spark, schemas, tmp_path, capsys):
    rows = [
        dict(sample(f"s{k}", f"R{k}", f"P1_A0{k}", consortium_id=f"C-{k}", sample_uuid=f"u-{k}"), id=k, is_current=True) for k in range(1, 8)
    ]
    frame(spark, schemas["warehouse_samples"], rows).write.parquet(str(tmp_path / "warehouse"))
    stored = spark.read.parquet(str(tmp_path / "warehouse"))
    batch = frame(spark, schemas["warehouse_samples"], [
        sample("s1", "N1", "N1"),                      # sample id
        sample("n2", "N2", "P1_A02", result="Void"),   # RNA id
        sample("n3", "r3", "p1_a03"),                  # key in other case
        sample("n4", "N4", "N4", consortium_id="C-4"),
        sample("n5", "N5", None, sample_uuid="u-5"),
    ])
    touched = warehouse.touched_rows(stored, batch)
    touched.explain("formatted")
    widths = [int(n) for n in re.findall(r"Scan parquet[^\n]*\nOutput \[(\d+)\]", capsys.readouterr().out)]
    assert widths.count(len(stored.columns)) == 1
    assert sorted(r.id for r in touched.collect()) == [1, 2, 3, 4, 5]


def test_conflicting_ids_are_reported_and_not_merged(spark, schemas):
    stored = frame(spark, schemas["warehouse_samples"], [
        dict(sample("s1", "R1", "P1_A01", consortium_id="C-1"), id=1, is_current=True),
        dict(sample("s2", "R2", "P1_A02", well="A02", sample_uuid="u-2"), id=2, is_current=True),
    ])
    new = frame(spark, schemas["stored_samples"], [
        sample("s1", "R9", "P2_A01", plate="P2", minutes=5),             # sample id of R1's row, another key
        sample("s3", "r2", "p1_a02", well="A02", minutes=6, sample_uuid="u-2"),  # same key as R2 in other case
        sample("s4", "R4", "P2_A02", plate="P2", well="A02", minutes=7, consortium_id="C-1"),  # R1's consortium id
        sample("s5", "R5", "P2_A03", plate="P2", well="A03", minutes=8),  # clean insert
    ])
    batch = warehouse.flag_current(warehouse.to_warehouse_rows(new, RUN))
    merged, conflicts = warehouse.upsert_warehouse(stored, batch, RUN)

    got = {(r["__k_root_sample_id"], r["clash_on"], r["value"]) for r in conflicts.collect()}
    assert got == {("r9", "sample_id", "s1"), ("r4", "consortium_id", "C-1")}

    rows = {r["root_sample_id"].lower(): r for r in merged.collect()}
    assert set(rows) == {"r1", "r2", "r5"}
    assert rows["r2"]["id"] == 2 and rows["r2"]["sample_id"] == "s2"
    assert merged.count() == 3


def merged_one_by_one(stored: list[dict], batch: list[dict]) -> tuple[dict, set]:
    """Each key's ids after the merge, and the clashes, taking the keys in turn."""
    ids = ("sample_id", "consortium_id", "sample_uuid")
    before = {r["root_sample_id"]: {c: r.get(c) for c in ids} for r in stored}
    keys: dict[str, dict] = {}
    for row in sorted(batch, key=lambda r: (r["created_at"], r["sample_id"])):
        keys.setdefault(row["root_sample_id"], {c: row.get(c) for c in ids})["sample_uuid"] = row.get("sample_uuid")
    written, clashes = {}, set()
    for key, wanted in keys.items():
        others = [held for rows in (before, written) for k, held in rows.items() if k != key]
        found = {(key.lower(), c, wanted[c]) for c in ids if wanted[c] and any(held.get(c) == wanted[c] for held in others)}
        clashes |= found
        if not found:
            written[key] = {"sample_uuid": wanted["sample_uuid"]} if key in before else wanted
    return {k: {**before.get(k, {}), **written.get(k, {})} for k in before | written}, clashes


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clashes_inside_a_batch_are_settled_in_turn(spark, schemas, seed):
    rng = random.Random(seed)
    pick = lambda kind, n: rng.choice([None, *[f"{kind}-{k}" for k in range(n)]])
    stored = [dict(sample(f"old{k}", f"R{k}", f"N{k}", consortium_id=f"C-{k}", sample_uuid=f"u-{k}"), id=k, is_current=True) for k in range(4)]
    batch = [
        sample(f"s{k}", f"R{n}", f"N{n}", minutes=rng.randrange(9), consortium_id=pick("C", 30), sample_uuid=pick("u", 20))
        for k, n in enumerate(rng.randrange(25) for _ in range(40))
    ]
    rows = warehouse.flag_current(warehouse.to_warehouse_rows(frame(spark, schemas["stored_samples"], batch), RUN))
    merged, conflicts = warehouse.upsert_warehouse(frame(spark, schemas["warehouse_samples"], stored), rows, RUN)
    expected, clashes = merged_one_by_one(stored, batch)
    assert {r.root_sample_id: {c: r[c] for c in warehouse.UNIQUE_IDS} for r in merged.collect()} == expected
    assert {(r["__k_root_sample_id"], r.clash_on, r.value) for r in conflicts.collect()} == clashes


def test_failed_plates_name_each_reason(spark, schemas):
    samples = frame(spark, schemas["stored_samples"], [
        sample("a1", "RA1", "PA_A01", plate="PA", well="A01", filtered_positive=True),
        sample("a2", "RA2", "PA_Z99", plate="PA", well="Z99", filtered_positive=True),  # no well number
        sample("a3", "RA3", "PA_B01", plate="PA", well="B01", result="Negative"),
        sample("b1", "RB1", "PB_A01", plate="PB", well="A01", filtered_positive=True),
        sample("c1", "RC1", "PC_A01", plate="PC", well="A01", filtered_positive=True),
    ])
    pick_plates = frame(spark, schemas["pick_plates"], [
        {"plate_barcode": "PB", "labware_class": "Box_96", "size": 96, "state": None},  # known, no state
    ])
    centres = read_table(spark, data_dir("sf0.001"), "centres")
    reg = picklist.register_pick_plates(pick_plates, samples, centres)
    _, off_plate, _ = picklist.upsert_pick_wells(pick_plates.limit(0).select(
        "plate_barcode", F.lit(0).alias("well_index"), "state", F.lit("").alias("root_sample_id"),
        F.lit("").alias("rna_id"), F.lit("").alias("lab_id"), F.lit("").alias("sample_uuid")), reg, samples)
    no_state = reg.filter(F.col("outcome") == "failed").select("plate_barcode")
    got = {tuple(r) for r in picklist.failed_plates(off_plate, no_state, samples).collect()}
    assert got == {("PA", "off-plate well", 3, 2, 1), ("PB", "plate without state", 1, 1, 0)}
