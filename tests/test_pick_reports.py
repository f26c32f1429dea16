"""Reports on robot runs: against reference SQL on whole tables, and on small rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from assayflow.functions.percentiles import exact_percentiles
from assayflow.operators import tracing, worklist
from assayflow.plans import pick_reports as q
from assayflow.session import Scratch
from tests.oracle import assert_same

NOON = dt.datetime(2021, 2, 1, 12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [(q.trace_samples, q.TRACE_SAMPLES_SQL), (q.turnaround_times, q.TURNAROUND_TIMES_SQL), (q.pick_worklist, q.PICK_WORKLIST_SQL)],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_matches_reference_sql(spark, fn, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(fn(spark, folder), folder, sql)


def test_percentiles_are_values_of_their_group(spark):
    draw = random.Random(5)
    groups = {"many": [draw.randrange(-50, 50) for _ in range(400)], "one": [7], "same": [3] * 9, "two": [-1, 100], "none": [None]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    found = {r.g: (r.p0, r.p50, r.p90, r.p100) for r in exact_percentiles(rows, ["g"], "v", [0, 50, 90, 100], span=8).collect()}

    def brute(values, p):
        return min(v for v in values if 100 * sum(x <= v for x in values) >= p * len(values))

    assert found == {g: tuple(brute(v, p) for p in (0, 50, 90, 100)) for g, v in groups.items() if g != "none"}


def test_seconds_are_rounded_down(spark):
    spans = [(NOON, NOON + dt.timedelta(seconds=s)) for s in (1.5, -0.5, -2)] + [(None, NOON)]
    rows = spark.createDataFrame(spans, "a timestamp, b timestamp")
    assert [r[0] for r in rows.select(tracing.whole_seconds("a", "b")).collect()] == [1, -1, -2, None]


def test_manifest_lists_each_pick_with_its_samples(spark):
    known = uuid.UUID(int=7)
    lims = spark.createDataFrame(
        [(1, "R1", "name-1", "p", "other", NOON, "P1", "A1"), (2, "R2", "name-2", "p", str(known), NOON, None, None)],
        "id long, root_sample_id string, name string, phenotype string, uuid string, created timestamp, stock_plate_barcode string, stock_coordinate string",
    )
    tecan, beckman = "cherrypick_layout_set", "lh_beckman_cp_destination_created"
    later = NOON + dt.timedelta(hours=1)
    events = [
        (10, tecan, later, "sample", "name-1", None),
        (10, tecan, later, "sample", "name-1", None),  # repeated
        (10, tecan, NOON, "destination_labware", "D2", None),
        (10, tecan, later, "destination_labware", "D1", None),
        (11, beckman, later, "sample", None, known.bytes),
        (11, beckman, later, "robot", "Robbie", None),
        (12, "another", NOON, "sample", "name-2", None),
    ]
    events = spark.createDataFrame(events, "event_id long, event_type string, occurred_at timestamp, role_type string, subject_friendly_name string, subject_uuid binary")
    rows = spark.createDataFrame([(str(known), "P2", "B1")], "sample_uuid string, plate_barcode string, coordinate string")
    stored = spark.createDataFrame([("s2", "R1", "P1"), ("s1", "R1", "P1"), ("s3", "R1", "P9")], "sample_id string, root_sample_id string, plate_barcode string")
    found = tracing.pick_manifest(tracing.picks_by_event(lims, events, rows), events, stored).orderBy("event_id").collect()
    assert [tuple(r) for r in found] == [
        (10, 1, "Tecan", "P1", "A1", "R1", NOON, ["D1", "D2"], [], ["s1", "s2"]),
        (11, 2, "Beckman", "P2", "B1", "R2", later, [], ["Robbie"], []),
    ]


def test_manifest_covers_the_picked_samples(spark, sf01):
    place = ["root_sample_id", "plate_barcode", "coordinate", "robot_type"]
    manifest = q.pick_manifest(spark, sf01).withColumnsRenamed({"source_plate": "plate_barcode", "source_coordinate": "coordinate"})
    picked = q._picked(q.Tables(spark, sf01))
    rows = {tuple(r) for r in manifest.select(*place).collect()}
    assert rows == {tuple(r) for r in picked.select(*place).collect()} and rows


def test_destination_plates_are_filled_without_gaps(spark):
    wells = spark.range(5 * 60).select(
        F.concat(F.lit("P"), F.col("id") % 5).alias("plate_barcode"),
        (F.floor(F.col("id") / 5) + 1).cast("int").alias("well_index"),
        F.lit("R").alias("root_sample_id"),
        F.col("id").isin(3, 8, 4).alias("urgent"),  # two on P3, one on P4
    )
    with Scratch(spark) as scratch:
        rows = worklist.pick_worklist(wells, scratch).orderBy("destination_plate", "destination_index").collect()
    assert [(r.destination_plate, r.destination_index) for r in rows] == [(i // 96 + 1, i % 96 + 1) for i in range(300)]
    assert [(r.plate_barcode, r.well_index) for r in rows] == [(p, w) for p in ("P3", "P4", "P0", "P1", "P2") for w in range(1, 61)]
