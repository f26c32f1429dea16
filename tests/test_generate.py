"""Generated test plates: spec checks, well contents and a pass through the create-message flow."""

from __future__ import annotations

import json

import pytest

from assayflow.operators.generate import feed, generate_plates, plate_summary
from assayflow.plans.message_flow import MessageFlow
from assayflow.sources.tables import Tables
from tests.conftest import data_dir

RUN = "2021-03-01 00:00:00"
WELLS = [f"{r}{c:02d}" for r in "ABCDEFGH" for c in range(1, 13)]


def specs(spark, pairs):
    return spark.createDataFrame([(i, p, k) for i, (p, k) in enumerate(pairs)], "spec_id int, plates int, positives int")


def test_plates_follow_the_specs(spark):
    pairs = [(2, 5), (0, 7), (3, 10), (1, 0), (1, 96)]
    got = generate_plates(specs(spark, pairs), "SX", 7, RUN, max_plates=10).orderBy("seq").collect()
    assert [r["positives"] for r in got] == [5, 5, 10, 10, 10, 0, 96]
    assert [r["seq"] for r in got] == list(range(1, 8))
    assert len({r["plate_barcode"] for r in got}) == 7
    for r in got:
        body = json.loads(r["body"])
        plate = body["plate"]
        barcode = plate["plateBarcode"]
        assert barcode == r["plate_barcode"] and plate["labId"] == "SX"
        samples = plate["samples"]
        assert [s["plateCoordinate"] for s in samples] == WELLS
        for n, s in enumerate(samples, start=1):
            assert s["rootSampleId"] == f"RSID-{barcode}{n:02d}"
            assert s["rnaId"] == f"{barcode}_{WELLS[n - 1]}"
            assert s["cogUkId"] == f"{barcode}{n:02x}"
            assert s["fitToPick"] == (s["result"] == "positive")
            assert not s["mustSequence"] and not s["preferentiallySequence"]
        assert sum(s["result"] == "positive" for s in samples) == r["positives"]
        assert {s["result"] for s in samples} <= {"positive", "negative"}
        assert len({s["sampleUuid"] for s in samples}) == 96


def test_same_seed_same_plates_other_seed_other_wells(spark):
    a = generate_plates(specs(spark, [(3, 20)]), "SX", 1, RUN, 5).orderBy("seq").collect()
    b = generate_plates(specs(spark, [(3, 20)]), "SX", 1, RUN, 5).orderBy("seq").collect()
    c = generate_plates(specs(spark, [(3, 20)]), "SX", 2, RUN, 5).orderBy("seq").collect()
    assert [r["body"] for r in a] == [r["body"] for r in b]
    assert [r["body"] for r in a] != [r["body"] for r in c]


@pytest.mark.parametrize("pairs", [[], [(0, 3)], [(4, 1), (3, 1)], [(1, 97)], [(1, -1)]])
def test_bad_specs_are_refused(spark, pairs):
    with pytest.raises(ValueError):
        generate_plates(specs(spark, pairs), "SX", 1, RUN, max_plates=6)


def test_generated_plates_are_admitted_by_the_create_flow(spark):
    plates = generate_plates(specs(spark, [(2, 3), (1, 40)]), "SX", 3, RUN, 5, first_seq=10_000)
    flow = MessageFlow(Tables(spark, data_dir("sf0.001")).replace(plate_messages=feed(plates)))
    assert flow.sample_errors.count() == 0
    assert {(r["seq"], r["accepted"]) for r in flow.admission.collect()} == {(10_000, True), (10_001, True), (10_002, True)}
    notes = {r["description"] for r in plate_summary(plates).collect()}
    assert notes == {"number of positives: 3", "number of positives: 40"}
