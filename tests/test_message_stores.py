"""What the message feed writes in batch, and dead letters sent again. All messages are made up here."""

from __future__ import annotations

import json

import pytest

from assayflow.plans import message_queries
from assayflow.sources.tables import Tables, write_snapshot
from tests.conftest import data_dir
from tests.helpers import centres

CREATE, UPDATE = "create-plate-map", "update-plate-map-sample"


def sample(n: int, plate: str, result: str = "positive") -> dict:
    return {
        "sampleUuid": f"00000000-0000-4000-8000-{n:012d}", "rootSampleId": f"R{n}", "rnaId": f"{plate}_A{n:02d}", "cogUkId": f"BETA-{n}",
        "plateCoordinate": f"A{n:02d}", "preferentiallySequence": False, "mustSequence": False, "fitToPick": result == "positive",
        "result": result, "testedDateUtc": "2021-01-01T08:00:00.000Z",
    }


def create(hour: int, plate: str, *samples: dict, lab: str = "BT") -> tuple[str, str]:
    body = {"messageUuid": f"create-{hour}-{plate}", "messageCreateDateUtc": f"2021-01-01T{hour:02d}:00:00.000Z"}
    return CREATE, json.dumps(body | {"plate": {"labId": lab, "plateBarcode": plate, "samples": list(samples)}})


def update(hour: int, n: int, **flags: bool) -> tuple[str, str]:
    fields = [{"name": k, "value": v} for k, v in flags.items()]
    body = {"messageUuid": f"update-{hour}-{n}", "messageCreateDateUtc": f"2021-01-01T{hour:02d}:00:00.000Z"}
    return UPDATE, json.dumps(body | {"sample": {"sampleUuid": sample(n, "")["sampleUuid"], "updatedFields": fields}})


FEED = [
    update(12, 1, mustSequence=True),  # 1: before its sample, and later in time: recovers
    create(10, "P1", sample(1, "P1"), sample(2, "P1", "negative")),  # 2
    update(11, 2, preferentiallySequence=True),  # 3
    create(11, "P1", sample(3, "P1"), lab="??"),  # 4: unknown lab, twice
    update(9, 1, mustSequence=False),  # 5: older than its sample, twice
    update(13, 9, mustSequence=True),  # 6: no such sample, twice
    (CREATE, "{broken"),  # 7
    ("another-subject", "{}"),  # 8: not handled, so not sent again
    create(12, "P2", sample(2, "P1", "negative"), sample(5, "P2")),  # 9: holds a stored sample, twice
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The feed above over stores without rows."""
    out = tmp_path_factory.mktemp("feed")
    tables = Tables(spark, data_dir("sf0.001"))
    for name in ("stored_samples", "source_plates", "pick_plates", "pick_wells", "lims_samples", "pick_events", "warehouse_samples"):
        write_snapshot(tables.get(name).limit(0), str(out / f"{name}.parquet"))
    write_snapshot(centres(spark), str(out / "centres.parquet"))
    messages = spark.createDataFrame([(k + 1, *x) for k, x in enumerate(FEED)], "seq long, subject string, body string")
    write_snapshot(messages, str(out / "plate_messages.parquet"))
    return str(out)


def test_dead_letters_are_sent_again(spark, folder, monkeypatch, tmp_path):
    places = iter([str(tmp_path / "first"), str(tmp_path / "again")])
    monkeypatch.setattr(message_queries, "_out", lambda spark: next(places))
    found = {r.seq: (r.kind, r.recovered, r.first_errors == r.errors) for r in message_queries.replay_dead_letters(spark, folder).collect()}
    assert found == {
        1: ("update", True, False),
        4: ("create", False, True),
        5: ("update", False, True),
        6: ("update", False, True),
        7: ("create", False, True),
        9: ("create", False, True),
    }

    def table(run: str, name: str) -> list:
        return spark.read.parquet(str(tmp_path / run / name)).collect()

    for run, flagged in (("first", None), ("again", True)):
        stored = {r.root_sample_id: r for r in table(run, "stored_samples")}
        assert set(stored) == {"R1", "R2"}
        assert bool(stored["R1"].must_sequence) is bool(flagged) and stored["R2"].preferentially_sequence is True
        assert (stored["R1"].updated_at.hour, stored["R2"].updated_at.hour) == (12 if flagged else 10, 11)
        assert [(r.barcode, r.lab_id, r.plate_uuid) for r in table(run, "source_plates")] == [("P1", "BT", stored["R1"].plate_uuid)]
        assert [r.plate_barcode for r in table(run, "pick_plates")] == ["P1"]
        assert {r.root_sample_id for r in table(run, "pick_wells")} == {"R1", "R2"}  # an update lists its sample whatever the result
    assert {r.seq for r in table("first", "dead_letters")} == {1, 4, 5, 6, 7, 8, 9}
    assert {r.seq for r in table("again", "dead_letters")} == {4, 5, 6, 7, 9}
    assert {r.seq: r.number_of_records for r in table("first", "imports")} == {2: 2, 4: 0, 9: 0}
