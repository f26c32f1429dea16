"""Order-dependent message decisions checked against a plain sequential version on random invented feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from assayflow.operators import messages as msg
from assayflow.operators import updates

KEY = ["root_sample_id", "rna_id", "result", "lab_id"]
SAMPLE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("sample_index", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in KEY]
)
MSG_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("plate_barcode", T.StringType()), T.StructField("lab_id", T.StringType())]
)
PLATE_SCHEMA = T.StructType(
    [
        T.StructField("barcode", T.StringType()),
        T.StructField("plate_uuid", T.StringType()),
        T.StructField("lab_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
STORED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in KEY])


def sequential_admission(messages, stored_keys, owners):
    """The admission rule applied one message at a time in seq order."""
    keys = set(stored_keys)
    owner = dict(owners)
    out = {}
    for seq, plate, lab, samples in sorted(messages):
        if plate in owner and owner[plate] != lab:
            out[seq] = (False, [7], 0)
            continue
        hits = [s for s in samples if s in keys]
        if hits:
            out[seq] = (False, [8], len(hits))
            continue
        out[seq] = (True, [], 0)
        owner.setdefault(plate, lab)
        keys.update(samples)
    return out


def random_feed(rng: random.Random, n: int):
    messages = []
    for seq in range(1, n + 1):
        lab = rng.choice(["L1", "L2"])
        plate = rng.choice(["P1", "P2", "P3", "P4", "P5"])
        count = rng.randint(0, 3)
        roots = rng.sample(["R1", "R2", "R3", "R4", "R5", "R6"], count)
        samples = [(r, f"{plate}_{r}", rng.choice(["Positive", "Negative"]), lab) for r in roots]
        messages.append((seq * 10, plate, lab, samples))
    stored = [("R1", "P1_R1", "Positive", "L1"), ("R2", "P2_R2", "Negative", "L2")]
    owners = [("P3", "L2")]
    return messages, stored, owners


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_admission_matches_sequential_rule(spark, seed):
    rng = random.Random(seed)
    messages, stored, owners = random_feed(rng, 30)
    cands = spark.createDataFrame([(s, p, lab) for s, p, lab, _ in messages], MSG_SCHEMA)
    rows = [(s, i + 1, *k) for s, _, _, samples in messages for i, k in enumerate(samples)]
    cand_samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    plates = spark.createDataFrame([(b, f"u-{b}", lab, dt.datetime(2020, 1, 1)) for b, lab in owners], PLATE_SCHEMA)
    store = spark.createDataFrame(stored, STORED_SCHEMA)
    got = {
        r["seq"]: (r["accepted"], list(r["codes"]), r["conflicting_samples"])
        for r in msg.admit_plate_messages(cands, cand_samples, plates, store).collect()
    }
    assert got == sequential_admission(messages, stored, owners)


UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("message_uuid", T.StringType()),
        T.StructField("message_time", T.TimestampType()),
        T.StructField("sample_uuid", T.StringType()),
        T.StructField(
            "fields", T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.BooleanType())]))
        ),
    ]
)
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("sample_uuid", T.StringType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("base_updated_at", T.TimestampType()),
        T.StructField("plate_barcode", T.StringType()),
        T.StructField("available_after_seq", T.LongType()),
    ]
)
PLATE_STATE_SCHEMA = T.StructType(
    [T.StructField("plate_barcode", T.StringType()), T.StructField("refused", T.BooleanType()), T.StructField("well_update", T.BooleanType())]
)


def sequential_updates(feed, targets, refused):
    """Each update checked against the sample's last accepted change, one at a time in seq order."""
    last = {u: (sid, base, plate, after) for u, sid, base, plate, after in targets}
    out = {}
    for seq, uuid, when in sorted(feed):
        t = last.get(uuid)
        if t is None or (t[3] is not None and t[3] >= seq):
            out[seq] = 160
        elif t[1] > when:
            out[seq] = 161
        elif t[2] in refused:
            out[seq] = 162
        else:
            out[seq] = None
            last[uuid] = (t[0], when, t[2], t[3])
    return out


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_update_order_matches_sequential_rule(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2020, 10, 1)
    targets = [
        ("u1", "s1", start, "PA", None),
        ("u2", "s2", start + dt.timedelta(hours=5), "PA", None),
        ("u3", "s3", start, "PB", None),
        ("u4", "s4", start + dt.timedelta(hours=2), "PA", 40),
    ]
    feed = [(seq, rng.choice(["u1", "u2", "u3", "u4", "u9"]), start + dt.timedelta(hours=rng.randint(0, 12))) for seq in range(1, 80)]
    df = spark.createDataFrame(
        [(s, f"m{s}", when, u, [("mustSequence", True)]) for s, u, when in feed], UPDATE_SCHEMA
    )
    tdf = spark.createDataFrame(targets, TARGET_SCHEMA)
    plates = spark.createDataFrame([("PA", False, True), ("PB", True, False)], PLATE_STATE_SCHEMA)
    got = {r["seq"]: r["code"] for r in updates.apply_updates(df, tdf, plates).collect()}
    assert got == sequential_updates(feed, targets, {"PB"})
