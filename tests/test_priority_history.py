"""Periods of sequencing flags against a step-by-step version. All samples and updates are made up here."""

from __future__ import annotations

import datetime as dt
import random

from assayflow.functions import ordinals
from assayflow.operators.priority_history import flag_periods
from assayflow.operators.updates import apply_flags, updated_flags
from assayflow.plans.message_flow import MessageFlow
from assayflow.plans.message_queries import priority_history
from assayflow.sources.tables import Tables

NAMES = {"mustSequence": 0, "preferentiallySequence": 1, "other": 2}
DECISIONS = "seq long, sample_id string, accepted boolean, message_time timestamp, fields array<struct<name: string, value: boolean>>"
SAMPLES = "sample_id string, sample_uuid string, created_at timestamp, updated_at timestamp, must_sequence boolean, preferentially_sequence boolean"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2021, 1, 1) + dt.timedelta(minutes=minute)


def step_by_step(samples: list, decisions: list) -> set:
    """Apply the updates one at a time and cut the flags into periods."""
    found = set()
    for sample_id, uuid, created, _, *flags in samples:
        mine = [d for d in sorted(decisions) if d[1] == sample_id and d[2]]
        if not mine:
            continue
        states, now = {created: tuple(flags)}, created
        for _, _, _, when, fields in mine:
            now = max(now, when) if when else now
            for name, value in fields:
                if NAMES[name] < 2:
                    flags[NAMES[name]] = value
            states[now] = tuple(flags)
        periods = []
        for when, state in states.items():
            if not periods or periods[-1][1] != state:
                periods.append((when, state))
        ends = [p[0] for p in periods[1:]] + [None]
        found |= {(uuid, start, end, *state) for (start, state), end in zip(periods, ends)}
    return found


def test_periods_equal_a_step_by_step_version(spark, monkeypatch):
    monkeypatch.setattr(ordinals.running_max_before, "__defaults__", (4,))  # blocks of four, so that periods cross them
    rng = random.Random(5)
    flag = lambda: rng.choice([None, True, False])
    samples = [(f"s{k}", f"u{k}", at(10), at(5), flag(), flag()) for k in range(12)]
    decisions, clock = [], dict.fromkeys(range(12), 0)
    for seq in range(300):
        k = rng.choice([0, 0, 0, *range(11)])  # one busy sample, and one without updates
        clock[k] += rng.choice([0, 0, 3])  # several share a time; the first lie before the sample's creation
        fields = [(name, flag()) for name in NAMES if rng.random() < 0.5]
        decisions.append((seq, f"s{k}", rng.random() < 0.8, None if rng.random() < 0.1 else at(clock[k]), fields))
    stored = spark.createDataFrame(samples, SAMPLES)
    decided = spark.createDataFrame(decisions, DECISIONS)
    rows = flag_periods(decided, stored).collect()
    assert {tuple(r) for r in rows} == step_by_step(samples, decisions) and len(rows) > 30
    left = {r.sample_uuid: (r.must_sequence, r.preferentially_sequence) for r in apply_flags(stored, updated_flags(decided)).collect()}
    assert all(left[r.sample_uuid] == (r.must_sequence, r.preferentially_sequence) for r in rows if r.valid_to is None)


def test_last_periods_hold_the_flags_that_the_feed_leaves(spark, sf001):
    rows = priority_history(spark, sf001).collect()
    stored = MessageFlow(Tables(spark, sf001), with_creates=True).next_samples
    left = {(r.sample_uuid, r.must_sequence, r.preferentially_sequence) for r in stored.collect()}
    last = {(r.sample_uuid, r.must_sequence, r.preferentially_sequence) for r in rows if r.valid_to is None}
    assert last and last <= left and len(last) == len({r.sample_uuid for r in rows})
