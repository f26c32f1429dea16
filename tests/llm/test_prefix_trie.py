"""The prefix trie against a direct version over small dialogues, which are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from assayflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def direct(rows: list[tuple], more: list[int]) -> set[tuple]:
    turns: dict[int, list] = {c: [] for c in more if c is not None}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in turns.items():
        said = tuple(x[2:] for x in sorted(said))
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
        ends[said].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = set()

    def visit(node: tuple) -> tuple[int, int]:
        below = [visit(x) for x in children[node]]
        leaves = sum(x[0] for x in below) or 1
        saved = sum(x[1] for x in below) + (len(members[node]) - 1) * (len(node[-1][1].encode().split()) if node else 0)
        ids = ",".join(map(str, sorted(ends[node]))).encode()
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved, sha256(ids).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return out


@pytest.mark.parametrize("crowd", [4096, 4])
def test_trie_matches_direct_version(spark, monkeypatch, crowd):
    monkeypatch.setattr(trie, "CROWD", crowd)
    rng = random.Random(7)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 8])):
            rows.append((conv, turn, rng.choice(["user", "assistant"][: 1 + turn % 2]), rng.choice(["Hi there", "ja  nein", "漢字"]), "clash"))
    rows += [(conv, turn, "user", "the same words again", None) for conv in range(200, 230) for turn in range(5)]
    rows += [(300, None, None, None, None), (300, 1, None, "x", None), (300, 1, None, "x", None), (None, 1, "user", "lost", None), (301, 0, "u", "ser", None), (302, 0, "us", "er", None)]
    rows += [(400, k, "user", "on and on", None) for k in range(600)]
    more = [300, 500, 501, None]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in more], "conv_id long")).collect()
    assert {tuple(r) for r in found} == direct(rows, more)
    assert len(found) == len({tuple(r) for r in found})


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_unique():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    digests[:100, 0] = 7  # equal halves must not keep digests together
    index = trie.PerfectHash(digests)
    assert sorted(index.slots(digests)) == list(range(5000))
    with pytest.raises(ValueError, match="distinct"):
        trie.PerfectHash(digests[[1, 1]])
