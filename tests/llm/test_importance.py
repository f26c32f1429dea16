"""Importance resampling against a direct version over small rows; all texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from assayflow.llm import importance

SCHEMA = "doc_id long, text string, score string"


def direct(docs: list[tuple], target: list[str | None]) -> dict:
    """doc_id -> (n_features, weight, score, rank), feature by feature."""

    def buckets(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        return len(words), [crc32(r.encode()) % 10_000 for r in runs]

    found = {i: buckets(text) for i, text, _ in docs}
    s = Counter(b for _, x in found.values() for b in x)
    t = Counter(b for text in target for b in buckets(text)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    out, order = {}, []
    for i, (n, x) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in x]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(x), weight, score, None]
        if n >= 20:
            order.append((-score, i))
    for rank, (_, i) in enumerate(sorted(order)[: 25 * len(order) // 100], 1):
        out[i][3] = rank
    return {i: tuple(x) for i, x in out.items()}


def test_ranks_match_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(importance, "HELD_WORDS", 500)
    rng = random.Random(3)
    vocabulary = ["River", "haus", "ÉTÉ", "x" * 70, "y1" * 300, "1999", "don't", "a_b", "漢字", "\x80"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", " \t.,", "word", "one\x00two\x7fthree", " ".join(rng.choices(vocabulary, k=4000)), *texts[:5]]
    docs = [(i, text, "clash") for i, text in enumerate(texts)]
    target = ["river haus " * 30, None, "", "1999 river"]
    rows = importance.importance_ranks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == direct(docs, target) and len(rows) == len(docs)


def test_crcs_of_runs_of_any_length():
    rng = random.Random(1)
    data = rng.randbytes(300_000)
    spans = [(0, 0), (5, 5), (0, 63), (1, 65), (7, 4096), (3, 299_999)] + [sorted(rng.sample(range(300_000), 2)) for _ in range(50)]
    before, after = (np.array([crc32(data[:s[k]]) for s in spans], np.uint32) for k in (0, 1))
    sizes = np.array([b - a for a, b in spans])
    assert importance.run_crcs(before, after, sizes).tolist() == [crc32(data[a:b]) for a, b in spans]


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    text = " ".join(["same"] * 25)
    rows = [(None, text, None), (None, None, None), *[(7, text, None)] * 6]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert importance.importance_ranks(none, docs).count() == 0
    found = importance.importance_ranks(docs, none).collect()
    assert len(found) == 8 and [r.rank for r in found if r.rank] == [1]
    assert {(r.n_features, r.weight) for r in found if r.n_features} == {(49, found[0].weight)}
    kept = importance.resample(docs, docs).collect()
    assert len(kept) in (2, 6) and set(kept[0].asDict()) == {"doc_id", "text", "score"}
