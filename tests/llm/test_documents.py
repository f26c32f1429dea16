"""Operators on whole documents against brute-force versions over small rows made here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from assayflow.llm import near_duplicates as near
from assayflow.llm import repeated_passages
from assayflow.llm.benchmark_overlap import contaminated_documents, without_benchmark
from assayflow.llm.mixing import mix_to_targets
from assayflow.llm.phrase_fingerprint import fingerprint, likeness
from assayflow.llm.quality import train_quality
from assayflow.llm.text_bytes import SubstringHashes

SCHEMA = "doc_id long, text string, kept string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeü", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Random texts, near copies of three bases, exact copies, nulls, empty and short texts, and one long text."""
    rng = random.Random(5)
    rows: list[str | None] = [None, None, "", "", " \t", "one two", "ONE two", "one  two three four", "x" * 900, " "]
    for _ in range(3):
        base = words(rng, 120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            rows.append(" ".join(copy))
        rows += rows[-2:]
    passage = " ".join(words(rng, 130))
    rows += [" ".join(words(rng, 40)) + passage + " ".join(words(rng, 10)) for _ in range(6)]
    rows.append(" ".join(words(rng, 20_000)))
    return [(i, text, "extra") for i, text in enumerate(rows)]


def shingle_set(text: str | None) -> frozenset:
    split = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
    return frozenset(tuple(split[i : i + 5]) for i in range(max(1, len(split) - 4))) if split else frozenset()


def components(rows: list[tuple]) -> dict[int, int]:
    sets = {i: shingle_set(text) for i, text, _ in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and label[a] != label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


@pytest.mark.parametrize("crowd", [64, 2])
def test_near_duplicates_match_brute_force(spark, corpus, monkeypatch, crowd):
    monkeypatch.setattr(near, "CROWD", crowd)
    found = {r.doc_id: r for r in near.near_duplicates(spark.createDataFrame(corpus, SCHEMA)).collect()}
    assert {i: r.component_id for i, r in found.items()} == components(corpus)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(shingle_set(t)) for i, t, _ in corpus}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_one_row_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d e f", None), (1, "a b c d e f", None), (None, None, None), (2, "A b c d e f", "x")]
    kept = near.without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1]


@pytest.mark.parametrize("group", [2048, 2])
def test_repeated_bytes_match_brute_force(spark, corpus, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP_SEGMENTS", group)
    size = 400
    texts = {i: (t or "").encode() for i, t, _ in corpus}
    seen: dict[bytes, int] = {}
    for data in texts.values():
        for at in range(len(data) - size + 1):
            seen[data[at : at + size]] = seen.get(data[at : at + size], 0) + 1
    found = repeated_passages.remove_repeats(spark.createDataFrame(corpus, SCHEMA)).collect()
    for row in found:
        data = texts[row.doc_id]
        gone = {b for at in range(len(data) - size + 1) if seen[data[at : at + size]] > 1 for b in range(at, at + size)}
        assert row.repeats.kept == bytes(c for i, c in enumerate(data) if i not in gone)
        assert row.repeats.n_removed == len(gone)
        assert row.repeats.n_spans == sum(b - 1 not in gone for b in gone)
    assert sum(r.repeats.n_removed for r in found) > 0 and len(found) == len(corpus)


def test_passages_of_over_50_words_are_cut(spark):
    rng = random.Random(8)
    long, short = words(rng, 51), words(rng, 50)
    rows = [[*words(rng, 60), "<", *passage, ">", *words(rng, 60)] for passage in (long, short) for _ in range(3)]
    for k in range(3):  # edges that differ, so that the short passage grows by no word
        rows[k][60], rows[k][112], rows[k + 3][60], rows[k + 3][111] = f"<{k}", f"{k}>", f"<{k}", f"{k}>"
    docs = spark.createDataFrame([(k, " ".join(row), None) for k, row in enumerate(rows)], SCHEMA)
    left = {r.doc_id: r.text.split(" ") for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    assert left == {k: row[:61] + row[112:] if k < 3 else row for k, row in enumerate(rows)}


def test_aligned_windows_are_hashed_like_all_others():
    data = np.frombuffer(" ".join(words(random.Random(5), 40)).encode(), np.uint8)
    hashes = SubstringHashes(data)
    for step in (1, 4, 7):
        assert hashes.windows(32, step).tolist() == hashes.windows(32).tolist()[::step]


def test_repeated_words_match_brute_force(spark, corpus):
    size = 51
    signs = "".join(chr(0x4E00 + k) for k in range(70))
    rows = [*corpus, (900, f"one {signs}", "extra"), (901, f"two\n{signs} three", "extra"), (902, "again and " * 60, "extra")]
    texts = {i: re.findall(r"[\u3000-\u9fff]|[^\s\u3000-\u9fff]+", t or "") for i, t, _ in rows}
    seen = Counter(tuple(t[at : at + size]) for t in texts.values() for at in range(len(t) - size + 1))
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA), size).collect()
    for row in found:
        text = texts[row.doc_id]
        gone = {w for at in range(len(text) - size + 1) if seen[tuple(text[at : at + size])] > 1 for w in range(at, at + size)}
        assert re.findall(r"[\u3000-\u9fff]|[^\s\u3000-\u9fff]+", row.text or "") == [w for k, w in enumerate(text) if k not in gone]
    assert len(found) == len(rows) and {r.doc_id: r.text for r in found}[901] == "two\nthree"
    assert [r.text for r in found if r.doc_id < 10] == [t for _, t, _ in corpus[:10]]


def test_benchmark_items_are_found_inside_long_texts(spark):
    rng = random.Random(9)
    items = [(k, " ".join(words(rng, n))) for k, n in enumerate((6, 12, 30, 80))] + [(8, None), (9, "too short"), (10, "")]
    long = words(rng, 5000)
    docs = [(k, " ".join([*long[:2500], text.upper(), *long[2500:]]), None) for k, text in items[:4]]
    most = items[2][1].split()
    docs += [(20, " ".join(most[:26]), None), (21, " ".join(most[:15]), None), (22, None, None), (23, "", None), (0, docs[0][1], None)]
    table, bench = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id int, text string")
    pairs = sorted((r.doc_id, r.item_id) for r in contaminated_documents(table, bench).collect())
    assert pairs == [(0, 0), (0, 0), (1, 1), (2, 2), (3, 3), (20, 2)]
    assert sorted(r.doc_id for r in without_benchmark(table, bench).collect()) == [21, 22, 23]


def test_fingerprints_tell_likeness(spark):
    rng = random.Random(2)
    a, b = (" ".join(words(rng, 400)) for _ in range(2))
    rows = [(a, a), (a, a[: len(a) // 2] + b[: len(b) // 2]), (a, b), (None, ""), ("", a)]
    table = spark.createDataFrame(rows, "x string, y string").select(fingerprint("x").alias("x"), fingerprint("y").alias("y"))
    same, half, other, empty, nothing = [r[0] for r in table.select(likeness("x", "y")).collect()]
    assert (same, empty, nothing) == (1.0, 1.0, 0.0) and 1 > half > other


def test_quality_is_learnt(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["the", "of", "house", "river", "tree", "walks"], k=150)) for _ in range(150)]
    bad = [" ".join(rng.choices(["BUY!!", "$$$", "CLICK", "###", "WIN!!"], k=150)) for _ in range(150)]
    rows = [(i, t, None) for i, t in enumerate([*good, *bad])] + [(999, None, None), (1000, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, quality int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", train_quality(docs, labels).score(docs["text"])).collect()}
    assert sum((scores[i] >= 0.5) == (i < 150) for i in range(1, 300, 2)) >= 0.95 * 150
    assert 0 <= scores[999] == scores[1000] <= 1
    untaught = train_quality(docs, labels.limit(0))
    assert {r[0] for r in docs.select(untaught.score(docs["text"])).collect()} == {0.5}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    texts = [(" ".join(rng.choices(v, k=200)), k) for k, v, n in (("a", ["alpha", "beta"], 60), ("b", ["zwölf", "füße"], 20)) for _ in range(n)]
    docs = spark.createDataFrame([*texts, (None, None), ("", "a")], "text string, label string")
    for floor in (0.0, 1.0):
        rows = mix_to_targets(docs, docs, {"a": 0.5, "b": 0.5}, floor).collect()
        a, b = (sum(r.rate * r.domain_words[k] for r in rows) for k in (0, 1))
        assert a == pytest.approx(b, rel=1e-3) and min(r.rate for r in rows) >= floor and len(rows) == len(texts) + 2
    assert mix_to_targets(docs.limit(0), docs, {"a": 0.5, "b": 0.5}).count() == 0


def test_mix_tells_of_a_domain_without_text(spark):
    texts = [("alpha beta " * 50, "a")] * 6 + [("zwölf füße " * 50, "b")] * 2
    docs = spark.createDataFrame([(*x, "old", -1.0) for x in texts], "text string, label string, domain_words string, rate double")
    with pytest.warns(UserWarning, match="misses the target of absent by -400 of 800 words"):
        rows = mix_to_targets(docs, docs, {"a": 0.25, "absent": 0.5, "b": 0.25}).collect()
    held = [sum(r.rate * r.domain_words[k] for r in rows) for k in range(3)]
    assert held == pytest.approx([200, 0, 200], rel=1e-3) and len(rows) == 8


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id int, text string")
    assert near.near_duplicates(none).count() == repeated_passages.remove_repeats(none).count() == 0
    assert contaminated_documents(none, bench).count() == 0
