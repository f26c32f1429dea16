"""Passages that occur more than once anywhere in the corpus, found with sorted suffixes and cut out.

Every byte covered by a string of `size` bytes that also starts at another place, in the same text or another, is
removed. A suffix array over the whole corpus would do, but no machine can sort one, so equal strings are
brought together first:

1. Of all short byte runs inside a window of `size` bytes, the one with the smallest hash is the window's anchor. Equal
   windows have equal anchors. Neighbouring windows with the same anchor form a segment, about 170 windows long.
2. Segments whose anchor occurs once hold no repeated window. Segments that are equal as a whole are repeated as a
   whole. Both are settled by counting, however often they occur.
3. What is left, mostly the edges of shared passages, is grouped by anchor. Each batch of groups is suffix-sorted in two
   stages, and neighbours with a common prefix of `size` bytes are repeated windows. An anchor with very many different
   segments is spread over several batches, whose distinct windows are then matched by their hashes.

Passages can also be measured in words: each word becomes a code of fixed width, and the same search runs over the codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm.suffix_sort import repeated_starts
from assayflow.llm.text_bytes import SubstringHashes, mix, slices, word_bounds
from assayflow.session import Scratch, cut_lineage

SIZE = 400
WORDS = 51
CODE_BYTES = 4  # of a word's hash
GRAM = 64
GRAM_WORDS = 8
PLACE_BITS = 30  # of a minimum's place; the other bits order the runs by hash
BATCH_BYTES = 1 << 18
GROUP_SEGMENTS = 2048
SEGMENTS = "array<struct<anchor:bigint,digest:bigint,start:int,windows:int>>"


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values, from running minima of blocks in both directions."""
    count = len(x) - width + 1
    blocks = np.full((-(-len(x) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.reshape(-1)[: len(x)] = x
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _segments(size: int, step: int, gram: int = GRAM):
    def find(column: pa.Array) -> pa.Array:
        """The segments of each text: anchor, hash of the segment, first window and number of windows.

        Segments begin and end with windows that start at multiples of `step`; so do the texts, `size` and `gram`. Only runs of `gram` bytes
        that start there can be anchors.
        """
        parts: list[tuple[np.ndarray, ...]] = []
        counts = np.zeros(len(column), np.int64)
        for first, last, data, ends in slices(column):
            if len(data) < size:
                continue
            hashes = SubstringHashes(data)
            grams = hashes.windows(gram, step)
            ranked = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
            at = (_sliding_minimum(ranked, (size - gram) // step + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
            inside = np.zeros(len(at) + 1, np.int64)
            lengths = np.diff(ends)
            long = np.flatnonzero(lengths >= size)
            inside[ends[long] // step] += 1
            inside[(ends[long + 1] - size) // step + 1] -= 1
            starts = np.flatnonzero(np.cumsum(inside[:-1]))
            if not len(starts):
                continue
            new = np.concatenate([[True], (at[starts[1:]] != at[starts[:-1]]) | (np.diff(starts) > 1)])
            heads = np.flatnonzero(new)
            first_at = at[starts[heads]]
            begin = starts[heads] * step
            windows = starts[np.append(heads[1:], len(starts)) - 1] * step - begin + 1
            anchor = grams[first_at]
            digest = mix(hashes.of(begin, begin + windows - 1 + size) + (first_at * step - begin).astype(np.uint64))
            row = np.searchsorted(ends, begin, "right") - 1
            np.add.at(counts, first + row, 1)
            parts.append((anchor.view(np.int64), digest.view(np.int64), (begin - ends[row]).astype(np.int32), windows.astype(np.int32)))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32)]
        rows = pa.StructArray.from_arrays([pa.array(x) for x in columns], ["anchor", "digest", "start", "windows"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), rows)

    return find


def _cut_segments(size: int):
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        """The bytes of the wanted segments of each text."""
        return pa.array(
            [[text[s["start"] : s["start"] + s["windows"] - 1 + size] for s in spots] for text, spots in zip(texts.to_pylist(), wanted.to_pylist(), strict=True)],
            pa.list_(pa.binary()),
        )

    return cut


def _match_segments(size: int, step: int):
    """Suffix-sort batches of whole groups; rows arrive ordered by (anchor, part).

    Returns repeated stretches as (text_key, start, windows). Groups that have more than one part also return each
    distinct window once, with its hash.
    """
    schema = pa.schema([("text_key", pa.binary()), ("start", pa.int32()), ("windows", pa.int32()), ("anchor", pa.int64()), ("window", pa.int64())])

    def settle(rows: list[dict]) -> pa.RecordBatch:
        data = b"".join(r["bytes"] for r in rows)
        bounds = np.cumsum([0, *(len(r["bytes"]) for r in rows)])
        windows = np.array([r["windows"] for r in rows])
        marks = np.zeros(len(data) + 1, np.int64)
        np.add.at(marks, bounds[:-1], 1)
        np.add.at(marks, bounds[:-1] + windows, -1)
        starts = np.cumsum(marks[:-1]) > 0
        starts &= np.arange(len(data)) % step == 0
        order, group = repeated_starts(data, bounds, starts, size)
        often = np.bincount(group)[group] > 1
        found = np.sort(order[often])
        row = np.searchsorted(bounds, found, "right") - 1
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(found) > step) | (np.diff(row) > 0)])) if len(found) else np.zeros(0, np.int64)
        lengths = found[np.append(heads[1:], len(found)) - 1] - found[heads] + 1 if len(found) else heads
        out = [(rows[row[i]], int(found[i] - bounds[row[i]]), int(n), None) for i, n in zip(heads, lengths, strict=True)]
        if any(r["parts"] > 1 for r in rows):
            one = order[np.concatenate([[True], np.diff(group) > 0])]
            row = np.searchsorted(bounds, one, "right") - 1
            hashes = SubstringHashes(np.frombuffer(data, np.uint8)).of(one, one + size).view(np.int64)
            out += [(rows[r], int(p - bounds[r]), 1, int(h)) for r, p, h in zip(row, one, hashes, strict=True) if rows[r]["parts"] > 1]
        return pa.RecordBatch.from_pylist(
            [{"text_key": r["text_key"], "start": r["start"] + at, "windows": n, "anchor": r["anchor"], "window": h} for r, at, n, h in out], schema
        )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        amount, group = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["anchor"], row["part"]) != group:
                    group = (row["anchor"], row["part"])
                    if amount >= BATCH_BYTES:
                        yield settle(held)
                        held, amount = [], 0
                held.append(row)
                amount += len(row["bytes"])
        if held:
            yield settle(held)

    return match


def _cut(size: int):
    def cut(texts: pa.Array, stretches: pa.Array, copied: pa.Array) -> pa.Array:
        """Each text without its repeated bytes."""
        out = []
        for text, spans, whole in zip(texts.to_pylist(), stretches.to_pylist(), copied.to_pylist(), strict=True):
            text = text or b""
            spans = sorted((s["start"], s["start"] + s["windows"] - 1 + size) for s in spans or ())
            if whole and len(text) >= size:
                spans = [(0, len(text))]
            kept, runs, at = [], 0, -1
            for a, b in spans:
                if a > at:
                    kept.append(text[max(at, 0) : a])
                    runs += 1
                at = max(at, b)
            kept.append(text[max(at, 0) :])
            left = b"".join(kept)
            out.append({"n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": runs, "kept": left})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut


def _word_codes(column: pa.Array) -> pa.Array:
    """Each text as the hashes of its words, `CODE_BYTES` each."""
    codes, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for _, _, data, ends in slices(column):
        starts, stops = word_bounds(data, ends)
        codes.append(SubstringHashes(data).of(starts, stops).astype(np.uint32))
        counts.append(np.diff(np.searchsorted(starts, ends)))
    offsets = (np.cumsum(np.concatenate(counts)) * CODE_BYTES).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(codes))])


def _cut_words(words: int):
    def cut(texts: pa.Array, stretches: pa.Array, copied: pa.Array) -> pa.Array:
        """Each text without its repeated words and the space after them. Stretches count bytes of the words' codes."""
        out = []
        for text, spans, whole in zip(texts.to_pylist(), stretches.to_pylist(), copied.to_pylist(), strict=True):
            if spans or whole:
                data = text.encode()
                starts, _ = word_bounds(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                gone = np.full(len(starts), bool(whole) and len(starts) >= words)
                for s in spans or ():
                    gone[s["start"] // CODE_BYTES : (s["start"] + s["windows"] - 1) // CODE_BYTES + words] = True
                if gone.any():
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    bounds = [0, *np.append(starts, len(data))[edges].tolist(), len(data)]
                    text = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)).decode()
            out.append(text)
        return pa.array(out, pa.string())

    return cut


def _find_repeats(texts: DataFrame, size: int, step: int = 1, gram: int = GRAM) -> DataFrame:
    """Where `texts` (text_key, data) hold repeated windows: __key and __found, with stretches of windows or copied for whole texts.

    Only windows that start at multiples of `step` count.
    """
    with Scratch(texts.sparkSession) as scratch:
        find = F.arrow_udf(_segments(size, step, gram), SEGMENTS)
        place = F.xxhash64("text_key", "start")
        segments = scratch.keep(texts.select("text_key", F.explode(find("data")).alias("s")).select("text_key", "s.*"))
        kinds = segments.groupBy("anchor", "digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.bool_or(F.col("first") != F.col("last")).alias("any")).filter("any or kinds > 1")
        shared = scratch.keep(kinds.join(crowds.select("anchor", "kinds"), "anchor"))
        repeated = F.col("first") != F.col("last")
        matched = scratch.keep(
            segments.join(shared, ["anchor", "digest"]).select(
                "text_key", "anchor", "start", "windows", "kinds", repeated.alias("repeated"), (place == F.col("first")).alias("speaks")
            )
        )

        spot = F.struct("start", "windows", "anchor", "kinds")
        wanted = matched.filter("speaks and kinds > 1").groupBy("text_key").agg(F.collect_set(spot).alias("spots"))
        once = texts.join(wanted, "text_key").groupBy("text_key").agg(F.min("data").alias("data"), F.first("spots").alias("spots"))
        cut = F.arrow_udf(_cut_segments(size), "array<binary>")
        parts = F.ceil(F.col("kinds") / GROUP_SEGMENTS)
        pieces = (
            once.select("text_key", F.explode(F.arrays_zip("spots", cut("data", "spots").alias("bytes"))).alias("p"))
            .select("text_key", "p.spots.*", "p.bytes")
            .withColumn("parts", parts)
            .withColumn("part", F.pmod(place, parts))
            .drop("kinds")
        )
        sorted_pieces = pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
        found = scratch.keep(sorted_pieces.mapInArrow(_match_segments(size, step), "text_key binary, start int, windows int, anchor bigint, window bigint"))
        windows = found.filter("window is not null")
        across = windows.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(repeated)

        stretch = ("text_key", "start", "windows")
        stretches = (
            matched.filter("repeated").select(*stretch)
            .unionByName(found.filter("window is null").select(*stretch))
            .unionByName(windows.join(across, ["anchor", "window"]).select(*stretch))
        )
        copies = texts.groupBy("text_key").agg(F.count("*").alias("copies")).filter("copies > 1").select("text_key", F.lit(True).alias("copied"))
        stretches = stretches.join(copies, "text_key", "left_anti").groupBy("text_key").agg(F.collect_set(F.struct("start", "windows")).alias("stretches"))
        decided = cut_lineage(stretches.withColumn("copied", F.lit(False)).unionByName(copies, allowMissingColumns=True))

    return decided.select(F.col("text_key").alias("__key"), F.struct("stretches", "copied").alias("__found"))


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """`docs` with a struct column `repeats`: n_bytes, n_removed, n_spans (removed runs) and kept (the bytes left).

    Texts are judged as they came in, as UTF-8 bytes, so every copy of a passage goes. Null texts count as empty, and
    texts under `size` bytes lose nothing. Repeated rows are copies of each other. All other columns pass
    through; one named `repeats` is replaced.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.unhex(F.md5(data)).alias("text_key"), data.alias("data")).filter(F.length("data") >= size)
    decided = _find_repeats(texts, size)
    remove = F.arrow_udf(_cut(size), "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    joined = docs.drop("repeats").withColumn("__row", F.struct(*[F.col(c) for c in docs.columns if c != "repeats"])).select("__row", data.alias("__data")).join(decided, F.unhex(F.md5("__data")) == F.col("__key"), "left")
    return joined.select("__row", remove("__data", "__found.stretches", "__found.copied").alias("repeats")).select("__row.*", "repeats")


def without_repeats(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """`docs` with repeated passages of `words` words or more cut out of `text`, and `n_chars`, where there is such a column, counted anew.

    Every word goes that is covered by a run of `words` words that also starts at another place, in the same text or another.
    Words are what white space separates, compared as they are written. Each Chinese or Japanese character is a word, and so are
    about eight characters of longer text without white space.
    """
    key = F.unhex(F.md5("text"))
    with Scratch(docs.sparkSession) as scratch:  # the search reads the codes several times
        codes = F.arrow_udf(_word_codes, "binary")("text")
        texts = scratch.keep(docs.filter(F.length("text") >= words).select(key.alias("text_key"), codes.alias("data")))
        decided = _find_repeats(texts.filter(F.length("data") >= words * CODE_BYTES), words * CODE_BYTES, CODE_BYTES, GRAM_WORDS * CODE_BYTES)
    rows = docs.select(F.struct(*docs.columns).alias("__row"), key.alias("__text_key"))
    joined = rows.join(decided, F.col("__text_key") == F.col("__key"), "left")
    remove = F.arrow_udf(_cut_words(words), "string")
    found = joined.select("__row", remove("__row.text", "__found.stretches", "__found.copied").alias("__text"))
    found = found.select("__row.*", "__text").withColumn("text", F.col("__text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)
