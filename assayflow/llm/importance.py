"""Importance resampling: draw the documents whose word runs look most like those of target texts.

Every run of one to `longest` consecutive words is a feature and falls into one of `buckets` buckets by its CRC-32. A
bucket's gain is the log ratio of its share among the target's features to its share among the corpus's; a document's
weight is the mean gain of its features. Weight plus Gumbel noise, highest first, is a draw without replacement in
which a document's odds grow with the exponential of its weight.

Each text is scanned once. The scan keeps the running CRC at every word; the CRC of any run follows from the two at its
edges, since CRCs are linear over GF(2): shift the earlier one past the run's bytes and the common prefix cancels out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.session import Scratch, cut_lineage

BUCKETS = 10_000
LONGEST = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
SCALE = 1000  # gains, weights and noise are whole thousandths
HELD_WORDS = 1 << 18
SHORT = 64  # runs of fewer bytes are shifted with one table each

# Words consist of digits, letters and all that is not ASCII; A-Z are lower-cased.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _past_zeros() -> tuple[np.ndarray, np.ndarray]:
    """Tables that shift a CRC past zero bytes, one for each of its four bytes: for 0 to SHORT - 1 zeros, and for SHORT * 2**i."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    table = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    short = []
    for _ in range(SHORT):
        short.append(table)
        table = step[table & 255] ^ table >> 8
    long = [table]
    for _ in range(32 - SHORT.bit_length()):
        long.append(_shift(long[-1], long[-1]))
    return np.array(short).reshape(-1), np.array(long)


def _shift(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


SHORT_SHIFTS, LONG_SHIFTS = _past_zeros()


def run_crcs(before: np.ndarray, after: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of byte runs of the given sizes from the running CRCs before and after them."""
    at = (sizes % SHORT).astype(np.uint32) * 1024
    moved = SHORT_SHIFTS[at + (before & 255)]
    for k in range(1, 4):
        moved ^= SHORT_SHIFTS[at + 256 * k + (before >> 8 * k & 255)]
    rest = sizes // SHORT
    for table in LONG_SHIFTS:
        if not rest.any():
            break
        odd = np.flatnonzero(rest & 1)
        moved[odd] = _shift(moved[odd], table)
        rest = rest >> 1
    return after ^ moved


def _features(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For runs of rows: the first row, each row's number of words, and for each length (row, bucket) of all features."""
    words: list[bytes] = []
    counts: list[int] = []

    def settle(first: int) -> tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        n = len(words)
        ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, n + 1)
        # Running CRCs where words start: one space past the end of the word before.
        starts = np.uint32(crc32(b" ")) ^ SHORT_SHIFTS.reshape(SHORT, 4, 256)[1][0][ends[:-1] & 255] ^ ends[:-1] >> 8
        edges = np.cumsum(np.fromiter((len(w) + 1 for w in words), np.int64, n))
        edges = np.concatenate([[0], edges])
        row = np.repeat(np.arange(len(counts)), counts)
        found = []
        for size in range(1, longest + 1):
            at = np.flatnonzero(row[: max(0, n - size + 1)] == row[size - 1 :])
            crcs = run_crcs(starts[at], ends[at + size], edges[at + size] - edges[at] - 1)
            found.append((row[at], (crcs % np.uint32(buckets)).astype(np.int64)))
        return first, np.array(counts, np.int64), found

    first = 0
    for i, text in enumerate(column.cast(pa.large_binary())):
        split = (text.as_py() or b"").translate(WORD_BYTES).split()
        words += split
        counts.append(len(split))
        if len(words) >= HELD_WORDS:
            yield settle(first)
            words, counts, first = [], [], i + 1
    if counts:
        yield settle(first)


def feature_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all `texts` (text) fall into each bucket. Every task adds up its own before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _features(batch.column(0), longest, buckets):
                for _, bucket in found:
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target share to corpus share, with one more feature in every bucket, in thousandths."""
    n, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([floor(SCALE * log(x)) for x in ratios], np.int64)


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_features, weight, score, rank.

    Of the documents with `least_words` words or more, `percent` per cent are drawn; `rank` numbers them from the highest
    score down, ties by doc_id, and is null for the rest. The noise depends on seed and doc_id alone, so a repeated
    run draws the same. Null and empty texts, and texts without words, have no features and the weight 0. Repeated rows each
    count and can each be drawn; among rows equal in score and doc_id the order is open. A null doc_id counts as an
    empty one. An empty `docs` gives an empty result, and an empty `target` one without preference. Other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))

    def weigh(column: pa.Array) -> pa.Array:
        words, features, weights = (np.zeros(len(column), np.int64) for _ in range(3))
        for first, counts, found in _features(column, longest, buckets):
            part = slice(first, first + len(counts))
            words[part] = counts
            for row, bucket in found:
                features[part] += np.bincount(row, minlength=len(counts))
                weights[part] += np.bincount(row, gains[bucket], len(counts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weights // np.maximum(features, 1))], ["words", "n_features", "weight"])

    weighed = docs.select("doc_id", F.arrow_udf(weigh, "struct<words:bigint,n_features:bigint,weight:bigint>")("text").alias("w")).select("doc_id", "w.*")
    drawn_hex = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(drawn_hex, 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-SCALE * F.log(-F.log(uniform)))
    fit = F.col("words") >= least_words
    order = (F.desc("fit"), F.desc("score"), F.asc("doc_id"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with Scratch(docs.sparkSession) as scratch:
        # A rank over all rows: ranges of the order are numbered one by one and start where the ranges before them end. Ranges are
        # found from a sample of the rows, so these are written first and the texts not read for it again.
        scored = scratch.keep(weighed.select("doc_id", "n_features", "weight", score.alias("score"), fit.alias("fit")))
        dealt = scored.repartitionByRange(parts, *order)
        dealt = scratch.keep(dealt.withColumn("part", F.spark_partition_id()))
        sizes = {r.part: (r.rows, r.fit) for r in dealt.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("fit").alias("fit")).collect()}
        drawn = percent * sum(n for _, n in sizes.values()) // 100
        offsets = dict(zip(sorted(sizes), accumulate((sizes[p][0] for p in sorted(sizes)), initial=0), strict=False))
        before = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair]) if offsets else F.create_map(F.lit(0), F.lit(0))
        place = F.try_element_at(before, "part") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
        ranked = dealt.withColumn("rank", place.cast("long"))
        return cut_lineage(ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (F.col("rank") <= drawn), F.col("rank")).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` that `importance_ranks` draws, with all their columns. Rows that share a doc_id stay or go together."""
    drawn = importance_ranks(docs, target, **settings).filter("rank is not null").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
