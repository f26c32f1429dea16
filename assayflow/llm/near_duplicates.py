"""Near-duplicate documents: MinHash banding, sequential Bayesian pruning, exact verification, connected components.

Two documents are linked when their sets of word shingles overlap by at least `similarity` (Jaccard).

1. Every whole text is reduced to a key of its shingle set and a MinHash signature. Documents with the same set are one
   class from here on, so groups of copies cost one row each.
2. Signature bands that two classes share make them candidates. In each bucket only the class that shares most
   buckets with others, the hub, is compared with all members; in a group of near copies that is the text the
   others derive from, and one round of such stars joins nearly all of them.
3. Candidates are compared a batch of signature values at a time. A pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold, given the matches so far and a uniform prior, is below
   `miss`. Survivors are verified on their full shingle sets.
4. Where the members of a bucket still lie in several components, those outside the largest one are compared with the
   members of the others. In buckets of up to `CROWD` members they meet pair by pair. In larger ones they look for
   partners by prefix filtering, which is exact too: a class whose shingles are mostly its own has no partner, and the
   others order theirs from rare to frequent. Two sets that reach the threshold share one among the first quarter of
   either, with enough left behind it. A near copy with many edits of its own has few shingles left to look up, so
   the members of one large group do not all meet each other.

A pair at the threshold shares no band with a probability of about 6e-5 at the default 36 bands of 5 values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from assayflow.llm.components import components
from assayflow.llm.shingles import shingle_sets
from assayflow.llm.text_bytes import mix
from assayflow.session import Scratch, cut_lineage

BANDS = 36
ROWS = 5
BATCH = 30
SIMILARITY = 75  # per cent
MISS = 1e-4
SHINGLE = 5
CROWD = 64


def _sketch(column: pa.Array) -> pa.Array:
    """Key and size of each text's shingle set and its MinHash signature (the high 16 bits of each minimum)."""
    keys, sizes, signatures = [], [], []
    seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
    group: list[np.ndarray] = []

    def flush() -> None:
        full = [x for x in group if len(x)]
        least = np.zeros((BANDS * ROWS, len(full)), np.uint16)
        if full:
            values = (np.concatenate(full) >> np.uint64(32)).astype(np.uint32)
            at = np.concatenate([[0], np.cumsum([len(x) for x in full])[:-1]])
            for i, (a, b) in enumerate(zip(seeds[0] | np.uint32(1), seeds[1], strict=True)):
                least[i] = np.minimum.reduceat(values * a + b, at) >> np.uint32(16)
        rows = iter(np.ascontiguousarray(least.T))
        for x in group:
            keys.append(blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None)
            sizes.append(len(x))
            signatures.append(next(rows).tobytes() if len(x) else None)
        group.clear()

    held = 0
    for x in shingle_sets(column, SHINGLE):
        group.append(x)
        held += len(x)
        if held > 1 << 17:
            flush()
            held = 0
    flush()
    return pa.StructArray.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
        ["set_key", "n_shingles", "signature"],
    )


@cache
def least_matches(similarity: int, miss: float) -> tuple[int, ...]:
    """For each number of compared batches, the fewest matches with which a pair may still reach the similarity.

    With a uniform prior and m matches among n values the posterior is Beta(m + 1, n - m + 1); its upper tail from t
    equals the chance of at most m successes in n + 1 trials of probability t.
    """
    t, out = similarity / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail, m = 0.0, 0
        while True:
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        out.append(m)
    return tuple(out)


def _may_reach(least: tuple[int, ...]):
    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint16).reshape(len(s), -1) for s in (a, b))
        alive, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
        for i, m in enumerate(least):
            part = slice(i * BATCH, (i + 1) * BATCH)
            matches[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= m]
        out = np.zeros(len(x), bool)
        out[alive] = True
        return pa.array(out)

    return check


def _reach(similarity: int):
    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(shingle_sets(a, SHINGLE), shingle_sets(b, SHINGLE), strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= similarity * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return check


@F.arrow_udf(ArrayType(LongType()))
def _shingles(column: pa.Array) -> pa.Array:
    return pa.array([x.view(np.int64) for x in shingle_sets(column, SHINGLE)], pa.list_(pa.int64()))


def _linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame, similarity: int, miss: float) -> DataFrame:
    """Those pairs (a, b) of classes whose shingle sets reach the similarity; `texts` has one text of each class."""
    signed = classes.select("set_key", "signature")
    likely = (
        pairs.join(signed.toDF("a", "sa"), "a")
        .join(signed.toDF("b", "sb"), "b")
        .filter(_may_reach(least_matches(similarity, miss))("sa", "sb"))
        .select("a", "b")
    )
    return likely.join(texts.toDF("b", "tb"), "b").join(texts.toDF("a", "ta"), "a").filter(_reach(similarity)("ta", "tb")).select("a", "b")


def _prefix_pairs(crowded: DataFrame, texts: DataFrame, similarity: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of classes with different labels, one of them `loose`, that may still reach the similarity.

    Shingles that no other class holds bound what a class can share, and need no join to be counted: their one holder
    is the least. Only loose classes that may still have a partner order their shingles by frequency.
    """
    sets = scratch.keep(texts.join(crowded, "set_key").select(*crowded.columns, F.explode(_shingles("text")).alias("shingle")))
    holders = scratch.keep(sets.groupBy("shingle").agg(F.count("*").alias("held"), F.min("set_key").alias("set_key")))
    own = holders.filter("held = 1").groupBy("set_key").agg(F.count("*").alias("own"))
    common = F.col("n") - F.coalesce("own", F.lit(0))
    able = scratch.keep(crowded.join(own, "set_key", "left").withColumn("common", common).drop("own").filter(100 * F.col("common") >= similarity * F.col("n")))
    rank = F.row_number().over(Window.partitionBy("set_key").orderBy("held", "shingle"))
    prefixes = (
        sets.join(able.filter("loose").select("set_key", "common"), "set_key")
        .join(holders.filter("held > 1").select("shingle", "held"), "shingle")
        .withColumn("behind", F.col("common") - rank + 1)  # common shingles from this one on
        .filter(100 * F.col("behind") >= similarity * F.col("n"))
    )
    x, y = scratch.keep(prefixes.select("shingle", "set_key", "n", "behind", "label")).alias("x"), sets.alias("y")
    needed = similarity * (F.col("x.n") + F.col("y.n"))  # in parts of 100 + similarity
    met = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.label") != F.col("y.label"))
        & (~F.col("y.loose") | (F.col("x.set_key") < F.col("y.set_key")))
        & ((100 + similarity) * F.least("x.behind", "y.n") >= needed),
    ).select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"), needed.alias("needed"))
    shared = able.select(F.col("set_key").alias("b"), "common")
    pairs = met.distinct().join(shared, "b").filter((100 + similarity) * F.col("common") >= F.col("needed"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, miss: float = MISS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    `component_id` is the smallest doc_id in the row's component, itself included, and `kept` marks the row that bears
    it. Null and empty texts, and texts without words, have no shingles and are linked with nothing, not even with
    each other. Repeated rows are copies of each other; all rows with the kept doc_id are marked. Null ids sort after
    all others: a component of null ids has a null component_id, and its rows are kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")
    with Scratch(spark) as scratch:
        sketch = F.arrow_udf(_sketch, "struct<set_key:binary,n_shingles:bigint,signature:binary>")
        sketches = scratch.keep(texts.withColumn("sketch", sketch("text")).select("doc_id", "text_key", "sketch.*"))
        classes = scratch.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(F.min("text_key").alias("text_key"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n"))
        )
        width = 2 * ROWS
        bands = F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width)))
        )
        banded = classes.select("set_key", "n", F.explode(bands).alias("bucket"))
        shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        members = scratch.keep(banded.join(shared, "bucket"))
        fame = scratch.keep(members.groupBy("set_key").agg(F.sum(F.log2("size")).alias("fame")))
        speaking = fame.join(classes, "set_key").select("set_key", "text_key")
        met = scratch.keep(texts.select("text_key", "text").join(speaking, "text_key").groupBy("set_key").agg(F.min("text").alias("text")))

        hubs = members.join(fame, "set_key").groupBy("bucket").agg(F.max(F.struct("fame", "set_key", "n")).alias("hub"))
        near_size = 100 * F.least("n", "m") >= similarity * F.greatest("n", "m")
        ordered = (F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b"))
        starred = scratch.keep(
            members.join(hubs.select("bucket", F.col("hub.set_key").alias("other"), F.col("hub.n").alias("m")), "bucket")
            .filter((F.col("set_key") != F.col("other")) & near_size)
            .select(*ordered)
            .distinct()
        )
        stars = scratch.keep(components(_linked(starred, classes, met, similarity, miss), scratch).toDF("set_key", "label"))

        labelled = scratch.keep(members.join(stars, "set_key", "left").withColumn("label", F.coalesce("label", "set_key")))
        groups = labelled.groupBy("bucket", "label").agg(F.count("*").alias("size"))
        split = groups.groupBy("bucket").agg(F.count("*").alias("labels"), F.max_by("label", F.struct("size", "label")).alias("main")).filter("labels > 1")
        unsettled = scratch.keep(labelled.join(split.select("bucket", "main"), "bucket").withColumn("loose", F.col("label") != F.col("main")))
        few = unsettled.filter(F.col("size") <= CROWD)
        others = few.select("bucket", *[F.col(x).alias(y) for x, y in (("set_key", "other"), ("n", "m"), ("label", "its_label"), ("loose", "its_loose"))])
        paired = (
            few.filter("loose")
            .join(others, "bucket")
            .filter((F.col("label") != F.col("its_label")) & (~F.col("its_loose") | (F.col("set_key") < F.col("other"))) & near_size)
            .select(*ordered)
        )
        crowded = (
            unsettled.filter(F.col("size") > CROWD)
            .groupBy("set_key")
            .agg(F.min("n").alias("n"), F.min("label").alias("label"), F.bool_or("loose").alias("loose"))
        )
        cross = paired.unionByName(_prefix_pairs(scratch.keep(crowded), met, similarity, scratch)).distinct().join(starred, ["a", "b"], "left_anti")
        late = scratch.keep(_linked(cross, classes, met, similarity, miss))

        # Late links join whole stars, so only the stars' labels need joining.
        ends = [stars.toDF(x, f"l{x}") for x in ("a", "b")]
        bridges = late.join(ends[0], "a", "left").join(ends[1], "b", "left").select(F.coalesce("la", "a").alias("a"), F.coalesce("lb", "b").alias("b"))
        joined = components(bridges, scratch).toDF("label", "joined")
        known = stars.unionByName(joined.select(F.col("label").alias("set_key"), "label")).distinct()
        labels = known.join(joined, "label", "left").select("set_key", F.coalesce("joined", "label").alias("label"))
        grouped = sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
        grouped = grouped.withColumn("label", F.coalesce("label", "set_key"))
        least = grouped.filter("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
        alone = F.col("label").isNull()
        component = F.when(alone, F.col("doc_id")).otherwise(F.col("least"))
        return cut_lineage(
            grouped.join(least, "label", "left").select(
                "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
            )
        )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each near-duplicate component: the one with the smallest doc_id. All columns pass through.

    Rows without shingles all stay, but for rows that repeat both id and text, of which one stays.
    """
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("__id")).distinct()
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi").withColumn("__text_key", F.md5("text"))
    return rows.dropDuplicates(["doc_id", "__text_key"]).drop("__text_key")
