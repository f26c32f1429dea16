"""Benchmark items that occur inside training documents, found by size-partitioned MinHash containment search.

A signature of a long document says nothing about thirty words in it, so only the short side is reduced. Each benchmark
item keeps, for each of `HASHES` hash functions, the shingle with the smallest hash. The share of these shingles that a
document holds estimates the share of the item inside it, whatever the document's length. Items are partitioned by
size: those of up to `HASHES` shingles keep them all and ask for the exact share, larger ones ask for as many hits as an
item at the threshold has with a probability of at least 1 - `MISS`. Candidates are verified on all shingles.

All work is done by built-in expressions; documents stream past the sketches, which Spark broadcasts only while they
are under its own limit.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.session import Scratch, cut_lineage

SHINGLE = 5
HASHES = 16
CONTAINED = 75  # per cent
MISS = 1e-4


def fewest_hits(contained: int, miss: float) -> int:
    """Hits among `HASHES` that an item with this share inside a document reaches but for a chance of `miss`."""
    t, below, hits = contained / 100, 0.0, 0
    while (below := below + comb(HASHES, hits) * t**hits * (1 - t) ** (HASHES - hits)) <= miss:
        hits += 1
    return hits


def _shingled(rows: DataFrame, key: str) -> DataFrame:
    """(key, shingle): hashes of all runs of five words; words lie between white space and count in lower case."""
    words = rows.select(key, F.split(F.trim(F.lower("text")), r"\s+").alias("words")).filter(F.size("words") >= SHINGLE)
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice("words", i, SHINGLE)))
    return words.select(key, F.explode(runs).alias("shingle"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, contained: int = CONTAINED, miss: float = MISS) -> DataFrame:
    """(text_key, item_id, n_shingles, n_shared): texts of `docs` that hold at least `contained` per cent of an item.

    `docs` and `items` (item_id) need a column `text`; `text_key` is the MD5 of the text. Null texts, and documents or
    items of fewer than five words, match nothing. Repeated rows and copies of a text give one row; an item
    that occurs under several ids gives one row for each.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select(F.unhex(F.md5("text")).alias("text_key"), "text")
        named = items.select("item_id", F.unhex(F.md5("text")).alias("item"), "text")
        parts = scratch.keep(_shingled(named, "item").distinct())
        sets = parts.groupBy("item").agg(F.collect_list("shingle").alias("set")).withColumn("n", F.size("set"))
        small = F.col("n") <= HASHES
        least = [F.array_min(F.transform("set", lambda s, j=j: F.struct(F.xxhash64(s, F.lit(j)), s.alias("s"))))["s"] for j in range(HASHES)]
        needed = F.when(small, F.ceil(F.col("n") * contained / 100)).otherwise(fewest_hits(contained, miss)).cast("int")
        sketches = scratch.keep(
            sets.select("item", needed.alias("needed"), F.posexplode(F.when(small, F.col("set")).otherwise(F.array(*least))).alias("place", "shingle"))
        )
        hit = F.bit_or(F.expr("shiftleft(1, place)"))
        likely = scratch.keep(
            _shingled(texts, "text_key")
            .join(sketches, "shingle")
            .groupBy("text_key", "item")
            .agg(F.bit_count(hit).alias("hits"), F.first("needed").alias("needed"))
            .filter("hits >= needed")
            .select("text_key", "item")
        )
        suspects = texts.join(likely.select("text_key").distinct(), "text_key")
        shared = (
            _shingled(suspects, "text_key")
            .join(parts, "shingle")
            .join(likely, ["text_key", "item"])
            .distinct()
            .groupBy("text_key", "item")
            .agg(F.count("*").alias("n_shared"))
        )
        sizes = parts.groupBy("item").agg(F.count("*").alias("n_shingles")).join(named.select("item", "item_id").distinct(), "item")
        found = shared.join(sizes, "item").filter(100 * F.col("n_shared") >= contained * F.col("n_shingles"))
        return cut_lineage(found.select("text_key", "item_id", "n_shingles", "n_shared"))


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment): every document row with every benchmark item inside it."""
    found = benchmark_overlap(docs, items)
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"))
    return rows.join(found, "text_key").select(
        "doc_id", "item_id", "n_shingles", "n_shared", (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark item; all columns pass through."""
    found = benchmark_overlap(docs, items).select(F.col("text_key").alias("__key")).distinct()
    return docs.join(found, F.unhex(F.md5(docs["text"])) == F.col("__key"), "left_anti")
