"""From raw documents to a training mix: filter by quality, remove copies and passages, decontaminate, set rates.

Each stage works on all that its predecessor kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.benchmark_overlap import without_benchmark
from assayflow.llm.mixing import mix_to_targets
from assayflow.llm.near_duplicates import without_near_duplicates
from assayflow.llm.quality import train_quality
from assayflow.llm.queries import LANGUAGE_MIX, small_batches, text_table
from assayflow.llm.repeated_passages import without_repeats
from assayflow.session import cut_lineage
from assayflow.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, taught by all labels, does not reject."""
    small_batches(spark)
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return docs.filter(model.score(F.col("text")) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    return without_near_duplicates(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of over 50 words that they share with others or repeat themselves."""
    small_batches(spark)
    return without_repeats(docs, words=51)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents that are left, each with the rate at which to draw it. Scarce languages are repeated, none is thinned."""
    small_batches(spark)
    labelled = docs.select("text", F.col("lang").alias("label"))
    return mix_to_targets(docs, labelled, LANGUAGE_MIX, floor=1.0)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("repeated passages", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_items),
    ("mixing to target weights", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = text_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
