"""The text jobs as queries over a folder of tables: each a function of (spark, folder) that returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm import benchmark_overlap, importance, licence_scan, main_text, mixing, near_duplicates as near, quality, repeated_passages, url_filter, web_archive
from assayflow.llm import perspectives as dialogue
from assayflow.session import Scratch, cut_lineage
from assayflow.sources.tables import read_table

# Shares of the training mix by language.
LANGUAGE_MIX = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches, so that very long ones fit into memory together."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of texts, read for work in small batches."""
    small_batches(spark)
    return read_table(spark, folder, name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents; `kept` marks the one document of each that stays."""
    return near.near_duplicates(text_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the share of each that they hold."""
    return benchmark_overlap.contaminated_documents(text_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. A third of the ids, by CRC-32, is held out: their labels teach nothing."""
    docs = text_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = quality.train_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once for each participant, who speaks as the assistant."""
    return dialogue.perspectives(text_table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(text_table(spark, folder, "pages").select("page_id", "url", "html"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 400 bytes that occur elsewhere are cut out, with the rest and its digest.

    A cut may go through a character; in `text` its remains are replaced by U+FFFD.
    """
    found = repeated_passages.remove_repeats(text_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.make_valid_utf8(F.col("repeats.kept").cast("string")).alias("text")
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"), kept)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return url_filter.filter_urls(text_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a licence, with the licences they state."""
    return licence_scan.licence_scan(text_table(spark, folder, "documents"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The rate at which to draw each document so that the words of each language meet their share of the mix."""
    docs = text_table(spark, folder, "documents")
    measured = mixing.measure_domains(docs, docs.select("text", F.col("lang").alias("label")), list(LANGUAGE_MIX))
    measured = cut_lineage(measured.select("doc_id", "source", "lang", "domain_words"))
    return mixing.with_rates(measured, measured, LANGUAGE_MIX)


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that those that read most like the benchmark are the likeliest, with weights and ranks."""
    return importance.importance_ranks(text_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all web pages, as read back from the archives that they were written to."""
    with Scratch(spark) as scratch:
        path = scratch.place()
        web_archive.write_archives(text_table(spark, folder, "pages"), path)
        found = web_archive.read_archives(spark, path)
        return cut_lineage(found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
