"""What readers of the warehouse get: monthly extracts and a feed of changes.

Each function takes a Spark session and the folder holding the table snapshots, and writes its tables to a new folder beside the
job's intermediate tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.operators import backfill
from assayflow.operators.row_changes import row_changes
from assayflow.plans.backfill_queries import RUN_TIME, write_changes
from assayflow.plans.report_ingest import scheduled_run
from assayflow.plans.store_queries import created_range
from assayflow.session import checkpoint_dir
from assayflow.sources.extracts import month, read_extracts, refresh_extracts, write_extracts
from assayflow.sources.tables import Tables, write_snapshot


def _written(df: DataFrame, path: str) -> DataFrame:
    write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_monthly_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of the warehouse after a backfill: its rows, how many of them changed, and whether its extract was written again.

    The warehouse is published as it stands, then samples created 201101_0000 to 201130_2359 are replayed into it.
    """
    t = Tables(spark, folder)
    out = os.path.join(checkpoint_dir(spark), "extracts", uuid.uuid4().hex)
    extracts = os.path.join(out, "monthly")
    write_extracts(t.warehouse_samples, extracts)
    scope = created_range(t.stored_samples, "201101_0000", "201130_2359", end_inclusive=True)
    merged = _written(backfill.backfill_warehouse(t.warehouse_samples, scope, RUN_TIME)[0], os.path.join(out, "warehouse_samples"))
    changed = _written(row_changes(t.warehouse_samples, merged, "id").select("id", "created_at"), os.path.join(out, "changed"))
    refresh_extracts(merged, changed, extracts)
    counts = changed.groupBy(month().alias("month")).agg(F.count("*").alias("changed_rows"))
    rows = read_extracts(spark, extracts).groupBy("month").agg(F.count("*").alias("rows")).join(counts, "month", "left")
    found = F.coalesce("changed_rows", F.lit(0))
    return rows.select("month", "rows", found.alias("changed_rows"), (found > 0).alias("rewritten"))


def strongest_requests(priorities: DataFrame) -> DataFrame:
    """Unprocessed requests for one sample all take the flags of the strongest: must_sequence first, then preferentially_sequence."""
    flags = F.struct("must_sequence", "preferentially_sequence")
    strongest = priorities.filter("not processed").groupBy("sample_id").agg(F.max(flags).alias("__flags"))
    joined = priorities.join(strongest, "sample_id", "left")
    taken = {c: F.when(F.col("processed"), F.col(c)).otherwise(F.col(f"__flags.{c}")) for c in ("must_sequence", "preferentially_sequence")}
    return joined.withColumns(taken).select(*priorities.columns)


def warehouse_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse row that the scheduled report run and the priorities after it added or changed, with the columns that differ.

    The stores are written as both jobs leave them; the feed is a table of its own and holds the new values too.
    """
    t = Tables(spark, folder)
    out = os.path.join(checkpoint_dir(spark), "change-feed", uuid.uuid4().hex)
    paths = scheduled_run(spark, folder).write(os.path.join(out, "reports"))
    after = {name: spark.read.parquet(paths[name]) for name in ("stored_samples", "warehouse_samples", "pick_plates", "pick_wells")}
    _, changes, _ = backfill.propagate_priorities(strongest_requests(t.priorities), *after.values(), t.centres, RUN_TIME)
    merged = spark.read.parquet(write_changes(changes, None, os.path.join(out, "priorities"))["warehouse"])
    changed = row_changes(t.warehouse_samples, merged, "id")
    known = F.when(F.col("change") == "update", F.col("id"))
    feed = _written(changed, os.path.join(out, "feed"))
    return feed.select("root_sample_id", "rna_id", "result", known.alias("id"), "change", "changed_columns")
