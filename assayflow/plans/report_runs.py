"""Several report-ingest runs, one after another, computed in one pass.

A later run finds the stores, the used ids and the file ledger as earlier runs left them. All rules of the flow decide by
order: the first file with some content is read, the first row of a plate owns it, the first row of a key is stored, and
earlier files get their ids first. So a sequence of runs comes to the same as one run whose order begins with the run. Each
file carries the run that handles it in its `centre_order` and `run_at`.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.columns import utc
from assayflow.operators import files as file_ops
from assayflow.plans.report_flow import ReportFlow
from assayflow.sources.tables import write_snapshot

RUN_STEP = 1_000_000  # more than there are centres


class CentreRuns(ReportFlow):
    """The scheduled run, and after it a run of its own for every file-fed centre that is not scheduled."""

    @cached_property
    def candidates(self) -> DataFrame:
        scheduled = self.t.centres.select(F.col("name").alias("centre_name"), "scheduled")
        files = file_ops.classify_files(self.t.report_files, self.t.centres).filter(F.col("file_name").endswith(".csv"))
        later = F.when(F.col("scheduled"), 0).otherwise(RUN_STEP).cast("long")
        return files.join(scheduled, "centre_name").withColumn("centre_order", later + F.col("centre_order")).drop("scheduled")


class DailyRuns(ReportFlow):
    """A scheduled run at every midnight (UTC) up to `run_time`, each over the files of the `days` days before it.

    A run skips content that the ledger holds for the centre, that is, what an earlier run has read or refused. So each file
    is decided by the first run that finds it; the runs after it meet a copy.
    """

    days = 10

    @cached_property
    def candidates(self) -> DataFrame:
        found = file_ops.discover_files(self.t.report_files, self.t.centres, self.run_time, None)
        files = file_ops.classify_files(self.t.report_files, self.t.centres).join(found.select("file_id"), "file_id", "left_semi")
        first = F.date_trunc("day", F.col("modified_at") + F.expr("interval 1 day") - F.expr("interval 1 microsecond"))
        order = F.unix_date(F.to_date("run_at")).cast("long") * RUN_STEP + F.col("centre_order")
        return files.withColumn("run_at", first).filter(F.col("run_at") <= utc(self.run_time)).withColumn("centre_order", order)

    @cached_property
    def warehouse_merge(self) -> tuple[DataFrame, DataFrame]:
        """As in one run, but a row was last changed by the last run that stored a sample of its RNA id."""
        merged, conflicts = ReportFlow.warehouse_merge.func(self)
        last = self.new_samples.groupBy("rna_id").agg(F.max("created_at").alias("__last"))
        changed = merged.join(last, "rna_id", "left").withColumn("updated_at", F.coalesce("__last", "updated_at"))
        return changed.select(*merged.columns), conflicts

    @cached_property
    def run_results(self) -> DataFrame:
        """Per run and centre with a file found: files found, by state, and rows inserted."""
        last = F.least(F.date_add(F.to_date("run_at"), self.days - 1), F.to_date(utc(self.run_time)))
        runs = F.explode(F.sequence(F.to_date("run_at"), last, F.expr("interval 1 day"))).alias("run_date")
        found = self.states.join(self.rows_inserted, "file_id", "left").select("centre_name", "state", "run_at", "rows_inserted", runs)
        decides = F.col("run_date") == F.to_date("run_at")
        state = F.when(decides | (F.col("state") == "ignored"), F.col("state")).otherwise(F.lit("copy"))
        return (
            found.withColumn("state", state)
            .withColumn("rows_inserted", F.when(decides, F.col("rows_inserted")))
            .groupBy("run_date", "centre_name")
            .agg(
                F.count("*").alias("files_found"),
                *[F.count_if(F.col("state") == s).alias(f"files_{n}") for s, n in (("new", "read"), ("copy", "copied"), ("refused", "refused"), ("ignored", "ignored"))],
                F.coalesce(F.sum("rows_inserted"), F.lit(0)).alias("rows_inserted"),
            )
        )

    def write(self, out: str) -> dict[str, str]:
        """The tables of a single run as the last run leaves them, and run_results."""
        path = os.path.join(out, "run_results")
        write_snapshot(self.run_results, path)
        return super().write(out) | {"run_results": path}
