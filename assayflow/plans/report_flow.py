"""The report-file flow in one batch: triage, read, validate, de-duplicate, attach plates and ids, insert, then
merge into warehouse and pick list, with issues, import records and a file ledger.

`ReportFlow` builds every step lazily from the table snapshots; `ReportFlow.write` materialises the next state of
each table under an output folder.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.columns import utc
from assayflow.operators import files as file_ops
from assayflow.operators import picklist, samples, validate, warehouse
from assayflow.session import cut_lineage
from assayflow.sources.reports import whole_records
from assayflow.sources.tables import Tables, write_snapshot

FILE_CODES = [2, 10, 34]
# Values of a record that the steps after judging decide by, beside its sample key.
DECIDING = ["centre_name", "file_name", "prefix", "date_tested_ts", "plate_barcode", "notes"]


class ReportFlow:
    """All steps of one report-ingest run.

    `scheduled_only` limits files to scheduled centres (a scheduled run); otherwise every file of a file-fed
    centre is a candidate. `max_age_days` optionally limits files by modification time.
    """

    def __init__(
        self,
        tables: Tables,
        run_time: str,
        add_lab_id: bool = False,
        scheduled_only: bool = True,
        max_age_days: int | None = None,
        with_store_steps: bool = True,
        seen: DataFrame | None = None,
        arrival_order: bool = False,
    ):
        self.t = tables
        self.run_time = run_time
        self.add_lab_id = add_lab_id
        self.scheduled_only = scheduled_only
        self.max_age_days = max_age_days
        self.with_store_steps = with_store_steps
        self.seen = seen
        self.order = file_ops.ARRIVAL_ORDER if arrival_order else file_ops.FILE_ORDER

    # Triage -----------------------------------------------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        classified = file_ops.classify_files(self.t.report_files, self.t.centres)
        if not self.scheduled_only:
            return classified
        found = file_ops.discover_files(self.t.report_files, self.t.centres, self.run_time, self.max_age_days)
        return classified.join(found.select("file_id"), "file_id", "left_semi")

    @cached_property
    def states(self) -> DataFrame:
        states = file_ops.file_states(self.candidates, self.t.report_lines, self.seen, self.order)
        return cut_lineage(states if "run_at" in states.columns else states.withColumn("run_at", utc(self.run_time)))

    @cached_property
    def read_files(self) -> DataFrame:
        return self.states.filter(F.col("state") == "new")

    # Reading and judging --------------------------------------------------------------------------------
    @cached_property
    def record_lines(self) -> DataFrame:
        return whole_records(self.t.report_lines.join(self.read_files.select("file_id"), "file_id", "left_semi"))

    @cached_property
    def layouts(self) -> DataFrame:
        files = self.t.report_files.join(self.read_files.select("file_id"), "file_id", "left_semi")
        return cut_lineage(validate.file_layouts(files, self.record_lines, self.t.centres, self.add_lab_id))

    @cached_property
    def to_judge(self) -> DataFrame:
        return self.t.report_files.join(self.read_files.select("file_id"), "file_id", "left_semi")

    @cached_property
    def records(self) -> DataFrame:
        """Every record's verdict, with what the store steps decide by. Other values are read again for the rows that get stored."""
        judged = validate.validated_records(self.to_judge, self.record_lines, self.t.centres, self.add_lab_id, self.layouts, DECIDING)
        meta = self.read_files.select("file_id", "is_consolidated", "file_name_date", "centre_order", "run_at")
        return judged.join(meta, "file_id", "left")

    @cached_property
    def file_issues(self) -> DataFrame:
        """File-level issues: 2 (header missing or no lines), 10 (unreadable), 34 (unconsolidated refused)."""
        lay = self.layouts.select("file_id", "unreadable", "accepted")
        read = self.read_files.select("file_id").join(lay, "file_id", "left")
        code = (
            F.when(F.col("unreadable").isNull(), F.lit(2))
            .when(F.col("unreadable"), F.lit(10))
            .when(~F.col("accepted"), F.lit(2))
        )
        header = read.select("file_id", code.cast("int").alias("code")).filter(F.col("code").isNotNull())
        refused = self.states.filter(F.col("state") == "refused").select("file_id", F.lit(34).alias("code"))
        return header.unionByName(refused).select("file_id", F.lit(None).cast("int").alias("line_number"), "code")

    # Store steps ----------------------------------------------------------------------------------------
    @cached_property
    def lineage(self) -> DataFrame:
        """Valid rows as the store steps see them."""
        return self.records.filter(F.col("status") == "valid").select(
            *samples.RUN_ORDER,
            "prefix",
            *samples.SAMPLE_KEY,
            F.col("date_tested_ts").alias("date_tested"),
            "plate_barcode",
            "file_name_date",
            F.col("run_at").alias("created_at"),
        )

    @cached_property
    def plated(self) -> DataFrame:
        cons = self.read_files.select("file_id", "is_consolidated")
        return cut_lineage(samples.assign_source_plates(self.lineage, self.t.source_plates, cons))

    @cached_property
    def used_consortium_ids(self) -> DataFrame:
        return self.t.stored_samples.select("consortium_id").unionByName(
            self.t.warehouse_samples.select("consortium_id")
        ).filter(F.col("consortium_id").isNotNull())

    @cached_property
    def identified(self) -> DataFrame:
        kept = self.plated.filter("kept")
        return cut_lineage(samples.assign_consortium_ids(kept, self.t.centres, self.used_consortium_ids))

    @cached_property
    def inserts(self) -> DataFrame:
        return cut_lineage(samples.insert_new_samples(self.identified.filter("served"), self.t.stored_samples))

    @cached_property
    def new_samples(self) -> DataFrame:
        """The samples this run stores, whole. Ids go to whole files while the pool lasts, so only those files are read again."""
        carried = ["centre_order", "file_name_date", "created_at", "consortium_id", "plate_uuid"]
        inserted = cut_lineage(self.inserts.filter("inserted").select("file_id", "line_number", *carried))
        files = self.to_judge.join(inserted, "file_id", "left_semi")
        records = validate.layout_records(files, self.record_lines, self.t.centres, self.add_lab_id, self.layouts).drop("centre_order")
        rows = validate.judge_records(records.join(inserted, ["file_id", "line_number"]), self.add_lab_id)
        whole = samples.stamp_lineage(rows, F.col("created_at"), "consortium_id", "plate_uuid")
        return cut_lineage(samples.stored_rows(whole, F.col("created_at")))

    @cached_property
    def new_plates(self) -> DataFrame:
        return samples.new_source_plates(self.plated)

    # Issues and audit -----------------------------------------------------------------------------------
    @cached_property
    def row_issues(self) -> DataFrame:
        """Row-level issues: each record's rejecting code and its notes, then 25, 35, 6 and 7 from the store steps."""
        codes = F.concat(F.array_compact(F.array("code")), "notes")
        out = self.records.select("file_id", "line_number", F.explode(codes).alias("code"))
        if self.with_store_steps:
            other_lab = self.plated.filter(~F.col("kept")).select("file_id", "line_number", F.lit(25).alias("code"))
            unserved = self.identified.filter(~F.col("served")).select("file_id", "line_number", F.lit(35).alias("code"))
            dupes = self.inserts.filter(~F.col("inserted")).select("file_id", "line_number", "code")
            out = out.unionByName(other_lab).unionByName(unserved).unionByName(dupes)
        return out.select("file_id", F.col("line_number").cast("int"), F.col("code").cast("int"))

    @cached_property
    def issues(self) -> DataFrame:
        """All issues, written once: the summary, the outcomes, the import records and the ledger read them."""
        return cut_lineage(self.file_issues.unionByName(self.row_issues))

    @cached_property
    def quarantine(self) -> DataFrame:
        """Records that were not stored, with their first code (null for placeholder wells) and the step that
        refused them: the row checks, the plate owner, the id pool or the stored duplicates."""
        r = self.records.filter(F.col("status") != "valid").select(
            "file_id", "line_number", "status", "code", F.lit("row check").alias("step")
        )
        if not self.with_store_steps:
            return r
        store = (
            self.plated.filter(~F.col("kept"))
            .select("file_id", "line_number", F.lit(25).alias("code"), F.lit("plate owner").alias("step"))
            .unionByName(
                self.identified.filter(~F.col("served"))
                .select("file_id", "line_number", F.lit(35).alias("code"), F.lit("id pool").alias("step"))
            )
            .unionByName(
                self.inserts.filter(~F.col("inserted"))
                .select("file_id", "line_number", "code", F.lit("stored duplicate").alias("step"))
            )
            .withColumn("status", F.lit("rejected"))
        )
        return r.unionByName(store.select("file_id", "line_number", "status", F.col("code").cast("int"), "step"))

    @cached_property
    def summary(self) -> DataFrame:
        return summarise(self.issues)

    @cached_property
    def rows_inserted(self) -> DataFrame:
        return self.inserts.filter("inserted").groupBy("file_id").agg(F.count("*").alias("rows_inserted"))

    @cached_property
    def handled(self) -> DataFrame:
        """Files that were read or refused; later runs skip their content."""
        return self.states.filter(F.col("state").isin("new", "refused"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per handled file: 'errors' if any issue is ERROR or CRITICAL, else 'successes'."""
        failing = [c for c, s in rules.SEVERITY.items() if s in rules.FAILING_SEVERITIES]
        bad = self.issues.filter(F.col("code").isin(failing)).select("file_id").distinct().withColumn("__bad", F.lit(True))
        return self.handled.select("file_id").join(bad, "file_id", "left").select(
            "file_id", F.when(F.col("__bad").isNotNull(), F.lit("errors")).otherwise(F.lit("successes")).alias("outcome")
        )

    @cached_property
    def result(self) -> DataFrame:
        """One row per handled file: state, rows inserted and outcome."""
        j = self.states.select("file_id", "state").join(self.rows_inserted, "file_id", "left").join(self.outcomes, "file_id", "left")
        return j.select(
            "file_id",
            "state",
            F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
            F.when(F.col("state") == "new", F.col("outcome")).alias("outcome"),
        )

    @cached_property
    def import_log(self) -> DataFrame:
        """One import record per file read or refused: inserts and the issue codes as text in text order."""
        handled = self.handled.select("file_id", "centre_name", "file_name", "run_at")
        codes = self.summary.groupBy("file_id").agg(F.array_sort(F.collect_set(F.col("code").cast("string"))).alias("codes"))
        j = handled.join(self.rows_inserted, "file_id", "left").join(codes, "file_id", "left")
        return j.select(
            "file_id",
            "centre_name",
            F.col("file_name").alias("input_name"),
            F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("long").alias("number_of_records"),
            F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes"),
            F.col("run_at").alias("date"),
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """File ledger rows: checksum, outcome and archive name per file read or refused."""
        stamp = F.date_format("run_at", "yyMMdd_HHmm")
        j = self.handled.select("file_id", "centre_name", "file_name", "md5", "run_at").join(self.outcomes, "file_id", "left")
        return j.select(
            "centre_name",
            "md5",
            "file_id",
            "file_name",
            "outcome",
            F.concat_ws("_", stamp, F.col("file_name"), F.col("md5")).alias("archive_name"),
            F.col("run_at").alias("processed_at"),
        )

    # Next table states ----------------------------------------------------------------------------------
    @cached_property
    def next_samples(self) -> DataFrame:
        stored = self.t.stored_samples
        return stored.unionByName(self.new_samples.select(*stored.columns))

    @cached_property
    def next_source_plates(self) -> DataFrame:
        sp = self.t.source_plates
        return sp.unionByName(self.new_plates.select(*sp.columns))

    @cached_property
    def warehouse_merge(self) -> tuple[DataFrame, DataFrame]:
        batch = warehouse.flag_current(warehouse.to_warehouse_rows(self.new_samples, self.run_time, copy_dates=True))
        return warehouse.upsert_warehouse(self.t.warehouse_samples, batch, self.run_time)

    @cached_property
    def registered_plates(self) -> DataFrame:
        return picklist.register_pick_plates(self.t.pick_plates, self.new_samples, self.t.centres)

    @cached_property
    def pick_list(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return picklist.upsert_pick_wells(self.t.pick_wells, self.registered_plates, self.new_samples, positives_only=True)

    @cached_property
    def pick_list_failures(self) -> DataFrame:
        """Plates of this run's new samples whose pick-list write failed whole, with the reason and code 22."""
        _, off_plate, _ = self.pick_list
        no_state = self.registered_plates.filter(F.col("outcome") == "failed").select("plate_barcode")
        return picklist.failed_plates(off_plate, no_state, self.new_samples).withColumn("code", F.lit(22))

    def write(self, out: str) -> dict[str, str]:
        """Write the next state of every table and the audit outputs under `out`; returns name -> path."""
        wh, conflicts = self.warehouse_merge
        wells, _, plates = self.pick_list
        outputs = {
            "stored_samples": self.next_samples,
            "source_plates": self.next_source_plates,
            "warehouse_samples": wh,
            "warehouse_conflicts": conflicts,
            "pick_plates": plates.drop("outcome"),
            "pick_wells": wells,
            "pick_list_failures": self.pick_list_failures,
            "quarantine": self.quarantine,
            "issues": self.issues,
            "imports": self.import_log,
            "ingest_results": self.result,
        }
        paths = {}
        for name, df in outputs.items():
            path = os.path.join(out, name)
            write_snapshot(df, path)
            paths[name] = path
        ledger_path = os.path.join(out, "file_ledger")
        write_snapshot(self.ledger, ledger_path, partition_by=["outcome"], mode="append")
        paths["file_ledger"] = ledger_path
        return paths


def summarise(issues: DataFrame) -> DataFrame:
    """Per (file, code): count, severity, and the five smallest example line numbers for codes that keep them."""
    sev = F.create_map(*[x for c, s in rules.SEVERITY.items() for x in (F.lit(c), F.lit(s))])
    counts = issues.groupBy("file_id", "code").agg(F.count("*").alias("count"))
    with_lines = issues.filter(F.col("line_number").isNotNull() & F.col("code").isin(rules.CODES_WITH_EXAMPLES))
    firsts = smallest_lines(with_lines, rules.EXAMPLES_KEPT)
    j = counts.join(firsts, ["file_id", "code"], "left")
    return j.select(
        "file_id",
        "code",
        "count",
        F.element_at(sev, F.col("code")).alias("severity"),
        F.coalesce(F.col("examples"), F.array().cast("array<int>")).alias("examples"),
    )


def smallest_lines(issues: DataFrame, k: int, block: int = 8192) -> DataFrame:
    """The k smallest line numbers per (file, code), ascending.

    The k smallest of each block of lines are found with a bounded window, then at most k per block are
    collected per (file, code) and cut to k, so no group is sorted whole in one task.
    """
    blk = F.floor(F.col("line_number") / F.lit(block))
    w = Window.partitionBy("file_id", "code", "__blk").orderBy("line_number")
    per_block = (
        issues.select("file_id", "code", "line_number")
        .withColumn("__blk", blk)
        .withColumn("__r", F.row_number().over(w))
        .filter(F.col("__r") <= k)
    )
    return per_block.groupBy("file_id", "code").agg(
        F.slice(F.array_sort(F.collect_list("line_number")), 1, k).cast("array<int>").alias("examples")
    )
