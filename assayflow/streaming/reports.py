"""Report files as a stream: file metadata rows arrive in a folder, each trigger handles the new files.

Each trigger is one `foreachBatch` call that runs the batch report flow on the arriving files against the state left
by earlier triggers: the file ledger (content already seen per centre) and, for full ingest, the stores. Outputs are
written per batch id and committed last (see `BatchState`), so a stop and restart, or a replayed batch, loads
nothing twice.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.operators import backfill, picklist, warehouse
from assayflow.operators.changes import apply_changes
from assayflow.plans.report_flow import ReportFlow
from assayflow.sources.reports import REPORT_FILE_SCHEMA
from assayflow.sources.tables import Tables, stream_table
from assayflow.streaming.state import BatchState

LEDGER_SCHEMA = T.StructType([T.StructField("centre_name", T.StringType()), T.StructField("md5", T.StringType())])
COUNTS_SCHEMA = T.StructType(
    [T.StructField("centre_name", T.StringType()), T.StructField("code", T.IntegerType()), T.StructField("issues", T.LongType())]
)
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)
# Stores kept as per-batch changes, with the key by which a change replaces rows (None: rows are only added).
# Priority requests, which carry no key, are written whole per batch.
STORE_KEYS = {
    "stored_samples": None,
    "source_plates": None,
    "warehouse_samples": ["id"],
    "pick_plates": None,
    "pick_wells": ["plate_barcode", "well_index"],
}
STORES = [*STORE_KEYS, "priorities"]


def report_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of report-file rows landing as Parquet files in the table at `path`."""
    return stream_table(spark, path, REPORT_FILE_SCHEMA, files_per_trigger)


def _seen_ledger(state: BatchState, batch_id: int) -> DataFrame:
    return state.appended("ledger", LEDGER_SCHEMA, upto=batch_id)


def _ledger_rows(flow: ReportFlow) -> DataFrame:
    """Content handled by this trigger: every non-ignored, non-copy file's (centre, checksum)."""
    return flow.states.filter(F.col("state").isin("new", "refused")).select("centre_name", "md5").distinct()


def run_issue_counts(
    spark: SparkSession,
    files: DataFrame,
    tables: Tables,
    run_time: str,
    state_root: str,
    checkpoint: str,
) -> BatchState:
    """Start and finish (available-now) the running issue count over a stream of report files."""
    state = BatchState(spark, state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flow = ReportFlow(
            tables.replace(report_files=batch),
            run_time,
            scheduled_only=False,
            with_store_steps=False,
            seen=_seen_ledger(state, batch_id),
            arrival_order=True,
        )
        issues = flow.file_issues.filter(F.col("code") != 34).unionByName(flow.row_issues)
        per_file = issues.join(flow.states.filter(F.col("state") == "new").select("file_id", "centre_name"), "file_id")
        counts = per_file.groupBy("centre_name", "code").agg(F.count("*").alias("issues"))
        state.write("counts", batch_id, counts)
        state.write("ledger", batch_id, _ledger_rows(flow))
        state.commit(batch_id)

    query = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return state


def issue_counts(state: BatchState) -> DataFrame:
    """Total issues per centre and code over all committed triggers."""
    return state.appended("counts", COUNTS_SCHEMA).groupBy("centre_name", "code").agg(F.sum("issues").cast("long").alias("issues"))


def run_report_ingest(
    spark: SparkSession,
    files: DataFrame,
    tables: Tables,
    run_time: str,
    state_root: str,
    checkpoint: str,
    compact_every: int = 20,
) -> BatchState:
    """Start and finish (available-now) incremental report ingest: each trigger runs the file flow on its files
    against the stores left by earlier triggers, then propagates priorities, and writes its store changes."""
    state = BatchState(spark, state_root, compact_every)
    initial = {name: tables.get(name) for name in STORES}

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = {name: state.current(name, batch_id, initial[name], key) for name, key in STORE_KEYS.items()}
        current["priorities"] = state.latest("priorities", batch_id, initial["priorities"])
        flow = ReportFlow(
            tables.replace(report_files=batch, **current),
            run_time,
            scheduled_only=True,
            seen=_seen_ledger(state, batch_id),
            arrival_order=True,
        )
        new_samples = flow.new_samples
        wh_batch = warehouse.flag_current(warehouse.to_warehouse_rows(new_samples, run_time, copy_dates=True))
        wh_changes, _ = warehouse.merge_changes(current["warehouse_samples"], wh_batch, run_time)
        reg = flow.registered_plates
        well_writes, failed = picklist.pick_well_writes(reg, new_samples, positives_only=True)
        staged = {
            "stored_samples": new_samples,
            "source_plates": flow.new_plates,
            "warehouse_samples": wh_changes,
            "pick_plates": reg.filter(F.col("outcome") == "added").join(failed, "plate_barcode", "left_anti"),
            "pick_wells": well_writes,
        }
        # The file step's changes are written first; priority propagation then reads the stores with them applied.
        first = {}
        for name, df in staged.items():
            state.write_changes(f"staged_{name}", batch_id, df, initial[name].schema)
            first[name] = state.changes(f"staged_{name}", batch_id, initial[name].schema)
        after = {name: apply_changes(current[name], first[name], key) for name, key in STORE_KEYS.items()}
        prio, delta, _ = backfill.priority_changes(
            current["priorities"],
            after["stored_samples"],
            after["warehouse_samples"],
            after["pick_plates"],
            tables.centres,
            run_time,
        )
        final = {
            "stored_samples": first["stored_samples"],
            "source_plates": first["source_plates"],
            "warehouse_samples": apply_changes(first["warehouse_samples"], delta.warehouse, ["id"]),
            "pick_plates": apply_changes(first["pick_plates"], delta.pick_plates, None),
            "pick_wells": apply_changes(first["pick_wells"], delta.pick_wells, STORE_KEYS["pick_wells"]),
        }
        for name, df in final.items():
            state.write_changes(name, batch_id, df, initial[name].schema)
        state.write("priorities", batch_id, prio.select(*initial["priorities"].columns))
        state.write("results", batch_id, flow.result)
        state.write("ledger", batch_id, _ledger_rows(flow))
        state.commit(batch_id)
        state.maybe_compact(batch_id, initial, STORE_KEYS)

    query = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return state


def ingest_results(state: BatchState) -> DataFrame:
    """One row per handled file across all committed triggers."""
    return state.appended("results", RESULT_SCHEMA)


def final_stores(state: BatchState, tables: Tables) -> dict[str, DataFrame]:
    """Each store after every committed trigger of a report ingest stream."""
    stores = {name: state.current(name, None, tables.get(name), key) for name, key in STORE_KEYS.items()}
    last = state.committed()
    stores["priorities"] = state.latest("priorities", last[-1] + 1, tables.priorities) if last else tables.priorities
    return stores
