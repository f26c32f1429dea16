"""The plate-message feed as a stream: each trigger processes its deliveries in seq order against the stores left
by earlier triggers, and writes feedback, imports, dead letters and its store changes per batch id (see
`BatchState`), so restarts and replays write nothing twice."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.operators import messages as msg
from assayflow.operators import picklist, updates
from assayflow.plans.message_flow import MessageFlow
from assayflow.sources.messages import ENVELOPE_SCHEMA
from assayflow.sources.tables import Tables, stream_table
from assayflow.streaming.state import BatchState

CREATE_FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_message_uuid", T.StringType()),
        T.StructField("total_samples", T.IntegerType()),
        T.StructField("valid_samples", T.IntegerType()),
        T.StructField("error_free", T.BooleanType()),
        T.StructField("errors", T.ArrayType(T.IntegerType())),
        T.StructField("routing_key", T.StringType()),
    ]
)
UPDATE_FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_message_uuid", T.StringType()),
        T.StructField("error_free", T.BooleanType()),
        T.StructField("errors", T.ArrayType(T.IntegerType())),
    ]
)
# Keys of the stores whose rows a batch may replace; the other stores only gain rows.
STORE_KEYS = {"stored_samples": None, "source_plates": None, "pick_plates": None, "pick_wells": ["plate_barcode", "well_index"]}
UPDATE_KEYS = {"stored_samples": ["sample_id"], "pick_wells": ["plate_barcode", "well_index"]}


def message_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of message envelopes (seq, subject, body) landing as Parquet files in the table at `path`."""
    return stream_table(spark, path, ENVELOPE_SCHEMA, files_per_trigger)


def run_create_plates(
    spark: SparkSession, feed: DataFrame, tables: Tables, run_time: str, state_root: str, checkpoint: str, compact_every: int = 20
) -> BatchState:
    """Process create messages trigger by trigger: validate, admit, store samples and plates, update the pick list,
    and write feedback, import records and dead letters."""
    state = BatchState(spark, state_root, compact_every)
    initial = {name: tables.get(name) for name in STORE_KEYS}

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = {name: state.current(name, batch_id, initial[name], key) for name, key in STORE_KEYS.items()}
        creates_only = batch.filter(F.col("subject") == "create-plate-map")
        flow = MessageFlow(tables.replace(plate_messages=creates_only, **current))
        admitted = flow.admitted_samples
        uuids, new_plates = msg.admitted_plates(flow.admitted_messages, current["source_plates"])
        stored_cols = initial["stored_samples"].columns
        new_samples = store_rows(admitted, uuids, stored_cols)
        reg = picklist.register_pick_plates(current["pick_plates"], new_samples, tables.centres)
        wells, failed = picklist.pick_well_writes(reg, new_samples, positives_only=True)
        added_plates = reg.filter(F.col("outcome") == "added").join(failed, "plate_barcode", "left_anti")
        changes = {
            "stored_samples": new_samples,
            "source_plates": new_plates,
            "pick_plates": added_plates,
            "pick_wells": wells,
        }
        for name, df in changes.items():
            state.write_changes(name, batch_id, df, initial[name].schema)
        feedback = flow.create_feedback
        state.write("feedback", batch_id, feedback)
        state.write("imports", batch_id, msg.message_import_log(flow.creates, flow.admission, feedback, run_time))
        state.write("dead_letters", batch_id, batch.join(feedback.filter(~F.col("error_free")).select("seq"), "seq", "left_semi"))
        state.commit(batch_id)
        state.maybe_compact(batch_id, initial, STORE_KEYS)

    query = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return state


def store_rows(admitted: DataFrame, plate_uuids: DataFrame, columns: list[str]) -> DataFrame:
    return msg.store_rows(admitted, plate_uuids, columns)


def create_feedback(state: BatchState) -> DataFrame:
    return state.appended("feedback", CREATE_FEEDBACK_SCHEMA)


def run_update_samples(spark: SparkSession, feed: DataFrame, tables: Tables, state_root: str, checkpoint: str, compact_every: int = 20) -> BatchState:
    """Process update messages trigger by trigger, carrying each sample's flags and last-change time in the store."""
    state = BatchState(spark, state_root, compact_every)
    initial = {name: tables.get(name) for name in UPDATE_KEYS}

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = {name: state.current(name, batch_id, initial[name], key) for name, key in UPDATE_KEYS.items()}
        updates_only = batch.filter(F.col("subject") == "update-plate-map-sample")
        flow = MessageFlow(tables.replace(plate_messages=updates_only, **current))
        decisions = flow.update_decisions
        flags = updates.updated_flags(decisions)
        touched = current["stored_samples"].join(flags.select("sample_id").distinct(), "sample_id", "left_semi")
        state.write_changes("stored_samples", batch_id, updates.apply_flags(touched, flags), initial["stored_samples"].schema)
        written = state.changes("stored_samples", batch_id, initial["stored_samples"].schema)
        refreshed = written.join(
            decisions.filter(F.col("accepted") & F.col("well_update")).select("sample_id").distinct(), "sample_id", "left_semi"
        )
        reg = tables.pick_plates.withColumn("outcome", F.lit("kept"))
        wells, _ = picklist.pick_well_writes(reg, refreshed, positives_only=False)
        state.write_changes("pick_wells", batch_id, wells, initial["pick_wells"].schema)
        state.write("feedback", batch_id, flow.update_feedback)
        state.commit(batch_id)
        state.maybe_compact(batch_id, initial, UPDATE_KEYS)

    query = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return state


def update_feedback(state: BatchState) -> DataFrame:
    return state.appended("feedback", UPDATE_FEEDBACK_SCHEMA)


def final_stores(state: BatchState, tables: Tables, keys: dict[str, list[str] | None]) -> dict[str, DataFrame]:
    """Each store after every committed batch: `STORE_KEYS` for the create stream, `UPDATE_KEYS` for updates."""
    return {name: state.current(name, None, tables.get(name), key) for name, key in keys.items()}
