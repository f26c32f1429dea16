"""The message feed processed in one batch: creates validated and admitted, updates applied in delivery order,
and feedback for every delivery.

`MessageFlow` builds each step lazily from the table snapshots so that a query asks only for what it needs and
Spark plans just those steps.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.operators import messages as msg
from assayflow.operators import picklist, picks, updates
from assayflow.session import cut_lineage
from assayflow.sources.messages import parse_messages
from assayflow.sources.tables import Tables, write_snapshot


class MessageFlow:
    """All steps of the message flow over one set of table snapshots.

    With `with_creates` the updates may target samples stored by earlier creates of the same feed (creates and
    updates interleaved by seq); otherwise updates see only the stored samples.
    """

    def __init__(self, tables: Tables, with_creates: bool = False):
        self.t = tables
        self.with_creates = with_creates

    @cached_property
    def parsed(self) -> DataFrame:
        return cut_lineage(parse_messages(self.t.plate_messages))  # every step starts here, so bodies are parsed once

    @cached_property
    def creates(self) -> DataFrame:
        return msg.create_messages(self.parsed, self.t.centres)

    @cached_property
    def create_samples(self) -> DataFrame:
        return msg.flatten_plate_messages(self.creates)

    @cached_property
    def plate_errors(self) -> DataFrame:
        return msg.check_plate_messages(self.creates)

    @cached_property
    def sample_errors(self) -> DataFrame:
        return msg.check_message_samples(self.create_samples)

    @cached_property
    def duplicates(self) -> DataFrame:
        return msg.duplicates_in_message(self.create_samples, self.sample_errors)

    @cached_property
    def invalid_samples(self) -> DataFrame:
        return msg.invalid_sample_indexes(self.create_samples, self.sample_errors, self.duplicates)

    @cached_property
    def admission(self) -> DataFrame:
        bad_plate = self.plate_errors.filter(F.col("unknown_lab") | F.col("empty_barcode")).select("seq")
        with_errors = (
            bad_plate.unionByName(self.sample_errors.select("seq")).unionByName(self.duplicates.select("seq")).distinct()
        )
        cands = self.creates.join(with_errors, "seq", "left_anti")
        cand_samples = self.create_samples.join(cands.select("seq"), "seq", "left_semi")
        return msg.admit_plate_messages(cands, cand_samples, self.t.source_plates, self.t.stored_samples)

    @cached_property
    def admitted_messages(self) -> DataFrame:
        """Accepted creates, with and without samples."""
        return self.creates.join(self.admission.filter("accepted").select("seq"), "seq", "left_semi")

    @cached_property
    def admitted_samples(self) -> DataFrame:
        """Samples of accepted creates, stamped with the message time as creation and change time."""
        acc = self.admission.filter("accepted").select("seq")
        return self.create_samples.join(acc, "seq", "left_semi").withColumn("created_at", F.col("message_time")).withColumn(
            "updated_at", F.col("message_time")
        )

    @cached_property
    def all_creates(self) -> DataFrame:
        unparsed = self.parsed.filter((F.col("kind") == "unparsed") & (F.col("subject") == rules.CREATE_SUBJECT)).select(
            "seq", "kind", "message_uuid"
        )
        parsed = self.creates.select("seq", F.lit("create").alias("kind"), "message_uuid", "centre_name", "feedback_prefix")
        return parsed.unionByName(unparsed, allowMissingColumns=True)

    @cached_property
    def create_feedback(self) -> DataFrame:
        replies = msg.create_feedback(
            self.all_creates,
            self.plate_errors,
            self.sample_errors,
            self.duplicates,
            self.admission,
            self.invalid_samples,
            self.create_samples,
        )
        return cut_lineage(replies)

    @cached_property
    def updates(self) -> DataFrame:
        return updates.update_messages(self.parsed)

    @cached_property
    def update_errors(self) -> DataFrame:
        return updates.check_update_messages(self.updates)

    @cached_property
    def picked_plates(self) -> DataFrame:
        p = picks.picked_samples(self.t.lims_samples, self.t.pick_events, self.t.warehouse_samples)
        return p.select("plate_barcode").distinct()

    @cached_property
    def targets(self) -> DataFrame:
        stored = updates.stored_targets(self.t.stored_samples)
        if not self.with_creates:
            return stored
        created = self.admitted_samples.select(
            "sample_uuid",
            msg.message_sample_id().alias("sample_id"),
            F.col("message_time").alias("base_updated_at"),
            "plate_barcode",
            F.col("seq").alias("available_after_seq"),
        ).filter(F.col("sample_uuid").isNotNull())
        created = created.join(stored.select("sample_uuid"), "sample_uuid", "left_anti")
        first_created = created.groupBy("sample_uuid").agg(
            F.min_by(F.struct("sample_id", "base_updated_at", "plate_barcode", "available_after_seq"), F.col("available_after_seq")).alias("c")
        ).select("sample_uuid", "c.*")
        return stored.unionByName(first_created)

    @cached_property
    def plate_states(self) -> DataFrame:
        created = self.admitted_samples.select("plate_barcode") if self.with_creates else None
        return updates.plate_states(self.picked_plates, self.t.pick_plates, created)

    @cached_property
    def update_decisions(self) -> DataFrame:
        valid = self.updates.join(self.update_errors.select("seq"), "seq", "left_anti")
        return cut_lineage(updates.apply_updates(valid, self.targets, self.plate_states))

    @cached_property
    def all_updates(self) -> DataFrame:
        return self.parsed.filter(F.col("subject") == rules.UPDATE_SUBJECT).select("seq", "kind", "message_uuid")

    @cached_property
    def update_feedback(self) -> DataFrame:
        return updates.update_feedback(self.all_updates, self.update_errors, self.update_decisions)

    @cached_property
    def feedback(self) -> DataFrame:
        """Every create, update or unparsed delivery: seq, kind, error_free, errors."""
        c = self.create_feedback.select("seq", F.lit("create").alias("kind"), "error_free", "errors")
        u = self.update_feedback.select("seq", F.lit("update").alias("kind"), "error_free", "errors")
        return cut_lineage(c.unionByName(u))

    @cached_property
    def dead_letters(self) -> DataFrame:
        """Deliveries that were not accepted, as they came."""
        accepted = self.feedback.filter("error_free").select("seq")
        return self.t.plate_messages.join(accepted, "seq", "left_anti")

    # Next table states ----------------------------------------------------------------------------------
    @cached_property
    def plates(self) -> tuple[DataFrame, DataFrame]:
        """UUIDs of the accepted creates' plates, and the plates registered for them."""
        return msg.admitted_plates(self.admitted_messages, self.t.source_plates)

    @cached_property
    def new_samples(self) -> DataFrame:
        return cut_lineage(msg.store_rows(self.admitted_samples, self.plates[0], self.t.stored_samples.columns))

    @cached_property
    def next_samples(self) -> DataFrame:
        """The stored and the created samples, with the flags that accepted updates set."""
        flags = updates.updated_flags(self.update_decisions)
        return cut_lineage(updates.apply_flags(self.t.stored_samples.unionByName(self.new_samples), flags))

    @cached_property
    def next_source_plates(self) -> DataFrame:
        return self.t.source_plates.unionByName(self.plates[1])

    @cached_property
    def pick_list(self) -> tuple[DataFrame, DataFrame]:
        """Next pick wells and pick plates: positives of accepted creates, then the samples whose wells updates refresh."""
        registered = picklist.register_pick_plates(self.t.pick_plates, self.new_samples, self.t.centres)
        wells, _, plates = picklist.upsert_pick_wells(self.t.pick_wells, registered, self.new_samples)
        changed = self.update_decisions.filter("accepted and well_update").select("sample_id").distinct()
        refreshed = self.next_samples.join(changed, "sample_id", "left_semi")
        wells, _, plates = picklist.upsert_pick_wells(wells, plates, refreshed, positives_only=False)
        return wells, plates.drop("outcome")

    def write(self, out: str) -> dict[str, str]:
        """Write the next state of every store, the import records, the feedback and the dead letters under `out`; returns name -> path."""
        wells, plates = self.pick_list
        outputs = {
            "stored_samples": self.next_samples,
            "source_plates": self.next_source_plates,
            "pick_plates": plates,
            "pick_wells": wells,
            "imports": msg.message_import_log(self.creates, self.admission, self.create_feedback, None),
            "feedback": self.feedback,
            "dead_letters": self.dead_letters,
        }
        for name, df in outputs.items():
            write_snapshot(df, os.path.join(out, name))
        return {name: os.path.join(out, name) for name in outputs}

    def after(self, written: dict[str, str], messages: DataFrame) -> MessageFlow:
        """The flow of further `messages` over the stores that `write` left."""
        stores = ("stored_samples", "source_plates", "pick_plates", "pick_wells")
        read = {name: self.t.spark.read.parquet(written[name]) for name in stores}
        return MessageFlow(self.t.replace(plate_messages=messages, **read), self.with_creates)
