"""Message-feed queries: reading, create validation and admission, updates, feedback and feed audits.

Each function takes a Spark session and the folder holding the table snapshots.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.ordinals import running_max_before
from assayflow.operators.messages import message_import_log as build_import_log
from assayflow.operators.priority_history import flag_periods
from assayflow.plans.message_flow import MessageFlow
from assayflow.session import checkpoint_dir
from assayflow.sources import messages as msg_source
from assayflow.sources.tables import Tables, append_table

RUN_TIME = "2021-03-01 00:00:00"


def _out(spark: SparkSession) -> str:
    return os.path.join(checkpoint_dir(spark), "messages", uuid.uuid4().hex)


def _flow(spark: SparkSession, folder: str, with_creates: bool = False) -> MessageFlow:
    return MessageFlow(Tables(spark, folder), with_creates=with_creates)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery typed as create, update, other or unparsed, with id, time and sample count."""
    return msg_source.read_messages(Tables(spark, folder).plate_messages)


def flatten_plate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One store-shaped sample row per element of each create message."""
    return _flow(spark, folder).create_samples.select(
        "seq", "sample_index", "sample_uuid", "root_sample_id", "rna_id", "consortium_id", "result", "coordinate",
        "filtered_positive", "must_sequence", "preferentially_sequence", "date_tested", "lab_id", "plate_barcode",
        "message_uuid", "source",
    )


def check_plate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown lab and empty barcode per create message."""
    return _flow(spark, folder).plate_errors


def check_message_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every failing sample field of every create message."""
    return _flow(spark, folder).sample_errors


def duplicates_in_message(spark: SparkSession, folder: str) -> DataFrame:
    """Values repeated inside one create message."""
    return _flow(spark, folder).duplicates


def admit_plate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-message admission of error-free creates in delivery order."""
    return _flow(spark, folder).admission


def create_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback reply per create message."""
    return _flow(spark, folder).create_feedback


def message_import_log(spark: SparkSession, folder: str) -> DataFrame:
    """Import record per create message that names a plate."""
    f = _flow(spark, folder)
    return build_import_log(f.creates, f.admission, f.create_feedback, RUN_TIME)


def check_update_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and repeated field lists of update messages."""
    return _flow(spark, folder).update_errors


def check_update_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Each update's target in the store, and whether it changed after the message was created."""
    f = _flow(spark, folder)
    j = f.updates.join(f.targets, "sample_uuid", "left")
    code = (
        F.when(F.col("sample_id").isNull(), F.lit(rules.UPDATE_UNKNOWN_SAMPLE))
        .when(F.col("base_updated_at") > F.col("message_time"), F.lit(rules.UPDATE_OUT_OF_DATE))
        .cast("int")
    )
    return j.select("seq", "sample_id", code.alias("code"))


def check_plate_not_picked(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose target's plate was picked or is no longer pending (162), and whether wells get refreshed."""
    f = _flow(spark, folder)
    j = f.updates.join(f.targets, "sample_uuid").join(f.plate_states, "plate_barcode", "left")
    return j.select(
        "seq",
        "plate_barcode",
        F.when(F.coalesce(F.col("refused"), F.lit(False)), F.lit(rules.UPDATE_PLATE_PICKED)).cast("int").alias("code"),
        F.coalesce(F.col("well_update"), F.lit(False)).alias("well_update"),
    )


def apply_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered decision for each valid update message: accepted, or refused with 160, 161 or 162."""
    return _flow(spark, folder).update_decisions.select("seq", "sample_id", "accepted", "code")


def update_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback reply per update delivery."""
    return _flow(spark, folder).update_feedback


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feed in one batch, creates and updates interleaved by seq: feedback per delivery.

    The next state of every store, the import records and the dead letters are written beside the job's intermediate tables first.
    """
    return spark.read.parquet(_flow(spark, folder, with_creates=True).write(_out(spark))["feedback"])


def route_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or dead-letter route for every delivery; the dead letters are written to a table of their own."""
    f = _flow(spark, folder, with_creates=True)
    dead = append_table(f.dead_letters, _out(spark)).select("seq", F.lit("dead_letter").alias("__route"))
    route = F.coalesce("__route", F.lit("accepted")).alias("route")
    return f.t.plate_messages.select("seq").join(dead, "seq", "left").select("seq", route)


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Each create and update that the feed left as a dead letter, sent once more after the feed, with its errors then and now.

    Messages that only came too early recover, and change the stores; the others stay dead letters. Both passes write their stores.
    """
    first = _flow(spark, folder, with_creates=True)
    written = first.write(_out(spark))
    dead = spark.read.parquet(written["dead_letters"]).filter(F.col("subject").isin(rules.CREATE_SUBJECT, rules.UPDATE_SUBJECT))
    again = spark.read.parquet(first.after(written, dead).write(_out(spark))["feedback"])
    errors = spark.read.parquet(written["feedback"]).select("seq", F.col("errors").alias("first_errors"))
    return again.join(errors, "seq").select("seq", "kind", "first_errors", "errors", F.col("error_free").alias("recovered"))


def priority_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each sample with an accepted update was flagged for sequencing, over the whole feed."""
    f = _flow(spark, folder, with_creates=True)
    return flag_periods(f.update_decisions, f.t.stored_samples.unionByName(f.new_samples))


def feedback_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Message errors per kind, centre and code: entries and distinct messages."""
    f = _flow(spark, folder, with_creates=True)
    centres = f.creates.select("seq", "centre_name")
    e = f.feedback.join(centres, "seq", "left").select(
        "seq", "kind", F.when(F.col("kind") == "create", F.col("centre_name")).alias("centre_name"), F.explode("errors").alias("code")
    )
    return e.groupBy("kind", "centre_name", "code").agg(
        F.count("*").alias("errors"), F.countDistinct("seq").alias("messages")
    )


def reconcile_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each sent create from the feedback found in the feed, and whether the whole run is confirmed."""
    t = Tables(spark, folder)
    parsed = msg_source.parse_messages(t.plate_messages)
    sent = parsed.filter(F.col("kind") == "create").select("seq", "message_uuid")
    fb = (
        t.plate_messages.filter(F.col("subject") == rules.CREATE_FEEDBACK_SUBJECT)
        .select(F.from_json("body", msg_source.FEEDBACK_SCHEMA).alias("f"), F.json_object_keys("body").alias("__k"))
        .filter(F.col("__k").isNotNull() & F.col("f.sourceMessageUuid").isNotNull())
        .groupBy(F.col("f.sourceMessageUuid").alias("message_uuid"))
        .agg(
            F.max(F.when(F.col("f.operationWasErrorFree") == F.lit(False), 1).otherwise(0)).alias("__failed"),
            F.max(F.when(F.col("f.operationWasErrorFree") == F.lit(True), 1).otherwise(0)).alias("__ok"),
        )
    )
    j = sent.join(fb, "message_uuid", "left")
    status = (
        F.when(F.col("__failed") == 1, F.lit("failed")).when(F.col("__ok") == 1, F.lit("confirmed")).otherwise(F.lit("unanswered"))
    )
    j = j.withColumn("status", status)
    run_ok = j.agg(F.coalesce(F.bool_and(F.col("status") == "confirmed"), F.lit(True)).alias("run_ok"))
    one = F.lit(0).alias("__one")
    return (
        j.select("*", one)
        .join(F.broadcast(run_ok.select("run_ok", one)), "__one")
        .select("seq", "message_uuid", "status", "run_ok")
    )


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered after messages created later than them, with how far behind they arrived."""
    p = msg_source.read_messages(Tables(spark, folder).plate_messages).filter(F.col("kind").isin("create", "update"))
    p = p.withColumn("__all", F.lit(0))
    p = running_max_before(p, ["__all"], "seq", F.col("message_time"), "ahead_time")
    late = p.filter(F.col("message_time") < F.col("ahead_time"))
    return late.select(
        "seq",
        "kind",
        "message_time",
        F.floor((F.unix_micros("ahead_time") - F.unix_micros("message_time")) / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )


def redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once, their delivery span and whether the copies are identical."""
    t = Tables(spark, folder)
    p = msg_source.parse_messages(t.plate_messages).filter(F.col("kind").isin("create", "update"))
    return (
        p.groupBy("message_uuid")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.countDistinct(F.md5(F.concat_ws("\u0001", "subject", "body"))).alias("__variants"),
        )
        .filter(F.col("deliveries") >= 2)
        .select("message_uuid", "deliveries", "first_seq", "last_seq", (F.col("__variants") == 1).alias("identical"))
    )

