"""Update-sample messages: validation, ordered application and feedback.

An accepted update moves its sample's last-change time to the message time, and a later update is refused when
that time is after its own. Because accepted times can only grow, an update is accepted exactly when its time is at
least the greatest time among earlier updates of the same sample that pass the other checks; that is a running
maximum per sample, computed in blocks so a busy sample does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.ordinals import running_max_before


def update_messages(parsed: DataFrame) -> DataFrame:
    """Parsed updates: seq, message id and time, target sample UUID and the list of updated fields."""
    return parsed.filter(F.col("kind") == "update").select(
        "seq",
        "message_uuid",
        "message_time",
        F.col("update.sample.sampleUuid").alias("sample_uuid"),
        F.col("update.sample.updatedFields").alias("fields"),
    )


def check_update_messages(updates: DataFrame) -> DataFrame:
    """Empty field lists (120, field null) and each field name repeated within a message (121)."""
    empty = updates.filter(F.col("fields").isNull() | (F.size("fields") == 0)).select(
        "seq", F.lit(rules.UPDATE_NO_FIELDS).cast("int").alias("code"), F.lit(None).cast("string").alias("field")
    )
    named = updates.filter(F.size("fields") > 0).select("seq", F.explode("fields").alias("f")).select(
        "seq", F.col("f.name").alias("field")
    )
    repeated = (
        named.groupBy("seq", "field")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select("seq", F.lit(rules.UPDATE_REPEATED_FIELD).cast("int").alias("code"), "field")
    )
    return empty.unionByName(repeated)


def stored_targets(samples: DataFrame) -> DataFrame:
    """Update targets from the store: one row per sample UUID (the smallest sample id if a UUID repeats)."""
    return (
        samples.filter(F.col("sample_uuid").isNotNull())
        .groupBy("sample_uuid")
        .agg(F.min_by(F.struct("sample_id", "updated_at", "plate_barcode"), F.col("sample_id")).alias("t"))
        .select(
            "sample_uuid",
            F.col("t.sample_id").alias("sample_id"),
            F.col("t.updated_at").alias("base_updated_at"),
            F.col("t.plate_barcode").alias("plate_barcode"),
            F.lit(None).cast("long").alias("available_after_seq"),
        )
    )


def plate_states(picked_plates: DataFrame, pick_plates: DataFrame, created_plates: DataFrame | None = None) -> DataFrame:
    """Per plate: whether updates are refused (picked, or on the pick list in a state other than pending) and
    whether its wells are refreshed (pending on the pick list). Plates registered by creates count as pending."""
    listed = pick_plates.select("plate_barcode", "state").dropDuplicates(["plate_barcode"])
    if created_plates is not None:
        added = created_plates.select("plate_barcode").distinct().join(listed, "plate_barcode", "left_anti").withColumn(
            "state", F.lit(rules.PENDING)
        )
        listed = listed.unionByName(added)
    picked = picked_plates.select("plate_barcode").distinct().withColumn("__picked", F.lit(True))
    j = listed.withColumn("__listed", F.lit(True)).join(picked, "plate_barcode", "full_outer")
    on_list = F.coalesce(F.col("__listed"), F.lit(False))
    refused = F.coalesce(F.col("__picked"), F.lit(False)) | (on_list & ~F.coalesce(F.col("state") == rules.PENDING, F.lit(False)))
    return j.select(
        "plate_barcode",
        refused.alias("refused"),
        (on_list & F.coalesce(F.col("state") == rules.PENDING, F.lit(False))).alias("well_update"),
    )


def apply_updates(updates: DataFrame, targets: DataFrame, plates: DataFrame) -> DataFrame:
    """Decide each valid update in delivery order: 160 (no target yet), 161 (target changed after the message),
    162 (plate picked or not pending), else accepted.

    `targets`: sample_uuid, sample_id, base_updated_at, plate_barcode, available_after_seq (null for stored samples,
    else the seq of the create that stored it). Returns seq, sample_uuid, sample_id, accepted, code, message_time,
    fields, plate_barcode, well_update.
    """
    j = updates.join(targets, "sample_uuid", "left").join(plates, "plate_barcode", "left")
    has_target = F.col("sample_id").isNotNull() & (
        F.col("available_after_seq").isNull() | (F.col("available_after_seq") < F.col("seq"))
    )
    refused = F.coalesce(F.col("refused"), F.lit(False))
    t = F.col("message_time")
    eligible = has_target & ~refused & F.coalesce(t >= F.col("base_updated_at"), F.col("base_updated_at").isNull())
    j = j.withColumn("__has", has_target).withColumn("__elig", eligible)
    j = running_max_before(j, ["sample_uuid"], "seq", F.when(F.col("__elig"), t), "__prior_max")
    current = F.greatest(F.col("base_updated_at"), F.col("__prior_max"))
    stale = F.coalesce(current > t, F.lit(False))
    code = (
        F.when(~F.col("__has"), F.lit(rules.UPDATE_UNKNOWN_SAMPLE))
        .when(stale, F.lit(rules.UPDATE_OUT_OF_DATE))
        .when(refused, F.lit(rules.UPDATE_PLATE_PICKED))
        .cast("int")
    )
    return j.select(
        "seq",
        "sample_uuid",
        F.when(F.col("__has"), F.col("sample_id")).alias("sample_id"),
        code.isNull().alias("accepted"),
        code.alias("code"),
        "message_time",
        "fields",
        F.when(F.col("__has"), F.col("plate_barcode")).alias("plate_barcode"),
        F.coalesce(F.col("well_update"), F.lit(False)).alias("well_update"),
    )


def updated_flags(decisions: DataFrame) -> DataFrame:
    """Per updated sample: new flag values (the last accepted update naming each field) and the new updated_at."""
    acc = decisions.filter("accepted")
    touched = acc.groupBy("sample_id").agg(F.max("message_time").alias("updated_at"))
    fields = acc.select("sample_id", "seq", F.explode("fields").alias("f")).filter(
        F.col("f.name").isin(list(rules.UPDATABLE_FIELDS))
    )
    last = fields.groupBy("sample_id").agg(
        *[
            F.max_by(F.col("f.value"), F.when(F.col("f.name") == name, F.col("seq"))).alias(col)
            for name, col in rules.UPDATABLE_FIELDS.items()
        ],
        *[
            F.max(F.when(F.col("f.name") == name, F.lit(True))).alias(f"__set_{col}")
            for name, col in rules.UPDATABLE_FIELDS.items()
        ],
    )
    return touched.join(last, "sample_id", "left")


def apply_flags(samples: DataFrame, flags: DataFrame) -> DataFrame:
    """The sample store with updated flags and last-change times."""
    f = flags.select(
        "sample_id",
        F.col("updated_at").alias("__upd"),
        *[F.col(c).alias(f"__new_{c}") for c in rules.UPDATABLE_FIELDS.values()],
        *[F.col(f"__set_{c}") for c in rules.UPDATABLE_FIELDS.values()],
    )
    j = samples.join(f, "sample_id", "left")
    for c in rules.UPDATABLE_FIELDS.values():
        j = j.withColumn(c, F.when(F.coalesce(F.col(f"__set_{c}"), F.lit(False)), F.col(f"__new_{c}")).otherwise(F.col(c)))
    j = j.withColumn("updated_at", F.coalesce(F.col("__upd"), F.col("updated_at")))
    return j.select(*samples.columns)


def update_feedback(all_updates: DataFrame, message_errors: DataFrame, decisions: DataFrame) -> DataFrame:
    """Feedback per update delivery: the codes of its first failing stage, sorted; error-free when none.

    `all_updates`: seq, kind ('update' or 'unparsed'), message_uuid.
    """
    stage2 = message_errors.groupBy("seq").agg(F.collect_list("code").alias("c2"))
    stage3 = decisions.filter(F.col("code").isNotNull()).select("seq", F.array(F.col("code")).alias("c3"))
    j = all_updates.join(stage2, "seq", "left").join(stage3, "seq", "left")
    empty = F.array().cast("array<int>")
    errors = (
        F.when(F.col("kind") == "unparsed", F.array(F.lit(rules.UPDATE_UNPARSED)))
        .when(F.col("c2").isNotNull(), F.col("c2"))
        .otherwise(F.coalesce(F.col("c3"), empty))
    )
    errors = F.array_sort(errors).cast("array<int>")
    return j.select(
        "seq",
        F.col("message_uuid").alias("source_message_uuid"),
        (F.size(errors) == 0).alias("error_free"),
        errors.alias("errors"),
    )
