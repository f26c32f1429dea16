"""Bringing legacy samples into the current stores: which UUIDs they have already, and what keeps them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions import classifier, rules
from assayflow.functions.columns import utc
from assayflow.functions.ids import uuid_from

SAMPLE_KEY = ["root_sample_id", "rna_id", "result", "lab_id"]


def _found(pairs: DataFrame, owner: str, others: DataFrame) -> DataFrame:
    """Per owner in `pairs` (owner, uuid): `kept`, its only UUID, and `clash`, whether it has several or shares its one.

    `others` has the same columns and tells who else holds a UUID.
    """
    pairs = pairs.filter("uuid is not null")
    holders = pairs.union(others.filter("uuid is not null")).groupBy("uuid").agg(F.min(owner).alias("__first"), F.max(owner).alias("__last"))
    own = pairs.groupBy(owner).agg(F.min("uuid").alias("uuid"), F.max("uuid").alias("__other"))
    several = F.col("uuid") != F.col("__other")
    return own.join(holders, "uuid").select(
        owner, F.when(~several, F.col("uuid")).alias("kept"), (several | (F.col("__first") != F.col("__last"))).alias("clash")
    )


def judge_legacy(legacy: DataFrame, legacy_warehouse: DataFrame, stored: DataFrame, source_plates: DataFrame) -> DataFrame:
    """Per legacy sample: sample_id, plate_barcode, kept_sample_uuid, kept_plate_uuid and blocked_by.

    UUIDs are looked for on the sample and on its warehouse rows; a plate has those of all its samples. `blocked_by` is 'plate'
    when the plate is registered or its UUID unclear, 'uuid' when the sample's own is unclear, 'key' when a stored sample or a
    legacy one with a smaller id has the same root id, RNA id, result and laboratory (null equals null), else null.
    """
    ids = legacy.select("sample_id", "plate_barcode")
    columns = ["sample_id", "plate_barcode", "sample_uuid", "plate_uuid"]
    told = legacy.select(columns).union(legacy_warehouse.select("sample_id", "sample_uuid", "plate_uuid").join(ids, "sample_id").select(columns))
    sample = ["sample_id", F.col("sample_uuid").alias("uuid")]
    samples = _found(told.select(*sample), "sample_id", stored.select(*sample))
    registered = source_plates.select(F.col("barcode").alias("plate_barcode"), F.col("plate_uuid").alias("uuid"))
    plates = _found(told.select("plate_barcode", F.col("plate_uuid").alias("uuid")), "plate_barcode", registered)

    key = F.struct(*SAMPLE_KEY).alias("key")  # within a struct, null equals null
    firsts = legacy.groupBy(key).agg(F.min("sample_id").alias("first_id"))
    taken = stored.select(key, F.lit(True).alias("taken")).distinct()
    known = registered.select("plate_barcode", F.lit(True).alias("registered")).distinct()
    judged = (
        legacy.select("sample_id", "plate_barcode", key)
        .join(samples.withColumnsRenamed({"kept": "kept_sample_uuid", "clash": "sample_clash"}), "sample_id", "left")
        .join(plates.withColumnsRenamed({"kept": "kept_plate_uuid", "clash": "plate_clash"}), "plate_barcode", "left")
        .join(known, "plate_barcode", "left")
        .join(firsts, "key", "left")
        .join(taken, "key", "left")
    )
    blocked = (
        F.when(F.col("registered") | F.col("plate_clash"), "plate")
        .when(F.col("sample_clash"), "uuid")
        .when(F.col("taken") | (F.col("first_id") < F.col("sample_id")), "key")
    )
    return judged.select("sample_id", "plate_barcode", "kept_sample_uuid", "kept_plate_uuid", blocked.alias("blocked_by"))


def migrated_samples(legacy: DataFrame, judged: DataFrame, run_time: str | Column) -> DataFrame:
    """The legacy samples that nothing blocks, with UUIDs kept or issued and classified under the current rule."""
    free = judged.filter("blocked_by is null").select("sample_id", "kept_sample_uuid", "kept_plate_uuid")
    return legacy.join(free, "sample_id").withColumns(
        {
            "sample_uuid": F.coalesce("kept_sample_uuid", uuid_from(F.col("sample_id"), salt="sample-uuid")),
            "plate_uuid": F.coalesce("kept_plate_uuid", uuid_from(F.col("plate_barcode"), salt="plate")),
            "filtered_positive": classifier.sample_filtered_positive(rules.CURRENT_RULE_VERSION),
            "filtered_positive_version": F.lit(rules.CURRENT_RULE_VERSION),
            "filtered_positive_timestamp": utc(run_time),
        }
    ).select(*legacy.columns)


def migrated_plates(migrated: DataFrame, run_time: str | Column) -> DataFrame:
    """Source plates of migrated samples, each under the laboratory of its first sample."""
    first = F.min_by("lab_id", F.struct("created_at", "sample_id"))
    plates = migrated.groupBy(F.col("plate_barcode").alias("barcode")).agg(F.min("plate_uuid").alias("plate_uuid"), first.alias("lab_id"))
    return plates.withColumns({"created_at": utc(run_time), "updated_at": utc(run_time)})
