"""The robots' pick list: well properties, plate registration and well writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.wells import well_index

SAMPLE_ORDER = ["created_at", "sample_id"]
WELL_COLUMNS = ["plate_barcode", "well_index", "state", "root_sample_id", "rna_id", "lab_id", "sample_uuid"]


def well_properties(samples: DataFrame) -> DataFrame:
    """Well number, pick state and the properties the pick list holds, per stored sample."""
    pickable = F.coalesce(F.col("filtered_positive"), F.lit(False)) | F.coalesce(F.col("must_sequence"), F.lit(False))
    return samples.select(
        "sample_id",
        "plate_barcode",
        well_index(F.col("coordinate")).alias("well_index"),
        F.when(pickable, F.lit(rules.PICKABLE)).otherwise(F.lit("")).alias("state"),
        "root_sample_id",
        "rna_id",
        F.coalesce(F.col("lab_id"), F.lit("")).alias("lab_id"),
        F.coalesce(F.col("sample_uuid"), F.lit("")).alias("sample_uuid"),
        "result",
        "created_at",
    )


def stored_plates(samples: DataFrame) -> DataFrame:
    """Distinct plates of the samples with the centre of each plate's first sample."""
    return samples.groupBy("plate_barcode").agg(
        F.min_by(F.col("source"), F.struct(*SAMPLE_ORDER)).alias("source")
    )


def register_pick_plates(pick_plates: DataFrame, samples: DataFrame, centres: DataFrame) -> DataFrame:
    """Next pick-plate table: existing plates kept (or 'failed' when a stored plate has no state), unseen stored
    plates added as pending 96-well plates of their centre's labware class. Adds `outcome`."""
    plates = stored_plates(samples)
    labware = centres.select(F.col("name").alias("source"), "labware_class")
    existing = pick_plates.join(plates.select("plate_barcode", F.lit(True).alias("__stored")), "plate_barcode", "left")
    existing = existing.select(
        "plate_barcode",
        "labware_class",
        "size",
        "state",
        F.when(F.col("__stored").isNotNull() & F.col("state").isNull(), F.lit("failed")).otherwise(F.lit("kept")).alias("outcome"),
    )
    added = (
        plates.join(pick_plates.select("plate_barcode"), "plate_barcode", "left_anti")
        .join(labware, "source", "left")
        .select(
            "plate_barcode",
            "labware_class",
            F.lit(rules.PLATE_SIZE).cast("int").alias("size"),
            F.lit(rules.PENDING).alias("state"),
            F.lit("added").alias("outcome"),
        )
    )
    return existing.unionByName(added)


def pick_well_writes(registered: DataFrame, samples: DataFrame, positives_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """The wells to write for candidate samples on pending plates, and the plates that fail whole (a candidate
    well off the plate). When several samples target one well, the last by (created_at, sample_id) wins."""
    props = well_properties(samples)
    if positives_only:
        props = props.filter(F.col("result") == "Positive")
    pending = registered.filter(F.col("state") == rules.PENDING).select("plate_barcode")
    cands = props.join(pending, "plate_barcode", "left_semi")
    failed = (
        cands.groupBy("plate_barcode")
        .agg(F.count_if(F.col("well_index").isNull()).alias("__off"))
        .filter(F.col("__off") > 0)
        .select("plate_barcode")
    )
    ok = cands.join(failed, "plate_barcode", "left_anti")
    writes = ok.groupBy("plate_barcode", "well_index").agg(
        F.max_by(F.struct(*[c for c in WELL_COLUMNS if c not in ("plate_barcode", "well_index")]), F.struct(*SAMPLE_ORDER)).alias("__w")
    ).select("plate_barcode", "well_index", *[F.col(f"__w.{c}").alias(c) for c in WELL_COLUMNS[2:]])
    return writes, failed


def upsert_pick_wells(
    pick_wells: DataFrame, registered: DataFrame, samples: DataFrame, positives_only: bool = True
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write candidate wells of pending plates; a plate with an off-plate well fails whole.

    Returns (next pick wells, failed plates, next pick plates without failed additions).
    """
    writes, failed = pick_well_writes(registered, samples, positives_only)
    current = pick_wells.select(*WELL_COLUMNS).dropDuplicates(["plate_barcode", "well_index"])
    untouched = current.join(writes.select("plate_barcode", "well_index"), ["plate_barcode", "well_index"], "left_anti")
    next_wells = untouched.unionByName(writes)
    next_plates = registered.join(
        failed.select("plate_barcode", F.lit(True).alias("__failed")), "plate_barcode", "left"
    ).filter(~(F.coalesce(F.col("__failed"), F.lit(False)) & (F.col("outcome") == "added"))).drop("__failed")
    return next_wells, failed, next_plates


def failed_plates(off_plate: DataFrame, no_state: DataFrame, samples: DataFrame) -> DataFrame:
    """Plates whose pick-list write failed whole, one row per plate and reason, with the samples and positives of
    the plate that the write would have covered. A plate fails for an off-plate well (a candidate well whose
    coordinate has no well number) or because the pick list knows the plate but holds no state for it."""
    reasons = off_plate.select("plate_barcode", F.lit("off-plate well").alias("reason")).unionByName(
        no_state.select("plate_barcode", F.lit("plate without state").alias("reason"))
    )
    counts = (
        samples.join(reasons.select("plate_barcode").distinct(), "plate_barcode", "left_semi")
        .groupBy("plate_barcode")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("result") == "Positive").alias("positives"),
            F.count_if((F.col("result") == "Positive") & well_index(F.col("coordinate")).isNull()).alias("off_plate_positives"),
        )
    )
    return reasons.join(counts, "plate_barcode", "left").select(
        "plate_barcode",
        "reason",
        F.coalesce(F.col("samples"), F.lit(0)).alias("samples"),
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.col("off_plate_positives"), F.lit(0)).alias("off_plate_positives"),
    )


def pick_list_drift(samples: DataFrame, pick_plates: DataFrame, pick_wells: DataFrame) -> DataFrame:
    """Wells that differ between the pick list and what stored positives imply: missing, orphan or stale."""
    props = (
        well_properties(samples)
        .filter(F.col("result") == "Positive")
        .join(pick_plates.select("plate_barcode"), "plate_barcode", "left_semi")
        .filter(F.col("well_index").isNotNull())
    )
    value_cols = WELL_COLUMNS[2:]
    expected = props.groupBy("plate_barcode", "well_index").agg(
        F.max_by(F.struct(*value_cols), F.struct(*SAMPLE_ORDER)).alias("e")
    )
    actual = pick_wells.select(*WELL_COLUMNS).dropDuplicates(["plate_barcode", "well_index"]).select(
        "plate_barcode", "well_index", F.struct(*value_cols).alias("a")
    )
    j = expected.join(actual, ["plate_barcode", "well_index"], "full_outer")
    status = (
        F.when(F.col("a").isNull(), F.lit("missing"))
        .when(F.col("e").isNull(), F.lit("orphan"))
        .when(~F.col("e").eqNullSafe(F.col("a")), F.lit("stale"))
    )
    return j.select("plate_barcode", "well_index", status.alias("status")).filter(F.col("status").isNotNull())
