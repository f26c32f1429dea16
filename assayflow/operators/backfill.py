"""Backfills and repairs: reclassification, UUID back-population, warehouse replays and priority propagation.

Each function takes current table states and returns the rows it reports plus the next states of the tables it
changes. Nothing is updated in place; callers write the returned states as new snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions import classifier, rules
from assayflow.functions.columns import utc
from assayflow.functions.ids import uuid_from
from assayflow.operators import picklist, warehouse
from assayflow.operators.changes import apply_changes

SAMPLE_ORDER = ["created_at", "sample_id"]
CLASSIFIER_COLUMNS = ["filtered_positive", "filtered_positive_version", "filtered_positive_timestamp"]


class BackfillBlocked(RuntimeError):
    """A backfill refused to run because a precondition failed."""


def replace_columns(base: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """`base` with `columns` taken from `changes` for rows whose `key` appears there."""
    ch = changes.dropDuplicates([key]).select(key, *[F.col(c).alias(f"__new_{c}") for c in columns], F.lit(True).alias("__hit"))
    j = base.join(ch, key, "left")
    for c in columns:
        j = j.withColumn(c, F.when(F.col("__hit").isNotNull(), F.col(f"__new_{c}")).otherwise(F.col(c)))
    return j.select(*base.columns)


def classify_in_scope(scope: DataFrame, version: str, run_time: str) -> DataFrame:
    """sample_id and the three classifier columns under one rule version."""
    return scope.select(
        "sample_id",
        classifier.sample_filtered_positive(version).alias("filtered_positive"),
        F.lit(version).alias("filtered_positive_version"),
        utc(run_time).alias("filtered_positive_timestamp"),
    )


def classify_by_version(scope_with_version: DataFrame, run_time: str) -> DataFrame:
    """sample_id and classifier columns, each sample under its own `version` column."""
    flag = classifier.filtered_positive_by_version(
        F.col("version"), F.col("result"), F.col("root_sample_id"), F.col("ch1_cq"), F.col("ch2_cq"), F.col("ch3_cq")
    )
    return scope_with_version.select(
        "sample_id",
        flag.alias("filtered_positive"),
        F.col("version").alias("filtered_positive_version"),
        utc(run_time).alias("filtered_positive_timestamp"),
    )


@dataclass
class StoreChanges:
    """Next states of the stores touched by a job (None when the job leaves a store alone)."""

    samples: DataFrame | None = None
    warehouse: DataFrame | None = None
    source_plates: DataFrame | None = None
    pick_plates: DataFrame | None = None
    pick_wells: DataFrame | None = None
    priorities: DataFrame | None = None


def apply_classification(
    samples: DataFrame, warehouse_rows: DataFrame, classified: DataFrame, run_time: str
) -> StoreChanges:
    """Write classifier columns to the store (updated_at unchanged) and to warehouse rows of the same sample id
    (updated_at moved to the run time, current flag untouched)."""
    next_samples = replace_columns(samples, classified, "sample_id", CLASSIFIER_COLUMNS)
    wh_changes = classified.withColumn("updated_at", utc(run_time))
    next_wh = replace_columns(warehouse_rows, wh_changes, "sample_id", CLASSIFIER_COLUMNS + ["updated_at"])
    return StoreChanges(samples=next_samples, warehouse=next_wh)


def export_to_pick_list(
    pick_plates: DataFrame, pick_wells: DataFrame, samples: DataFrame, centres: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Next (pick plates, pick wells) after registering the samples' plates and writing their positives' wells."""
    registered = picklist.register_pick_plates(pick_plates, samples, centres)
    wells, _, plates = picklist.upsert_pick_wells(pick_wells, registered, samples)
    return plates.drop("outcome"), wells


def relink(warehouse_rows: DataFrame, links: DataFrame) -> DataFrame:
    """Next warehouse after pointing rows at stored samples; `links` has sample_id, outcome and warehouse_id.

    A row that already points at one of its samples keeps it; of several new ones the smallest id is taken.
    """
    settled = links.filter("outcome = 'unchanged'").select("warehouse_id")
    new = links.filter("outcome = 'relinked'").join(settled, "warehouse_id", "left_anti")
    chosen = new.groupBy(F.col("warehouse_id").alias("id")).agg(F.min("sample_id").alias("sample_id"))
    return replace_columns(warehouse_rows, chosen, "id", ["sample_id"])


def refresh_wells(pick_wells: DataFrame, pick_plates: DataFrame, changed_samples: DataFrame) -> DataFrame:
    """Rewrite the pick-list wells of changed samples on pending plates with their new state and properties."""
    reg = pick_plates.withColumn("outcome", F.lit("kept"))
    wells, _, _ = picklist.upsert_pick_wells(pick_wells, reg, changed_samples, positives_only=False)
    return wells


def backfill_warehouse(warehouse_rows: DataFrame, scope: DataFrame, run_time: str) -> tuple[DataFrame, DataFrame]:
    """Replay samples into the warehouse with their own audit times: flagged batch, then the keyed merge."""
    batch = warehouse.flag_current(warehouse.to_warehouse_rows(scope, run_time, copy_dates=True))
    return warehouse.upsert_warehouse(warehouse_rows, batch, run_time)


def fill_sample_uuids(scope: DataFrame) -> DataFrame:
    """Adds uuid_filled and gives samples without a UUID one derived from their sample id."""
    return scope.withColumn("uuid_filled", F.col("sample_uuid").isNull()).withColumn(
        "sample_uuid", F.coalesce(F.col("sample_uuid"), uuid_from(F.col("sample_id"), salt="sample-uuid"))
    )


def attach_plates(scope: DataFrame, source_plates: DataFrame, run_time: str) -> tuple[DataFrame, DataFrame]:
    """Give each sample its registered plate's UUID, registering unknown plates under the lab of their first
    sample by (created_at, sample_id). Returns (samples with plate_uuid and new_plate, new source plates)."""
    known = source_plates.groupBy(F.col("barcode").alias("plate_barcode")).agg(
        F.min_by(F.col("plate_uuid"), F.col("created_at")).alias("__known_uuid")
    )
    firsts = scope.groupBy("plate_barcode").agg(F.min_by(F.col("lab_id"), F.struct(*SAMPLE_ORDER)).alias("__lab"))
    j = scope.join(known, "plate_barcode", "left").join(firsts, "plate_barcode", "left")
    is_new = F.col("__known_uuid").isNull()
    j = j.withColumn("new_plate", is_new).withColumn(
        "plate_uuid", F.when(is_new, uuid_from(F.col("plate_barcode"), salt="plate")).otherwise(F.col("__known_uuid"))
    )
    ts = utc(run_time)
    added = (
        j.filter("new_plate")
        .groupBy("plate_barcode")
        .agg(F.first("plate_uuid").alias("plate_uuid"), F.first("__lab").alias("lab_id"))
        .select(F.col("plate_barcode").alias("barcode"), "plate_uuid", "lab_id", ts.alias("created_at"), ts.alias("updated_at"))
    )
    return j.drop("__known_uuid", "__lab"), added


def uuid_backfill_candidates(samples: DataFrame, source_plates: DataFrame | None, warehouse_rows: DataFrame,
                             require_no_plate_uuid: bool) -> DataFrame:
    """Plates whose samples all lack UUIDs and each have exactly one warehouse row: plate_barcode.

    With `source_plates`, plates already registered are left out.
    """
    wh = warehouse_rows.filter(F.col("sample_id").isNotNull()).groupBy("sample_id").agg(F.count("*").alias("__w"))
    s = samples.join(wh, "sample_id", "left")
    no_uuid = F.col("sample_uuid").isNull() & (F.col("plate_uuid").isNull() if require_no_plate_uuid else F.lit(True))
    per_plate = s.groupBy("plate_barcode").agg(
        F.bool_and(no_uuid).alias("__all_missing"),
        F.bool_and(F.coalesce(F.col("__w") == 1, F.lit(False))).alias("__one_row_each"),
    )
    plates = per_plate.filter(F.col("__all_missing") & F.col("__one_row_each")).select("plate_barcode")
    if source_plates is not None:
        plates = plates.join(source_plates.select(F.col("barcode").alias("plate_barcode")), "plate_barcode", "left_anti")
    return plates


def priority_changes(
    priorities: DataFrame,
    samples: DataFrame,
    warehouse_rows: DataFrame,
    pick_plates: DataFrame,
    centres: DataFrame,
    run_time: str,
) -> tuple[DataFrame, StoreChanges, DataFrame]:
    """Push unprocessed priority flags to warehouse and pick list and mark the requests processed; changes only.

    Returns (priorities with updated processed flags, changed rows per store, failed plates with issue 33). The
    warehouse changes replace rows by `id`, pick-well writes replace by (plate_barcode, well_index), and pick-plate
    rows are additions. A request is processed when its sample exists and its plate's pick-list write did not fail;
    the sample store is unchanged. Several open requests for one sample count as one that asks for all they ask for.
    """
    req = priorities.filter(~F.col("processed")).groupBy("sample_id")
    joined = req.agg(F.max("must_sequence").alias("__must"), F.max("preferentially_sequence").alias("__pref")).join(
        samples, "sample_id"
    )
    joined = joined.withColumn("must_sequence", F.col("__must")).withColumn("preferentially_sequence", F.col("__pref")).drop("__must", "__pref")
    joined_samples = joined.select(*samples.columns)
    batch = warehouse.to_warehouse_rows(joined_samples, run_time, copy_dates=False).withColumn("is_current", F.lit(True))
    wh_changes, _ = warehouse.merge_changes(warehouse_rows, batch, run_time)
    reg = picklist.register_pick_plates(pick_plates, joined_samples, centres)
    writes, failed = picklist.pick_well_writes(reg, joined_samples, positives_only=False)
    added = reg.filter(F.col("outcome") == "added").join(failed, "plate_barcode", "left_anti").drop("outcome")
    register_failed = reg.filter(F.col("outcome") == "failed").select("plate_barcode").join(
        joined_samples.select("plate_barcode").distinct(), "plate_barcode", "left_semi"
    )
    all_failed = failed.unionByName(register_failed).distinct()
    ok_samples = joined_samples.join(all_failed, "plate_barcode", "left_anti").select("sample_id").distinct().withColumn("__ok", F.lit(True))
    out = priorities.join(ok_samples, "sample_id", "left").withColumn(
        "processed", F.col("processed") | F.coalesce(F.col("__ok"), F.lit(False))
    ).select(*priorities.columns)
    changes = StoreChanges(warehouse=wh_changes, pick_plates=added, pick_wells=writes, priorities=out)
    return out, changes, all_failed.withColumn("code", F.lit(33))


def propagate_priorities(
    priorities: DataFrame,
    samples: DataFrame,
    warehouse_rows: DataFrame,
    pick_plates: DataFrame,
    pick_wells: DataFrame,
    centres: DataFrame,
    run_time: str,
) -> tuple[DataFrame, StoreChanges, DataFrame]:
    """Push unprocessed priority flags to warehouse and pick list and mark the requests processed.

    Returns (priorities with updated processed flags, next stores, failed plates with issue 33); see
    `priority_changes` for the rules.
    """
    out, delta, failed = priority_changes(priorities, samples, warehouse_rows, pick_plates, centres, run_time)
    wells = pick_wells.select(*picklist.WELL_COLUMNS).dropDuplicates(["plate_barcode", "well_index"])
    changes = StoreChanges(
        warehouse=apply_changes(warehouse_rows, delta.warehouse, ["id"]),
        pick_plates=apply_changes(pick_plates, delta.pick_plates, None),
        pick_wells=apply_changes(wells, delta.pick_wells, ["plate_barcode", "well_index"]),
        priorities=out,
    )
    return out, changes, failed


def unresolved_priorities(propagated: DataFrame, samples: DataFrame) -> DataFrame:
    """Requests still unprocessed after propagation (issue 32), with why: no such sample, or its plate failed."""
    known = samples.select("sample_id").distinct().withColumn("__known", F.lit(True))
    left = propagated.filter(~F.col("processed")).join(known, "sample_id", "left")
    return left.select(
        "sample_id",
        F.when(F.col("__known").isNull(), F.lit("no_sample")).otherwise(F.lit("pick_list_failed")).alias("reason"),
    )
