"""Backfill, reclassification and priority jobs. Each function takes a Spark session and the folder holding the table
snapshots and returns the rows it reports. All but `unresolved_priorities` also write the next state of every table that they
change to a new folder, some with details of what they changed.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.columns import minute_stamp, utc
from assayflow.operators import backfill, migration, picklist, picks, warehouse
from assayflow.operators.backfill import StoreChanges
from assayflow.plans import store_queries
from assayflow.plans.store_queries import created_range, pending_positives
from assayflow.session import checkpoint_dir, cut_lineage
from assayflow.sources.tables import Tables, write_snapshot

RUN_TIME = "2021-03-01 00:00:00"
WAREHOUSE_VIEW = [
    "root_sample_id", "rna_id", "result", "sample_id", "consortium_id", "plate_barcode", "coordinate",
    "sample_uuid", "plate_uuid", "updated_at", "is_current",
]


def write_changes(changes: StoreChanges, report: DataFrame | None, out: str, details: DataFrame | None = None) -> dict[str, str]:
    """Write the next state of every table in `changes`, then details and report if any, under `out`; returns name -> path."""
    states = {f.name: getattr(changes, f.name) for f in fields(changes)} | {"details": details, "report": report}
    paths = {name: os.path.join(out, name) for name, state in states.items() if state is not None}
    for name, path in paths.items():
        write_snapshot(states[name], path)
    return paths


def _done(spark: SparkSession, changes: StoreChanges, report: DataFrame | None, result: str = "report", details: DataFrame | None = None) -> DataFrame:
    """The report, or the table named by `result`, once all of a job's tables are written beside its intermediate tables."""
    out = os.path.join(checkpoint_dir(spark), "backfill", uuid.uuid4().hex)
    schema = (getattr(changes, result) if report is None else report).schema
    return spark.read.schema(schema).parquet(write_changes(changes, report, out, details)[result])


def _picked(t: Tables) -> DataFrame:
    return picks.picked_samples(t.lims_samples, t.pick_events, t.warehouse_samples)


def reclassify_scope(t: Tables) -> DataFrame:
    """Positive samples on pending plates that were never picked from their plate."""
    return picks.exclude_picked(pending_positives(t.stored_samples, t.pick_plates), _picked(t))


def reclassify_unpicked(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier columns under the current rule for unpicked positives on pending plates.

    The details count the samples in scope and those whose flag or rule version changed.
    """
    t = Tables(spark, folder)
    classified = cut_lineage(backfill.classify_in_scope(reclassify_scope(t), rules.CURRENT_RULE_VERSION, RUN_TIME))
    before = t.stored_samples.select("sample_id", F.struct("filtered_positive", "filtered_positive_version").alias("before"))
    after = F.struct("filtered_positive", "filtered_positive_version")
    counts = classified.join(before, "sample_id").agg(F.count("*").alias("in_scope"), F.count_if(~after.eqNullSafe(F.col("before"))).alias("changed"))
    changes = backfill.apply_classification(t.stored_samples, t.warehouse_samples, classified, RUN_TIME)
    changed = changes.samples.join(classified, "sample_id", "left_semi")
    changes.pick_wells = backfill.refresh_wells(t.pick_wells, t.pick_plates, changed)
    return _done(spark, changes, classified, details=counts)


def legacy_scope(t: Tables, start: str, end: str, force: bool) -> DataFrame:
    """Samples created in [start, end) with the rule version in force at their first pick.

    The range may not end after the last legacy cut-off, and without `force` already classified rows block the job.
    """
    if end > rules.LEGACY_RANGE_LIMIT:
        raise backfill.BackfillBlocked(f"legacy range may not end after {rules.LEGACY_RANGE_LIMIT}")
    s = t.stored_samples.filter((F.col("created_at") >= utc(start)) & (F.col("created_at") < utc(end)))
    if not force:
        classified = s.filter(
            F.col("filtered_positive").isNotNull()
            | F.col("filtered_positive_version").isNotNull()
            | F.col("filtered_positive_timestamp").isNotNull()
        )
        if classified.limit(1).count() > 0:
            raise backfill.BackfillBlocked("samples in range are already classified; use force to reclassify")
    return picks.assign_rule_version(s, _picked(t))


def classify_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier columns under each sample's first-pick rule version for 2020-09-01 to 2020-12-17 (half-open)."""
    t = Tables(spark, folder)
    scope = legacy_scope(t, "2020-09-01 00:00:00", "2020-12-17 00:00:00", force=True)
    classified = backfill.classify_by_version(scope, RUN_TIME)
    return _done(spark, backfill.apply_classification(t.stored_samples, t.warehouse_samples, classified, RUN_TIME), classified)


def backfill_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Next warehouse after replaying samples created 201101_0000 to 201130_2359 with their own audit times."""
    t = Tables(spark, folder)
    scope = created_range(t.stored_samples, "201101_0000", "201130_2359", end_inclusive=True)
    nxt, _ = backfill.backfill_warehouse(t.warehouse_samples, scope, RUN_TIME)
    return _done(spark, StoreChanges(warehouse=nxt), None, "warehouse").select(*WAREHOUSE_VIEW)


def pick_list_backfill_scope(t: Tables, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Unpicked samples of a closed range with UUIDs filled and plates attached, plus newly registered plates."""
    s = created_range(t.stored_samples, start, end, end_inclusive=True)
    s = picks.exclude_picked(s, _picked(t))
    s = backfill.fill_sample_uuids(s)
    return backfill.attach_plates(s, t.source_plates, RUN_TIME)


def backfill_pick_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per unpicked sample created 201015_0000 to 201115_2359: UUID filled, plate registered, UUIDs after.

    The samples then go through the warehouse merge, and their positives to the pick list. A second run over the written
    tables finds every UUID and plate in place. It leaves out samples whose pick only their new warehouse row makes known.
    """
    t = Tables(spark, folder)
    scope, registered = pick_list_backfill_scope(t, "201015_0000", "201115_2359")
    scope = cut_lineage(scope)
    batch = cut_lineage(warehouse.flag_current(warehouse.to_warehouse_rows(scope, RUN_TIME)))
    merged, _ = warehouse.upsert_warehouse(t.warehouse_samples, batch, RUN_TIME)
    listed = picklist.register_pick_plates(t.pick_plates, scope, t.centres)
    wells, _, plates = picklist.upsert_pick_wells(t.pick_wells, listed, scope)
    changes = StoreChanges(
        samples=backfill.replace_columns(t.stored_samples, scope, "sample_id", ["sample_uuid", "plate_uuid"]),
        warehouse=merged,
        source_plates=t.source_plates.unionByName(registered, allowMissingColumns=True),
        pick_plates=plates.drop("outcome"),
        pick_wells=wells,
    )
    return _done(spark, changes, scope.select("sample_id", "uuid_filled", "new_plate", "sample_uuid", "plate_uuid"))


def backfill_uuids(spark: SparkSession, folder: str) -> DataFrame:
    """Per eligible unregistered plate: its lab and how many samples and warehouse rows get new UUIDs.

    Eligible plates are those that pass every check: none of their samples has a UUID, and each has one warehouse row. The details
    give every sample's UUIDs before, in store and warehouse, and after.
    """
    t = Tables(spark, folder)
    plates = backfill.uuid_backfill_candidates(t.stored_samples, t.source_plates, t.warehouse_samples, require_no_plate_uuid=True)
    s = t.stored_samples.select("sample_id", "plate_barcode", "lab_id", "created_at", "sample_uuid", "plate_uuid")
    # Every table that is written reads these samples, so their plates are checked once.
    filled = cut_lineage(backfill.fill_sample_uuids(s.join(plates, "plate_barcode", "left_semi")))
    attached, registered = backfill.attach_plates(filled, t.source_plates, RUN_TIME)
    attached = cut_lineage(attached)
    wh = t.warehouse_samples.select("sample_id").join(attached.select("sample_id", "plate_barcode"), "sample_id")
    lab = attached.groupBy("plate_barcode").agg(
        F.min_by(F.col("lab_id"), F.struct("created_at", "sample_id")).alias("lab_id"), F.count("*").alias("samples_updated")
    )
    rows = wh.groupBy("plate_barcode").agg(F.count("*").alias("warehouse_rows_updated"))
    report = lab.join(rows, "plate_barcode", "left").select(
        "plate_barcode", "lab_id", "samples_updated", F.coalesce(F.col("warehouse_rows_updated"), F.lit(0)).cast("long").alias("warehouse_rows_updated")
    )
    columns = ["sample_uuid", "plate_uuid"]
    values = attached.select("sample_id", "plate_barcode", *columns)
    for name, table in (("store", t.stored_samples), ("warehouse", t.warehouse_samples)):
        values = values.join(table.select("sample_id", *[F.col(c).alias(f"{name}_{c}_before") for c in columns]), "sample_id", "left")
    changes = StoreChanges(
        samples=backfill.replace_columns(t.stored_samples, attached, "sample_id", columns),
        warehouse=backfill.replace_columns(t.warehouse_samples, attached, "sample_id", columns),
        source_plates=t.source_plates.unionByName(registered, allowMissingColumns=True),
    )
    return _done(spark, changes, report, details=values)


def copy_uuids_by_plate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample of an eligible plate: UUIDs after copying the warehouse's non-null values, and whether it changed."""
    t = Tables(spark, folder)
    plates = backfill.uuid_backfill_candidates(t.stored_samples, None, t.warehouse_samples, require_no_plate_uuid=False)
    s = t.stored_samples.join(plates, "plate_barcode", "left_semi")
    wh = t.warehouse_samples.filter(F.col("sample_id").isNotNull()).select(
        "sample_id", F.col("sample_uuid").alias("__w_su"), F.col("plate_uuid").alias("__w_pu")
    )
    j = s.join(wh, "sample_id", "left")
    su = F.coalesce(F.col("__w_su"), F.col("sample_uuid"))
    pu = F.coalesce(F.col("__w_pu"), F.col("plate_uuid"))
    changed = ~su.eqNullSafe(F.col("sample_uuid")) | ~pu.eqNullSafe(F.col("plate_uuid"))
    copied = j.select(
        "sample_id",
        su.alias("sample_uuid"),
        pu.alias("plate_uuid"),
        F.when(changed, F.lit(True)).otherwise(F.col("uuid_updated")).alias("uuid_updated"),
        F.when(changed, utc(RUN_TIME)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    samples = backfill.replace_columns(t.stored_samples, copied, "sample_id", ["sample_uuid", "plate_uuid", "uuid_updated", "updated_at"])
    return _done(spark, StoreChanges(samples=samples), copied)


def repair_uuids_since(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose UUID differs from or is missing against warehouse rows updated after 2021-01-01, and whether
    they are re-exported to the pick list (created 201101_0000 to 210226_2359)."""
    t = Tables(spark, folder)
    recent = t.warehouse_samples.filter(
        (F.col("updated_at") > utc("2021-01-01 00:00:00")) & F.col("sample_uuid").isNotNull() & F.col("sample_id").isNotNull()
    )
    latest = recent.groupBy("sample_id").agg(F.max_by(F.col("sample_uuid"), F.struct("updated_at", "id")).alias("new_uuid"))
    j = t.stored_samples.join(latest, "sample_id")
    changed = j.filter(~F.col("sample_uuid").eqNullSafe(F.col("new_uuid")))
    lo, hi = minute_stamp("201101_0000"), minute_stamp("210226_2359")
    repaired = changed.select(
        "sample_id",
        F.col("sample_uuid").alias("old_uuid"),
        "new_uuid",
        ((F.col("created_at") >= lo) & (F.col("created_at") <= hi)).alias("exported"),
    )
    new = repaired.select("sample_id", F.col("new_uuid").alias("sample_uuid"), F.lit(True).alias("uuid_updated"))
    samples = backfill.replace_columns(t.stored_samples, new, "sample_id", ["sample_uuid", "uuid_updated"])
    exported = samples.join(repaired.filter("exported"), "sample_id", "left_semi")
    plates, wells = backfill.export_to_pick_list(t.pick_plates, t.pick_wells, exported, t.centres)
    return _done(spark, StoreChanges(samples=samples, pick_plates=plates, pick_wells=wells), repaired)


def relink_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored sample, the warehouse row pointed back at it by RNA id, or why none was."""
    links = store_queries.relink_warehouse(spark, folder)
    return _done(spark, StoreChanges(warehouse=backfill.relink(Tables(spark, folder).warehouse_samples, links)), links)


def propagate_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Priority requests after pushing unprocessed flags to warehouse and pick list; written after those tables."""
    t = Tables(spark, folder)
    _, changes, _ = backfill.propagate_priorities(
        t.priorities, t.stored_samples, t.warehouse_samples, t.pick_plates, t.pick_wells, t.centres, RUN_TIME
    )
    return _done(spark, changes, None, "priorities")


def unresolved_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Priority requests still unprocessed after propagation, with the reason."""
    t = Tables(spark, folder)
    out, _, _ = backfill.propagate_priorities(
        t.priorities, t.stored_samples, t.warehouse_samples, t.pick_plates, t.pick_wells, t.centres, RUN_TIME
    )
    return backfill.unresolved_priorities(out, t.stored_samples)


def migrate_legacy_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Per legacy sample: the UUIDs found for it, what blocks its migration if anything, and its UUIDs and classification after.

    Samples that nothing blocks go to every store. The details keep the blocked ones whole, with their reason. Migrated plates are
    registered, which blocks them in a second run.
    """
    t = Tables(spark, folder)
    judged = cut_lineage(migration.judge_legacy(t.legacy_samples, t.legacy_warehouse, t.stored_samples, t.source_plates))
    migrated = cut_lineage(migration.migrated_samples(t.legacy_samples, judged, RUN_TIME))
    batch = cut_lineage(warehouse.flag_current(warehouse.to_warehouse_rows(migrated, RUN_TIME)))
    plates, wells = backfill.export_to_pick_list(t.pick_plates, t.pick_wells, migrated, t.centres)
    changes = StoreChanges(
        samples=t.stored_samples.unionByName(migrated),
        warehouse=warehouse.upsert_warehouse(t.warehouse_samples, batch, RUN_TIME)[0],
        source_plates=t.source_plates.unionByName(migration.migrated_plates(migrated, RUN_TIME)),
        pick_plates=plates,
        pick_wells=wells,
    )
    blocked = t.legacy_samples.join(judged.filter("blocked_by is not null").select("sample_id", "blocked_by"), "sample_id")
    report = judged.join(migrated.select("sample_id", "sample_uuid", "plate_uuid", "filtered_positive"), "sample_id", "left")
    return _done(spark, changes, report, details=blocked)
