"""Queries over the sample store, warehouse and pick list: classification, reporting, audits and selections.

Each function takes a Spark session and the folder holding the table snapshots. Where a plain SQL statement
states the same result, it sits beside the function as a constant (DuckDB dialect, tables as views under their
names) and the tests compare the two.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions import classifier, rules
from assayflow.functions.columns import minute_stamp, utc
from assayflow.operators import picklist, picks, warehouse
from assayflow.session import checkpoint_dir
from assayflow.sources import warehouse_store
from assayflow.sources.tables import Tables

RUN_TIME = "2021-03-01 00:00:00"


def classify_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered-positive flag of every stored sample under the current rule, stamped with version and run time."""
    s = Tables(spark, folder).stored_samples
    return s.select(
        "sample_id",
        classifier.sample_filtered_positive(rules.CURRENT_RULE_VERSION).alias("filtered_positive"),
        F.lit(rules.CURRENT_RULE_VERSION).alias("filtered_positive_version"),
        utc(RUN_TIME).alias("filtered_positive_timestamp"),
    )


CLASSIFY_POSITIVES_SQL = """
select sample_id,
  coalesce(lower(result) like 'positive%', false)
  and not coalesce(starts_with(root_sample_id, 'CBIQA_') or starts_with(root_sample_id, 'QC0')
                   or starts_with(root_sample_id, 'ZZA'), false)
  and ((ch1_cq is null and ch2_cq is null and ch3_cq is null)
       or coalesce(ch1_cq <= 30, false) or coalesce(ch2_cq <= 30, false) or coalesce(ch3_cq <= 30, false))
    as filtered_positive,
  'v3' as filtered_positive_version,
  timestamptz '2021-03-01 00:00:00+00' as filtered_positive_timestamp
from stored_samples
"""


def centre_daily_results(spark: SparkSession, folder: str) -> DataFrame:
    """Stored samples per centre, creation day and result, with how many are filtered positives."""
    s = Tables(spark, folder).stored_samples
    return s.groupBy("source", F.to_date("created_at").alias("day"), "result").agg(
        F.count("*").alias("samples"),
        F.count_if(F.coalesce(F.col("filtered_positive"), F.lit(False))).alias("filtered_positives"),
    )


CENTRE_DAILY_RESULTS_SQL = """
select source, cast(timezone('UTC', created_at) as date) as day, result,
       count(*) as samples, count(*) filter (where filtered_positive) as filtered_positives
from stored_samples group by all
"""


def rule_version_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule version: how many stored samples it flags, and how many of those flags differ from the stored one."""
    s = Tables(spark, folder).stored_samples
    stored = F.coalesce(F.col("filtered_positive"), F.lit(False))
    cols = []
    for v in rules.RULE_VERSIONS:
        flag = classifier.sample_filtered_positive(v)
        cols.append(F.struct(F.lit(v).alias("version"), F.count_if(flag).alias("filtered_positives"), F.count_if(flag != stored).alias("differs_from_stored")))
    one = s.agg(F.array(*cols).alias("v"))
    return one.select(F.inline("v"))


RULE_VERSION_IMPACT_SQL = """
with f as (
  select coalesce(filtered_positive, false) as stored,
    coalesce(lower(result) like 'positive%', false) as pos,
    ((ch1_cq is null and ch2_cq is null and ch3_cq is null)
      or coalesce(ch1_cq <= 30, false) or coalesce(ch2_cq <= 30, false) or coalesce(ch3_cq <= 30, false)) as cq,
    coalesce(starts_with(root_sample_id, 'CBIQA_'), false) as p1,
    coalesce(starts_with(root_sample_id, 'QC0'), false) as p2,
    coalesce(starts_with(root_sample_id, 'ZZA000'), false) as p3,
    coalesce(starts_with(root_sample_id, 'ZZA'), false) as p4
  from stored_samples),
v as (
  select 'v0' as version, pos as flag, stored from f
  union all select 'v1', pos and not p1 and cq, stored from f
  union all select 'v2', pos and not p1 and not p2 and not p3 and cq, stored from f
  union all select 'v3', pos and not p1 and not p2 and not p4 and cq, stored from f)
select version, count(*) filter (where flag) as filtered_positives,
       count(*) filter (where flag <> stored) as differs_from_stored
from v group by version
"""


def retest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Root ids found on two or more plates, with counts, time span and their distinct results."""
    s = Tables(spark, folder).stored_samples
    return (
        s.groupBy("root_sample_id")
        .agg(
            F.countDistinct("plate_barcode").alias("plates"),
            F.count("*").alias("samples"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
            F.array_sort(F.collect_set("result")).alias("results"),
        )
        .filter(F.col("plates") >= 2)
    )


RETEST_HISTORY_SQL = """
select root_sample_id, count(distinct plate_barcode) as plates, count(*) as samples,
       min(created_at) as first_created, max(created_at) as last_created,
       list_sort(list_distinct(list(result))) as results
from stored_samples group by root_sample_id having count(distinct plate_barcode) >= 2
"""


def approx_distinct_roots_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct root ids per centre and test day (HyperLogLog, 1% target error)."""
    s = Tables(spark, folder).stored_samples
    return s.groupBy("source", F.to_date("date_tested").alias("day")).agg(
        F.approx_count_distinct("root_sample_id", rsd=0.01).cast("double").alias("approx_roots")
    )


def approx_cq_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of channel-1 Cq of positives per centre."""
    s = Tables(spark, folder).stored_samples
    pos = s.filter((F.col("result") == "Positive") & F.col("ch1_cq").isNotNull())
    q = F.percentile_approx(F.col("ch1_cq").cast("double"), [0.5, 0.9], 10000)
    return pos.groupBy("source").agg(F.count("*").alias("n"), q.alias("__q")).select(
        "source", "n", F.col("__q")[0].alias("q50"), F.col("__q")[1].alias("q90")
    )


def to_warehouse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored samples mapped to the warehouse shape with their own audit times."""
    s = Tables(spark, folder).stored_samples
    rows = warehouse.to_warehouse_rows(s, RUN_TIME, copy_dates=True)
    return rows.select(
        "sample_id", "root_sample_id", "consortium_id", "rna_id", "plate_barcode", "coordinate", "result",
        "date_tested", "source", "lab_id", "ch1_cq", "ch2_cq", "ch3_cq", "ch4_cq", "filtered_positive",
        "sample_uuid", "plate_uuid", "must_sequence", "preferentially_sequence", "created_at", "updated_at",
    )


def flag_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current flag per RNA id over all stored samples taken as one warehouse batch."""
    s = Tables(spark, folder).stored_samples
    return warehouse.flag_current(warehouse.to_warehouse_rows(s, RUN_TIME)).select("sample_id", "rna_id", "is_current")


FLAG_CURRENT_SQL = """
select sample_id, rna_id,
  coalesce(trim(rna_id) <> '' and row_number() over (partition by rna_id order by created_at desc, sample_id desc) = 1, false)
    as is_current
from stored_samples
"""


def upsert_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The next warehouse after merging all stored samples as one batch at the run time."""
    t = Tables(spark, folder)
    batch = warehouse.flag_current(warehouse.to_warehouse_rows(t.stored_samples, RUN_TIME))
    nxt, _ = warehouse.upsert_warehouse(t.warehouse_samples, batch, RUN_TIME)
    return nxt.select(
        "root_sample_id", "rna_id", "result", "sample_id", "consortium_id", "plate_barcode", "coordinate",
        "sample_uuid", "plate_uuid", "updated_at", "is_current",
    )


def read_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Current positive warehouse rows with the columns the pick-list jobs use, read with the filter at the scan."""
    return warehouse_store.read_warehouse(
        spark,
        os.path.join(folder, "warehouse_samples.parquet"),
        F.col("is_current") & (F.col("result") == "Positive"),
        ["id", "rna_id", "root_sample_id", "plate_barcode", "coordinate", "filtered_positive", "updated_at"],
    )


def write_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged warehouse (all stored samples as one batch) clustered by RNA id to a new folder under the
    session's checkpoint folder, and describe the written files: rows, current rows and RNA-id band per file."""
    t = Tables(spark, folder)
    batch = warehouse.flag_current(warehouse.to_warehouse_rows(t.stored_samples, RUN_TIME))
    merged, _ = warehouse.upsert_warehouse(t.warehouse_samples, batch, RUN_TIME)
    location = os.path.join(checkpoint_dir(spark), "warehouse", uuid.uuid4().hex)
    warehouse_store.write_warehouse(merged, location)
    return warehouse_store.file_bands(spark, location)


def well_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Pick-list well number, state and properties of every stored sample."""
    s = Tables(spark, folder).stored_samples
    return picklist.well_properties(s).select(
        "sample_id", "plate_barcode", "well_index", "state", "root_sample_id", "rna_id", "lab_id", "sample_uuid"
    )


WELL_PROPERTIES_SQL = """
select sample_id, plate_barcode,
  case when regexp_full_match(coordinate, '[A-H][0-9]{1,2}')
        and cast(substr(coordinate, 2) as int) between 1 and 12
       then (ascii(substr(coordinate, 1, 1)) - 65) * 12 + cast(substr(coordinate, 2) as int) end as well_index,
  case when coalesce(filtered_positive, false) or coalesce(must_sequence, false) then 'pickable' else '' end as state,
  root_sample_id, rna_id, coalesce(lab_id, '') as lab_id, coalesce(sample_uuid, '') as sample_uuid
from stored_samples
"""


def register_pick_plates(spark: SparkSession, folder: str) -> DataFrame:
    """The next pick-plate table with every stored plate registered."""
    t = Tables(spark, folder)
    return picklist.register_pick_plates(t.pick_plates, t.stored_samples, t.centres)


def upsert_pick_wells(spark: SparkSession, folder: str) -> DataFrame:
    """The next pick-well table after writing positive samples onto pending plates."""
    t = Tables(spark, folder)
    reg = picklist.register_pick_plates(t.pick_plates, t.stored_samples, t.centres)
    wells, _, _ = picklist.upsert_pick_wells(t.pick_wells, reg, t.stored_samples, positives_only=True)
    return wells


def pick_list_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Pick-list wells that are missing, orphaned or stale against the stored positives."""
    t = Tables(spark, folder)
    return picklist.pick_list_drift(t.stored_samples, t.pick_plates, t.pick_wells)


def current_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse RNA ids without exactly one current row."""
    w = Tables(spark, folder).warehouse_samples
    return (
        w.filter(F.col("rna_id").isNotNull() & (F.col("rna_id") != ""))
        .groupBy("rna_id")
        .agg(F.count("*").alias("rows"), F.count_if(F.col("is_current")).alias("current_rows"))
        .filter(F.col("current_rows") != 1)
    )


CURRENT_FLAG_AUDIT_SQL = """
select rna_id, count(*) as rows, count(*) filter (where is_current) as current_rows
from warehouse_samples where rna_id is not null and rna_id <> ''
group by rna_id having count(*) filter (where is_current) <> 1
"""


def store_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample id: present in the store, warehouse row count, and whether the UUIDs differ."""
    t = Tables(spark, folder)
    s = t.stored_samples.select("sample_id", "sample_uuid", "plate_uuid", F.lit(True).alias("in_store"))
    w = (
        t.warehouse_samples.filter(F.col("sample_id").isNotNull())
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("warehouse_rows"),
            F.first("sample_uuid").alias("w_sample_uuid"),
            F.first("plate_uuid").alias("w_plate_uuid"),
        )
    )
    j = s.join(w, "sample_id", "full_outer")
    single = F.coalesce(F.col("in_store"), F.lit(False)) & (F.col("warehouse_rows") == 1)
    return j.select(
        "sample_id",
        F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store"),
        F.coalesce(F.col("warehouse_rows"), F.lit(0)).cast("long").alias("warehouse_rows"),
        F.when(single, ~F.col("sample_uuid").eqNullSafe(F.col("w_sample_uuid"))).alias("sample_uuid_differs"),
        F.when(single, ~F.col("plate_uuid").eqNullSafe(F.col("w_plate_uuid"))).alias("plate_uuid_differs"),
    )


STORE_DRIFT_AUDIT_SQL = """
with w as (select sample_id, count(*) as n, any_value(sample_uuid) as su, any_value(plate_uuid) as pu
           from warehouse_samples where sample_id is not null group by sample_id)
select coalesce(s.sample_id, w.sample_id) as sample_id, s.sample_id is not null as in_store,
       coalesce(w.n, 0) as warehouse_rows,
       case when s.sample_id is not null and w.n = 1 then s.sample_uuid is distinct from w.su end as sample_uuid_differs,
       case when s.sample_id is not null and w.n = 1 then s.plate_uuid is distinct from w.pu end as plate_uuid_differs
from stored_samples s full outer join w on s.sample_id = w.sample_id
"""


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored plate: stored samples against warehouse rows carrying their ids."""
    t = Tables(spark, folder)
    s = t.stored_samples.select("plate_barcode", "sample_id")
    w = t.warehouse_samples.filter(F.col("sample_id").isNotNull()).groupBy("sample_id").agg(F.count("*").alias("__w"))
    j = s.join(w, "sample_id", "left")
    out = j.groupBy("plate_barcode").agg(
        F.count("*").alias("samples"), F.coalesce(F.sum("__w"), F.lit(0)).cast("long").alias("warehouse_rows")
    )
    return out.withColumn("matches", F.col("samples") == F.col("warehouse_rows"))


RECONCILE_COUNTS_SQL = """
with w as (select sample_id, count(*) as n from warehouse_samples where sample_id is not null group by sample_id)
select s.plate_barcode, count(*) as samples, coalesce(sum(w.n), 0)::bigint as warehouse_rows,
       count(*) = coalesce(sum(w.n), 0) as matches
from stored_samples s left join w on s.sample_id = w.sample_id group by s.plate_barcode
"""


def backfill_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """What blocks a plate and UUID backfill over the unregistered plates."""
    t = Tables(spark, folder)
    s = t.stored_samples
    scope = s.filter(F.col("plate_uuid").isNull()).select("plate_barcode").distinct()
    in_scope = s.join(scope, "plate_barcode", "left_semi")
    registered = (
        scope.join(t.source_plates.select(F.col("barcode").alias("plate_barcode")).distinct(), "plate_barcode", "left_semi")
        .select("plate_barcode", F.lit("plate_registered").alias("violation"), F.lit(1).cast("long").alias("count"))
    )
    per_sample = in_scope.select(
        "plate_barcode",
        F.when(F.col("sample_uuid").isNotNull() & F.col("plate_uuid").isNull(), F.lit("sample_uuid_only"))
        .when(F.col("plate_uuid").isNotNull() & F.col("sample_uuid").isNull(), F.lit("plate_uuid_only"))
        .alias("violation"),
    ).filter(F.col("violation").isNotNull())
    counted = per_sample.groupBy("plate_barcode", "violation").agg(F.count("*").alias("count"))
    return registered.unionByName(counted)


BACKFILL_PREFLIGHT_SQL = """
with scope as (select distinct plate_barcode from stored_samples where plate_uuid is null),
reg as (select plate_barcode, 'plate_registered' as violation, 1::bigint as count from scope
        where plate_barcode in (select barcode from source_plates)),
per as (select s.plate_barcode,
          case when sample_uuid is not null and plate_uuid is null then 'sample_uuid_only'
               when plate_uuid is not null and sample_uuid is null then 'plate_uuid_only' end as violation
        from stored_samples s where s.plate_barcode in (select plate_barcode from scope))
select * from reg
union all
select plate_barcode, violation, count(*) from per where violation is not null group by all
"""


def relink_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored sample, the warehouse row to point back at it by RNA id, or why none can be chosen."""
    t = Tables(spark, folder)
    cands = (
        t.warehouse_samples.filter(F.col("rna_id").isNotNull())
        .groupBy("rna_id")
        .agg(F.count("*").alias("__n"), F.min("id").alias("__id"), F.first("sample_id").alias("__sid"))
    )
    j = t.stored_samples.select("sample_id", "rna_id").join(cands, "rna_id", "left")
    outcome = (
        F.when(F.col("__n").isNull(), F.lit("none"))
        .when(F.col("__n") > 1, F.lit("several"))
        .when(F.col("__sid").eqNullSafe(F.col("sample_id")), F.lit("unchanged"))
        .otherwise(F.lit("relinked"))
    )
    return j.select(
        "sample_id", "rna_id", outcome.alias("outcome"), F.when(F.col("__n") == 1, F.col("__id")).alias("warehouse_id")
    )


RELINK_WAREHOUSE_SQL = """
with c as (select rna_id, count(*) as n, min(id) as wid, any_value(sample_id) as sid
           from warehouse_samples where rna_id is not null group by rna_id)
select s.sample_id, s.rna_id,
  case when c.n is null then 'none' when c.n > 1 then 'several'
       when c.sid is not distinct from s.sample_id then 'unchanged' else 'relinked' end as outcome,
  case when c.n = 1 then c.wid end as warehouse_id
from stored_samples s left join c on s.rna_id = c.rna_id
"""


def select_by_created_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stored samples created between 201101_0000 and 201215_1419 inclusive."""
    s = Tables(spark, folder).stored_samples
    return created_range(s, "201101_0000", "201215_1419", end_inclusive=True).select("sample_id", "created_at")


def created_range(samples: DataFrame, start: str, end: str, end_inclusive: bool) -> DataFrame:
    """Samples whose created_at lies between two 'yyMMdd_HHmm' bounds; no rows when start is after end."""
    lo, hi = minute_stamp(start), minute_stamp(end)
    upper = (F.col("created_at") <= hi) if end_inclusive else (F.col("created_at") < hi)
    return samples.filter((F.col("created_at") >= lo) & upper & (lo <= hi))


SELECT_BY_CREATED_RANGE_SQL = """
select sample_id, created_at from stored_samples
where created_at >= timestamptz '2020-11-01 00:00:00+00' and created_at <= timestamptz '2020-12-15 14:19:00+00'
"""


def positives_on_pending_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Positive stored samples on plates still pending on the pick list."""
    t = Tables(spark, folder)
    return pending_positives(t.stored_samples, t.pick_plates).select("sample_id", "plate_barcode", "root_sample_id")


def pending_positives(samples: DataFrame, pick_plates: DataFrame | None) -> DataFrame:
    """Samples with result exactly 'Positive' on pending plates; all positives when there is no pick list."""
    pos = samples.filter(F.col("result") == "Positive")
    if pick_plates is None:
        return pos
    pending = pick_plates.filter(F.col("state") == rules.PENDING).select("plate_barcode")
    return pos.join(pending, "plate_barcode", "left_semi")


POSITIVES_ON_PENDING_PLATES_SQL = """
select sample_id, plate_barcode, root_sample_id from stored_samples
where result = 'Positive' and plate_barcode in (select plate_barcode from pick_plates where state = 'pending')
"""


def join_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Unprocessed priority requests joined to their samples, the request's flags winning."""
    t = Tables(spark, folder)
    return prioritised_samples(t.priorities, t.stored_samples).select(
        "sample_id", "rna_id", "plate_barcode", "result", "must_sequence", "preferentially_sequence"
    )


def prioritised_samples(priorities: DataFrame, samples: DataFrame) -> DataFrame:
    """Full sample rows for each unprocessed priority, with its flags replacing the sample's."""
    p = priorities.filter(~F.col("processed")).select(
        "sample_id", F.col("must_sequence").alias("__must"), F.col("preferentially_sequence").alias("__pref")
    )
    return (
        samples.join(p, "sample_id")
        .withColumn("must_sequence", F.col("__must"))
        .withColumn("preferentially_sequence", F.col("__pref"))
        .drop("__must", "__pref")
    )


JOIN_PRIORITIES_SQL = """
select s.sample_id, s.rna_id, s.plate_barcode, s.result, p.must_sequence, p.preferentially_sequence
from priorities p join stored_samples s on p.sample_id = s.sample_id where not p.processed
"""


def picked_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples robots have picked, by plate and well, from both robot types."""
    t = Tables(spark, folder)
    return picks.picked_samples(t.lims_samples, t.pick_events, t.warehouse_samples)


PICKED_SAMPLES_SQL = """
select distinct l.root_sample_id, l.stock_plate_barcode as plate_barcode, l.phenotype,
       l.stock_coordinate as coordinate, l.created, 'Tecan' as robot_type
from lims_samples l join pick_events e
  on e.event_type = 'cherrypick_layout_set' and e.subject_friendly_name = l.name
where l.stock_plate_barcode is not null
union
select distinct l.root_sample_id, w.plate_barcode, l.phenotype, w.coordinate, l.created, 'Beckman'
from lims_samples l join warehouse_samples w on w.sample_uuid = l.uuid
join pick_events e on e.event_type = 'lh_beckman_cp_destination_created'
  and e.subject_uuid = unhex(replace(w.sample_uuid, '-', ''))
"""


def lookup_picked(spark: SparkSession, folder: str) -> DataFrame:
    """Picks that concern the stored samples, by root id and by plate."""
    t = Tables(spark, folder)
    p = picks.picked_samples(t.lims_samples, t.pick_events, t.warehouse_samples)
    return picks.lookup_picked(p, t.stored_samples)


def exclude_picked(spark: SparkSession, folder: str) -> DataFrame:
    """Stored samples never picked from their own plate."""
    t = Tables(spark, folder)
    p = picks.picked_samples(t.lims_samples, t.pick_events, t.warehouse_samples)
    return picks.exclude_picked(t.stored_samples, p).select("sample_id", "root_sample_id", "plate_barcode")


def assign_rule_version(spark: SparkSession, folder: str) -> DataFrame:
    """Rule version in force when each stored sample was first picked."""
    t = Tables(spark, folder)
    p = picks.picked_samples(t.lims_samples, t.pick_events, t.warehouse_samples)
    return picks.assign_rule_version(t.stored_samples, p).select("sample_id", "first_picked", "version")


READ_WAREHOUSE_SQL = """
select id, rna_id, root_sample_id, plate_barcode, coordinate, filtered_positive, updated_at
from warehouse_samples where is_current and result = 'Positive'
"""
