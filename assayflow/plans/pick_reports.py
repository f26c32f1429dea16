"""Reports for those who plan and follow robot runs. Each function takes a Spark session and the folder of table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayflow.operators import picks, tracing, worklist
from assayflow.plans.store_queries import PICKED_SAMPLES_SQL
from assayflow.session import Scratch, cut_lineage
from assayflow.sources.tables import Tables


def _picked(t: Tables) -> DataFrame:
    return picks.picked_samples(t.lims_samples, t.pick_events, t.warehouse_samples)


def trace_samples(spark: SparkSession, folder: str) -> DataFrame:
    """How far every stored sample has come on its way through warehouse, pick list and robots."""
    t = Tables(spark, folder)
    return tracing.trace_samples(t.stored_samples, _picked(t), t.warehouse_samples, t.pick_plates, t.pick_wells)


def turnaround_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long samples took from test to store and from store to pick, per centre and week."""
    t = Tables(spark, folder)
    with Scratch(spark) as scratch:
        return cut_lineage(tracing.turnaround_times(scratch.keep(tracing.sample_spans(t.stored_samples, _picked(t)))))


def pick_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """What each plate made by a robot holds, down to the source wells and stored samples."""
    t = Tables(spark, folder)
    with Scratch(spark) as scratch:
        ties = scratch.keep(tracing.picks_by_event(t.lims_samples, t.pick_events, t.warehouse_samples))
        return cut_lineage(tracing.pick_manifest(ties, t.pick_events, t.stored_samples))


def pick_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The next robot run: all wells to pick in order, each with its place on a destination plate."""
    t = Tables(spark, folder)
    with Scratch(spark) as scratch:
        return cut_lineage(worklist.pick_worklist(worklist.wells_to_pick(t.pick_plates, t.pick_wells, t.stored_samples), scratch))


TRACE_SAMPLES_SQL = f"""
with picked as ({PICKED_SAMPLES_SQL}),
firsts as (select root_sample_id, plate_barcode, min(created) as first_picked from picked group by all),
traced as (
  select s.sample_id,
    (select count(*) from warehouse_samples w where w.sample_id = s.sample_id) as warehouse_rows,
    exists (from warehouse_samples w where w.sample_id = s.sample_id and w.is_current) as is_current,
    (select min(p.state) from pick_plates p where p.plate_barcode = s.plate_barcode) as plate_state,
    (select min(w.state) from pick_wells w where w.plate_barcode = s.plate_barcode and w.rna_id = s.rna_id
       and regexp_full_match(s.coordinate, '[A-H](0?[1-9]|1[0-2])')
       and w.well_index = (ascii(s.coordinate) - 65) * 12 + try_cast(substr(s.coordinate, 2) as int)) as well_state,
    f.first_picked
  from stored_samples s left join firsts f on f.root_sample_id = s.root_sample_id and f.plate_barcode = s.plate_barcode)
select *, case when first_picked is not null then 'picked'
  when plate_state = 'pending' and well_state = 'pickable' then 'pickable'
  when well_state is not null then 'listed' when warehouse_rows > 0 then 'warehoused' else 'stored' end as stage
from traced
"""

TURNAROUND_TIMES_SQL = f"""
with picked as ({PICKED_SAMPLES_SQL}),
firsts as (select root_sample_id, plate_barcode, min(created) as first_picked from picked group by all),
spans as (
  select s.source, cast(date_trunc('week', timezone('UTC', s.created_at)) as date) as week,
    cast(floor((epoch_us(s.created_at) - epoch_us(s.date_tested)) / 1000000) as bigint) as store,
    cast(floor((epoch_us(f.first_picked) - epoch_us(s.created_at)) / 1000000) as bigint) as pick
  from stored_samples s left join firsts f on f.root_sample_id = s.root_sample_id and f.plate_barcode = s.plate_barcode)
select source, week, count(*) as samples, count(pick) as picked,
  quantile_disc(store, 0.5) as store_p50, quantile_disc(store, 0.9) as store_p90,
  quantile_disc(pick, 0.5) as pick_p50, quantile_disc(pick, 0.9) as pick_p90
from spans group by source, week
"""

PICK_WORKLIST_SQL = """
with wells as (
  select distinct w.plate_barcode, w.well_index, w.root_sample_id,
    exists (from stored_samples s where s.plate_barcode = w.plate_barcode and s.root_sample_id = w.root_sample_id
            and s.rna_id = w.rna_id and s.must_sequence) as urgent
  from pick_wells w
  where w.state = 'pickable' and w.plate_barcode in (select plate_barcode from pick_plates where state = 'pending')),
counted as (select *, count(*) filter (where urgent) over (partition by plate_barcode) as urgent_wells from wells),
placed as (select *, row_number() over (order by urgent_wells desc, plate_barcode, well_index) - 1 as place from counted)
select plate_barcode, well_index, root_sample_id, urgent, place // 96 + 1 as destination_plate,
  cast(place % 96 + 1 as int) as destination_index
from placed
"""
