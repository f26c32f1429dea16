"""Following samples from the store to the robots: how far each has come, how long it took, and what each robot made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.ids import uuid_bytes
from assayflow.functions.percentiles import exact_percentiles
from assayflow.functions.wells import well_index
from assayflow.operators.picks import assign_rule_version


def trace_samples(samples: DataFrame, picked: DataFrame, warehouse: DataFrame, pick_plates: DataFrame, pick_wells: DataFrame) -> DataFrame:
    """Per stored sample: its warehouse rows, its plate's and well's state, its first pick, and the furthest stage reached.

    Stages from last to first are picked, pickable (a pickable well on a pending plate), listed, warehoused and stored.
    """
    rows = warehouse.groupBy("sample_id").agg(F.count("*").alias("warehouse_rows"), F.max("is_current").alias("is_current"))
    plates = pick_plates.groupBy("plate_barcode").agg(F.min("state").alias("plate_state"))
    wells = pick_wells.groupBy("plate_barcode", "rna_id", "well_index").agg(F.min("state").alias("well_state"))
    stored = samples.select("sample_id", "root_sample_id", "plate_barcode", "rna_id", well_index(F.col("coordinate")).alias("well_index"))
    traced = (
        assign_rule_version(stored, picked)
        .join(rows, "sample_id", "left")
        .join(plates, "plate_barcode", "left")
        .join(wells, ["plate_barcode", "rna_id", "well_index"], "left")
    )
    stage = (
        F.when(F.col("first_picked").isNotNull(), "picked")
        .when((F.col("plate_state") == rules.PENDING) & (F.col("well_state") == rules.PICKABLE), "pickable")
        .when(F.col("well_state").isNotNull(), "listed")
        .when(F.col("warehouse_rows") > 0, "warehoused")
        .otherwise("stored")
    )
    return traced.select(
        "sample_id",
        F.coalesce("warehouse_rows", F.lit(0)).cast("long").alias("warehouse_rows"),
        F.coalesce("is_current", F.lit(False)).alias("is_current"),
        "plate_state",
        "well_state",
        "first_picked",
        stage.alias("stage"),
    )


def whole_seconds(start: str, end: str) -> Column:
    """Seconds between two timestamps, rounded down."""
    micros = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("long")


def sample_spans(samples: DataFrame, picked: DataFrame) -> DataFrame:
    """Per stored sample: its centre and week of storage, and the seconds from test to store and from store to first pick."""
    week = F.date_trunc("week", "created_at").cast("date")
    return assign_rule_version(samples, picked).select(
        F.struct("source", week.alias("week")).alias("centre_week"),
        whole_seconds("date_tested", "created_at").alias("store"),
        whole_seconds("created_at", "first_picked").alias("pick"),
    )


def turnaround_times(spans: DataFrame) -> DataFrame:
    """Median and 90th percentile of both spans of `sample_spans` per centre and week, exact, with the samples behind them."""
    steps = F.array(*[F.struct(F.lit(step).alias("step"), F.col(step).alias("seconds")) for step in ("store", "pick")])
    found = exact_percentiles(spans.select("centre_week", F.inline(steps)), ["centre_week", "step"], "seconds", [50, 90])
    columns = {f"{step}_{p}": F.max(F.when(F.col("step") == step, F.col(p))) for step in ("store", "pick") for p in ("p50", "p90")}
    times = found.groupBy("centre_week").agg(*[c.alias(name) for name, c in columns.items()])
    counts = spans.groupBy("centre_week").agg(F.count("*").alias("samples"), F.count("pick").alias("picked"))
    return counts.join(times, "centre_week", "left").select(
        "centre_week.source", "centre_week.week", "samples", "store_p50", "store_p90", "picked", "pick_p50", "pick_p90"
    )


def picks_by_event(lims_samples: DataFrame, pick_events: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Every pick with the event that tells of it: event_id, lims_id, root_sample_id, robot_type, source plate and coordinate.

    As in `picked_samples`, one robot names the laboratory record and the other gives the UUID of the warehouse sample.
    """
    lims = lims_samples.select("uuid", "name", F.col("id").alias("lims_id"), "root_sample_id", "stock_plate_barcode", "stock_coordinate")
    names = pick_events.filter(F.col("event_type") == rules.TECAN_EVENT).select("event_id", F.col("subject_friendly_name").alias("name"))
    uuids = pick_events.filter(F.col("event_type") == rules.BECKMAN_EVENT).select("event_id", F.col("subject_uuid").alias("bytes"))
    rows = warehouse.select(F.col("sample_uuid").alias("uuid"), "plate_barcode", "coordinate", uuid_bytes(F.col("sample_uuid")).alias("bytes"))
    kept = ["event_id", "lims_id", "root_sample_id"]
    tecan = lims.filter(F.col("stock_plate_barcode").isNotNull()).join(names.distinct(), "name").select(
        *kept, F.lit("Tecan").alias("robot_type"), F.col("stock_plate_barcode").alias("source_plate"), F.col("stock_coordinate").alias("source_coordinate")
    )
    beckman = rows.join(uuids.distinct(), "bytes").join(lims, "uuid").select(
        *kept, F.lit("Beckman").alias("robot_type"), F.col("plate_barcode").alias("source_plate"), F.col("coordinate").alias("source_coordinate")
    )
    return tecan.unionByName(beckman).distinct()


def pick_manifest(picks: DataFrame, pick_events: DataFrame, samples: DataFrame) -> DataFrame:
    """Each pick of `picks_by_event` with its event's time, destination plates and robots, and the stored samples it took."""

    def subjects(role: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("role_type") == role, F.col("subject_friendly_name"))))

    events = pick_events.groupBy("event_id").agg(
        F.min("occurred_at").alias("picked_at"), subjects("destination_labware").alias("destination_plates"), subjects("robot").alias("robots")
    )
    place = ["root_sample_id", "source_plate"]
    stored = samples.select("sample_id", "root_sample_id", F.col("plate_barcode").alias("source_plate"))
    taken = stored.join(picks.select(*place).distinct(), place, "left_semi").groupBy(*place).agg(F.array_sort(F.collect_set("sample_id")).alias("sample_ids"))
    none = F.array().cast("array<string>")
    return picks.join(events, "event_id", "left").join(taken, place, "left").select(
        "event_id", "lims_id", "robot_type", "source_plate", "source_coordinate", "root_sample_id", "picked_at",
        *[F.coalesce(c, none).alias(c) for c in ("destination_plates", "robots", "sample_ids")],
    )
