"""Which samples robots have picked, and what that implies for classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.columns import utc
from assayflow.functions.ids import uuid_bytes

PICKED_COLUMNS = ["root_sample_id", "plate_barcode", "phenotype", "coordinate", "created", "robot_type"]


def picked_samples(lims_samples: DataFrame, pick_events: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Distinct picks from both robot types.

    One robot names the laboratory record in its event; the other carries the warehouse sample UUID as 16 bytes,
    matched by decoding the UUID text to bytes (no per-row Python).
    """
    tecan_events = pick_events.filter(F.col("event_type") == rules.TECAN_EVENT).select(
        F.col("subject_friendly_name").alias("name")
    ).distinct()
    tecan = (
        lims_samples.filter(F.col("stock_plate_barcode").isNotNull())
        .join(tecan_events, "name", "left_semi")
        .select(
            "root_sample_id",
            F.col("stock_plate_barcode").alias("plate_barcode"),
            "phenotype",
            F.col("stock_coordinate").alias("coordinate"),
            "created",
            F.lit("Tecan").alias("robot_type"),
        )
    )
    beckman_events = pick_events.filter(F.col("event_type") == rules.BECKMAN_EVENT).select(
        F.col("subject_uuid").alias("__bytes")
    ).filter(F.col("__bytes").isNotNull()).distinct()
    wh = warehouse.filter(F.col("sample_uuid").isNotNull()).select(
        F.col("sample_uuid").alias("uuid"),
        F.col("plate_barcode").alias("__plate"),
        F.col("coordinate").alias("__coord"),
        uuid_bytes(F.col("sample_uuid")).alias("__bytes"),
    )
    wh_picked = wh.join(beckman_events, "__bytes", "left_semi")
    beckman = lims_samples.join(wh_picked, "uuid").select(
        "root_sample_id",
        F.col("__plate").alias("plate_barcode"),
        "phenotype",
        F.col("__coord").alias("coordinate"),
        "created",
        F.lit("Beckman").alias("robot_type"),
    )
    return tecan.unionByName(beckman).distinct()


def lookup_picked(picked: DataFrame, samples: DataFrame) -> DataFrame:
    """Picks whose root id is among the samples' root ids and whose plate is among their plates."""
    roots = samples.select("root_sample_id").distinct()
    plates = samples.select("plate_barcode").distinct()
    return picked.join(roots, "root_sample_id", "left_semi").join(plates, "plate_barcode", "left_semi").distinct()


def exclude_picked(samples: DataFrame, picked: DataFrame) -> DataFrame:
    """Samples whose (root id, plate) pair was never picked; the same root id on another plate stays."""
    pairs = picked.select("root_sample_id", "plate_barcode").distinct()
    return samples.join(pairs, ["root_sample_id", "plate_barcode"], "left_anti")


def assign_rule_version(samples: DataFrame, picked: DataFrame) -> DataFrame:
    """Add first_picked (earliest pick of the same root id and plate) and the rule version then in force."""
    firsts = picked.groupBy("root_sample_id", "plate_barcode").agg(F.min("created").alias("first_picked"))
    out = samples.join(firsts, ["root_sample_id", "plate_barcode"], "left")
    fp = F.col("first_picked")
    version = (
        F.when((fp >= utc(rules.V0_PICKS_FROM)) & (fp < utc(rules.V1_PICKS_FROM)), F.lit("v0"))
        .when((fp >= utc(rules.V1_PICKS_FROM)) & (fp < utc(rules.V2_PICKS_FROM)), F.lit("v1"))
        .otherwise(F.lit("v2"))
    )
    return out.withColumn("version", version)
