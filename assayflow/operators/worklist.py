"""The order in which robots pick wells, and the place of each on a destination plate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.ordinals import total_before
from assayflow.session import Scratch


def wells_to_pick(pick_plates: DataFrame, pick_wells: DataFrame, samples: DataFrame) -> DataFrame:
    """Pickable wells of pending plates; `urgent` where a stored sample of the well must be sequenced."""
    pending = pick_plates.filter(F.col("state") == rules.PENDING).select("plate_barcode")
    wells = pick_wells.filter(F.col("state") == rules.PICKABLE).join(pending, "plate_barcode", "left_semi")
    content = ["plate_barcode", "root_sample_id", "rna_id"]
    urgent = samples.filter("must_sequence").select(*content, F.lit(True).alias("urgent")).distinct()
    flagged = wells.join(urgent, content, "left").withColumn("urgent", F.coalesce("urgent", F.lit(False)))
    return flagged.select("plate_barcode", "well_index", "root_sample_id", "urgent").dropDuplicates(["plate_barcode", "well_index"])


def pick_worklist(wells: DataFrame, scratch: Scratch) -> DataFrame:
    """`wells_to_pick` with their places: source plates with more urgent wells first, each finished before the next.

    Only the plates are put in order across the table; a plate's own wells, at most 96, are numbered by themselves.
    """
    wells = scratch.keep(wells)
    plates = wells.groupBy("plate_barcode").agg(F.count("*").alias("wells"), F.count_if("urgent").alias("urgent_wells"))
    placed = total_before(plates, [F.desc("urgent_wells"), F.asc("plate_barcode")], "wells", "before", scratch)
    within = F.row_number().over(Window.partitionBy("plate_barcode").orderBy("well_index"))
    place = wells.join(placed.select("plate_barcode", "before"), "plate_barcode").withColumn("place", F.col("before") + within - 1)
    return place.select(
        "plate_barcode",
        "well_index",
        "root_sample_id",
        "urgent",
        (F.floor(F.col("place") / rules.PLATE_SIZE) + 1).alias("destination_plate"),
        (F.col("place") % rules.PLATE_SIZE + 1).cast("int").alias("destination_index"),
    )
