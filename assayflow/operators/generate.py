"""Generated test plates: create-plate messages with a chosen number of positives per 96-well plate.

A plate spec is a pair (plates, positives): make `plates` plates with exactly `positives` positive wells each. The
specs expand into plate rows and then well rows with `sequence` + `explode`; positive wells are picked per plate by
ranking its 96 wells on a seeded hash, so a seed gives the same plates on every run. Each plate is then folded into
one message body. Work is spread by plate; no step sees more than one plate's wells at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.ids import key_hash, uuid_from

# Well letters of a 96-well plate; wells are numbered A01..A12, B01..B12, ..., H12.
WELL_ROWS = "ABCDEFGH"
WELL_COLUMNS = 12


def validate_plate_specs(specs: DataFrame, max_plates: int) -> int:
    """Check the specs: at least one row, 1 to `max_plates` plates in total, 0 to 96 positives per spec.

    Returns the number of plates; raises ValueError otherwise. The check is one aggregate over the spec table.
    """
    row = specs.agg(
        F.count("*").alias("specs"),
        F.sum("plates").alias("plates"),
        F.min("plates").alias("min_plates"),
        F.min("positives").alias("min_pos"),
        F.max("positives").alias("max_pos"),
        F.count_if(F.col("plates").isNull() | F.col("positives").isNull()).alias("nulls"),
    ).first()
    if row["specs"] == 0 or row["nulls"] > 0:
        raise ValueError("plate specs must be a non-empty list of (plates, positives) pairs")
    total = int(row["plates"] or 0)
    if total < 1 or total > max_plates or row["min_plates"] < 0:
        raise ValueError(f"number of plates to generate must be between 1 and {max_plates}")
    if row["min_pos"] < 0 or row["max_pos"] > rules.PLATE_SIZE:
        raise ValueError(f"positives per plate must be between 0 and {rules.PLATE_SIZE}")
    return total


def _iso(run_time: str):
    return F.date_format(F.to_utc_timestamp(F.lit(run_time).cast("timestamp"), "UTC"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def generate_plates(
    specs: DataFrame,
    lab_id: str,
    seed: int,
    run_time: str,
    max_plates: int,
    barcode_prefix: str = "TEST",
    first_seq: int = 1,
) -> DataFrame:
    """One row per generated plate: delivery envelope (seq, subject, body), plate barcode and positives.

    `specs` has columns spec_id (unique integer giving the order of specs), plates and positives. Barcodes are
    `<prefix>-<run token>-<ordinal>`, where the run token is derived from seed and run time. In each message, well n
    (1..96) has root id `RSID-<barcode><n, two digits>`, RNA id `<barcode>_<well>`, consortium id
    `<barcode><n, two lower-case hex digits>`; positives are fit to pick, other wells negative, and no priority flag
    is set.
    """
    validate_plate_specs(specs, max_plates)
    token = F.upper(F.substring(key_hash(F.lit(seed), F.lit(run_time), salt="plates"), 1, 6))
    # The spec table is small (its plate total is capped above), so a window over it is cheap.
    before = Window.orderBy("spec_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = specs.filter(F.col("plates") > 0).withColumn("__first", F.coalesce(F.sum("plates").over(before), F.lit(0)))
    plates = offsets.select(
        "positives",
        F.explode(F.sequence(F.col("__first"), F.col("__first") + F.col("plates") - 1)).alias("ordinal"),
    ).select(
        "positives",
        "ordinal",
        F.concat_ws("-", F.lit(barcode_prefix), token, F.lpad(F.col("ordinal").cast("string"), 6, "0")).alias("plate_barcode"),
    )
    plates = plates.repartition("plate_barcode")

    n = F.col("n")
    coordinate = F.concat(
        F.substring(F.lit(WELL_ROWS), ((n - 1) / WELL_COLUMNS).cast("int") + 1, 1),
        F.lpad((((n - 1) % WELL_COLUMNS) + 1).cast("string"), 2, "0"),
    )
    wells = plates.select("*", F.explode(F.sequence(F.lit(1), F.lit(rules.PLATE_SIZE))).alias("n"))
    shuffled = Window.partitionBy("plate_barcode").orderBy(key_hash(F.lit(seed), F.col("plate_barcode"), n, salt="wells"))
    wells = wells.withColumn("__rank", F.row_number().over(shuffled))
    positive = F.col("__rank") <= F.col("positives")
    barcode = F.col("plate_barcode")
    sample = F.struct(
        uuid_from(F.lit(seed), barcode, n, salt="sample").alias("sampleUuid"),
        F.concat(F.lit("RSID-"), barcode, F.lpad(n.cast("string"), 2, "0")).alias("rootSampleId"),
        F.concat(barcode, F.lit("_"), coordinate).alias("rnaId"),
        F.concat(barcode, F.lpad(F.lower(F.hex(n)), 2, "0")).alias("cogUkId"),
        coordinate.alias("plateCoordinate"),
        F.lit(False).alias("preferentiallySequence"),
        F.lit(False).alias("mustSequence"),
        positive.alias("fitToPick"),
        F.when(positive, F.lit("positive")).otherwise(F.lit("negative")).alias("result"),
        _iso(run_time).alias("testedDateUtc"),
    )
    per_plate = wells.groupBy("plate_barcode", "ordinal", "positives").agg(
        F.array_sort(F.collect_list(F.struct(n.alias("n"), sample.alias("s")))).alias("__wells")
    )
    body = F.to_json(
        F.struct(
            uuid_from(F.lit(seed), barcode, salt="message").alias("messageUuid"),
            _iso(run_time).alias("messageCreateDateUtc"),
            F.struct(
                F.lit(lab_id).alias("labId"),
                barcode.alias("plateBarcode"),
                F.transform("__wells", lambda w: w["s"]).alias("samples"),
            ).alias("plate"),
        )
    )
    return per_plate.select(
        (F.lit(first_seq) + F.col("ordinal")).cast("long").alias("seq"),
        F.lit(rules.CREATE_SUBJECT).alias("subject"),
        body.alias("body"),
        "plate_barcode",
        F.col("positives").cast("int").alias("positives"),
    )


def plate_summary(generated: DataFrame) -> DataFrame:
    """Per generated plate: barcode and a note of its number of positives."""
    return generated.select(
        "plate_barcode",
        F.concat(F.lit("number of positives: "), F.col("positives").cast("string")).alias("description"),
    )


def feed(generated: DataFrame) -> DataFrame:
    """The generated plates as deliveries of the message feed."""
    return generated.select("seq", "subject", "body")
