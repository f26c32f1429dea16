"""A bounded sample of labelled text for training small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_pieces(rows: DataFrame, labels: list, size: int, rows_per_label: int, pieces_per_label: int) -> dict:
    """For each label, up to `pieces_per_label` pieces of `size` characters from up to `rows_per_label` rows.

    `rows` has the columns label and text. Rows and pieces are drawn by hash, from all rows and from whole texts; both
    bounds limit what reaches the driver, whatever the size of the input. Most rows are passed over where they lie, so
    that no task gathers more than about the sample.
    """
    found = {}
    counts = {r["label"]: r["count"] for r in rows.filter(F.col("label").isin(labels)).groupBy("label").count().collect()}
    for label in labels:
        draw = F.xxhash64("text", F.lit(1))
        share = min(1.0, 1.2 * rows_per_label / max(1, counts.get(label, 0)))
        near = rows.filter((F.col("label") == label) & (F.pmod(draw, F.lit(1 << 31)) < int(share * (1 << 31))))
        drawn = near.select("text").orderBy(draw).limit(rows_per_label)
        starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / size))
        pieces = drawn.filter(F.length("text") > 0).select("text", F.explode(starts).alias("at"))
        pieces = pieces.select(F.col("text").substr(F.col("at").cast("int") * size + 1, F.lit(size)).alias("piece"))
        found[label] = [r.piece.encode() for r in pieces.orderBy(F.xxhash64("piece", F.lit(2))).limit(pieces_per_label).collect()]
    return found
