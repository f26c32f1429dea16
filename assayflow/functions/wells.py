"""Well coordinates: padding, unpadding and the pick-list well number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_report_well(col: Column) -> Column:
    """A letter and one digit gains a leading zero ('A2' -> 'A02'); longer wells stay as they are."""
    return F.when(F.length(col) == 2, F.concat(F.substring(col, 1, 1), F.lit("0"), F.substring(col, 2, 1))).otherwise(col)


def pad_message_well(col: Column) -> Column:
    """Only A1 to H9 gain a zero ('A1' -> 'A01'); any other value is left unchanged."""
    return F.when(col.rlike("^[A-H][1-9]$"), F.concat(F.substring(col, 1, 1), F.lit("0"), F.substring(col, 2, 1))).otherwise(col)


def unpad_well(col: Column) -> Column:
    """Drop a zero that precedes the final run of digits ('A01' -> 'A1', 'B01010' -> 'B1010', 'A10' stays)."""
    return F.regexp_replace(col, r"0(\d+)$", "$1")


def well_index(col: Column) -> Column:
    """Row-by-row well number 1..96 ('B04' -> 16, 'H11' -> 95); null for anything off the plate."""
    ok = col.rlike("^[A-H][0-9]{1,2}$")
    column = F.substring(col, 2, 2).try_cast("int")
    row = F.ascii(F.substring(col, 1, 1)) - F.lit(ord("A"))
    return F.when(ok & (column >= 1) & (column <= 12), row * 12 + column).cast("int")
