"""What changed between two states of a table, row by row and column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows of `after` that are new or differ, with `change` ('insert' or 'update') and the sorted `changed_columns`.

    `key` identifies a row in both states. Null equals null only. An insert names no columns; rows that are gone are not told.
    """
    columns = sorted(c for c in after.columns if c != key)
    old = before.select(key, F.struct(*columns).alias("__old"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col("__old")[c]), F.lit(c)) for c in columns]
    new = F.col("__old").isNull()
    compared = after.join(old, key, "left").withColumns(
        {
            "change": F.when(new, "insert").otherwise("update"),
            "changed_columns": F.when(new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))),
        }
    )
    return compared.filter(new | (F.size("changed_columns") > 0)).drop("__old")
