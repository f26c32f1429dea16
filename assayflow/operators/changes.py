"""Applying a set of changed rows to a table.

Incremental jobs compute only the rows they add or replace; the next state of a table is its unchanged rows plus
those changes. Replacing by key is a left anti join of the table against the changed keys (small next to the table,
so adaptive execution broadcasts them) and a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def apply_changes(base: DataFrame, changes: DataFrame, key: list[str] | None) -> DataFrame:
    """`base` with `changes` applied: appended when `key` is None, else replacing every base row of a changed key.

    `changes` must hold at most one row per key.
    """
    rows = changes.select(*base.columns)
    if key is None:
        return base.unionByName(rows)
    return base.join(rows.select(*key), key, "left_anti").unionByName(rows)
