"""Running counts within large groups without sending a whole group to one task.

A window partitioned by file alone would put every line of a huge file in one task. Instead rows are cut into
blocks of consecutive order values: a window runs inside each block (bounded size), block totals are summed with a
window over blocks (one row per block), and the two are added back with an equi-join on (group, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayflow.session import Scratch

DEFAULT_BLOCK = 8192


def running_count(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    flag: Column,
    out_col: str,
    block: int = DEFAULT_BLOCK,
    inclusive: bool = True,
) -> DataFrame:
    """Add `out_col`: the number of rows of the same group, up to this row by `order_col`, where `flag` holds.

    `order_col` must be an integer column unique within a group. With inclusive=False the row itself is not counted.
    """
    blk = "__blk"
    hit = "__hit"
    work = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block))).withColumn(hit, F.when(flag, 1).otherwise(0))
    in_block = Window.partitionBy(*group_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    work = work.withColumn("__within", F.sum(hit).over(in_block))
    totals = work.groupBy(*group_cols, blk).agg(F.sum(hit).alias("__blk_total"))
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__blk_total").over(before), F.lit(0))).drop("__blk_total")
    work = work.join(offsets, on=[*group_cols, blk], how="left")
    total = F.col("__offset") + F.col("__within")
    if not inclusive:
        total = total - F.col(hit)
    return work.withColumn(out_col, total.cast("long")).drop(blk, hit, "__within", "__offset")


def running_max_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value: Column,
    out_col: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add `out_col`: the greatest `value` among earlier rows of the same group by `order_col` (null if none).

    Same blocking as `running_count`: a bounded window inside each block of order values, block maxima combined
    with a window over blocks, and the two joined back on (group, block).
    """
    blk = "__blk"
    work = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block))).withColumn("__v", value)
    in_block = Window.partitionBy(*group_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    work = work.withColumn("__within", F.max("__v").over(in_block))
    maxima = work.groupBy(*group_cols, blk).agg(F.max("__v").alias("__blk_max"))
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.withColumn("__prior", F.max("__blk_max").over(before)).drop("__blk_max")
    work = work.join(offsets, on=[*group_cols, blk], how="left")
    best = F.greatest(F.col("__prior"), F.col("__within"))
    return work.withColumn(out_col, best).drop(blk, "__v", "__within", "__prior")


def total_before(df: DataFrame, order: list[Column], value: str, out_col: str, scratch: Scratch) -> DataFrame:
    """Add `out_col`: the sum of `value` over all rows of the table that come before this one in `order`.

    Rows are dealt by ranges of `order` and written, so that the ranges stay as they are; each range is summed by itself, and the
    totals of the ranges before it, one row each, are added. `order` must leave no ties.
    """
    dealt = scratch.keep(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    earlier = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("__range").agg(F.sum(value).alias("__sum"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("__range", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    summed = dealt.withColumn("__within", F.coalesce(F.sum(value).over(earlier), F.lit(0))).join(offsets, "__range")
    return summed.withColumn(out_col, F.col("__offset") + F.col("__within")).drop("__range", "__within", "__offset")
