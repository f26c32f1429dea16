"""Exact percentiles per group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, groups: list[str], value: str, percents: list[int], span: int = 4096) -> DataFrame:
    """One row per group that has values: `groups` and p<percent> for each percent.

    The p-th percentile is the smallest value that at least p percent of the group's values do not exceed. Nulls in the
    integer column `value` are left out; a null in `groups` belongs in a struct, where it equals other nulls.

    Equal values are counted first. Bins of `span` neighbouring values then tell which bin holds each percentile, and only
    these are put in order, so no task sorts a whole group.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("__n"))
    counts = counts.withColumn("__bin", F.floor(F.col(value) / span))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = counts.groupBy(*groups, "__bin").agg(F.sum("__n").alias("__held")).withColumns(
        {"__before": F.coalesce(F.sum("__held").over(earlier), F.lit(0)), "__all": F.sum("__held").over(whole)}
    )
    ranks = [F.struct(F.lit(p).alias("__p"), F.expr(f"greatest(1, (__all * {p} + 99) div 100) - __before").alias("__rank")) for p in percents]
    wanted = bins.select(*groups, "__bin", "__held", F.inline(F.array(*ranks))).filter("__rank between 1 and __held").drop("__held")
    upto = Window.partitionBy(*groups, "__bin", "__p").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.join(wanted, [*groups, "__bin"]).withColumn("__upto", F.sum("__n").over(upto)).filter("__upto >= __rank")
    return reached.groupBy(*groups).agg(*[F.min(F.when(F.col("__p") == p, F.col(value))).alias(f"p{p}") for p in percents])
