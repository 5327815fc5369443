"""Exact quantiles of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(value: Column) -> Column:
    """A range number that never falls as the value grows; a range spans about 3% of its values."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value) * 1e6) * 32)).cast("int")


def exact_quantiles(rows: DataFrame, by: str, value: str, percents: list[int]) -> DataFrame:
    """For each group and percentage, the smallest value that at least that part of the group's values do not exceed.

    Values are counted first by range, which tells the range each quantile lies in; only
    that range's distinct values are then put in order. Returns (by, percent, quantile);
    NULL values do not count, and a group without values has no row.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", _range_of(F.col(value)))
    group = Window.partitionBy(by)
    ranges = (
        counts.groupBy(by, "_range")
        .agg(F.sum("_n").alias("_in"))
        .withColumn("_upto", F.sum("_in").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_all", F.sum("_in").over(group))
        .withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
        .withColumn("_rank", F.ceil(F.col("percent") * F.col("_all") / 100))
        .filter((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_in")))
        .select(by, "_range", "percent", (F.col("_rank") - F.col("_upto") + F.col("_in")).alias("_rank"))
    )
    within = Window.partitionBy(by, "percent").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.join(ranges, [by, "_range"])
        .withColumn("_upto", F.sum("_n").over(within))
        .filter(F.col("_upto") >= F.col("_rank"))
        .groupBy(by, "percent")
        .agg(F.min(value).alias("quantile"))
    )
