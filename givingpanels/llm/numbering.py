"""Positions and running totals within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], order: Column, amount: Column, name: str,
                  buckets: int | None = None) -> DataFrame:
    """Adds ``name``: the total of ``amount`` (never NULL) over the group's rows before this one.

    ``order`` is a long hash. Its values are cut into ranges; the ranges' totals
    are few and summed first, then each range is summed by itself. So a group
    that holds most rows is spread over ``buckets`` tasks (by default the
    session's number of shuffle partitions). Rows of equal order follow one
    another in no fixed order.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_order", order).withColumn("_amount", amount.cast("long"))
    share = F.col("_order") / float(2**64) + 0.5
    ranged = ranged.withColumn("_range", F.least(F.floor(share * buckets), F.lit(buckets - 1)).cast("int"))
    keys = [*group, "_range"]
    totals = ranged.groupBy(*keys).agg(F.sum("_amount").alias("_total"))
    # One row per group and range.
    ahead = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*keys).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(totals, keys)
    return joined.withColumn(name, F.col("_ahead") + F.coalesce(F.sum("_amount").over(inside), F.lit(0))).drop(
        "_order", "_amount", "_range", "_ahead")
