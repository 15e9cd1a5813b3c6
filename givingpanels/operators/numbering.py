"""Gapless numbers for distinct keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.session import cut_lineage


def number_keys(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """(*by, name): the distinct keys of ``rows`` numbered from 1 in ascending order, NULL first.

    Keys are sorted in ranges, one range to a task, and counted there; only the
    ranges' sizes, one row each, are summed in one place. Numbers do not depend
    on the order of the input or on where the ranges are cut.
    """
    ranges = rows.select(*by).distinct().repartitionByRange(*by).sortWithinPartitions(*by)
    # The id holds the partition's number above its 33 lowest bits, and the row's place in it.
    placed = cut_lineage(ranges.withColumn("_id", F.monotonically_increasing_id()).select(
        *by, F.shiftright("_id", 33).alias("_range"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_place")))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_range").select(*by, (F.col("_start") + F.col("_place") + 1).alias(name))
