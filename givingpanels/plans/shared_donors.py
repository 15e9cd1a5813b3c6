"""Recipients whose donors overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.operators.numbering import number_keys
from givingpanels.session import cut_lineage

RECIPIENTS_AT_ONCE = 256


def recipients_sharing_donors(gifts: DataFrame, donors: DataFrame, most: int = 10) -> DataFrame:
    """For each recipient (rid), the ``most`` others with the largest share of common donors.

    ``gifts`` are positive gifts (rid, cid), ``donors`` the distinct ids (cid) that count. overlap is the number of common
    donors over that of the donors of either; ties go to more common donors, then to the smaller id. Recipients meet in
    their donors' lists: a long list is worked off in pieces by several tasks, and pairs are counted where they arise,
    so a recipient to whom most donors give adds no more to the shuffle than one row per partner and task.
    """
    links = cut_lineage(gifts.where("rid IS NOT NULL").select("rid", "cid").distinct().join(donors, "cid", "left_semi"))
    sizes = links.groupBy("rid").agg(F.count("*").alias("n"))
    # Numbers follow the ids' order and are shorter.
    recipients = cut_lineage(number_keys(links, ["rid"], "r").join(sizes, "rid"))
    lists = links.join(recipients, "rid").groupBy("cid").agg(F.sort_array(F.collect_list(F.struct("r", "n"))).alias("held"))
    pieces = lists.where("size(held) > 1").selectExpr(
        "cid", "held", f"explode(sequence(0, size(held) - 1, {RECIPIENTS_AT_ONCE})) AS start").repartition("cid", "start")
    pairs = pieces.selectExpr("held", "start", f"posexplode(slice(held, start + 1, {RECIPIENTS_AT_ONCE})) AS (place, a)").selectExpr(
        "a", "explode(slice(held, start + place + 2, size(held))) AS b")
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    both = shared.select("shared", F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                                                     F.struct(F.col("b").alias("own"), F.col("a").alias("other")))).alias("p"))
    found = both.selectExpr("p.own.r AS r", "p.other.r AS other", "shared", "shared / (p.own.n + p.other.n - shared) AS overlap")
    rank = F.row_number().over(Window.partitionBy("r").orderBy(F.desc("overlap"), F.desc("shared"), "other"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return best.join(recipients, "r").join(recipients.selectExpr("r AS other", "rid AS other_rid", "n AS other_donors"), "other").select(
        "rid", "rank", "other_rid", "shared", "overlap", F.col("n").alias("n_donors"), "other_donors")
