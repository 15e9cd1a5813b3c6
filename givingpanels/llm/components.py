"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.session import cut_lineage


def component_of(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The
    number of steps grows with the logarithm of the longest chain.
    """
    edges = cut_lineage(_oriented(links))
    before = None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select("low", "low")).distinct()


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of its neighbours and itself."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return edges.join(smallest, edges.low == smallest.node, "left").select(
        "high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(smallest, "high")
    return joined.select(F.explode(F.array(
        F.struct(F.col("high").alias("high"), F.col("least").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")).select("e.*").where("high <> low").distinct()
