"""Mergeable sketches for very large panels: distinct counts and quantiles.

Distinct counts use the HyperLogLog sketch aggregate: partial sketches are
built before the shuffle, so a hot group (such as a national committee with
a tenth of all gifts) never funnels its raw rows into one task. In its small
range the sketch stores hashed coupons, which keeps small counts exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: relative standard error about
# 1.04 / sqrt(2^12) = 1.6%, so 5% error bounds hold for the vast majority of groups.
HLL_LG_K = 12


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(df: DataFrame, variables: Sequence[str],
                     probs: Sequence[float] = (0.1, 0.5, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Per variable: exact n, mean and SD; quantiles from a mergeable quantile sketch.

    With ``accuracy`` a, a returned value's rank is within n / a of the exact rank.
    """
    long = df.select(*[F.col(v).cast("double").alias(v) for v in variables]).unpivot(
        [], list(variables), "variable", "value")
    v = F.col("value")
    long = long.filter(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    g = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
        F.percentile_approx(v, list(probs), accuracy).alias("_q"))
    return g.select("variable", "n", "mean", "sd",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "median", "p90"])])
