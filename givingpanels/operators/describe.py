"""Descriptive statistics: exact quantiles, summary tables, histograms, profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.functions.columns import format_fixed
from givingpanels.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def long_values(df: DataFrame, variables: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """(variable, value, _tb) rows of finite non-null values of the chosen columns."""
    tb = F.xxhash64(*[F.col(c) for c in tiebreak]) if tiebreak else F.lit(0).cast("long")
    long = df.select(tb.alias("_tb"), *[F.col(v).cast("double").alias(v) for v in variables]
                     ).unpivot(["_tb"], list(variables), "variable", "value")
    v = F.col("value")
    return long.filter(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))


def exact_quantiles(values: DataFrame, probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Interpolated quantiles (position p x (N - 1)) of ``value`` per ``variable``.

    Exact and distributed: rows are range-partitioned on
    (variable, value, tiebreak) and sorted inside partitions, so no task
    holds more than its share even when one value repeats across a third of
    the rows. Global ranks are the per-partition row index plus the counts of
    earlier partitions, taken from a table of (partition, variable) counts
    that is bounded by partitions x variables. Only rows at the needed ranks
    survive the final filter.
    """
    spark = values.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = values.repartitionByRange(n_parts, "variable", "value", "_tb").sortWithinPartitions(
        "variable", "value", "_tb")
    mid = F.monotonically_increasing_id()
    idx = ordered.select("variable", "value", mid.alias("_mid")).withColumns({
        "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    # Written once: ranks and offsets below must come from the same partitions.
    idx = cut_lineage(idx)
    parts = idx.groupBy("_pid", "variable").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    w = Window.partitionBy("variable").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({
        "_offset": F.coalesce(F.sum("_cnt").over(w), F.lit(0)),
        "_n": F.sum("_cnt").over(Window.partitionBy("variable")),
    })
    ranked = idx.join(F.broadcast(parts), ["_pid", "variable"]).withColumn(
        "_rank", F.col("_offset") + F.col("_local") - F.col("_first"))
    # Needed ranks per variable: floor and ceil of p x (N - 1).
    pos = [(i, p) for i, p in enumerate(probs)]
    wanted = parts.select("variable", "_n").distinct().select(
        "variable", "_n", F.explode(F.array(*[
            F.struct(F.lit(i).alias("q"), (F.lit(p) * (F.col("_n") - 1)).alias("h"))
            for i, p in pos])).alias("qq")).select("variable", "_n", "qq.q", "qq.h")
    wanted = wanted.withColumns({"lo": F.floor("h").cast("long"), "hi": F.ceil("h").cast("long")})
    need = wanted.select("variable", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("_rank"))
    picked = ranked.join(F.broadcast(need.distinct()), ["variable", "_rank"]).select(
        "variable", "_rank", "value")
    lo = picked.select("variable", F.col("_rank").alias("lo"), F.col("value").alias("v_lo"))
    hi = picked.select("variable", F.col("_rank").alias("hi"), F.col("value").alias("v_hi"))
    res = wanted.join(lo, ["variable", "lo"]).join(hi, ["variable", "hi"])
    frac = F.col("h") - F.col("lo")
    res = res.withColumn("q_value", F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo")))
    return res.groupBy("variable").pivot("q", list(range(len(probs)))).agg(F.first("q_value"))


def quantile_summary(df: DataFrame, variables: Sequence[str], tiebreak: Sequence[str] = (),
                     probs: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Per variable over finite values: mean, SD, the given quantiles and N."""
    vals = long_values(df, variables, tiebreak)
    moments = vals.groupBy("variable").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.count(F.lit(1)).alias("N"))
    q = exact_quantiles(vals, probs)
    q = q.select("variable", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
    return moments.join(q, "variable", "left")


def descriptive_table(df: DataFrame, rows: Sequence[tuple[str, str, int]],
                      tiebreak: Sequence[str] = ()) -> DataFrame:
    """Labelled table of mean, SD, p10, median, p90 and N as fixed-decimal text."""
    variables = [r[1] for r in rows]
    s = quantile_summary(df, variables, tiebreak)
    spark = df.sparkSession
    labels = spark.createDataFrame(
        [(i + 1, label, var, digits) for i, (label, var, digits) in enumerate(rows)],
        "position int, var string, variable string, digits int")
    j = labels.join(s, "variable", "left")

    def fmt(c: str):
        return F.when(F.col("digits") == 0, format_fixed(c, 0)).otherwise(format_fixed(c, 3))

    return j.select("position", "var", fmt("mean").alias("mean"), fmt("sd").alias("sd"),
                    fmt("q0").alias("p10"), fmt("q1").alias("median"), fmt("q2").alias("p90"),
                    format_fixed(F.coalesce(F.col("N"), F.lit(0)), 0).alias("N")
                    ).orderBy("position")


def bin_edges_table(spark, bins: int) -> DataFrame:
    return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))


def _bin_of(value, lo, hi, bins: int):
    width = (hi - lo) / F.lit(float(bins))
    b = F.floor((value - lo) / width).cast("int") + 1
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins))


def _widen(lo, hi):
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def grouped_histogram(df: DataFrame, value: str, by: Sequence[str], bins: int) -> DataFrame:
    """Equal-width counts over each group's own [min, max]; the last bin is closed.

    Group bounds come from one aggregate and join back on the group keys;
    empty bins come from joining counts onto a generated (group, bin) grid.
    A zero range is widened to [min - 0.5, max + 0.5].
    """
    v = df.filter(F.col(value).isNotNull())
    bounds = v.groupBy(*by).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"),
                                F.count(F.lit(1)).alias("n"))
    lo, hi = _widen(F.col("_mn"), F.col("_mx"))
    bounds = bounds.select(*by, "n", lo.alias("_lo"), hi.alias("_hi"))
    tagged = v.join(bounds, list(by)).withColumn(
        "bin", _bin_of(F.col(value), F.col("_lo"), F.col("_hi"), bins))
    counts = tagged.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "n")
    return out


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width counts over [min, max] of ``value``; empty bins included.

    The bounds are a subquery of the same plan, so that Spark runs the shuffles
    behind ``df`` once for the bounds and the counts.
    """
    v = df.select(F.col(value).cast("double").alias("v")).where("v IS NOT NULL")
    lo, hi = _widen(F.min("v"), F.max("v"))
    bounds = v.agg(F.struct(lo.alias("lo"), hi.alias("hi"))).scalar()
    lo, hi = F.col("bounds.lo"), F.col("bounds.hi")
    counts = v.withColumn("bounds", bounds).groupBy(_bin_of(F.col("v"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    width = (hi - lo) / float(bins)
    return bin_edges_table(df.sparkSession, bins).withColumn("bounds", bounds).join(counts, "bin", "left").select(
        "bin", (lo + (F.col("bin") - 1) * width).alias("bin_lo"), (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def non_null_counts(df: DataFrame, key: str, key_alias: str) -> DataFrame:
    """Per key value (NULL its own group) and every other column: non-null count and rows."""
    others = [c for c in df.columns if c != key]
    g = df.groupBy(F.col(key).alias(key_alias)).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(c) for c in others])
    long = g.unpivot([key_alias, "rows"], others, "column", "non_null")
    return long.select(key_alias, "column", "non_null", "rows")


def normal_quantile_z(conf: float = 0.95) -> float:
    """Two-sided normal critical value (1.96 for 95%), by bisection on erf."""
    target = 1 - (1 - conf) / 2
    lo, hi = 0.0, 10.0
    for _ in range(100):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
