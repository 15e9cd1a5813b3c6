"""Cohorts, cell dispersion, two-pole polarization and interval summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.functions import presets


def cohort_label(cutoff: int) -> str:
    return f"incumbents_<=_{cutoff}"


def with_first_cycle(donor_cycle: DataFrame) -> DataFrame:
    """Donor-cycles with the donor's first cycle; rows without a donor id are dropped.

    A window over the rollup, so the matrix behind it is read once.
    """
    first = F.min("cycle").over(Window.partitionBy("cid"))
    return donor_cycle.filter(F.col("cid").isNotNull()).withColumn("first_cycle", first)


def keep_cohort(donor_cycle: DataFrame, cutoff: int) -> DataFrame:
    """Every donor-cycle (later ones included) of donors who gave at or before ``cutoff``."""
    return with_first_cycle(donor_cycle).filter(F.col("first_cycle") <= cutoff)


def tail_flags(score: Column | str, kappa: float = presets.KAPPA) -> tuple[Column, Column]:
    """0/1 left and right tail indicators; strict, NULL stays NULL."""
    s = F.col(score) if isinstance(score, str) else score
    return (s < -kappa).cast("int"), (s > kappa).cast("int")


def dispersion_aggs(score: str, sd: str, polarization: str, share_l: str, share_r: str,
                    mean: str | None = None, kappa: float = presets.KAPPA) -> list[Column]:
    """Unweighted sample SD, tail shares and the two-pole index of ``score``.

    Shares are over rows with a non-null score; the index is
    4 x share_L x share_R: 1 for an even split between the tails, 0 when a
    tail is empty.
    """
    left, right = tail_flags(score, kappa)
    avg_l, avg_r = F.avg(left), F.avg(right)
    out = [F.stddev_samp(score).alias(sd)]
    if mean:
        out.append(F.avg(score).alias(mean))
    out += [(F.lit(4.0) * avg_l * avg_r).alias(polarization),
            avg_l.alias(share_l), avg_r.alias(share_r)]
    return out


def cell_polarization(panel: DataFrame, keys: Sequence[str], min_n: int = presets.MIN_DONORS,
                      kappa: float = presets.KAPPA, extra: Sequence[Column] = ()) -> DataFrame:
    """Per cell: row count, tilt and ideology dispersion; cells under ``min_n`` dropped."""
    aggs = [F.count(F.lit(1)).alias("n_donors"), *extra]
    aggs += dispersion_aggs("tilt", "sd_tilt", "polarization_tilt", "share_L_tilt",
                            "share_R_tilt", kappa=kappa)
    aggs += dispersion_aggs("cf_ideology", "sd_cf_ideology", "polarization_cf", "share_L_cf",
                            "share_R_cf", mean="mean_cf_ideology", kappa=kappa)
    return panel.groupBy(*keys).agg(*aggs).filter(F.col("n_donors") >= min_n)


def mean_ci(df: DataFrame, keys: Sequence[str], value: str, z: float = 1.96) -> DataFrame:
    """Mean and normal interval mean -/+ z x SD / sqrt(n) over non-null values.

    Bounds are NULL when only one value exists; groups with none are dropped.
    """
    v = F.col(value)
    g = df.filter(v.isNotNull()).groupBy(*keys).agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("_sd"), F.count(v).alias("_n"))
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("_n"))
    return g.select(*keys, "mean", (F.col("mean") - half).alias("ci_lo"),
                    (F.col("mean") + half).alias("ci_hi"))


def melt(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
         name: str = "measure", value: str = "value") -> DataFrame:
    """Wide measure columns into (measure, value) rows; NULL values dropped."""
    long = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        list(ids), list(measures), name, value)
    return long.filter(F.col(value).isNotNull())
