"""Weighted county and state shares from person-level survey records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingpanels.functions import presets
from givingpanels.functions.columns import county_code, strip_ws

SHARE_COLUMNS = ["uninsured_rate", "restricted_exposure_rate", "share_18_25", "share_26_55",
                 "share_56_plus", "pct_lt_hs", "pct_hs", "pct_college", "pct_black",
                 "pct_white", "pct_medicaid", "pct_public_cov", "pct_private_cov",
                 "pct_poverty", "pct_in_healthcare_industry"]


def person_flags() -> dict[str, Column]:
    """Boolean flags per person; a NULL flag later counts as false."""
    c = F.col
    uninsured = c("HCOVANY") == 1
    return {
        "uninsured_rate": uninsured,
        "restricted_exposure_rate": uninsured & c("AGE").between(19, 64) & (c("POVERTY") == 1)
        & (c("HINSCARE") == 1) & (c("HINSCAID") == 1),
        "share_18_25": c("AGE").between(18, 25),
        "share_26_55": c("AGE").between(26, 55),
        "share_56_plus": c("AGE") >= 56,
        "pct_lt_hs": c("EDUC") < 3,
        "pct_hs": c("EDUC").between(3, 6),
        "pct_college": (c("EDUC") >= 7) & (c("EDUC") != 99),
        "pct_black": c("RACE") == 2,
        "pct_white": c("RACE") == 1,
        "pct_medicaid": c("HINSCAID") == 2,
        "pct_public_cov": c("HCOVPUB") == 2,
        "pct_private_cov": c("HCOVPRIV") == 2,
        "pct_poverty": c("POVERTY") == 1,
        "pct_in_healthcare_industry": c("IND1990").isin(*presets.HEALTHCARE_INDUSTRY_1990),
    }


def weighted_shares(persons: DataFrame, keys: list[str], shares: list[str],
                    weight: str = "PERWT", extra: dict[str, Column] | None = None) -> DataFrame:
    """``adult_pop`` = sum of weights and each share = weighted flag sum / adult_pop.

    One grouped aggregate of conditional sums; a NULL flag stays in the
    denominator.
    """
    flags = {**person_flags(), **(extra or {})}
    w = F.col(weight)
    aggs = [F.sum(w).alias("adult_pop")]
    aggs += [F.sum(F.when(flags[s], w).otherwise(F.lit(0.0))).alias(f"_{s}") for s in shares]
    g = persons.groupBy(*keys).agg(*aggs)
    return g.select(*keys, "adult_pop",
                    *[F.try_divide(F.col(f"_{s}"), F.col("adult_pop")).alias(s) for s in shares])


def identified(c: str = "COUNTYFIP") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def county_shares(persons: DataFrame) -> DataFrame:
    adults = persons.filter((F.col("AGE") >= 18) & identified())
    g = weighted_shares(adults, ["YEAR", "STATEFIP", "COUNTYFIP"], SHARE_COLUMNS)
    return g.select("YEAR", "STATEFIP", "COUNTYFIP",
                    county_code("STATEFIP", "COUNTYFIP").alias("county_id"), "adult_pop",
                    *SHARE_COLUMNS)


def state_shares(persons: DataFrame) -> DataFrame:
    adults = persons.filter(F.col("AGE") >= 18)
    shares = ["uninsured_rate", "pct_medicaid", "pct_public_cov", "pct_private_cov",
              "identified_share"]
    return weighted_shares(adults, ["YEAR", "STATEFIP"], shares,
                           extra={"identified_share": identified()})


def coverage_by_year(persons: DataFrame) -> DataFrame:
    ident = identified()
    g = persons.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.count_distinct("SERIAL").alias("n_households"),
        F.sum("PERWT").alias("total_weight"),
        F.sum(F.when(ident, F.col("PERWT")).otherwise(0.0)).alias("_idw"),
        F.count_distinct(F.when(ident, F.struct("STATEFIP", "COUNTYFIP"))).alias("n_counties"),
        F.count(F.when(F.col("AGE") >= 18, 1)).alias("n_adults"))
    return g.select("YEAR", "n_persons", "n_households", "total_weight",
                    F.try_divide(F.col("_idw"), F.col("total_weight")).alias("identified_weight_share"),
                    "n_counties", "n_adults")


def moment_summary(panel: DataFrame, rows=presets.SURVEY_SUMMARY_ROWS) -> DataFrame:
    """Mean, SD, min, max and N per labelled variable from one wide aggregate."""
    aggs = []
    for i, (_, var) in enumerate(rows):
        v = F.col(var)
        aggs.append(F.struct(F.lit(i + 1).alias("position"), F.lit(rows[i][0]).alias("variable"),
                             F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
                             F.min(v).alias("min"), F.max(v).alias("max"),
                             F.count(v).alias("n")).alias(f"s{i}"))
    wide = panel.agg(*aggs)
    return wide.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(rows))])))


def physician_participation(persons: DataFrame, allocation: DataFrame) -> DataFrame:
    """Donors and dollars per surveyed physician, by state and cycle.

    Cycles are the even survey years. A state and cycle with donors only, or
    with physicians only, has a row too; its ratios are NULL without physicians.
    """
    cycles = persons.filter(F.col("YEAR") % 2 == 0).select(F.col("YEAR").alias("cycle")).distinct()
    donors = allocation.filter(F.col("state_fips").isNotNull()).groupBy("state_fips", "cycle").agg(
        F.count_distinct("cid").alias("n_donors"), F.sum("total_amount").alias("total_amount"))
    # One row per survey year.
    donors = donors.join(F.broadcast(cycles), "cycle", "left_semi")
    code = strip_ws("OCCSOC")
    practising = reduce(or_, [code.startswith(c) for c in presets.PHYSICIAN_SOC])
    surveyed = persons.filter(practising & (F.col("YEAR") % 2 == 0) & F.col("STATEFIP").isNotNull()).groupBy(
        F.col("STATEFIP").alias("state_fips"), F.col("YEAR").alias("cycle")).agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum("PERWT").alias("n_physicians"))
    counts = {"n_donors": "long", "total_amount": "double", "n_persons": "long", "n_physicians": "double"}
    both = donors.join(surveyed, ["state_fips", "cycle"], "full_outer").select(
        "state_fips", "cycle", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in counts.items()])
    return both.withColumns({"participation": F.try_divide("n_donors", "n_physicians"),
                             "dollars_per_physician": F.try_divide("total_amount", "n_physicians")})
