"""County insurance exposure from the yearly estimate files.

One conditional aggregate per (year, county) replaces separate slices and
merges of the adult, low-income, sex and income strata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.functions.columns import county_code, percent_of, strip_ws
from givingpanels.sources import estimate_files

STRATUM_KEY = ["year", "statefips", "countyfips", "geocat", "agecat", "racecat", "sexcat",
               "iprcat"]
STRATA_COLUMNS = ["file_name", "line_no", "year", "version", *STRATUM_KEY[1:],
                  "nipr", "nui", "nic", "pctui"]

COUNTY, ADULTS_18_64, ALL_RACES = 50, 1, 0


def latest_version(strata: DataFrame) -> DataFrame:
    """One row per stratum key: updated estimates beat originals, later lines break ties.

    The window is partitioned by the full key, so each partition holds at
    most a handful of versions.
    """
    v = F.lower(strip_ws(F.coalesce(F.col("version"), F.lit(""))))
    rank = F.when(v == "original", 1).otherwise(2)
    w = Window.partitionBy(*STRATUM_KEY).orderBy(rank.desc(), F.col("line_no").desc())
    return (strata.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(*STRATA_COLUMNS))


def adult_county_strata(latest: DataFrame) -> DataFrame:
    return latest.filter(
        (F.col("geocat") == COUNTY) & (F.col("agecat") == ADULTS_18_64)
        & (F.col("racecat") == ALL_RACES)
        & F.col("statefips").isNotNull() & F.col("countyfips").isNotNull())


def _at(value: str, sex: int, ipr: int):
    return F.max(F.when((F.col("sexcat") == sex) & (F.col("iprcat") == ipr), F.col(value)))


def exposure_panel(latest: DataFrame) -> DataFrame:
    """County x year adult uninsured, sex and income percentages (0-100)."""
    s = adult_county_strata(latest)
    g = s.groupBy("year", "statefips", "countyfips").agg(
        F.count(F.when((F.col("sexcat") == 0) & (F.col("iprcat") == 0), 1)).alias("_base"),
        _at("nipr", 0, 0).alias("pop_18_64"),
        _at("nui", 0, 0).alias("uninsured_18_64_all_income"),
        _at("nipr", 0, 3).alias("pop_18_64_below_138fpl"),
        _at("nui", 0, 3).alias("uninsured_18_64_below_138fpl"),
        _at("nipr", 1, 0).alias("_male"), _at("nipr", 2, 0).alias("_female"),
        _at("nipr", 0, 1).alias("_b200"), _at("nipr", 0, 2).alias("_b250"),
        _at("nipr", 0, 4).alias("_b400"), _at("nipr", 0, 5).alias("_b138_400"),
    ).filter(F.col("_base") > 0)
    den = F.col("pop_18_64")
    return g.select(
        "year", "statefips", "countyfips",
        county_code("statefips", "countyfips").alias("county_fips"),
        "pop_18_64", "uninsured_18_64_all_income", "pop_18_64_below_138fpl",
        "uninsured_18_64_below_138fpl",
        percent_of("uninsured_18_64_all_income", den).alias("pct_uninsured_baseline"),
        percent_of("uninsured_18_64_below_138fpl", den).alias("pct_uninsured_aca_eligible"),
        percent_of("_male", den).alias("pct_male"),
        percent_of("_female", den).alias("pct_female"),
        percent_of("pop_18_64_below_138fpl", den).alias("pct_income_below_138fpl"),
        percent_of("_b200", den).alias("pct_income_below_200fpl"),
        percent_of("_b250", den).alias("pct_income_below_250fpl"),
        percent_of("_b400", den).alias("pct_income_below_400fpl"),
        percent_of("_b138_400", den).alias("pct_income_138_to_400fpl"),
    )


def sex_composition(latest: DataFrame) -> DataFrame:
    s = adult_county_strata(latest).filter(F.col("iprcat") == 0)
    g = s.groupBy("year", "statefips", "countyfips").agg(
        _at("nipr", 0, 0).alias("pop_all"), _at("nipr", 1, 0).alias("pop_male"),
        _at("nipr", 2, 0).alias("pop_female"))
    return g.select("year", county_code("statefips", "countyfips").alias("county_fips"),
                    "pop_all", "pop_male", "pop_female",
                    percent_of("pop_male", "pop_all").alias("pct_male"),
                    percent_of("pop_female", "pop_all").alias("pct_female"))


def income_composition(latest: DataFrame) -> DataFrame:
    s = adult_county_strata(latest).filter(F.col("sexcat") == 0)
    g = s.groupBy("year", "statefips", "countyfips").agg(
        *[_at("nipr", 0, i).alias(f"_n{i}") for i in range(6)])
    return g.select(
        "year", county_code("statefips", "countyfips").alias("county_fips"),
        percent_of("_n3", "_n0").alias("pct_income_below_138fpl"),
        percent_of("_n1", "_n0").alias("pct_income_below_200fpl"),
        percent_of("_n2", "_n0").alias("pct_income_below_250fpl"),
        percent_of("_n4", "_n0").alias("pct_income_below_400fpl"),
        percent_of("_n5", "_n0").alias("pct_income_138_to_400fpl"))


def state_county_gap(latest: DataFrame) -> DataFrame:
    s = latest.filter((F.col("agecat") == ADULTS_18_64) & (F.col("racecat") == ALL_RACES)
                      & (F.col("sexcat") == 0) & (F.col("iprcat") == 0)
                      & F.col("geocat").isin(40, COUNTY))
    is_state, is_county = F.col("geocat") == 40, F.col("geocat") == COUNTY
    g = s.groupBy("year", "statefips").agg(
        F.max(F.when(is_state, F.col("nipr"))).alias("state_nipr"),
        F.sum(F.when(is_county, F.col("nipr"))).alias("county_nipr"),
        F.max(F.when(is_state, F.col("nui"))).alias("state_nui"),
        F.sum(F.when(is_county, F.col("nui"))).alias("county_nui"),
        F.count(F.when(is_county, 1)).alias("n_counties"))
    return g.select("year", "statefips", "state_nipr", "county_nipr",
                    (F.col("county_nipr") - F.col("state_nipr")).alias("gap_nipr"),
                    "state_nui", "county_nui",
                    (F.col("county_nui") - F.col("state_nui")).alias("gap_nui"), "n_counties")


def baseline_exposure(panel: DataFrame, years=(2008, 2009)) -> DataFrame:
    """Per county, the mean pre-reform low-income uninsured share (0-1)."""
    v = F.col("pct_uninsured_aca_eligible")
    g = panel.filter(F.col("year").isin(*years) & v.isNotNull()).groupBy("county_fips").agg(
        F.avg(v / 100.0).alias("pre_uninsured_rate"), F.count(v).cast("int").alias("n_years"))
    return g


def exposure_change(panel: DataFrame, before: int = 2013, after: int = 2016) -> DataFrame:
    p = panel.filter(F.col("year").isin(before, after))
    g = p.groupBy("county_fips").agg(
        F.max(F.when(F.col("year") == before, F.col("pct_uninsured_baseline"))).alias("b0"),
        F.max(F.when(F.col("year") == after, F.col("pct_uninsured_baseline"))).alias("b1"),
        F.max(F.when(F.col("year") == before, F.col("pct_uninsured_aca_eligible"))).alias("e0"),
        F.max(F.when(F.col("year") == after, F.col("pct_uninsured_aca_eligible"))).alias("e1"))
    return g.select("county_fips", F.col("b0").alias(f"baseline_{before}"),
                    F.col("b1").alias(f"baseline_{after}"),
                    (F.col("b1") - F.col("b0")).alias("change_baseline"),
                    F.col("e0").alias(f"eligible_{before}"), F.col("e1").alias(f"eligible_{after}"),
                    (F.col("e1") - F.col("e0")).alias("change_eligible"))


def strata_from_lines(lines: DataFrame) -> DataFrame:
    return estimate_files.parse_strata(lines)


def exposure_from_lines(lines: DataFrame) -> DataFrame:
    return exposure_panel(latest_version(strata_from_lines(lines)))


def yearly_coverage(lines: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per file year: counties covered, counties lost since the file before, gaps and totals.

    A file without any panel row has a row of zeros and NULL totals.
    """
    year = F.regexp_extract("file_name", r"([0-9]{4})", 1).try_cast("int")
    # One row per file: few enough for one task and for a broadcast.
    years = lines.select(year.alias("year")).filter("year IS NOT NULL").distinct().withColumn(
        "next_file", F.lead("year").over(Window.orderBy("year")))
    seen = panel.withColumn("next_seen", F.lead("year").over(Window.partitionBy("county_fips").orderBy("year"))).join(
        F.broadcast(years), "year")
    lost = seen.filter(F.col("next_file").isNotNull() & ~F.col("next_seen").eqNullSafe(F.col("next_file"))).groupBy(
        F.col("next_file").alias("year")).agg(F.count(F.lit(1)).alias("n_lost"))
    pop, uninsured = F.col("pop_18_64"), F.col("uninsured_18_64_all_income")
    both = pop.isNotNull() & uninsured.isNotNull()
    per_year = panel.groupBy("year").agg(
        F.count_distinct("county_fips").alias("n_counties"),
        F.count_if(F.col("pct_uninsured_aca_eligible").isNull()).alias("n_missing"), F.sum(pop).alias("pop_18_64"),
        percent_of(F.sum(F.when(both, uninsured)), F.sum(F.when(both, pop))).alias("pct_uninsured"))
    return years.join(per_year, "year", "left").join(lost, "year", "left").select(
        "year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_counties", "n_lost", "n_missing")],
        "pop_18_64", "pct_uninsured")
