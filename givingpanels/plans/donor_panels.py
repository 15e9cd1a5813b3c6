"""From the contribution matrix to donor, county and state panels.

Flow: contributor metadata is classified once; the matrix edge table is cut
to physician rows and valid cycles; gifts are rolled up per donor and cycle
before the ZIP fan-out; donor-cycles are allocated to counties; incumbent
cohorts follow from each donor's first cycle; cells are summarized with one grouped aggregate.
Shuffles fall at the donor join (or none when recipients broadcast), the
donor rollup and the cell aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from givingpanels.functions import presets
from givingpanels.functions.columns import normalize_zip
from givingpanels.operators import geo, matrix, panels
from givingpanels.operators.joins import join_dimension
from givingpanels.sources.tables import (CONTRIBUTOR_ALIASES, RECIPIENT_ALIASES, read_table,
                                         read_aliased)


@dataclass
class MatrixInputs:
    cells: DataFrame          # matrix_row, matrix_col, amount
    contributors: DataFrame   # resolved metadata + is_physician
    recipients: DataFrame     # matrix_col, cycle, recipient_party, recipient_cfscore
    crosswalk_raw: DataFrame  # zip5, county_fips, county_state, county_assignment_weight


def load_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    return matrix.classify_contributors(read_aliased(spark, base_dir, "contributors", CONTRIBUTOR_ALIASES))


def load_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    return matrix.recode_recipients(read_aliased(spark, base_dir, "recipient_cycles", RECIPIENT_ALIASES))


def load_matrix_inputs(spark: SparkSession, base_dir: str) -> MatrixInputs:
    return MatrixInputs(
        cells=read_table(spark, base_dir, "matrix_cells"),
        contributors=load_contributors(spark, base_dir),
        recipients=load_recipients(spark, base_dir),
        crosswalk_raw=read_table(spark, base_dir, "zip_county"),
    )


def physician_classification(contributors: DataFrame) -> DataFrame:
    return contributors.select("matrix_row", "cid", "is_physician")


def contributions(inp: MatrixInputs) -> DataFrame:
    """Every stored cell of physician donors in cycles 1980-2024 with both sides' attributes."""
    donors = inp.contributors.filter("is_physician").select(
        "matrix_row", "cid", "contributor_zipcode", "contributor_state", "contributor_cfscore")
    out = matrix.gather_matrix(inp.cells, donors, inp.recipients)
    return out.select("matrix_row", "matrix_col", "cid", "cycle", "amount", "recipient_cfscore",
                      "recipient_party", "contributor_zipcode", "contributor_state",
                      "contributor_cfscore")


def donor_cycles(inp: MatrixInputs) -> DataFrame:
    return matrix.donor_rollup(contributions(inp))


def crosswalk(inp: MatrixInputs) -> DataFrame:
    return geo.clean_crosswalk(inp.crosswalk_raw)


def allocation(inp: MatrixInputs, donor_cycle: DataFrame | None = None) -> DataFrame:
    dc = donor_cycle if donor_cycle is not None else donor_cycles(inp)
    return geo.allocate_to_counties(dc, crosswalk(inp))


def incumbent_cohorts(donor_cycle: DataFrame,
                      cutoffs=presets.INCUMBENT_CUTOFFS) -> DataFrame:
    """(cohort, cid, first_cycle) for every cutoff."""
    first = donor_cycle.groupBy("cid").agg(F.min("cycle").alias("first_cycle"))
    parts = [
        first.filter(F.col("first_cycle") <= c).select(
            F.lit(panels.cohort_label(c)).alias("cohort"), "cid", "first_cycle")
        for c in cutoffs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PANEL_COLUMNS = ["cid", "county_fips", "state_fips", "cycle", "tilt", "republican_share",
                 "cf_ideology", "contributor_cfscore", "dem_amount", "rep_amount",
                 "total_amount", "scored_amount", "cf_weighted_amount"]


def incumbent_donor_panel(inp: MatrixInputs, cutoff: int = 2008,
                          donor_cycle: DataFrame | None = None) -> DataFrame:
    """Incumbent donor x county x cycle rows with known tilt."""
    dc = donor_cycle if donor_cycle is not None else donor_cycles(inp)
    members = panels.keep_cohort(dc, cutoff).filter(F.col("tilt").isNotNull())
    return allocation(inp, members).select(*PANEL_COLUMNS)


COUNTY_COLUMNS = ["county_fips", "state_fips", "cycle", "n_donors", "pre_uninsured_rate",
                  "sd_tilt", "polarization_tilt", "share_L_tilt", "share_R_tilt",
                  "sd_cf_ideology", "mean_cf_ideology", "polarization_cf", "share_L_cf",
                  "share_R_cf"]


def county_polarization(donor_panel: DataFrame, exposure: DataFrame,
                        min_donors: int = presets.MIN_DONORS,
                        kappa: float = presets.KAPPA) -> DataFrame:
    """County x cycle dispersion and polarization with baseline exposure attached.

    Exposure has one row per county (a bounded dimension) and is broadcast;
    counties without exposure keep a NULL rate.
    """
    cells = panels.cell_polarization(donor_panel, ["county_fips", "state_fips", "cycle"],
                                     min_donors, kappa)
    exp = exposure.select("county_fips", "pre_uninsured_rate")
    return cells.join(F.broadcast(exp), "county_fips", "left").select(*COUNTY_COLUMNS)


def state_polarization(donor_panel: DataFrame, min_donors: int = presets.MIN_DONORS,
                       kappa: float = presets.KAPPA) -> DataFrame:
    cells = panels.cell_polarization(
        donor_panel, ["state_fips", "cycle"], min_donors, kappa,
        extra=[F.count_distinct("county_fips").alias("n_counties")])
    return cells.select("state_fips", "cycle", "n_donors", "n_counties", "sd_tilt",
                        "polarization_tilt", "share_L_tilt", "share_R_tilt", "sd_cf_ideology",
                        "mean_cf_ideology", "polarization_cf", "share_L_cf", "share_R_cf")


def cohort_trends(inp: MatrixInputs, cutoffs=presets.INCUMBENT_CUTOFFS,
                  kappa: float = presets.KAPPA, donor_cycle: DataFrame | None = None) -> DataFrame:
    """Cross-county mean and 95% interval of ideology tails, polarization and SD.

    Members need a known ideology, not a known tilt, and cells have no
    minimum size. Cohorts are tagged on the allocation rows and processed in
    one pass instead of one plan per cohort.
    """
    dc = donor_cycle if donor_cycle is not None else donor_cycles(inp)
    members = panels.keep_cohort(dc, max(cutoffs)).filter(F.col("cf_ideology").isNotNull())
    alloc = geo.allocate_to_counties(members, crosswalk(inp), keep=["first_cycle"])
    labels = F.array(*[F.when(F.col("first_cycle") <= c, F.lit(panels.cohort_label(c))) for c in cutoffs])
    tagged = alloc.withColumn("cohort", F.explode(F.array_compact(labels)))
    left, right = panels.tail_flags("cf_ideology", kappa)
    cells = tagged.groupBy("cohort", "county_fips", "cycle").agg(
        F.avg(left).alias("L"), F.avg(right).alias("R"),
        F.stddev_samp("cf_ideology").alias("sd_p"))
    cells = cells.withColumn("Pi", F.lit(4.0) * F.col("L") * F.col("R"))
    long = panels.melt(cells, ["cohort", "county_fips", "cycle"], ["L", "R", "Pi", "sd_p"])
    out = panels.mean_ci(long, ["cycle", "cohort", "measure"], "value")
    return out.select("cycle", "cohort", "measure", "mean", "ci_lo", "ci_hi")


def trend_series(trends: DataFrame, measure: str = "Pi",
                 cohort: str = "incumbents_<=_2008") -> DataFrame:
    return (trends.filter((F.col("measure") == measure) & (F.col("cohort") == cohort))
            .select("cycle", "mean", "ci_lo", "ci_hi").orderBy("cycle"))


COUNTY_MEASURES = ["sd_tilt", "polarization_tilt", "share_L_tilt", "share_R_tilt",
                   "sd_cf_ideology", "mean_cf_ideology", "polarization_cf", "share_L_cf",
                   "share_R_cf"]


def county_measures_long(county: DataFrame) -> DataFrame:
    return panels.melt(county, ["county_fips", "cycle"], COUNTY_MEASURES)


def county_party_dollars(alloc: DataFrame) -> DataFrame:
    g = alloc.groupBy("county_fips", "cycle").agg(
        F.count(F.lit(1)).alias("n_donors"),
        F.coalesce(F.sum("dem_amount"), F.lit(0.0)).alias("dem_amount"),
        F.coalesce(F.sum("rep_amount"), F.lit(0.0)).alias("rep_amount"),
        F.coalesce(F.sum("all_amount"), F.lit(0.0)).alias("all_amount"))
    tpt = F.col("dem_amount") + F.col("rep_amount")
    return g.withColumn("rep_share_dollars", F.when(tpt > 0, F.col("rep_amount") / tpt))


def panel_coverage(donor_panel: DataFrame, county: DataFrame) -> DataFrame:
    """Rows, distinct donors, counties and states per cycle and overall, for both panels.

    Uses grouping sets so each panel is scanned once for both the per-cycle
    and the overall rows.
    """
    def cover(df: DataFrame, name: str, with_donors: bool) -> DataFrame:
        donors = F.count_distinct("cid") if with_donors else F.lit(None).cast("long")
        g = df.rollup("cycle").agg(
            F.count(F.lit(1)).alias("n_rows"), donors.alias("n_donors"),
            F.count_distinct("county_fips").alias("n_counties"),
            F.count_distinct("state_fips").alias("n_states"),
            F.min("cycle").alias("min_cycle"), F.max("cycle").alias("max_cycle"))
        return g.select(F.lit(name).alias("panel"), "cycle", "n_rows",
                        F.col("n_donors").cast("long").alias("n_donors"), "n_counties",
                        "n_states", "min_cycle", "max_cycle")

    return cover(donor_panel, "donor", True).unionByName(cover(county, "county", False))


def zip_match_report(inp: MatrixInputs, donor_cycle: DataFrame | None = None) -> DataFrame:
    """Per cycle, donor-cycles that lose their ZIP or find no crosswalk county."""
    dc = donor_cycle if donor_cycle is not None else donor_cycles(inp)
    # One row per five-digit ZIP (at most 100,000), so it is always broadcast.
    xw = crosswalk(inp).groupBy("zip5").agg(F.count(F.lit(1)).alias("n_counties"))
    z = dc.withColumn("zip5", normalize_zip("contributor_zipcode", "contributor_state"))
    j = z.join(F.broadcast(xw), "zip5", "left")
    no_zip = F.col("zip5").isNull()
    unmatched = F.col("zip5").isNotNull() & F.col("n_counties").isNull()
    matched = F.col("n_counties").isNotNull()
    return j.groupBy("cycle").agg(
        F.count(F.lit(1)).alias("n_donor_cycles"),
        F.count(F.when(no_zip, 1)).alias("n_no_zip"),
        F.count(F.when(unmatched, 1)).alias("n_unmatched"),
        F.count(F.when(matched, 1)).alias("n_matched"),
        F.count(F.when(matched & (F.col("n_counties") > 1), 1)).alias("n_split"),
        F.coalesce(F.sum(F.when(no_zip | unmatched, F.col("two_party_total"))),
                   F.lit(0.0)).alias("dollars_lost"))


def national_partisan_share(donor_cycle: DataFrame, kappa: float = presets.KAPPA) -> DataFrame:
    left, right = panels.tail_flags("tilt", kappa)
    g = donor_cycle.groupBy("cycle").agg(
        F.count(F.lit(1)).alias("n_donors"),
        F.coalesce(F.sum("dem_amount"), F.lit(0.0)).alias("dem_amount"),
        F.coalesce(F.sum("rep_amount"), F.lit(0.0)).alias("rep_amount"),
        F.count("tilt").alias("n_with_tilt"),
        F.avg(left).alias("share_L"), F.avg(right).alias("share_R"),
        F.avg("tilt").alias("mean_tilt"))
    tpt = F.col("dem_amount") + F.col("rep_amount")
    return g.select("cycle", "n_donors", "dem_amount", "rep_amount",
                    F.when(tpt > 0, F.col("rep_amount") / tpt).alias("rep_dollar_share"),
                    "n_with_tilt", "share_L", "share_R", "mean_tilt")


def party_switchers(donor_cycle: DataFrame) -> DataFrame:
    """Consecutive active cycles of a donor whose tilt changes sign.

    The window is partitioned by donor, so each task sorts only one donor's
    handful of cycles.
    """
    t = donor_cycle.filter(F.col("tilt").isNotNull()).select("cid", "cycle", "tilt")
    w = Window.partitionBy("cid").orderBy("cycle")
    lagged = t.withColumns({"prev_cycle": F.lag("cycle").over(w),
                            "prev_tilt": F.lag("tilt").over(w)})
    switch = ((F.col("prev_tilt") < 0) & (F.col("tilt") > 0)) | (
        (F.col("prev_tilt") > 0) & (F.col("tilt") < 0))
    return lagged.filter(switch).select(
        "cid", "prev_cycle", "cycle", "prev_tilt", "tilt",
        F.when(F.col("tilt") > 0, "to_republican").otherwise("to_democrat").alias("direction"))


def new_donor_entry(alloc: DataFrame, donor_cycle: DataFrame) -> DataFrame:
    first = donor_cycle.groupBy("cid").agg(F.min("cycle").alias("first_cycle"))
    j = alloc.select("cid", "county_fips", "cycle").join(first, "cid", "left")
    g = j.groupBy("county_fips", "cycle").agg(
        F.count(F.lit(1)).alias("n_donors"),
        F.count(F.when(F.col("first_cycle") == F.col("cycle"), 1)).alias("n_new"))
    return g.select("county_fips", "cycle", "n_donors", "n_new",
                    (F.col("n_donors") - F.col("n_new")).alias("n_returning"),
                    (F.col("n_new") / F.col("n_donors")).alias("new_share"))


def donor_retention(donor_cycle: DataFrame) -> DataFrame:
    """Entry cohorts and the share of members active in each later cycle.

    Activity is counted per (entry_cycle, cycle) after tagging each donor-cycle
    with its donor's entry cycle; cohort sizes join as a small per-cycle table.
    """
    active = donor_cycle.select("cid", "cycle").distinct()
    first = active.groupBy("cid").agg(F.min("cycle").alias("entry_cycle"))
    tagged = active.join(first, "cid")
    g = tagged.groupBy("entry_cycle", "cycle").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("entry_cycle").agg(F.count(F.lit(1)).alias("cohort_size"))
    return g.join(F.broadcast(sizes), "entry_cycle").select(
        "entry_cycle", "cycle", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def recipient_concentration(contrib: DataFrame, top_n: int = 10) -> DataFrame:
    """Per cycle: Herfindahl index, top-ten share and top column of physician dollars.

    Dollars are first summed per (cycle, column), so the window ranks one row
    per recipient column; the top-n filter runs as a per-partition group limit
    before the final exchange.
    """
    valid = contrib.filter((F.col("amount") > 0) & F.col("cid").isNotNull())
    per_col = valid.groupBy("cycle", "matrix_col").agg(F.sum("amount").alias("d"))
    w = Window.partitionBy("cycle").orderBy(F.col("d").desc(), F.col("matrix_col").asc())
    top = per_col.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= top_n)
    top_agg = top.groupBy("cycle").agg(
        F.sum("d").alias("top_d"),
        F.min_by("matrix_col", F.col("rk")).alias("top_col"))
    totals = per_col.groupBy("cycle").agg(
        F.count(F.when(F.col("d") > 0, 1)).alias("n_recipients"),
        F.sum("d").alias("total_amount"), F.sum(F.col("d") * F.col("d")).alias("ss"))
    j = totals.join(top_agg, "cycle")
    return j.select("cycle", "n_recipients", "total_amount",
                    (F.col("ss") / (F.col("total_amount") * F.col("total_amount"))).alias("hhi"),
                    (F.col("top_d") / F.col("total_amount")).alias("top10_share"), "top_col")


def physician_share_of_county_dollars(inp: MatrixInputs) -> DataFrame:
    """Physicians' share of all individual donors' positive matrix dollars per county.

    Individual donors' cells are summed per contributor row and cycle before
    the ZIP fan-out, so the crosswalk join sees one row per donor-cycle.
    """
    ind = inp.contributors.filter(F.col("contributor_type") == "I").select(
        "matrix_row", "is_physician",
        normalize_zip("contributor_zipcode", "contributor_state").alias("zip5"))
    rec = inp.recipients.filter(F.col("cycle").between(matrix.FIRST_CYCLE, matrix.LAST_CYCLE))
    cells = inp.cells.filter(F.col("amount") > 0)
    j = join_dimension(cells, rec.select("matrix_col", "cycle"), "matrix_col")
    per_row = j.groupBy("matrix_row", "cycle").agg(F.sum("amount").alias("amount"))
    withd = per_row.join(ind.filter(F.col("zip5").isNotNull()), "matrix_row")
    xw = crosswalk(inp).select("zip5", "county_fips", "county_assignment_weight")
    alloc = join_dimension(withd, xw, "zip5")
    dollars = F.col("amount") * F.col("county_assignment_weight")
    g = alloc.groupBy("county_fips", "cycle").agg(
        F.sum(dollars).alias("all_amount"),
        F.coalesce(F.sum(F.when(F.col("is_physician"), dollars)), F.lit(0.0)).alias("phys_amount"))
    return g.withColumn("phys_share", F.try_divide(F.col("phys_amount"), F.col("all_amount")))


def contributor_id_conflicts(contributors: DataFrame) -> DataFrame:
    g = contributors.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("contributor_zipcode").alias("n_zips"),
        F.count_distinct("occupation").alias("n_occupations"),
        F.bool_or("is_physician").alias("any_physician"),
        F.min("matrix_row").alias("first_row"))
    return g.filter(F.col("n_rows") >= 2)


def occupation_text_profile(contributors: DataFrame) -> DataFrame:
    from givingpanels.functions.columns import matches_occupation, normalized_text
    ind = contributors.filter(F.col("contributor_type") == "I").withColumn(
        "occ", normalized_text("occupation"))
    g = ind.groupBy("occ").agg(F.count(F.lit(1)).alias("n_rows"),
                               F.count_distinct("cid").alias("n_donors"))
    return g.withColumn("is_physician", matches_occupation("occ"))


def roster_rule_agreement(contributors: DataFrame, roster: DataFrame) -> DataFrame:
    """Donors flagged by the occupation rule, the roster, both or neither.

    A full outer join of per-donor rule flags and roster ids; roster ids that
    match no contributor keep a NULL rule flag.
    """
    by_rule = contributors.groupBy("cid").agg(F.bool_or("is_physician").alias("by_rule"))
    ids = roster.filter(F.col("cid").isNotNull()).select("cid").distinct().withColumn(
        "on_roster", F.lit(True))
    j = by_rule.join(ids, "cid", "full")
    return j.groupBy("by_rule", F.coalesce(F.col("on_roster"), F.lit(False)).alias("by_roster")
                     ).agg(F.count(F.lit(1)).alias("n_donors"))
