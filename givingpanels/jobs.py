"""Published tables as functions of (spark, base_dir).

Each job reads the raw tables it needs from ``base_dir`` (one Parquet file or
folder per table, named after the table) and returns a lazy DataFrame; the
caller decides whether to collect, count or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.functions import presets
from givingpanels.functions.columns import normalize_zip
from givingpanels.operators import describe, geo, matrix, panels, sketches
from givingpanels.plans import donor_panels as dp
from givingpanels.plans import build, estimates, expansion, exposure, gift_addresses, gift_matrix, recipients, shared_donors, survey
from givingpanels.plans.ideology import reciprocal_scaling
from givingpanels.plans.sensitivity import did_sensitivity
from givingpanels.plans.tilt_change import decompose_tilt_change
from givingpanels.session import scratch_path
from givingpanels.sources.estimate_files import file_inventory, read_estimate_files
from givingpanels.sources.tables import nan_to_null, read_table, table_path

# --- contribution matrix -------------------------------------------------


def physician_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physician flag per contributor row (type and occupation patterns)."""
    return dp.physician_classification(dp.load_contributors(spark, base_dir))


def recipient_party_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipient-cycle columns with party recoded to democrat / republican / NULL."""
    return dp.load_recipients(spark, base_dir).select(
        "matrix_col", "cycle", "recipient_party", "recipient_cfscore")


def matrix_alignment_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan and duplicate index counts of the sparse matrix."""
    inp = dp.load_matrix_inputs(spark, base_dir)
    return matrix.check_alignment(inp.cells, inp.contributors, inp.recipients)


def occupation_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every physician matrix cell in cycles 1980-2024 with both sides' attributes."""
    return dp.contributions(dp.load_matrix_inputs(spark, base_dir))


def donor_cycle_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physician donor x cycle party sums, tilt, Republican share and ideology."""
    return dp.donor_cycles(dp.load_matrix_inputs(spark, base_dir))


def zip_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-digit ZIP per contributor row."""
    c = read_table(spark, base_dir, "contributors", [
        "matrix_row", "most_recent_contributor_zipcode", "most_recent_contributor_state"])
    return c.select("matrix_row", normalize_zip("most_recent_contributor_zipcode",
                                                "most_recent_contributor_state").alias("zip5"))


def crosswalk_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned ZIP-to-county crosswalk."""
    return geo.clean_crosswalk(read_table(spark, base_dir, "zip_county"))


def donor_county_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donor-cycle dollars split across the counties of the donor's ZIP."""
    return dp.allocation(dp.load_matrix_inputs(spark, base_dir))


def incumbent_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donors who gave at or before 2008 and 1996, with their first cycle."""
    return dp.incumbent_cohorts(dp.donor_cycles(dp.load_matrix_inputs(spark, base_dir)))


def incumbent_donor_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incumbent physician donor x county x cycle panel with known tilt."""
    return dp.incumbent_donor_panel(dp.load_matrix_inputs(spark, base_dir))


# --- insurance estimate files -------------------------------------------


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sahie_lines")


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return exposure.latest_version(exposure.strata_from_lines(_lines(spark, base_dir)))


def exposure_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage per year of the exposure panel built from a folder of yearly files."""
    lines = read_estimate_files(spark, folder)
    return exposure.yearly_coverage(lines, exposure.exposure_from_lines(lines))


def sahie_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header position, preamble, data and trailing line counts per yearly file."""
    return file_inventory(_lines(spark, base_dir))


def sahie_strata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stratum rows parsed from the yearly files."""
    return exposure.strata_from_lines(_lines(spark, base_dir))


def sahie_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stratum row per key, updated estimates preferred."""
    return _latest(spark, base_dir)


def sahie_exposure_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """County x year adult uninsured, sex and income percentages."""
    return exposure.exposure_panel(_latest(spark, base_dir))


def sex_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """County x year adult population shares by sex."""
    return exposure.sex_composition(_latest(spark, base_dir))


def income_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """County x year adult shares in five income-to-poverty bands."""
    return exposure.income_composition(_latest(spark, base_dir))


def sahie_state_county_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """State totals against sums of their county rows, per year."""
    return exposure.state_county_gap(_latest(spark, base_dir))


def baseline_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-reform low-income uninsured share per county (2008-2009 mean, 0-1)."""
    return exposure.baseline_exposure(sahie_exposure_panel(spark, base_dir))


def exposure_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in uninsured percentages between 2013 and 2016 per county."""
    return exposure.exposure_change(sahie_exposure_panel(spark, base_dir))


# --- county and state panels --------------------------------------------


def county_polarization_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """County x cycle polarization of incumbent physician donors with baseline exposure."""
    panel = incumbent_donor_panel(spark, base_dir)
    return dp.county_polarization(panel, baseline_exposure(spark, base_dir))


def county_panel_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donor and county panels built from the raw tables, written by cycle, and what the written tables hold."""
    folder = scratch_path(spark, "panels")
    return build.panel_report(*build.write_panels(dp.load_matrix_inputs(spark, base_dir), _lines(spark, base_dir), folder))


def state_polarization_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """State x cycle polarization of incumbent physician donors."""
    return dp.state_polarization(incumbent_donor_panel(spark, base_dir))


def cohort_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-county means and intervals of ideology tails per cycle and cohort."""
    return dp.cohort_trends(dp.load_matrix_inputs(spark, base_dir))


def trend_series(spark: SparkSession, base_dir: str, measure: str = "Pi",
                 cohort: str = "incumbents_<=_2008") -> DataFrame:
    """One measure and cohort of the long-run series, in cycle order."""
    return dp.trend_series(cohort_trends(spark, base_dir), measure, cohort)


def county_measures_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """County panel measures as long (county, cycle, measure, value) rows."""
    return dp.county_measures_long(county_polarization_panel(spark, base_dir))


def county_party_dollars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated physician dollars by party per county and cycle (all donors)."""
    return dp.county_party_dollars(donor_county_allocation(spark, base_dir))


def donor_descriptive_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, SD, percentiles and N of five donor panel variables, as text."""
    return describe.descriptive_table(incumbent_donor_panel(spark, base_dir),
                                      presets.DONOR_TABLE_ROWS,
                                      tiebreak=["cid", "county_fips", "cycle"])


def county_descriptive_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, SD, percentiles and N of six county panel variables, as text."""
    county = county_polarization_panel(spark, base_dir).filter(
        F.col("pre_uninsured_rate").isNotNull())
    return describe.descriptive_table(county, presets.COUNTY_TABLE_ROWS,
                                      tiebreak=["county_fips", "cycle"])


def panel_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, donors, counties and states per cycle of both panels."""
    inp = dp.load_matrix_inputs(spark, base_dir)
    dc = dp.donor_cycles(inp)
    panel = dp.incumbent_donor_panel(inp, donor_cycle=dc)
    county = dp.county_polarization(panel, baseline_exposure(spark, base_dir))
    return dp.panel_coverage(panel, county)


def exposure_terciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarization by cycle in low, middle and high baseline-exposure terciles."""
    from pyspark.sql import Window
    base = baseline_exposure(spark, base_dir)
    # Ranking runs over counties, a bounded dimension (at most one row per county code).
    w = Window.orderBy("pre_uninsured_rate")
    ranked = base.select("county_fips", F.rank().over(w).alias("r"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    terc = ranked.select("county_fips", (F.lit(1) + F.floor(F.lit(3) * (F.col("r") - 1) / F.col("n"))
                                         ).cast("int").alias("tercile"))
    county = county_polarization_panel(spark, base_dir)
    j = county.join(F.broadcast(terc), "county_fips")
    return j.groupBy("tercile", "cycle").agg(
        F.count(F.lit(1)).alias("n_counties"),
        F.avg("polarization_tilt").alias("mean_polarization_tilt"),
        F.avg("polarization_cf").alias("mean_polarization_cf"),
        F.avg("sd_tilt").alias("mean_sd_tilt"))


def zip_match_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cycle, donor-cycles losing their ZIP or finding no county."""
    return dp.zip_match_report(dp.load_matrix_inputs(spark, base_dir))


def national_partisan_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cycle Republican dollar share and tilt tails of physician donors."""
    return dp.national_partisan_share(donor_cycle_measures(spark, base_dir))


def donor_party_switchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donors whose tilt changes sign between consecutive active cycles."""
    return dp.party_switchers(donor_cycle_measures(spark, base_dir))


def new_donor_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time versus returning physician donors per county and cycle."""
    inp = dp.load_matrix_inputs(spark, base_dir)
    dc = dp.donor_cycles(inp)
    return dp.new_donor_entry(dp.allocation(inp, dc), dc)


def donor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry cohorts of physician donors and their retention in later cycles."""
    return dp.donor_retention(donor_cycle_measures(spark, base_dir))


def recipient_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Herfindahl index and top-ten share of physician dollars per cycle."""
    return dp.recipient_concentration(occupation_contributions(spark, base_dir))


def physician_share_of_county_dollars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physicians' share of individual donors' allocated dollars per county and cycle."""
    return dp.physician_share_of_county_dollars(dp.load_matrix_inputs(spark, base_dir))


def contributor_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donor ids on more than one matrix row and how their metadata differ."""
    return dp.contributor_id_conflicts(dp.load_contributors(spark, base_dir))


def occupation_text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalized occupations of individuals with the rule's verdict."""
    return dp.occupation_text_profile(dp.load_contributors(spark, base_dir))


def roster_rule_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donors flagged by the occupation rule versus the roster."""
    return dp.roster_rule_agreement(dp.load_contributors(spark, base_dir),
                                    read_table(spark, base_dir, "donor_roster"))


def approx_distinct_donors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct donors per county and cycle."""
    alloc = donor_county_allocation(spark, base_dir)
    return alloc.groupBy("county_fips", "cycle").agg(
        sketches.approx_distinct("cid").alias("approx_donors"))


def approx_quantile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based percentiles of donor panel variables with exact moments."""
    return sketches.approx_quantiles(incumbent_donor_panel(spark, base_dir),
                                     [v for _, v, _ in presets.DONOR_TABLE_ROWS])


def recipient_ideology_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipient and donor ideology scores by mutual dollar-weighted averaging."""
    inp = dp.load_matrix_inputs(spark, base_dir)
    return reciprocal_scaling(inp.cells, inp.recipients)


# --- survey --------------------------------------------------------------


def _persons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "acs_persons")


def acs_county_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted county x year adult shares from person records."""
    return survey.county_shares(_persons(spark, base_dir))


def acs_state_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted state x year adult coverage shares, any county."""
    return survey.state_shares(_persons(spark, base_dir))


def acs_coverage_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows, weights and identified-county coverage per survey year."""
    return survey.coverage_by_year(_persons(spark, base_dir))


def acs_moment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments of the eight covariates and two outcomes of the county survey panel."""
    return survey.moment_summary(acs_county_shares(spark, base_dir))


def covariate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled and county-year effects models of the survey outcomes."""
    return estimates.covariate_models(spark, acs_county_shares(spark, base_dir))


def model_comparison_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms x models text table of the covariate models."""
    return estimates.model_comparison(covariate_models(spark, base_dir))


def county_panel_with_covariates(spark: SparkSession, base_dir: str) -> DataFrame:
    """County polarization panel with same-year survey and estimate-file rates."""
    county = county_polarization_panel(spark, base_dir)
    acs = acs_county_shares(spark, base_dir).select(
        F.col("county_id").alias("county_fips"), F.col("YEAR").alias("cycle"), "uninsured_rate",
        "pct_poverty", "pct_in_healthcare_industry", "adult_pop")
    sahie = sahie_exposure_panel(spark, base_dir).select(
        "county_fips", F.col("year").alias("cycle"), "pct_uninsured_baseline")
    j = county.join(acs, ["county_fips", "cycle"], "left").join(sahie, ["county_fips", "cycle"], "left")
    return j.select("county_fips", "cycle", "n_donors", "polarization_tilt", "polarization_cf",
                    "pre_uninsured_rate", "uninsured_rate", "pct_poverty",
                    "pct_in_healthcare_industry", "adult_pop", "pct_uninsured_baseline")


def sahie_acs_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate-file versus survey adult uninsured rates per county-year."""
    s = sahie_exposure_panel(spark, base_dir).select(
        "county_fips", "year", (F.col("pct_uninsured_baseline") / 100.0).alias("sahie_rate"))
    a = acs_county_shares(spark, base_dir).select(
        F.col("county_id").alias("county_fips"), F.col("YEAR").alias("year"),
        F.col("uninsured_rate").alias("acs_rate"), "adult_pop")
    j = s.join(a, ["county_fips", "year"])
    return j.select("county_fips", "year", "sahie_rate", "acs_rate",
                    (F.col("acs_rate") - F.col("sahie_rate")).alias("diff"), "adult_pop")


# --- estimates on the county panel --------------------------------------


def exposure_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-study paths of four polarization outcomes on baseline exposure."""
    return estimates.event_study(county_polarization_panel(spark, base_dir))


def exposure_did(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-way fixed-effects difference in differences of county polarization."""
    return estimates.exposure_did(county_polarization_panel(spark, base_dir))


def did_means_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean polarization before/after 2010 by high and low baseline exposure."""
    return estimates.did_means(county_polarization_panel(spark, base_dir),
                               baseline_exposure(spark, base_dir))


def donor_fe_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donor-level tilt on exposure x post with donor and cycle effects."""
    return estimates.donor_fe(incumbent_donor_panel(spark, base_dir),
                              baseline_exposure(spark, base_dir))


def did_sensitivity_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The difference in differences under other tail thresholds, cell sizes and incumbent cutoffs."""
    inputs = dp.load_matrix_inputs(spark, base_dir)
    donors = panels.with_first_cycle(dp.donor_cycles(inputs))
    allocated = geo.allocate_to_counties(donors, dp.crosswalk(inputs), keep=["first_cycle"])
    return did_sensitivity(allocated, baseline_exposure(spark, base_dir))


def expansion_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """County polarization by cycles since the state's own coverage expansion."""
    return expansion.expansion_event_study(county_polarization_panel(spark, base_dir), read_table(spark, base_dir, "state_expansions"))


def tilt_change_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """County changes in mean tilt, split into staying, entering and leaving donors."""
    return decompose_tilt_change(donor_county_allocation(spark, base_dir))


# --- itemized gifts -------------------------------------------------------


def _gifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "itemized_gifts")


def _roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "donor_roster")


def gift_latest_filing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest filing per transaction id with its version count."""
    return recipients.latest_filing(read_table(spark, base_dir, "itemized_gifts", keep_nan=True))


def _current_gifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest filings for further work, with NULL for missing scores."""
    return gift_latest_filing(spark, base_dir).withColumn("candidate_cfscore", nan_to_null(F.col("candidate_cfscore")))


def gift_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every filing with its first failing check, or valid."""
    return recipients.validate_gifts(_gifts(spark, base_dir))


def recipient_attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipients filed under two or more attribute combinations."""
    return recipients.attribute_conflicts(read_table(spark, base_dir, "itemized_gifts", keep_nan=True))


def recipient_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One settled record per recipient id."""
    return recipients.directory(_current_gifts(spark, base_dir))


def contribution_matrix_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contribution matrix built from the gifts, as written with its donor and recipient tables."""
    folder = scratch_path(spark, "gift-matrix")
    gift_matrix.write_matrix(_current_gifts(spark, base_dir), folder)
    return spark.read.parquet(table_path(folder, "matrix_cells"))


def recipients_sharing_donors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten recipients whose rostered donors overlap most with each recipient's own."""
    gifts = recipients.positive_gifts(_current_gifts(spark, base_dir))
    return shared_donors.recipients_sharing_donors(gifts, recipients.roster_ids(_roster(spark, base_dir)))


def gift_address_county_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """County polarization of rostered incumbents, placed by the addresses on their gifts."""
    gifts = _current_gifts(spark, base_dir)
    crosswalk = geo.clean_crosswalk(read_table(spark, base_dir, "zip_county"))
    return gift_addresses.gift_address_county_panel(gifts, _roster(spark, base_dir), crosswalk)


def recipient_totals_by_grain(spark: SparkSession, base_dir: str, cycle: int = 2008) -> DataFrame:
    """Positive dollars per recipient at three grains."""
    return recipients.totals_by_grain(_current_gifts(spark, base_dir), cycle)


def recipient_physician_share(spark: SparkSession, base_dir: str, cycle: int = 2008) -> DataFrame:
    """Each recipient's share of dollars from rostered physicians."""
    return recipients.physician_share(_current_gifts(spark, base_dir),
                                      _roster(spark, base_dir), cycle)


def recipient_share_attributes(spark: SparkSession, base_dir: str, cycle: int = 2008) -> DataFrame:
    """Physician shares with one row per recipient attribute combination."""
    latest = _current_gifts(spark, base_dir)
    shares = recipients.physician_share(latest, _roster(spark, base_dir), cycle)
    return recipients.share_attributes(shares, latest, cycle)


def recipient_share_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-bin histogram of recipients' physician shares."""
    return recipients.share_histogram(recipient_physician_share(spark, base_dir))


def seat_total_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seat, fifty-bin relative histograms of recipient totals."""
    return recipients.seat_histograms(_current_gifts(spark, base_dir))


def facet_share_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physician share histograms by office level and recipient kind."""
    return recipients.facet_histograms(recipient_share_attributes(spark, base_dir))


def gift_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null counts of every gift column per recipient id."""
    # A NaN score is a value here, not a gap.
    return recipients.column_profile(read_table(spark, base_dir, "itemized_gifts", keep_nan=True))


def physician_gift_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cycle and party, rostered physician versus all positive gifts."""
    return recipients.physician_totals(_current_gifts(spark, base_dir), _roster(spark, base_dir))


def top_physician_recipients_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five recipients of physician dollars per recipient state and cycle."""
    return recipients.top_physician_recipients(_current_gifts(spark, base_dir),
                                               _roster(spark, base_dir))


def approx_recipient_donor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct donors per recipient and cycle."""
    return recipients.recipient_donor_counts(_gifts(spark, base_dir))


# --- gift filings as a stream ---------------------------------------------


def _run_upsert_stream(spark: SparkSession, base_dir: str) -> str:
    from givingpanels.session import scratch_path
    from givingpanels.sources.tables import table_path
    from givingpanels.streaming import gifts as stream
    root = scratch_path(spark, "gift-stream")
    target = f"{root}/target"
    q = stream.start_latest_filings(spark, table_path(base_dir, "itemized_gifts"), target,
                                    f"{root}/checkpoint")
    q.awaitTermination()
    return target


def gift_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current gifts after streaming every filing through the latest-filing upsert."""
    from givingpanels.streaming import gifts as stream
    return stream.current_gifts(spark, _run_upsert_stream(spark, base_dir))


def gift_stream_recipient_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running recipient x cycle totals over the stream, amendments applied."""
    from givingpanels.streaming import gifts as stream
    return stream.recipient_totals(spark, _run_upsert_stream(spark, base_dir))


def gift_stream_weekly_physician_dollars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly rostered-physician dollars by gift date over the stream."""
    from givingpanels.streaming import gifts as stream
    return stream.weekly_physician_dollars(spark, _run_upsert_stream(spark, base_dir),
                                           _roster(spark, base_dir))


def gift_stream_late_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filings more than a year after the gift date, per cycle and recipient type."""
    from givingpanels.session import scratch_path
    from givingpanels.sources.tables import table_path
    from givingpanels.streaming import gifts as stream
    root = scratch_path(spark, "late-filings")
    q = stream.start_late_filings(spark, table_path(base_dir, "itemized_gifts"), f"{root}/out",
                                  f"{root}/checkpoint")
    q.awaitTermination()
    return stream.late_filings(spark, f"{root}/out")


def gift_stream_windowed_totals_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily recipient totals by gift date, days closed after a 30-day lateness bound."""
    from givingpanels.session import scratch_path
    from givingpanels.sources.tables import table_path
    from givingpanels.streaming import gifts as stream
    root = scratch_path(spark, "daily-totals")
    q = stream.start_daily_totals(spark, table_path(base_dir, "itemized_gifts"), f"{root}/out",
                                  f"{root}/checkpoint")
    q.awaitTermination()
    return stream.daily_totals(spark, f"{root}/out")


def physician_participation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many surveyed physicians give, and how much for each, by state and cycle."""
    return survey.physician_participation(read_table(spark, base_dir, "acs_persons"), donor_county_allocation(spark, base_dir))
