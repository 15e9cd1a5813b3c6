"""Batch entry points that run the jobs from raw tables to written outputs.

Shared intermediate tables (the donor-cycle rollup) are written once to the
output folder and read back, which cuts lineage and lets the donor panel,
county panel and long-run series share one computation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.functions import presets
from givingpanels.operators import describe, matrix
from givingpanels.plans import donor_panels as dp
from givingpanels.plans import estimates, exposure, recipients, survey
from givingpanels.sources.estimate_files import read_estimate_files
from givingpanels.sources.files import write_csv, write_parquet
from givingpanels.sources.survey_extract import import_survey_extract
from givingpanels.sources.tables import read_table
from givingpanels.sources.versions import current_version, read_current, replace_table
from givingpanels.streaming.gifts import _exists


def _counts(df, **distinct) -> dict:
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_distinct(c).alias(k) for k, c in distinct.items()]).first()
    return row.asDict()


def build_donor_panels(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Contributions, donor panel, county panel and long-run series, with reports."""
    inp = dp.load_matrix_inputs(spark, input_dir)
    report = {"alignment": matrix.check_alignment(inp.cells, inp.contributors,
                                                  inp.recipients).first().asDict()}
    contrib_path = os.path.join(output_dir, "contributions")
    write_parquet(dp.contributions(inp), contrib_path, partition_by=["cycle"])
    contrib = spark.read.parquet(contrib_path)
    dc_path = os.path.join(output_dir, "donor_cycle")
    write_parquet(matrix.donor_rollup(contrib), dc_path)
    dc = spark.read.parquet(dc_path)
    panel, county = write_panels(inp, _estimate_lines(spark, input_dir), output_dir, donor_cycle=dc)
    report["donor_panel"] = _counts(panel, donors="cid")
    report["county_panel"] = _counts(county, counties="county_fips", states="state_fips")
    write_parquet(dp.cohort_trends(inp, donor_cycle=dc), os.path.join(output_dir, "cycle_longrun"))
    write_csv(describe.descriptive_table(panel, presets.DONOR_TABLE_ROWS,
                                         ["cid", "county_fips", "cycle"]),
              os.path.join(output_dir, "sumstats_individual"))
    write_csv(describe.descriptive_table(county.filter(F.col("pre_uninsured_rate").isNotNull()),
                                         presets.COUNTY_TABLE_ROWS, ["county_fips", "cycle"]),
              os.path.join(output_dir, "sumstats_county"))
    write_parquet(estimates.event_study(county), os.path.join(output_dir, "event_study"))
    return report


def write_panels(inp: dp.MatrixInputs, lines: DataFrame, output_dir: str, donor_cycle: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the tables ``donor_panel`` and ``county_panel``, both partitioned by cycle, and return them as read back."""
    panel = replace_table(dp.incumbent_donor_panel(inp, donor_cycle=donor_cycle), os.path.join(output_dir, "donor_panel"), ["cycle"])
    baseline = exposure.baseline_exposure(exposure.exposure_from_lines(lines))
    return panel, replace_table(dp.county_polarization(panel, baseline), os.path.join(output_dir, "county_panel"), ["cycle"])


def panel_report(panel: DataFrame, county: DataFrame) -> DataFrame:
    """Rows, counties and states of both panels per cycle, with the donors' dollars and the counties' mean polarization."""
    def sizes(name: str, df: DataFrame, donors, amount, polarization) -> DataFrame:
        return df.groupBy(F.lit(name).alias("panel"), "cycle").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("county_fips").alias("n_counties"), F.count_distinct("state_fips").alias("n_states"),
            donors.cast("long").alias("n_donors"), amount.cast("double").alias("total_amount"), polarization.cast("double").alias("mean_polarization_tilt"))

    none = F.max(F.lit(None))
    return sizes("donor", panel, F.count_distinct("cid"), F.sum("total_amount"), none).unionByName(
        sizes("county", county, none, none, F.avg("polarization_tilt")))


def _estimate_lines(spark: SparkSession, input_dir: str):
    """Lines of the yearly files in the folder ``sahie_files``, or else of the table ``sahie_lines``."""
    folder = os.path.join(input_dir, "sahie_files")
    return read_estimate_files(spark, folder) if _exists(spark, folder) else read_table(spark, input_dir, "sahie_lines")


def build_exposure_panel(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """County x year exposure panel from the yearly estimate files, as a sorted headed CSV."""
    panel = exposure.exposure_from_lines(_estimate_lines(spark, input_dir))
    path = os.path.join(output_dir, "county_year_sahie_exposure")
    write_csv(panel, path, sort_by=["county_fips", "year"])
    return _counts(spark.read.option("header", True).csv(path), counties="county_fips", years="year")


def build_survey_panel(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Weighted county x year survey shares, moments and covariate models."""
    extract = os.path.join(input_dir, "survey_extract")
    if _exists(spark, extract):
        persons, _ = import_survey_extract(spark, extract, os.path.join(output_dir, "persons"))
    else:
        persons = read_table(spark, input_dir, "acs_persons")
    years = persons.agg(F.min("YEAR").alias("first_year"), F.max("YEAR").alias("last_year")).first()
    shares = survey.county_shares(persons)
    path = os.path.join(output_dir, "county_year_stats")
    write_csv(shares, path, sort_by=["YEAR", "county_id"])
    shares = spark.read.parquet(_as_parquet(spark, shares, os.path.join(output_dir, "_shares")))
    write_csv(survey.moment_summary(shares), os.path.join(output_dir, "summary_stats"))
    models = estimates.covariate_models(spark, shares)
    write_csv(estimates.model_comparison(models), os.path.join(output_dir, "regression_table"))
    return years.asDict()


def _as_parquet(spark, df, path: str) -> str:
    write_parquet(df, path)
    return path


def build_gift_tables(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Valid gifts, a quarantine with reasons, and the current (latest-filing) gifts table."""
    gifts = read_table(spark, input_dir, "itemized_gifts")
    flagged = gifts.withColumn("reason", recipients.reason_expression())
    write_parquet(flagged.filter(F.col("reason").isNull()).drop("reason"),
                  os.path.join(output_dir, "gifts_valid"), partition_by=["cycle"])
    quarantine_path = os.path.join(output_dir, "gifts_quarantine")
    write_parquet(flagged.filter(F.col("reason").isNotNull()), quarantine_path)
    counts = {r["reason"]: r["count"]
              for r in spark.read.parquet(quarantine_path).groupBy("reason").count().collect()}
    counts["valid"] = spark.read.parquet(os.path.join(output_dir, "gifts_valid")).count()
    current = os.path.join(output_dir, "current_gifts")
    merge_latest_filings(spark, gifts, current)
    write_parquet(recipients.directory(read_current(spark, current)), os.path.join(output_dir, "recipient_directory"))
    return counts


def merge_latest_filings(spark: SparkSession, new_rows, current_path: str) -> None:
    """Merge filings into the current-gifts table by transaction id.

    The union of the current table and the new rows is reduced with the same
    latest-filing rule, so an older filing never replaces a newer one. Each
    version of the table lists the batches merged so far by a hash of their rows;
    merging one again changes nothing, the number of versions included. A stop at
    any point leaves the version before, with its list.
    """
    rows = F.xxhash64(*[F.col(c) for c in new_rows.columns]).cast("decimal(38,0)")
    batch = "{}-{}".format(*new_rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(rows), F.lit(0))).first())
    version = current_version(spark, current_path)
    merged, incoming = spark.createDataFrame([(batch,)], "batch string"), new_rows
    if version:
        before = spark.read.parquet(f"{version}/notes")
        if not before.where(F.col("batch") == batch).isEmpty():
            return
        merged = merged.union(before)
        current = spark.read.parquet(f"{version}/rows").withColumnsRenamed({"cid": "contributor_cid", "rid": "recipient_rid"})
        incoming = current.unionByName(new_rows.withColumn("n_versions", F.lit(1).cast("long")))
    replace_table(recipients.latest_filing(incoming), current_path, notes=merged.coalesce(1))


def build_all(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    return {
        "exposure": build_exposure_panel(spark, input_dir, output_dir),
        "donors": build_donor_panels(spark, input_dir, output_dir),
        "survey": build_survey_panel(spark, input_dir, output_dir),
        "gifts": build_gift_tables(spark, input_dir, output_dir),
    }


__all__ = ["build_all", "build_donor_panels", "build_exposure_panel", "build_survey_panel",
           "build_gift_tables", "merge_latest_filings", "panel_report", "write_panels"]
