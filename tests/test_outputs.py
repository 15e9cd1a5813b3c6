"""Written outputs: reruns leave no old rows, and merging a batch twice changes nothing."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from givingpanels import jobs
from givingpanels.functions.columns import clean_county_code
from givingpanels.operators.describe import quantile_summary
from givingpanels.operators.regression import fit, student_t_two_sided
from givingpanels.plans.build import build_all, merge_latest_filings
from givingpanels.plans.donor_panels import load_recipients
from givingpanels.sources.files import write_parquet
from givingpanels.sources.survey_extract import VARIABLES, import_survey_extract
from givingpanels.sources.tables import SCHEMAS, merge_deliveries
from givingpanels.sources.versions import read_current, replace_table
from tests.compare import assert_same_rows


def test_rerun_leaves_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "out")
    write_parquet(spark.createDataFrame([(1, 2008), (2, 2010)], "v int, cycle int"), path, ["cycle"])
    write_parquet(spark.createDataFrame([(3, 2010)], "v int, cycle int"), path, ["cycle"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2010)]


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    schema = SCHEMAS["itemized_gifts"]
    first = spark.createDataFrame([("t1", *[None] * (len(schema) - 1)), ("t1", *[None] * (len(schema) - 1))], schema)
    other = spark.createDataFrame([("t1", 2010, *[None] * (len(schema) - 2))], schema)
    path = str(tmp_path / "gifts")
    for batch in (first, first, other, other, first):
        merge_latest_filings(spark, batch, path)
    rows = read_current(spark, path).select("transaction_id", "cycle", "n_versions").collect()
    assert [tuple(r) for r in rows] == [("t1", 2010, 3)]


def test_a_stopped_write_leaves_the_version_before(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.createDataFrame([(1, 2008), (2, 2010)], "v int, cycle int"), path, ["cycle"])
    # What a stop in the second write leaves: rows without the mark of success.
    spark.createDataFrame([(3,)], "v int").write.parquet(f"{path}/v000000002/rows")
    (tmp_path / "table/v000000002/rows/_SUCCESS").unlink()
    assert sorted(map(tuple, read_current(spark, path).collect())) == [(1, 2008), (2, 2010)]
    again = replace_table(read_current(spark, path).where("v = 2"), path, ["cycle"])
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in read_current(spark, path).collect()] == [(2, 2010)]


def test_survey_extract_is_read_by_variable_name(spark, tmp_path):
    """Made-up persons in two files with different headers."""
    names = VARIABLES
    for i, order in enumerate((names, ["SAMPLE", *reversed(names)])):
        values = {**{v: str(i) for v in order}, "OCCSOC": "00000A", "INCWAGE": "", "PERWT": "1.5"}
        with gzip.open(tmp_path / f"part{i}.csv.gz", "wt") as f:
            f.write(",".join(order) + "\n" + ",".join(values[v] for v in order) + "\n")
    persons, years = import_survey_extract(spark, str(tmp_path), str(tmp_path / "_table"))
    assert years == (0, 1) and persons.columns == names
    assert {(r.SERIAL, r.PERWT, r.OCCSOC, r.INCWAGE) for r in persons.collect()} == {(i, 1.5, "00000A", None) for i in (0, 1)}
    with gzip.open(tmp_path / "part2.csv.gz", "wt") as f:
        f.write(",".join(v for v in names if v != "POVERTY") + "\n")
    with pytest.raises(ValueError, match="part2.csv.gz lacks POVERTY"):
        import_survey_extract(spark, str(tmp_path), str(tmp_path / "_table"))
    assert read_current(spark, str(tmp_path / "_table")).count() == 2


def test_deliveries_resolve_their_own_names(spark):
    kept = "matrix_row long, cid long, contributor_type string, contributor_cfscore double"
    first = spark.createDataFrame([(1, 5, "I", float("nan"), None, "MA", "XX", "x")],
                                  f"{kept}, most_recent_zipcode string, most_recent_state string, state string, occupation string")
    second = spark.createDataFrame([(2, 6, "I", 0.5, "02139", "RI", "y")], f"{kept}, zipcode string, state string, occupation string").toDF(
        "matrix.row", "cid", "contributor--type", "contributor.cfscore", "zipcode", "state", "occupation")
    rows = merge_deliveries([first, second]).select("matrix_row", "contributor_zipcode", "contributor_state", "contributor_cfscore", "delivery").collect()
    assert [tuple(r) for r in rows] == [(1, None, "MA", None, 0), (2, "02139", "RI", 0.5, 1)]


def test_batch_build_writes_every_table(spark, sf0001, tmp_path):
    report = build_all(spark, sf0001, str(tmp_path))
    county = jobs.county_polarization_panel(spark, sf0001)
    assert report["donors"]["county_panel"]["rows"] == county.count()
    written = read_current(spark, str(tmp_path / "county_panel")).select(*county.columns)
    assert_same_rows(written.collect(), [tuple(r) for r in county.collect()])
    assert read_current(spark, str(tmp_path / "current_gifts")).count() == jobs.gift_latest_filing(spark, sf0001).count()
    assert report["survey"]["first_year"] <= report["survey"]["last_year"]


def test_renamed_columns_are_found(spark, tmp_path):
    spark.createDataFrame([(1, 2008, 0.5, "100")], "matrix_col long, cycle int, cfscore double, Party string").write.parquet(
        str(tmp_path / "recipient_cycles.parquet"))
    row = load_recipients(spark, str(tmp_path)).first()
    assert (row["recipient_party"], row["recipient_cfscore"]) == ("democrat", 0.5)


def test_long_county_codes_survive(spark):
    df = spark.createDataFrame([("123456",), ("1001",), ("x",)], "c string")
    assert [r[0] for r in df.select(clean_county_code("c")).collect()] == ["123456", "01001", None]


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(101).select(F.col("id").cast("double").alias("x"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            row = [tuple(r) for r in quantile_summary(df, ["x"]).collect()][0]
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert {10.0, 50.0, 90.0} <= set(row)


def test_regressor_that_the_unit_effect_absorbs_is_dropped(spark):
    for size in (3, 5, 6, 7):
        rows = [(u, t, 0.1 * u + 0.3, float((u * t) % 5), float(t * t + u)) for u in range(8) for t in range(size)]
        df = spark.createDataFrame(rows, "u int, t int, fixed double, x double, y double")
        assert "fixed" in fit(df, "y", ["fixed", "x"], "u", unit="u").dropped


def test_p_values_of_student_t():
    """One and two degrees of freedom have closed forms; the third value is the tabled 5 % point."""
    assert student_t_two_sided(1.0, 1) == pytest.approx(0.5, rel=1e-12)
    assert student_t_two_sided(-3.0, 2) == pytest.approx(1 - 3 / 11**0.5, rel=1e-12)
    assert student_t_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-10)


def test_yearly_files_are_read_from_disk(spark, tmp_path):
    # Made-up estimate files: one covers two counties, the next only one of them.
    head = "Notes, with a comma\nyear, statefips, countyfips, geocat, agecat, racecat, sexcat, iprcat, nipr, nui, nic, pctui\n"
    (tmp_path / "sahie_2010.csv").write_text(head + "2010,1,1,50,1,0,0,0,100,20,80,20\n2010,1,3,50,1,0,0,0,300,30,270,10\n")
    (tmp_path / "sahie_2011.csv").write_text(head + "2011,1,1,50,1,0,0,0,100,10,90,10\n\nSource: made up\n")
    rows = {r["year"]: r for r in jobs.exposure_coverage(spark, str(tmp_path)).collect()}
    assert [(y, rows[y]["n_counties"], rows[y]["n_lost"]) for y in sorted(rows)] == [(2010, 2, 0), (2011, 1, 1)]
    assert (rows[2010]["pop_18_64"], rows[2010]["pct_uninsured"]) == (400.0, 12.5)


def test_panels_read_the_matrix_once(spark, sf0001):
    for job in (jobs.incumbent_donor_panel, jobs.cohort_trends):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        scans = [line for line in plan.splitlines() if "Relation [" in line and "amount#" in line]
        assert len(scans) == 1
