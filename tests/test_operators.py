"""Operator properties: CSV reading, sketches, exact quantiles, histograms, plan shape."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from givingpanels import jobs
from givingpanels.operators import describe, sketches
from givingpanels.sources.files import read_expansion_dates, scan_csv
from givingpanels.sources.tables import read_table


def test_scan_csv_keeps_codes_as_text(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "expansions.csv")
    # A made-up expansion-date file with a byte-order mark and CRLF line ends.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("﻿State, Date of Expansion,Notes,FIPS\r\n")
        f.write("Alabama,N/A,,01\r\nAlaska,9/1/2015,\"late, by vote\",02\r\n")
    df = scan_csv(spark, path)
    assert df.columns == ["State", "Date of Expansion", "Notes", "FIPS"]
    rows = {r.State: r for r in df.collect()}
    assert rows["Alabama"]["Date of Expansion"] is None and rows["Alabama"].FIPS == "01"
    assert rows["Alaska"].Notes == "late, by vote" and rows["Alaska"].FIPS == "02"


def test_distinct_sketch_accuracy(spark, sf001):
    g = read_table(spark, sf001, "itemized_gifts").filter(
        F.col("recipient_rid").isNotNull() & F.col("contributor_cid").isNotNull() & (F.col("amount") > 0))
    both = g.groupBy("recipient_rid", "cycle").agg(
        sketches.approx_distinct("contributor_cid").alias("a"),
        F.count_distinct("contributor_cid").alias("e")).collect()
    small = [r for r in both if r.e <= 20]
    assert all(r.a == r.e for r in small)
    ok = [abs(r.a - r.e) <= 0.05 * r.e for r in both]
    assert sum(ok) >= 0.95 * len(ok)


def test_approx_quantile_rank_bound(spark, sf001):
    panel = jobs.incumbent_donor_panel(spark, sf001)
    got = {r.variable: r for r in sketches.approx_quantiles(panel, ["total_amount", "tilt"]).collect()}
    for var in ("total_amount", "tilt"):
        vals = np.sort(np.array([r[0] for r in panel.select(var).collect() if r[0] is not None]))
        n = len(vals)
        for p, name in ((0.1, "p10"), (0.5, "median"), (0.9, "p90")):
            v = got[var][name]
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = p * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_exact_quantiles_with_heavy_ties(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([np.full(3000, 1.0), rng.normal(size=6000), [np.nan, np.inf]])
    other = rng.exponential(size=500)
    rows = [(i, float(v), float(other[i % 500])) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    got = describe.quantile_summary(df, ["x", "y"], ["id"]).collect()
    con = duckdb.connect()
    finite = vals[np.isfinite(vals)]
    for r in got:
        data = finite if r.variable == "x" else np.array([float(other[i % 500]) for i in range(len(vals))])
        exp = con.execute("SELECT quantile_cont(v, [0.1, 0.5, 0.9]) FROM (SELECT unnest(?) AS v)",
                          [data.tolist()]).fetchone()[0]
        assert np.allclose([r.q0, r.q1, r.q2], exp, rtol=1e-12, atol=1e-12)
        assert r.N == len(data)


def test_histogram_laws(spark):
    df = spark.createDataFrame([(float(v),) for v in [0.0, 0.5, 1.0, 1.0, 0.25]], "v double")
    h = describe.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 1, 2]
    same = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    h2 = describe.histogram(same, "v", 30).collect()
    assert len(h2) == 30 and sum(r["count"] for r in h2) == 2
    assert min(r.bin_lo for r in h2) == 1.5


def test_histogram_leaves_out_nulls_and_takes_no_rows(spark):
    df = spark.createDataFrame([(None,), (1.0,), (3.0,), (None,), (3.0,)], "v double")
    assert [tuple(r) for r in describe.histogram(df, "v", 2).orderBy("bin").collect()] == [(1, 1.0, 2.0, 1), (2, 2.0, 3.0, 2)]
    for nothing in (df.where("v > 9"), df.where("v IS NULL")):
        assert [tuple(r) for r in describe.histogram(nothing, "v", 2).orderBy("bin").collect()] == [(1, None, None, 0), (2, None, None, 0)]


def test_histogram_runs_a_grouped_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        seen.add(1)
        return float(x)

    totals = spark.range(20).groupBy((F.col("id") % 5).alias("k")).agg(F.sum(counted("id")).alias("v"))
    h = describe.histogram(totals, "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 1, 2]
    assert seen.value == 20


BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "givingpanels.jobs"
              and not n.startswith("gift_stream") and n not in {
                  "covariate_models", "model_comparison_table", "exposure_event_study",
                  "exposure_did", "donor_fe_regression", "recipient_ideology_scaling",
                  "did_means_table"}]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf0001, name, capsys):
    df = getattr(jobs, name)(spark, sf0001)
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_flagship_scan_prunes_columns(spark, sf0001, capsys):
    jobs.county_polarization_panel(spark, sf0001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<matrix_row:bigint,matrix_col:bigint,amount:double>" in plan
    assert "most_recent_contributor_occupation" in plan


def test_read_expansion_dates_parses_codes_dates_and_flags(spark):
    d = tempfile.mkdtemp(prefix="expansions-")
    path = os.path.join(d, "expansions.csv")
    # A made-up expansion-date file: byte-order mark, CRLF line ends, N/A,
    # two- and four-digit years, a quoted note with a comma, a code that lost
    # its leading zero, a row without a code and a blank line.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("﻿State,Date of Expansion,Notes,Trigger Law?,FIPS\r\n")
        f.write("Alabama,N/A,,N,01\r\n")
        f.write("Alaska,9/1/15,,N,02\r\n")
        f.write("Idaho,1/1/2020,\"Enrollment began 11/1/2019, early\",Y,16\r\n")
        f.write("Arizona, 1/1/14 ,,y,4\r\n")
        f.write("Nowhere,1/1/14,,N,\r\n")
        f.write("\r\n")
    rows = {r.state: r for r in read_expansion_dates(spark, path).collect()}
    assert set(rows) == {"Alabama", "Alaska", "Idaho", "Arizona"}
    assert rows["Alabama"].state_fips == "01" and rows["Alabama"].expansion_date is None
    assert rows["Alabama"].expanded is False and rows["Alabama"].trigger_law is False
    assert rows["Alaska"].expansion_date == dt.date(2015, 9, 1)
    assert rows["Idaho"].expansion_date == dt.date(2020, 1, 1) and rows["Idaho"].trigger_law is True
    assert rows["Idaho"].notes == "Enrollment began 11/1/2019, early"
    assert rows["Arizona"].state_fips == "04" and rows["Arizona"].expansion_date == dt.date(2014, 1, 1)
