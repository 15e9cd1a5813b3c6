"""Small hand-built cases with values worked out by hand or dense NumPy."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from givingpanels.functions.columns import (classify_occupation, format_fixed, normalize_zip,
                                            recode_party)
from givingpanels.operators import describe, geo, matrix, regression
from givingpanels.plans import donor_panels as dp
from givingpanels.plans import exposure, ideology, recipients, survey
from givingpanels.plans.gift_matrix import write_matrix
from givingpanels.plans.ideology import reciprocal_scaling
from givingpanels.sources import estimate_files


def test_occupation_rule(spark):
    rows = [("I", "Family PHYSICIAN", True), ("I", "cardiology", True),
            ("I", "orthopedic surgeon", True), ("I", "speech-language pathologist", True),
            ("I", "speech pathologist", False), ("I", "physician assistant", False),
            ("I", "veterinary surgeon", False), ("I", "physicians", False), ("I", "MD", False),
            ("I", None, False), ("C", "physician", False), ("i", "physician", False),
            ("I ", "physician", False), (None, "physician", False),
            ("I", "\tInternist \n", True)]
    df = spark.createDataFrame(rows, "kind string, occ string, want boolean")
    got = df.select(classify_occupation("kind", "occ").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_party_recode(spark):
    rows = [("100", "democrat"), (" Dem ", "democrat"), ("200", "republican"), ("GOP", "republican"),
            ("328", None), (None, None), ("100.0", None), ("", None), (" Democrat ", "democrat")]
    df = spark.createDataFrame(rows, "p string, want string")
    assert all(r[0] == r[1] for r in df.select(recode_party("p"), "want").collect())


def test_zip_repair(spark):
    rows = [("02139-0001", "MA", "02139"), ("2139", "MA", "02139"), ("21391234", "ma", "02139"),
            ("21391234", "TX", "21391"), ("21391234", None, "21391"), ("6011234", "PR", "60112"),
            ("n/a", "MA", None), (None, "MA", None), ("02139.0", "MA", "02139")]
    df = spark.createDataFrame(rows, "z string, s string, want string")
    assert all(r[0] == r[1] for r in df.select(normalize_zip("z", "s"), "want").collect())


CONTRIB = [
    # cid, cycle, amount, score, party, zip, state
    (1, 1996, 40.0, -0.5, "democrat", "02139", "MA"),
    (1, 2008, 100.0, -1.0, "democrat", "02139", "MA"),
    (1, 2008, 300.0, -0.8, "democrat", "02139", "MA"),
    (2, 2008, 200.0, 1.0, "republican", "21391234", "MA"),
    (3, 2008, 700.0, 1.0, "republican", "2139", "MA"),
    (3, 2008, 100.0, -1.0, "democrat", "2139", "MA"),
    (4, 2008, 50.0, None, "republican", "02139-0001", "MA"),
    (5, 2008, 400.0, -1.25, " Democrat ", "02860", "RI"),
    (6, 2008, 80.0, 0.25, None, "02139", "MA"),
    (7, 2010, 500.0, 1.0, "republican", "02139", "MA"),
    (8, 2008, -25.0, -1.0, "democrat", "02139", "MA"),
    (8, 2010, 60.0, -1.0, "democrat", "02139", "MA"),
    (9, 2008, 90.0, 1.0, "republican", None, "MA"),
    (10, 2008, 70.0, 1.0, "republican", "99999", "AK"),
]


@pytest.fixture(scope="module")
def contrib(spark):
    rows = [(i, 100 + i, c, cy, a, s, p, z, st, None)
            for i, (c, cy, a, s, p, z, st) in enumerate(CONTRIB)]
    return spark.createDataFrame(rows, (
        "matrix_row long, matrix_col long, cid long, cycle int, amount double, "
        "recipient_cfscore double, recipient_party string, contributor_zipcode string, "
        "contributor_state string, contributor_cfscore double"))


@pytest.fixture(scope="module")
def crosswalk(spark):
    raw = spark.createDataFrame(
        [("02139", "25017", "MA", 1.0), ("02860", "44007", "RI", 0.75), ("2860", "25017", "MA", 0.25),
         ("02139", "25017", "MA", 1.0)],
        "zip5 string, county_fips string, county_state string, county_assignment_weight double")
    return geo.clean_crosswalk(raw)


def test_donor_panels(spark, contrib, crosswalk):
    dc = matrix.donor_rollup(contrib)
    assert dc.count() == 11
    d1 = dc.filter("cid = 1 and cycle = 2008").first()
    assert d1.rep_amount == 0.0 and math.isclose(d1.cf_ideology, -0.85)
    alloc = geo.allocate_to_counties(dc, crosswalk)
    assert alloc.count() == 10
    five = {r.county_fips: r.dem_amount for r in alloc.filter("cid = 5").collect()}
    assert five == {"44007": 300.0, "25017": 100.0}
    panel = geo.allocate_to_counties(dp.panels.keep_cohort(dc, 2008), crosswalk).filter(F.col("tilt").isNotNull())
    assert panel.count() == 7
    expo = spark.createDataFrame([("25017", 0.05)], "county_fips string, pre_uninsured_rate double")
    county = dp.county_polarization(panel.select(*dp.PANEL_COLUMNS), expo).collect()
    assert len(county) == 1
    c = county[0]
    assert c.n_donors == 5 and c.pre_uninsured_rate == 0.05
    assert math.isclose(c.sd_tilt, 1.054751, rel_tol=1e-6)
    assert (c.share_L_tilt, c.share_R_tilt) == (0.4, 0.4)
    assert math.isclose(c.polarization_tilt, 0.64)
    assert math.isclose(c.sd_cf_ideology, 1.127959, rel_tol=1e-6)
    assert math.isclose(c.mean_cf_ideology, -0.0875)
    assert (c.share_L_cf, c.share_R_cf, c.polarization_cf) == (0.5, 0.25, 0.5)
    # Law: tilt = 2 x republican_share - 1.
    for r in dc.filter("tilt is not null").collect():
        assert math.isclose(r.tilt, 2 * r.republican_share - 1, abs_tol=1e-12)
    s = describe.quantile_summary(panel, ["total_amount"], ["cid", "county_fips", "cycle"]).first()
    assert math.isclose(s.mean, 270) and math.isclose(s.sd, 268.886593, rel_tol=1e-6)
    assert s.N == 7
    assert np.allclose([s.q0, s.q1, s.q2], [46.0, 200.0, 560.0], rtol=1e-12)


def test_cohort_trends(spark, contrib, crosswalk):
    class Inp:
        pass
    dc = matrix.donor_rollup(contrib)
    # Reuse the plan through a stand-in for the raw inputs.
    from givingpanels.plans import donor_panels
    orig = donor_panels.crosswalk
    donor_panels.crosswalk = lambda inp: crosswalk
    try:
        trends = donor_panels.cohort_trends(Inp(), donor_cycle=dc).collect()
    finally:
        donor_panels.crosswalk = orig
    assert len(trends) == 13
    got = {(r.cohort, r.cycle, r.measure): r for r in trends}
    L = got[("incumbents_<=_2008", 2008, "L")]
    assert math.isclose(L.mean, 0.7) and math.isclose(L.ci_lo, 0.112, abs_tol=1e-3)
    assert math.isclose(L.ci_hi, 1.288, abs_tol=1e-3)
    pi = got[("incumbents_<=_2008", 2008, "Pi")]
    assert math.isclose(pi.mean, 0.16) and math.isclose(pi.ci_hi, 0.4736, abs_tol=1e-4)
    sd = got[("incumbents_<=_2008", 2008, "sd_p")]
    assert math.isclose(sd.mean, 0.988433, rel_tol=1e-5) and sd.ci_lo is None
    assert ("incumbents_<=_1996", 1996, "sd_p") not in got


# Preamble, padded header and rows of a made-up yearly estimate file.
SAHIE_ROWS = [
    # countyfips, version, sexcat, iprcat, nipr, nui
    (1, "Updated", 0, 0, "1000", "200"), (1, "Original", 0, 0, "900", "300"),
    (1, "Updated", 0, 3, "250", "80"), (1, "Updated", 1, 0, "480", "110"),
    (1, "Updated", 2, 0, "520", "90"), (3, "", 0, 0, "0", "."), (5, "Updated", 0, 3, "100", "10"),
]


def sahie_lines(spark):
    lines = ["Invented preamble for a test file.", "", 'An unbalanced "quote, with a comma',
             " year , version ,statefips, countyfips ,geocat,agecat,racecat,sexcat,iprcat, nipr ,nui,"
             "nic,pctui,county_name"]
    for cf, ver, sx, ip, nipr, nui in SAHIE_ROWS:
        lines.append(f"2013, {ver} ,1,  {cf},50,1,0,{sx},{ip},  {nipr},  {nui}, 1, 1.0,\"Name, County\"")
    lines += ["", "Source: invented."]
    return spark.createDataFrame([("sahie_2013.csv", i + 1, t) for i, t in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_estimate_files(spark):
    lines = sahie_lines(spark)
    inv = estimate_files.file_inventory(lines).first()
    assert (inv.header_line, inv.preamble_lines, inv.data_lines, inv.other_lines) == (4, 3, 7, 2)
    assert inv.has_version and inv.year == 2013
    panel = {r.county_fips: r for r in exposure.exposure_from_lines(lines).collect()}
    assert set(panel) == {"01001", "01003"}
    a = panel["01001"]
    assert (a.pct_uninsured_baseline, a.pct_uninsured_aca_eligible, a.pct_male, a.pct_female) == (
        20.0, 8.0, 48.0, 52.0)
    assert a.pct_income_below_138fpl == 25.0 and a.pct_income_below_200fpl is None
    b = panel["01003"]
    assert b.pct_uninsured_baseline is None and b.pct_male is None


def test_weighted_survey_shares(spark):
    rows = [(1, 10.0, 18, 1, 2), (1, 20.0, 26, 1, 6), (1, 30.0, 56, 2, 7), (1, 40.0, 55, None, 99),
            (1, 50.0, 17, 1, 2), (0, 60.0, 40, 1, 6)]
    df = spark.createDataFrame(
        [(2010, 5, cf, w, age, hc, ed, 1, 1, 1, 1, 1, 1, 1, 0) for cf, w, age, hc, ed in rows],
        "COUNTYFIP int, PERWT double, AGE int, HCOVANY int, EDUC int".join(["YEAR int, STATEFIP int, ", ""])
        + ", RACE int, POVERTY int, HINSCARE int, HINSCAID int, HCOVPUB int, HCOVPRIV int, SEX int, IND1990 int")
    out = survey.county_shares(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.adult_pop == 100 and math.isclose(r.uninsured_rate, 0.3)
    assert math.isclose(r.restricted_exposure_rate, 0.2)
    assert (r.share_18_25, r.share_26_55, r.share_56_plus) == (0.1, 0.6, 0.3)
    assert (r.pct_lt_hs, r.pct_hs, r.pct_college) == (0.1, 0.2, 0.3)
    assert math.isclose(r.share_18_25 + r.share_26_55 + r.share_56_plus, 1.0)


def test_recipient_shares_and_histogram(spark):
    gifts = spark.createDataFrame(
        [(1, "a", 25.0, "federal:house"), (2, "a", 75.0, "federal:senate"),
         (1, "a", -10.0, "federal:house"), (2, "b", 50.0, "state:lower"), (1, "c", 10.0, None)],
        "cid long, rid string, amount double, seat string").withColumn("cycle", F.lit(2008))
    roster = spark.createDataFrame([(1,), (1,), (None,)], "cid long")
    shares = {r.rid: r.phys_share for r in recipients.physician_share(gifts, roster).collect()}
    assert shares == {"a": 0.25, "b": 0.0, "c": 1.0}
    h = describe.histogram(recipients.physician_share(gifts, roster), "phys_share", 4)
    assert [r["count"] for r in h.orderBy("bin").collect()] == [1, 1, 0, 1]


def test_format_matches_c_rounding(spark):
    df = spark.createDataFrame([(0.0625,), (1234567.5,), (-0.0001,), (2.5,)], "x double")
    got = [r[0] for r in df.select(format_fixed("x", 3)).collect()]
    assert got == ["0.062", "1,234,567.500", "-0.000", "2.500"]
    got0 = [r[0] for r in df.select(format_fixed("x", 0)).collect()]
    assert got0 == ["0", "1,234,568", "-0", "2"]


def unbalanced_panel():
    rows = []
    for i in range(1, 9):
        for t in range(4):
            if (i, t) in ((1, 0), (6, 3)):
                continue
            x = i / 100
            y = i / 10 + t / 20 + (2 * x if t >= 2 else 0) + (((7 * i + 3 * t * t + i * t) % 5) - 2) / 100
            rows.append((i, (i - 1) // 2, 2006 + 2 * t, x, y))
    return rows


def dense_fit(rows, cols_fn, cluster_idx):
    X = np.array([cols_fn(r) for r in rows], dtype=float)
    y = np.array([r[4] for r in rows])
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ b
    inv = np.linalg.inv(X.T @ X)
    groups = sorted({r[cluster_idx] for r in rows})
    meat = np.zeros((X.shape[1], X.shape[1]))
    for g in groups:
        idx = [k for k, r in enumerate(rows) if r[cluster_idx] == g]
        s = X[idx].T @ e[idx]
        meat += np.outer(s, s)
    return b, inv @ meat @ inv, len(groups), len(rows), 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean()))


def test_pooled_and_two_way_fixed_effects(spark):
    rows = unbalanced_panel()
    assert len(rows) == 30
    df = spark.createDataFrame(rows, "county long, state long, cycle int, x double, y double")
    pooled = regression.fit(df, "y", ["x"], cluster="county")
    assert pooled.terms == ["(Intercept)", "x"]
    assert math.isclose(pooled.estimate[1], 10.711584, rel_tol=1e-6)
    assert math.isclose(pooled.se[1], 0.235898, rel_tol=1e-5)
    assert math.isclose(pooled.r2, 0.854505, rel_tol=1e-5)

    treated = df.withColumn("xp", F.col("x") * (F.col("cycle") >= 2010).cast("double"))
    fe = regression.fit(treated, "y", ["xp"], cluster="county", unit="county", period="cycle")
    assert math.isclose(fe.estimate[0], 2.031250, rel_tol=1e-6)
    assert math.isclose(fe.se[0], 0.367922, rel_tol=1e-5)
    assert math.isclose(fe.r2, 0.997901, rel_tol=1e-5)
    # Dense dummy-variable regression gives the same coefficient and sandwich.
    cyc = sorted({r[2] for r in rows})

    def dummies(r):
        return [r[3] * (r[2] >= 2010)] + [float(r[0] == i) for i in range(1, 9)] + [
            float(r[2] == c) for c in cyc[1:]]
    b, v, g, n, r2 = dense_fit(rows, dummies, 0)
    k = 1 + len(cyc)
    c = g / (g - 1) * (n - 1) / (n - k)
    assert math.isclose(fe.estimate[0], b[0], rel_tol=1e-9)
    assert math.isclose(fe.se[0], math.sqrt(c * v[0, 0]), rel_tol=1e-8)
    assert math.isclose(fe.r2, r2, rel_tol=1e-9)


def test_collinear_regressor_is_dropped(spark):
    rows = unbalanced_panel()
    df = spark.createDataFrame(rows, "county long, state long, cycle int, x double, y double")
    fe = regression.fit(df, "y", ["x"], cluster="county", unit="county", period="cycle")
    assert fe.terms == [] and fe.dropped == ["x"]


def test_student_t_p_values():
    assert math.isclose(regression.student_t_two_sided(2.0, 10), 0.0733880347707, rel_tol=1e-8)
    assert math.isclose(regression.student_t_two_sided(0.0, 5), 1.0)


def test_event_study_matches_dense_dummy_regression(spark, sf001):
    from givingpanels import jobs
    from givingpanels.functions import presets
    from givingpanels.plans import estimates

    county = jobs.county_polarization_panel(spark, sf001)
    got = estimates.event_study(county).collect()
    panel = county.filter(F.col("pre_uninsured_rate").isNotNull()).collect()
    event, ref, k_min = presets.EVENT_YEAR, presets.EVENT_REF, presets.EVENT_K_MIN
    checked = 0
    for outcome, _ in presets.EVENT_OUTCOMES:
        rows = [r for r in panel if r[outcome] is not None and r.cycle - event >= k_min]
        ours = {r.k_val: r for r in got if r.outcome == outcome and r.k_val != ref}
        if not ours:
            continue
        ks = sorted(ours)
        counties = sorted({r.county_fips for r in rows})
        cycles = sorted({r.cycle for r in rows})
        # Exposure x event-time dummies, then county and cycle dummies (first of each left out).
        X = np.array([[r.pre_uninsured_rate * float(r.cycle - event == k) for k in ks]
                      + [1.0] + [float(r.county_fips == c) for c in counties[1:]]
                      + [float(r.cycle == c) for c in cycles[1:]] for r in rows])
        assert np.linalg.matrix_rank(X) == X.shape[1]
        y = np.array([float(r[outcome]) for r in rows])
        b, *_ = np.linalg.lstsq(X, y, rcond=None)
        e = y - X @ b
        inv = np.linalg.inv(X.T @ X)
        meat = np.zeros((X.shape[1], X.shape[1]))
        states = sorted({r.state_fips for r in rows})
        for s in states:
            idx = [i for i, r in enumerate(rows) if r.state_fips == s]
            sc = X[idx].T @ e[idx]
            meat += np.outer(sc, sc)
        g, n, kk = len(states), len(rows), len(ks) + len(cycles)
        v = g / (g - 1) * (n - 1) / (n - kk) * inv @ meat @ inv
        for i, k in enumerate(ks):
            assert math.isclose(ours[k].est, b[i], rel_tol=1e-6, abs_tol=1e-9), (outcome, k)
            assert math.isclose(ours[k].se, math.sqrt(v[i, i]), rel_tol=1e-5, abs_tol=1e-9), (outcome, k)
        checked += 1
    assert checked > 0


def test_ideology_scaling_separates_two_camps(spark):
    """Made-up donors who give mostly within their camp, and a little across."""
    cells = [(d, r, 90.0 + (d * r) % 7 if d % 2 == r % 2 else 3.0) for d in range(20) for r in range(8) if (d + 3 * r) % 5]
    cells = spark.createDataFrame(cells, "matrix_row long, matrix_col long, amount double")
    parties = spark.createDataFrame([(r, "republican" if r % 2 else "democrat") for r in range(8)],
                                    "matrix_col long, recipient_party string")
    out = reciprocal_scaling(cells, parties).collect()
    assert len(out) == 28 and all(r.settled for r in out)
    assert all((r.score > 0) == (r.matrix_index % 2 == 1) for r in out)
    longer = {(r.entity, r.matrix_index): r.score for r in reciprocal_scaling(cells, parties, tolerance=1e-6).collect()}
    assert all(abs(longer[r.entity, r.matrix_index] - r.score) < 0.05 for r in out)
    assert not any(r.settled for r in reciprocal_scaling(cells, parties, most_rounds=1).collect())


def test_ideology_rounds_stay_narrow_and_match_a_dense_solution(spark, monkeypatch):
    rng = np.random.default_rng(5)
    m = np.where(rng.random((60, 14)) < 0.4, rng.integers(10, 500, (60, 14)), 0).astype(float)
    m[:, 0] += 5
    m[0] += 1
    cells = spark.createDataFrame([(int(d), int(r), float(m[d, r])) for d, r in zip(*np.nonzero(m))],
                                  "matrix_row long, matrix_col long, amount double")
    widths, cut = [], ideology.cut_lineage
    monkeypatch.setattr(ideology, "cut_lineage", lambda df: widths.append(len(df.columns)) or cut(df))
    parties = spark.createDataFrame([], "matrix_col long, recipient_party string")
    out = reciprocal_scaling(cells, parties, tolerance=1e-6).collect()
    assert len(widths) > 8 and max(widths) <= 6
    dollars = m.sum(0)
    scaled = m / np.sqrt(m.sum(1))[:, None] / np.sqrt(dollars)
    axis = np.linalg.eigh(scaled.T @ scaled)[1][:, -2] / np.sqrt(dollars / dollars.sum())
    ours = {(r.entity, r.matrix_index): r.score for r in out}
    sign = np.sign(axis[3] * ours["recipient", 3])
    assert all(math.isclose(ours["recipient", r], sign * axis[r], abs_tol=1e-5) for r in range(14))
    assert all(math.isclose(ours["donor", d], sign * (m[d] @ axis) / m[d].sum(), abs_tol=1e-5) for d in range(60))


def test_matrix_build_keeps_the_texts_of_gifts_once(spark, tmp_path):
    """Made-up gifts with long, random occupations: no later step stores these again."""
    rng = np.random.default_rng(3)
    said = [rng.bytes(4000).hex() for _ in range(300)]
    gifts = spark.createDataFrame(
        [(i % 100, f"r{i % 7}", 2010 + 2 * (i % 2), 10.0 + i, f"t{i:03d}", said[i]) for i in range(300)],
        "cid long, rid string, cycle int, amount double, transaction_id string, contributor_occupation string").selectExpr(
        "*", "DATE'2010-01-01' AS date", "TIMESTAMP'2010-02-01 00:00:00' AS filed_at", "'I' AS contributor_type",
        "'10001' AS contributor_zipcode", "'NY' AS contributor_state", "0.5D AS candidate_cfscore", "'100' AS recipient_party",
        "'federal:house' AS seat")
    root = spark.conf.get("spark.checkpoint.dir")
    held = lambda: sum(f.stat().st_size for f in Path(root).rglob("*") if f.is_file())
    before = held()
    assert write_matrix(gifts, str(tmp_path))["aligned"]
    assert held() - before < 1.2 * sum(map(len, said))
    donors = {r.cid: r for r in spark.read.parquet(str(tmp_path / "contributors.parquet")).collect()}
    assert len(donors) == 100 and all(donors[c].most_recent_contributor_occupation == said[200 + c] for c in donors)
    assert [donors[c].matrix_row for c in range(100)] == list(range(1, 101))
    cells = spark.read.parquet(str(tmp_path / "matrix_cells.parquet"))
    assert cells.agg({"amount": "sum"}).first()[0] == sum(10.0 + i for i in range(300))
