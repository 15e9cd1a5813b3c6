"""Estimates around each state's expansion and under other thresholds, against dense regressions and plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from givingpanels import jobs
from givingpanels.plans.expansion import event_cycles, expansion_event_study


def test_event_cycles(spark):
    rows = [("01", "1/1/10"), ("5", " 2/3/13 "), ("06", "N/A"), ("08", None), ("09", "13/40/12"), ("10", "1/1/2014"), ("11", "7/1/15"), ("11", "7/1/12")]
    found = event_cycles(spark.createDataFrame(rows, "fips string, expansion_date string")).collect()
    assert {r.state_fips: r.event_cycle for r in found} == {1: 2010, 5: 2014, 11: 2012}


def made_up_counties():
    """Four states, two of which expand, with a made-up outcome."""
    rows = []
    for i in range(24):
        for t, cycle in enumerate(range(2004, 2018, 2)):
            if (i + t) % 6:
                state = i % 4 + 1
                y = math.sin(3 * i + t * t) + i / 9 + t / 7 + (0.8 * (i % 5) if state <= 2 and cycle >= 2008 + 2 * state else 0)
                rows.append((f"{i:05d}", state, cycle, 0.1 * (i % 5) + 0.05 * (i % 3), y))
    return rows


def test_expansion_study_matches_a_dense_regression(spark):
    rows = made_up_counties()
    county = spark.createDataFrame(rows, "county_fips string, state_fips int, cycle int, pre_uninsured_rate double, y double")
    dates = spark.createDataFrame([("01", "1/1/10"), ("02", "6/1/11"), ("03", "N/A")], "fips string, expansion_date string")
    found = {r.k_val: r for r in expansion_event_study(county, dates, outcomes=[("y", "Y")]).collect()}
    event = {1: 2010, 2: 2012}
    kept = [r for r in rows if r[1] not in event or r[2] - event[r[1]] >= -8]
    times = sorted({r[2] - event[r[1]] for r in kept if r[1] in event})
    assert sorted(found) == times
    assert (found[-2].est, found[-2].se) == (0, 0)
    counties, cycles = sorted({r[0] for r in kept}), sorted({r[2] for r in kept})
    effects = np.array([[float(r[0] == c) for c in counties] + [float(r[2] == c) for c in cycles[1:]] for r in kept])
    slopes = np.array([[r[3] * (r[1] in event and r[2] - event[r[1]] == k) for k in times if k != -2] for r in kept])
    dense = np.linalg.lstsq(np.hstack([slopes, effects]), np.array([r[4] for r in kept]), rcond=None)[0]
    for k, value in zip([k for k in times if k != -2], dense):
        assert math.isclose(found[k].est, value, rel_tol=1e-7, abs_tol=1e-9)
        assert found[k].n_counties == len({r[0] for r in kept if r[1] in event and r[2] - event[r[1]] == k})


def test_expansion_study_without_any_expansion(spark):
    county = spark.createDataFrame(made_up_counties(), "county_fips string, state_fips int, cycle int, pre_uninsured_rate double, y double")
    dates = spark.createDataFrame([], "fips string, expansion_date string")
    assert [tuple(r) for r in expansion_event_study(county, dates, outcomes=[("y", "Y")]).collect()] == [("y", -2, 0.0, 0.0, 0.0, 0.0, 0)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_grid_holds_the_main_estimate(spark, folder, request):
    folder = request.getfixturevalue(folder)
    grid = {(r.kappa, r.min_donors, r.cutoff, r.outcome): r for r in jobs.did_sensitivity_grid(spark, folder).collect()}
    assert len(grid) == 36
    for main in jobs.exposure_did(spark, folder).collect():
        if row := grid.get((0.75, 5, 2008, main.outcome)):
            assert row.n == main.n
            for ours, plain in ((row.est, main.est), (row.se, main.se)):
                assert (ours is None) == (plain is None)
                assert ours is None or math.isclose(ours, plain, rel_tol=1e-7)
    for (kappa, least, cutoff, outcome), row in grid.items():
        assert row.n == grid[0.5, least, cutoff, outcome].n <= grid[kappa, 5, cutoff, outcome].n
