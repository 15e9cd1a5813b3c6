"""Event study around each state's own coverage expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.functions import presets
from givingpanels.functions.columns import strip_ws
from givingpanels.operators import regression
from givingpanels.plans.estimates import finite, stacked
from givingpanels.session import cut_lineage


def event_cycles(expansions: DataFrame) -> DataFrame:
    """(state_fips, event_cycle): the election cycle of each state's first expansion.

    Dates are month/day/two-digit year; odd years belong to the next cycle.
    States without such a date did not expand and have no row.
    """
    date = strip_ws("expansion_date")
    year = F.year(F.when(date.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"), F.try_to_date(date, "M/d/yy")))
    dated = expansions.select(strip_ws("fips").try_cast("int").alias("state_fips"), (year + year % 2).alias("event_cycle"))
    return dated.dropna().groupBy("state_fips").agg(F.min("event_cycle").alias("event_cycle"))


def expansion_event_study(county: DataFrame, expansions: DataFrame, outcomes=presets.EVENT_OUTCOMES, exposure: str = "pre_uninsured_rate",
                          ref: int = presets.EVENT_REF, k_min: int = presets.EVENT_K_MIN) -> DataFrame:
    """Outcome paths by cycles since the state's expansion, per unit of baseline exposure.

    Counties of states that never expanded stay in with all regressors 0, and so
    help to estimate the cycle effects. Errors are clustered by state; they and
    the bounds are NULL with one state or too few rows. A term collinear with the
    effects and earlier event times has no row.
    """
    # At most one row per state.
    timed = county.where(F.col(exposure).isNotNull()).join(F.broadcast(event_cycles(expansions)), "state_fips", "left").withColumn(
        "k", (F.col("cycle") - F.col("event_cycle")).cast("int")).where(F.coalesce(F.col("k") >= k_min, F.lit(True)))
    names = [o for o, _ in outcomes]
    rows = cut_lineage(stacked(timed, names, ["county_fips", "state_fips", "cycle", "k", exposure]))
    # At most one row per outcome and event time.
    seen = {(r.outcome, r.k): r.n for r in rows.where("k IS NOT NULL").groupBy("outcome", "k").agg(
        F.count_distinct("county_fips").alias("n")).collect()}
    times = {f"k{k}": k for k in sorted({k for _, k in seen}) if k != ref}
    regressed = rows.withColumns({name: F.when(F.col("k") == k, F.col(exposure)).otherwise(0.0) for name, k in times.items()})
    fits = regression.fit_models(regressed, "outcome", "y", list(times), "state_fips", "county_fips", "cycle") if times else {}
    paths = []
    for outcome in names:
        paths.append((outcome, ref, 0.0, 0.0, 0.0, 0.0, seen.get((outcome, ref), 0)))
        f = fits.get(outcome)
        for term, est, se in zip(f.terms, f.estimate, f.se) if f else ():
            k = times[term]
            paths.append((outcome, k, finite(est), finite(se), finite(est - 1.96 * se), finite(est + 1.96 * se), seen[outcome, k]))
    return county.sparkSession.createDataFrame(
        paths, "outcome string, k_val int, est double, se double, ci_lo double, ci_hi double, n_counties long")
