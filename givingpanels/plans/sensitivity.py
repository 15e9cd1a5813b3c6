"""How far the effect of exposure depends on thresholds that the analyst chose."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.functions import presets
from givingpanels.operators import panels, regression
from givingpanels.plans.estimates import finite, stacked, treated
from givingpanels.session import cut_lineage

OUTCOMES = ("polarization_cf", "polarization_tilt")


def did_sensitivity(allocated: DataFrame, exposure: DataFrame, kappas: Sequence[float] = (0.5, 0.75, 0.875),
                    min_donors: Sequence[int] = (5, 10, 20), cutoffs: Sequence[int] = presets.INCUMBENT_CUTOFFS,
                    event: int = presets.EVENT_YEAR) -> DataFrame:
    """The difference in differences for every tail threshold, smallest cell and incumbent cutoff.

    ``allocated`` holds donor-cycles by county with each donor's ``first_cycle``.
    It is read once: cells are summed up per cutoff with the tails of every
    threshold side by side, and only these few county cells are repeated for each
    combination. A combination without an estimate keeps its row.
    """
    members = allocated.where(F.col("tilt").isNotNull()).withColumn(
        "cutoff", F.explode(F.array_compact(F.array(*[F.when(F.col("first_cycle") <= c, F.lit(c)) for c in cutoffs]))))
    poles = []
    for kappa in kappas:
        index = {}
        for outcome, score in zip(OUTCOMES, ("cf_ideology", "tilt")):
            left, right = panels.tail_flags(score, kappa)
            index[outcome] = F.lit(4.0) * F.avg(left) * F.avg(right)
        poles.append(F.struct(F.lit(float(kappa)).alias("kappa"), *[c.alias(o) for o, c in index.items()]))
    cells = members.groupBy("cutoff", "county_fips", "state_fips", "cycle").agg(F.count(F.lit(1)).alias("n_donors"), F.array(*poles).alias("poles"))
    large = F.array_compact(F.array(*[F.when(F.col("n_donors") >= m, F.lit(m)) for m in min_donors]))
    # One row per county.
    known = exposure.where("pre_uninsured_rate IS NOT NULL").select("county_fips", "pre_uninsured_rate")
    grid = cells.join(F.broadcast(known), "county_fips").withColumn("min_donors", F.explode(large)).withColumn("pole", F.explode("poles"))
    panel = grid.select("*", "pole.*").withColumn("treated", treated("pre_uninsured_rate", event))
    rows = stacked(panel, list(OUTCOMES), ["kappa", "min_donors", "cutoff", "treated", "state_fips", "county_fips", "cycle"])
    keys = ["kappa", "min_donors", "cutoff", "outcome"]
    rows = cut_lineage(rows.withColumn("model", F.concat_ws(" ", *keys)))
    fits = regression.fit_models(rows, "model", "y", ["treated"], "state_fips", "county_fips", "cycle")
    # At most one row per combination.
    sizes = {r.model: r for r in rows.groupBy("model").agg(F.count_distinct("county_fips").alias("counties"), F.avg("y").alias("mean")).collect()}
    found = []
    for combination in product(map(float, kappas), min_donors, cutoffs, OUTCOMES):
        model = " ".join(map(str, combination))
        f, size = fits.get(model), sizes.get(model)
        est, se = (finite(f.estimate[0]), finite(f.se[0])) if f and f.terms else (None, None)
        found.append((*combination, est, se, f.n if f else 0, size.counties if size else 0, size.mean if size else None))
    return allocated.sparkSession.createDataFrame(
        found, "kappa double, min_donors int, cutoff int, outcome string, est double, se double, n long, n_counties long, mean_outcome double")
