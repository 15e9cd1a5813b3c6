"""Fixed-effects estimates: survey covariate models, event study, difference in differences."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.functions import presets
from givingpanels.operators import regression
from givingpanels.session import cut_lineage

COEF_SCHEMA = ("outcome string, effects string, term string, estimate double, se double, "
               "t double, p double, n long, r2 double")


def finite(x) -> float | None:
    x = float(x)
    return None if math.isnan(x) or math.isinf(x) else x


def stacked(panel: DataFrame, outcomes: list[str], columns: list[str]) -> DataFrame:
    """(outcome, y, *columns): the panel once for each outcome, where that is known."""
    values = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("y")) for o in outcomes])
    return panel.select(F.explode(values).alias("_v"), *columns).select("_v.outcome", "_v.y", *columns).where("y IS NOT NULL")


def covariate_models(spark: SparkSession, panel: DataFrame,
                     outcomes=presets.SURVEY_OUTCOMES,
                     covariates=presets.SURVEY_COVARIATES) -> DataFrame:
    """Each outcome on the covariates, pooled and with county and year effects."""
    # The panel is materialized once instead of being recomputed from raw records for each pass.
    by_outcome = cut_lineage(stacked(panel, list(outcomes), ["county_id", "YEAR", *covariates]))
    rows = []
    for effects, kw in (("none", {}), ("county_year", {"unit": "county_id", "period": "YEAR"})):
        for outcome, f in regression.fit_models(by_outcome, "outcome", "y", covariates, "county_id", **kw).items():
            for term, est, se, t, p in zip(f.terms, f.estimate, f.se, f.t, f.p_values()):
                rows.append((outcome, effects, term, finite(est), finite(se), finite(t), finite(p),
                             f.n, finite(f.r2)))
    return spark.createDataFrame(rows, COEF_SCHEMA)


MODEL_LABELS = [("(1)", "uninsured_rate", "none"), ("(2)", "uninsured_rate", "county_year"),
                ("(3)", "restricted_exposure_rate", "none"),
                ("(4)", "restricted_exposure_rate", "county_year")]


def model_comparison(models: DataFrame) -> DataFrame:
    """Terms x models text table with stars, effect indicators, N and R2."""
    spark = models.sparkSession
    labels = spark.createDataFrame(MODEL_LABELS, "model string, outcome string, effects string")
    m = models.join(F.broadcast(labels), ["outcome", "effects"])
    stars = (F.when(F.col("p") < 0.01, "***").when(F.col("p") < 0.05, "**")
             .when(F.col("p") < 0.10, "*").otherwise(""))
    est = m.select(F.col("term").alias("row_label"), "model",
                   F.concat(F.format_string("%.3f", F.col("estimate")), stars).alias("value"))
    se = m.select(F.concat(F.col("term"), F.lit(" se")).alias("row_label"), "model",
                  F.concat(F.lit("("), F.format_string("%.3f", F.col("se")), F.lit(")")).alias("value"))
    per_model = m.groupBy("model", "effects").agg(F.first("n").alias("n"), F.first("r2").alias("r2"))
    fe = F.when(F.col("effects") == "county_year", "Yes").otherwise("No")
    extras = [
        per_model.select(F.lit("county effects").alias("row_label"), "model", fe.alias("value")),
        per_model.select(F.lit("year effects").alias("row_label"), "model", fe.alias("value")),
        per_model.select(F.lit("Observations").alias("row_label"), "model",
                         F.col("n").cast("string").alias("value")),
        per_model.select(F.lit("R2").alias("row_label"), "model",
                         F.format_string("%.3f", F.col("r2")).alias("value")),
    ]
    out = est.unionByName(se)
    for e in extras:
        out = out.unionByName(e)
    return out


def event_study(county: DataFrame, outcomes=presets.EVENT_OUTCOMES,
                exposure: str = "pre_uninsured_rate", event: int = presets.EVENT_YEAR,
                ref: int = presets.EVENT_REF, k_min: int = presets.EVENT_K_MIN) -> DataFrame:
    """Coefficient paths of each outcome on exposure x 1[k = j], county and cycle effects.

    Each outcome uses its own non-null sample; errors are clustered by state.
    """
    labels = dict(outcomes)
    known = county.filter(F.col(exposure).isNotNull()).withColumn("k", (F.col("cycle") - event).cast("int")).filter(F.col("k") >= k_min)
    rows = cut_lineage(stacked(known, list(labels), ["county_fips", "state_fips", "cycle", "k", exposure]))
    times = {f"k{r.k}": r.k for r in rows.select("k").distinct().orderBy("k").collect() if r.k != ref}
    regressed = rows.withColumns({name: F.col(exposure) * (F.col("k") == k).cast("double") for name, k in times.items()})
    fits = regression.fit_models(regressed, "outcome", "y", list(times), "state_fips", "county_fips", "cycle")
    paths = []
    for outcome, label in labels.items():
        paths.append((outcome, ref, 0.0, 0.0, 0.0, 0.0, ref + event, label))
        f = fits.get(outcome)
        for term, est, se in zip(f.terms, f.estimate, f.se) if f else ():
            k = times[term]
            paths.append((outcome, k, finite(est), finite(se), finite(est - 1.96 * se), finite(est + 1.96 * se), k + event, label))
    return county.sparkSession.createDataFrame(
        paths, "outcome string, k_val int, est double, se double, ci_lo double, ci_hi double, year int, outcome_lab string")


def treated(exposure: str, event: int):
    return F.col(exposure) * (F.col("cycle") >= event).cast("double")


def exposure_did(county: DataFrame, outcomes=presets.EVENT_OUTCOMES,
                 exposure: str = "pre_uninsured_rate", event: int = presets.EVENT_YEAR) -> DataFrame:
    """The effect of exposure after the event on each outcome, with county and cycle effects."""
    names = [o for o, _ in outcomes]
    rows = stacked(county.withColumn("_treat", treated(exposure, event)), names, ["_treat", "state_fips", "county_fips", "cycle"])
    fits = regression.fit_models(cut_lineage(rows), "outcome", "y", ["_treat"], "state_fips", "county_fips", "cycle")
    found = []
    for outcome in names:
        f = fits.get(outcome)
        est, se = (finite(f.estimate[0]), finite(f.se[0])) if f and f.terms else (None, None)
        found.append((outcome, est, se, f.n if f else 0, f.n_clusters if f else 0, finite(f.r2) if f else None))
    return county.sparkSession.createDataFrame(
        found, "outcome string, est double, se double, n long, n_clusters long, r2 double")


def did_means(county: DataFrame, exposure: DataFrame, event: int = presets.EVENT_YEAR) -> DataFrame:
    """Mean polarization before/after the event in high and low exposure counties."""
    rows = cut_lineage(county.filter(F.col("pre_uninsured_rate").isNotNull()
                                     & F.col("polarization_tilt").isNotNull()))
    present = exposure.join(rows.select("county_fips").distinct(), "county_fips", "left_semi")
    # One scalar over counties (a bounded set) reaches the driver.
    med = present.agg(F.percentile("pre_uninsured_rate", 0.5)).first()[0]
    tagged = rows.select(
        (F.col("pre_uninsured_rate") > F.lit(med)).alias("high"),
        (F.col("cycle") >= event).alias("post"), "polarization_tilt")
    cells = tagged.groupBy("high", "post").agg(
        F.count(F.lit(1)).alias("n"), F.avg("polarization_tilt").alias("mean_polarization_tilt"))

    def cell(h: bool, p: bool):
        return F.max(F.when((F.col("high") == h) & (F.col("post") == p),
                            F.col("mean_polarization_tilt")))

    dd = cells.agg(
        F.sum("n").cast("long").alias("n"),
        ((cell(True, True) - cell(True, False)) - (cell(False, True) - cell(False, False))
         ).alias("mean_polarization_tilt"))
    total = dd.select(F.lit(None).cast("boolean").alias("high"),
                      F.lit(None).cast("boolean").alias("post"), "n", "mean_polarization_tilt")
    return cells.select("high", "post", "n", "mean_polarization_tilt").unionByName(total)


def donor_fe(donor_panel: DataFrame, exposure: DataFrame,
             event: int = presets.EVENT_YEAR) -> DataFrame:
    """Tilt on exposure x post with donor and cycle effects, clustered by state."""
    spark = donor_panel.sparkSession
    d = donor_panel.join(F.broadcast(exposure.select("county_fips", "pre_uninsured_rate")),
                         "county_fips").withColumn(
        "_treat", F.col("pre_uninsured_rate") * (F.col("cycle") >= event).cast("double"))
    d = cut_lineage(d)
    f = regression.fit(d, "tilt", ["_treat"], cluster="state_fips", unit="cid", period="cycle")
    n_donors = d.filter(F.col("tilt").isNotNull()).select("cid").distinct().count()
    est = finite(f.estimate[0]) if f.terms else None
    se = finite(f.se[0]) if f.terms else None
    return spark.createDataFrame([(est, se, f.n, n_donors)],
                                 "est double, se double, n long, n_donors long")
