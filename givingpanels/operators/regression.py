"""Least squares with absorbed fixed effects and one-way clustered errors.

Every pass over rows adds up small matrices within tasks and then across them;
only k x k matrices reach the driver. Unit effects are absorbed by subtracting
unit means (a window partitioned by unit); period effects, which are few, enter as explicit
dummies that are demeaned along with everything else. This within transform
is exact on unbalanced panels (Frisch-Waugh-Lovell), so no iteration is
needed. Cluster scores are summed per cluster and then their outer products.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from givingpanels.session import cut_lineage

COLLINEAR_TOL = 1e-10
INTERCEPT = "(Intercept)"


@dataclass
class Fit:
    terms: list[str]
    estimate: np.ndarray
    se: np.ndarray
    n: int
    n_clusters: int
    k: int
    r2: float
    dropped: list[str] = field(default_factory=list)

    @property
    def t(self) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.estimate / self.se

    def p_values(self) -> np.ndarray:
        return np.array([student_t_two_sided(t, self.n_clusters - 1) for t in self.t])


def student_t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom.

    With t = sqrt(df) / tan(a), the tail is the integral of sin(x)**(df - 1)
    from 0 to a, by Gauss-Legendre quadrature over the part that counts.
    """
    if df <= 0 or t is None or not math.isfinite(t):
        return float("nan") if (t is None or math.isnan(t)) else 0.0
    a = math.atan2(math.sqrt(df), abs(t))
    # Further from a than this, the integrand is below exp(-40) of its value at a.
    width = min(a, 9 / math.sqrt(max(df - 1, 1e-9)), 40 * math.tan(a) / max(df - 1, 1e-9))
    nodes, weights = np.polynomial.legendre.leggauss(100)
    x = a - width * (1 - nodes) / 2
    scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(math.pi) / 2
    return min(1.0, float(width * np.sum(weights * np.exp(scale + (df - 1) * np.log(np.sin(x))))))


# Within-unit squares below this share of a column's own are rounding noise: the unit effect absorbs it.
ABSORBED_TOL = 1e-18


def _select_columns(xtx: np.ndarray, order: Sequence[int], squares: np.ndarray,
                    tol: float = COLLINEAR_TOL) -> list[int]:
    """Keep columns in ``order`` whose residual norm, given earlier kept ones, is not ~0.

    ``squares`` are the columns' sums of squares before the unit means were taken off.
    """
    kept: list[int] = []
    for j in order:
        if xtx[j, j] <= ABSORBED_TOL * squares[j]:
            continue
        if kept:
            a = xtx[np.ix_(kept, kept)]
            b = xtx[np.ix_(kept, [j])]
            resid = xtx[j, j] - float((b.T @ np.linalg.solve(a, b))[0, 0])
        else:
            resid = xtx[j, j]
        if resid > tol * xtx[j, j]:
            kept.append(j)
    return kept


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """An array column, whose arrays are all of one length, as a matrix."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(rows: DataFrame, products: Callable[[str, pa.RecordBatch], np.ndarray]) -> dict[str, np.ndarray]:
    """For each model, the vector ``products`` of its rows, added up over all batches and tasks."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch.column("_model").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("_model"), name))
                total[name] = total.get(name, 0) + products(name, own)
        for name, values in total.items():
            yield pa.RecordBatch.from_pydict({"_model": [name], "values": [values.tolist()]})

    parts = rows.mapInArrow(add_up, "_model string, values array<double>")
    sums = parts.select("_model", F.posexplode("values").alias("at", "value")).groupBy("_model", "at").agg(F.sum("value").alias("value"))
    found = {}
    # One k x k matrix per model.
    for name, own in sums.toPandas().groupby("_model"):
        found[name] = own.sort_values("at")["value"].to_numpy()
    return found


def fit_models(df: DataFrame, model: str, y: str, xs: Sequence[str], cluster: str, unit: str | None = None,
               period: str | None = None) -> dict[str, Fit]:
    """The least squares of ``fit`` for each value of ``model`` at once.

    ``df`` holds the rows of all models, one below the other. They share two
    passes: one adds up cross products, the other the scores of each cluster.
    Tasks add up small matrices and Spark adds those, so the driver receives one
    k x k matrix per model and pass, whatever the number of rows.
    """
    xs = list(xs)
    keys = [c for c in (cluster, unit, period) if c]
    rows = df.select(F.col(model).cast("string").alias("_model"), F.col(y).cast("double").alias("_y"), *[F.col(k) for k in dict.fromkeys(keys)],
                     *[F.col(x).cast("double").alias(f"_x{i}") for i, x in enumerate(xs)]).dropna()
    names: list[str | None] = list(xs)
    # One array a row: Spark plans dozens of single columns under a window far too slowly.
    parts = [F.array(*[F.col(f"_x{i}") for i in range(len(xs))])]
    periods: dict[str, int] = {}
    if period:
        # At most one row per model and period.
        seen = rows.select("_model", period).distinct().collect()
        periods = Counter(r["_model"] for r in seen)
        levels = sorted({r[period] for r in seen})[1:]
        if levels:
            parts = [F.transform(F.array(*map(F.lit, levels)), lambda v: (F.col(period) == v).cast("double")), *parts]
            names = [*[None] * len(levels), *names]
    if unit is None:
        parts, names = [F.array(F.lit(1.0)), *parts], [INTERCEPT if period is None else None, *names]
    k = len(names) + 1
    work = rows.select("_model", F.col(cluster).alias("_cluster"), *([F.col(unit).alias("_unit")] if unit else []),
                       F.concat(F.array("_y"), *parts).alias("_raw"))
    means = [F.avg(F.col("_raw")[i]).over(Window.partitionBy("_model", "_unit")) for i in range(k)] if unit else [F.lit(0.0)] * k
    work = cut_lineage(work.select("_model", "_cluster", "_raw", F.array(*means).alias("_mean")))

    def cross(_: str, own: pa.RecordBatch) -> np.ndarray:
        raw = _matrix(own, "_raw")
        within = raw - _matrix(own, "_mean")
        plain = np.zeros((2, k))
        plain[0], plain[1, :2] = (raw * raw).sum(axis=0), (len(raw), raw[:, 0].sum())
        return np.concatenate((within.T @ within, plain)).ravel()

    solved = {}
    for name, values in _total(work, cross).items():
        sums = values.reshape(k + 2, k)
        kept = [1 + j for j in _select_columns(sums[1:k, 1:], range(k - 1), sums[k, 1:])]
        inverse = np.linalg.inv(sums[np.ix_(kept, kept)])
        solved[name] = kept, inverse, np.linalg.solve(sums[np.ix_(kept, kept)], sums[kept, 0]), sums
    slopes = {}
    for name, (kept, _, b, _) in solved.items():
        slopes[name] = np.zeros(k)
        slopes[name][[0, *kept]] = [1, *-b]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            within = _matrix(batch, "_raw") - _matrix(batch, "_mean")
            models = batch.column("_model").dictionary_encode()
            by_model = np.array([slopes[m] for m in models.dictionary.to_pylist()]).reshape(-1, k)
            residual = (within * by_model[models.indices.to_numpy()]).sum(axis=1)
            score = within * residual[:, None]
            score[:, 0] = residual ** 2
            clusters = batch.column("_cluster").dictionary_encode()
            group = models.indices.to_numpy().astype(np.int64) * len(clusters.dictionary) + clusters.indices.to_numpy()
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            if len(starts):
                added = np.add.reduceat(score[order], starts)
                first = pa.array(order[starts])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(added) + 1, dtype=np.int32) * k), pa.array(added.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("_model").take(first), batch.column("_cluster").take(first), lists],
                                                 ["_model", "_cluster", "_score"])

    def spread(_: str, own: pa.RecordBatch) -> np.ndarray:
        s = _matrix(own, "_score")
        return np.concatenate(([len(s), s[:, 0].sum()], (s[:, 1:].T @ s[:, 1:]).ravel()))

    schema = T.StructType([*(work.schema[c] for c in ("_model", "_cluster")), T.StructField("_score", T.ArrayType(T.DoubleType()))])
    by_cluster = work.mapInArrow(scores, schema).groupBy("_model", "_cluster").agg(
        F.array(*[F.sum(F.col("_score")[i]) for i in range(k)]).alias("_score"))
    return {name: _finish(names, xs, *solved[name], int(values[0]), values[1], values[2:].reshape(k - 1, k - 1), periods.get(name, 1))
            for name, values in _total(by_cluster, spread).items()}


def _finish(names: list, xs: list[str], kept: list[int], inverse: np.ndarray, b: np.ndarray, sums: np.ndarray,
            g: int, ssr: float, meat: np.ndarray, k_extra: int) -> Fit:
    """Errors and fit of one model; ``names`` are those of the columns, None for effects that are not reported."""
    k = sums.shape[1]
    n, total, squares = int(sums[k + 1, 0]), sums[k + 1, 1], sums[k, 0]
    shown = [i for i, j in enumerate(kept) if names[j - 1] is not None]
    terms = [names[kept[i] - 1] for i in shown]
    kk = len([t for t in terms if t in xs]) + k_extra
    factor = (g / (g - 1) if g > 1 else math.nan) * ((n - 1) / (n - kk) if n > kk else math.nan)
    at = [j - 1 for j in kept]
    variance = factor * inverse @ meat[np.ix_(at, at)] @ inverse
    tss = squares - total ** 2 / n
    return Fit(terms, b[shown], np.sqrt(np.diag(variance)[shown]), n, g, kk, 1 - ssr / tss if tss > 0 else math.nan,
               [x for x in xs if x not in terms])


def fit(df: DataFrame, y: str, xs: Sequence[str], cluster: str, unit: str | None = None, period: str | None = None) -> Fit:
    """Least squares of ``y`` on ``xs`` with optional unit and period effects.

    Rows with a missing outcome, regressor, effect or cluster are dropped.
    Standard errors are one-way cluster-robust with the small-sample factor
    G/(G-1) x (N-1)/(N-K). K is the number of kept slopes plus the number of
    periods with period effects, or 1 without (the intercept); unit effects
    nested in the clusters are not counted. A regressor collinear with the
    effects or earlier regressors is dropped and reported in ``dropped``.
    """
    fits = fit_models(df.withColumn("_all", F.lit("")), "_all", y, xs, cluster, unit, period)
    return fits.get("", Fit([], np.array([]), np.array([]), 0, 0, 0, math.nan, list(xs)))
