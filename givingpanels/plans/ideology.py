"""Ideology scaling of recipients and donors from the contribution matrix alone.

Reciprocal averaging (the first axis of correspondence analysis): a donor's
score is the dollar-weighted mean of its recipients' scores, a recipient's
score that of its donors' scores. The scores sought are those that a round of
averaging only shrinks, and shrinks least, besides the constant. Repeated
averaging alone finds them slowly where many axes are about as strong, so each
round's scores are kept, made independent of the earlier ones, and combined at
the end (the Lanczos method). Averaging is symmetric, so only the last two
rounds have a part in a new one, and no round carries the scores of all others.
Only inner products of score columns reach the driver. The sign is only an
orientation: it is chosen so that Republican recipient columns score higher on
average.

The cells stay where they are from round to round, in blocks of whole donors.
A block is sent the score of each of its recipients once and sends back one sum
for each, however many of its donors gave to them.

Rounds end when the scores have settled. The column ``settled`` is false if
they had not after the last round allowed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.operators.joins import join_dimension
from givingpanels.session import cut_lineage

CELLS_IN_BLOCK = 1 << 22  # held in a task's memory, 16 bytes each


def _independent(scores: DataFrame, earlier: list[str]) -> tuple[DataFrame, np.ndarray, float]:
    """``score`` less its mean and its parts along ``earlier``, those parts, and the SD of what is left.

    All weighted by dollars. The second pass removes what rounding left.
    """
    w, x = F.col("dollars"), F.col("score")
    along = np.zeros(len(earlier))
    for _ in range(2):
        total, *sums = (v or 0.0 for v in scores.agg(
            F.sum(w), F.sum(w * x), F.sum(w * x * x), *[F.sum(w * x * F.col(c)) for c in earlier]).first())
        mean, square, *parts = np.array(sums) / (total or 1.0)
        left = x - F.lit(float(mean))
        for c, part in zip(earlier, parts):
            left = left - F.col(c) * F.lit(float(part))
        scores = scores.withColumn("score", left)
        along += parts
        sd = max(square - mean**2 - np.square(parts).sum(), 0.0) ** 0.5
    return scores, along, float(sd)


def _pack(cells: pa.Table) -> pa.Table:
    """A block's cells as one row: the places of their donors and recipients in the block, and the amounts."""
    _, donor = np.unique(cells.column("matrix_row").to_numpy(), return_inverse=True)
    recipients, recipient = np.unique(cells.column("matrix_col").to_numpy(), return_inverse=True)
    packed = {"donor": donor.astype(np.int32), "recipient": recipient.astype(np.int32),
              "amount": cells.column("amount").to_numpy(), "recipients": recipients}
    return pa.table({"_block": cells.column("_block").slice(0, 1)} | {
        name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()})


def _average(block: pa.Table, sent: pa.Table) -> pa.Table:
    """For each recipient of a block, the sum of its donors' mean scores times their dollars."""
    donor, recipient, amount, recipients = (
        np.frombuffer(block.column(name)[0].as_py(), kind)
        for name, kind in (("donor", np.int32), ("recipient", np.int32), ("amount", float), ("recipients", np.int64)))
    score = np.zeros(len(recipients))
    score[np.searchsorted(recipients, sent.column("matrix_col").to_numpy())] = sent.column("score").to_numpy()
    means = np.bincount(donor, amount * score[recipient]) / np.bincount(donor, amount)
    return pa.table({"matrix_col": recipients, "part": np.bincount(recipient, amount * means[donor])})


def _in_blocks(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The packed blocks and (_block, matrix_col), the recipients of each; both are cached where later joins need them."""
    n = max(edges.sparkSession.sparkContext.defaultParallelism, 1 + edges.count() // CELLS_IN_BLOCK)
    dealt = edges.withColumn("_block", F.pmod(F.xxhash64("matrix_row"), F.lit(n)).cast("int"))
    blocks = dealt.groupBy("_block").applyInArrow(
        _pack, "_block int, donor binary, recipient binary, amount binary, recipients binary")
    return (blocks.repartition(n, "_block").persist(),
            dealt.select("_block", "matrix_col").distinct().repartition("matrix_col").persist())


def reciprocal_scaling(cells: DataFrame, recipients: DataFrame, tolerance: float = 0.01,
                       most_rounds: int = 60) -> DataFrame:
    """Scores of recipients and donors; ``tolerance`` bounds their remaining error in SDs."""
    edges = cells.filter(F.col("amount") > 0).select("matrix_row", "matrix_col", "amount")
    edges = cut_lineage(edges)
    cols = edges.groupBy("matrix_col").agg(F.sum("amount").alias("dollars"),
                                           F.count(F.lit(1)).alias("n_cells"))
    # Deterministic pseudo-random start in [-1, 1].
    start = (F.abs(F.xxhash64("matrix_col")) % 2001).cast("double") / 1000.0 - 1.0
    rec, _, sd = _independent(cut_lineage(cols.withColumn("score", start)), [])
    blocks, links = _in_blocks(edges)
    axes, averaged, weights, settled = [], np.zeros((most_rounds, most_rounds)), np.zeros(0), sd < 1e-9
    last = []
    while not settled and len(axes) < most_rounds:
        n = len(axes) + 1
        last = [*last[-1:], f"axis{n}"]
        rec = rec.withColumn(last[-1], F.col("score") / F.lit(sd)).select("matrix_col", "dollars", "n_cells", *last)
        axes.append(rec.select("matrix_col", F.col(last[-1]).alias("score")))
        sent = links.join(axes[-1], "matrix_col")
        back = blocks.groupBy("_block").cogroup(sent.groupBy("_block")).applyInArrow(
            _average, "matrix_col long, part double").groupBy("matrix_col").agg(F.sum("part").alias("part"))
        rec = cut_lineage(back.join(rec, "matrix_col").withColumn("score", F.col("part") / F.col("dollars")).drop("part"))
        rec, along, sd = _independent(rec, last)
        averaged[n - len(last):n, n - 1] = averaged[n - 1, n - len(last):n] = along
        strength, mixes = np.linalg.eigh(averaged[:n, :n])
        weights = mixes[:, -1]
        # What averaging adds outside these axes, over the distance to the next strongest axis.
        gap = strength[-1] - strength[-2] if n > 1 else 0.0
        settled = sd < 1e-9 or sd * abs(weights[-1]) < tolerance * gap
    parts = [axis.withColumn("score", F.col("score") * F.lit(float(weight))) for axis, weight in zip(axes, weights)]
    score = reduce(DataFrame.unionAll, parts, cols.select("matrix_col", F.lit(0.0).alias("score")))
    rec = cut_lineage(score.groupBy("matrix_col").agg(F.sum("score").alias("score")).join(cols, "matrix_col"))
    blocks.unpersist()
    links.unpersist()
    donor = join_dimension(edges, rec.select("matrix_col", "score"), "matrix_col").groupBy(
        "matrix_row").agg((F.sum(F.col("amount") * F.col("score")) / F.sum("amount")).alias("score"),
                          F.sum("amount").alias("dollars"), F.count(F.lit(1)).alias("n_cells"))
    party = recipients.select("matrix_col", "recipient_party")
    sign_row = rec.join(party, "matrix_col").agg(
        F.avg(F.when(F.col("recipient_party") == "republican", F.col("score"))).alias("r"),
        F.avg(F.when(F.col("recipient_party") == "democrat", F.col("score"))).alias("d")).first()
    sign = -1.0 if (sign_row["r"] is not None and sign_row["d"] is not None
                    and sign_row["r"] < sign_row["d"]) else 1.0
    out_rec = rec.select(F.lit("recipient").alias("entity"), F.col("matrix_col").alias("matrix_index"),
                         (F.col("score") * sign).alias("score"), "dollars", "n_cells")
    out_don = donor.select(F.lit("donor").alias("entity"), F.col("matrix_row").alias("matrix_index"),
                           (F.col("score") * sign).alias("score"), "dollars", "n_cells")
    return out_rec.unionByName(out_don).withColumn("settled", F.lit(bool(settled)))
