"""Contribution-matrix operators: classify, validate, extract and roll up.

The matrix is an edge table ``(matrix_row, matrix_col, amount)`` with two
dimension tables keyed by stored index columns. Classification runs once per
contributor row before the edge table is touched, so the regular expressions
never run per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.functions.columns import classify_occupation, recode_party
from givingpanels.operators.joins import join_dimension, stack_tables

FIRST_CYCLE, LAST_CYCLE = 1980, 2024


def classify_contributors(contributors: DataFrame, kind: str = "contributor_type",
                          occupation: str = "occupation") -> DataFrame:
    """Add ``is_physician`` to resolved contributor metadata."""
    return contributors.withColumn("is_physician", classify_occupation(kind, occupation))


def recode_recipients(recipients: DataFrame) -> DataFrame:
    """Recipient-cycle columns with the party recoded to democrat / republican / NULL."""
    return recipients.select(
        "matrix_col", "cycle", recode_party("party").alias("recipient_party"),
        "recipient_cfscore")


def check_alignment(cells: DataFrame, rows: DataFrame, cols: DataFrame) -> DataFrame:
    """One row of orphan and duplicate index counts of a sparse matrix.

    The cells are read once and grouped by both indices; joins with the
    distinct indices of either side find the orphans.
    """
    names = [
        "n_cells", "orphan_row_cells", "orphan_col_cells", "duplicate_row_ids",
        "duplicate_col_ids", "duplicate_cells",
    ]
    row_ids = rows.groupBy("matrix_row").agg(F.count(F.lit(1)).alias("n_rows"))
    col_ids = cols.groupBy("matrix_col").agg(F.count(F.lit(1)).alias("n_cols"))
    pairs = cells.groupBy("matrix_row", "matrix_col").agg(F.count(F.lit(1)).alias("n"))
    found = join_dimension(join_dimension(pairs, row_ids, "matrix_row", "left"), col_ids, "matrix_col", "left")
    of_cells = found.agg(
        F.sum("n").alias("n_cells"), F.sum(F.when(F.col("n_rows").isNull(), F.col("n"))).alias("orphan_row_cells"),
        F.sum(F.when(F.col("n_cols").isNull(), F.col("n"))).alias("orphan_col_cells"),
        F.count_if(F.col("n") > 1).alias("duplicate_cells"))
    parts = [of_cells, row_ids.agg(F.count_if(F.col("n_rows") > 1).alias("duplicate_row_ids")),
             col_ids.agg(F.count_if(F.col("n_cols") > 1).alias("duplicate_col_ids"))]
    wide = stack_tables(parts).agg(*[F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n) for n in names])
    problems = names[1:]
    aligned = F.lit(True)
    for p in problems:
        aligned = aligned & (F.col(p) == 0)
    return wide.select(*names, aligned.alias("aligned"))


def gather_matrix(cells: DataFrame, donors: DataFrame, recipients: DataFrame,
                  first_cycle: int = FIRST_CYCLE, last_cycle: int = LAST_CYCLE) -> DataFrame:
    """Every stored cell of the chosen donors and cycles with both sides' attributes.

    ``donors`` is already restricted (for example to physicians), so the
    inner join on ``matrix_row`` shrinks the edge table first. Recipient
    columns are a bounded dimension; one of them (a national committee) can
    hold a large share of cells, which a broadcast join absorbs without a
    skewed shuffle, and adaptive skew handling covers the fallback.
    """
    rec = recipients.filter(F.col("cycle").between(first_cycle, last_cycle))
    picked = cells.join(donors, "matrix_row", "inner")
    return join_dimension(picked, rec, "matrix_col", "inner")


def donor_rollup(contributions: DataFrame) -> DataFrame:
    """One row per (cid, cycle) of valid gifts with party sums and donor measures.

    Valid gifts have a donor, a cycle and a positive amount; refunds and zero
    amounts are dropped, not netted. Every sum is 0, never NULL.
    """
    valid = contributions.filter(
        F.col("cid").isNotNull() & F.col("cycle").isNotNull() & (F.col("amount") > 0))
    # Recoding is idempotent, so raw and already-recoded party text both work.
    amount, party, score = F.col("amount"), recode_party("recipient_party"), F.col("recipient_cfscore")

    def csum(e):
        return F.coalesce(F.sum(e), F.lit(0.0))

    rolled = valid.groupBy("cid", "cycle").agg(
        csum(F.when(party == "democrat", amount)).alias("dem_amount"),
        csum(F.when(party == "republican", amount)).alias("rep_amount"),
        csum(amount).alias("all_amount"),
        csum(F.when(score.isNotNull(), amount)).alias("scored_amount"),
        csum(amount * score).alias("cf_weighted_amount"),
        F.min_by(F.struct("contributor_zipcode", "contributor_state"), F.col("matrix_row")).alias("geo"),
        F.min_by("contributor_cfscore",
                 F.when(F.col("contributor_cfscore").isNotNull(), F.col("matrix_row"))
                 ).alias("contributor_cfscore"),
    )
    return donor_measures(rolled).select(
        "cid", "cycle", "dem_amount", "rep_amount", "all_amount", "scored_amount",
        "cf_weighted_amount", "two_party_total", "tilt", "republican_share", "cf_ideology",
        F.col("geo.contributor_zipcode").alias("contributor_zipcode"),
        F.col("geo.contributor_state").alias("contributor_state"), "contributor_cfscore")


def donor_measures(df: DataFrame) -> DataFrame:
    """Two-party total, tilt, Republican share and dollar-weighted ideology."""
    tpt = F.col("dem_amount") + F.col("rep_amount")
    return df.withColumns({
        "two_party_total": tpt,
        "tilt": F.when(tpt > 0, (F.col("rep_amount") - F.col("dem_amount")) / tpt),
        "republican_share": F.when(tpt > 0, F.col("rep_amount") / tpt),
        "cf_ideology": F.when(F.col("scored_amount") > 0,
                              F.col("cf_weighted_amount") / F.col("scored_amount")),
    })
