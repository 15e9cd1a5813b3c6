"""The donor x recipient-cycle matrix and the tables beside it, built from itemized gifts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.operators.matrix import check_alignment
from givingpanels.operators.numbering import number_keys
from givingpanels.session import scratch_path
from givingpanels.sources.files import write_parquet

# Of a donor's (or recipient's) gifts, the last one describes the donor; the id settles ties.
RECENT = ["date", "filed_at", "transaction_id"]
DONOR = ["contributor_type", "contributor_zipcode", "contributor_state", "contributor_occupation"]
RECIPIENT = ["candidate_cfscore", "recipient_party", "seat"]


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back; Parquet takes a fraction of a checkpoint's room."""
    path = scratch_path(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_matrix(latest: DataFrame, folder: str) -> dict[str, int]:
    """Writes matrix_cells, contributors and recipient_cycles to ``folder``, as the panel jobs read them.

    ``latest`` holds each transaction's latest filing. A cell has the net amount and number of a donor's gifts to a
    recipient in a cycle. Gifts without donor, recipient or amount have no cell; refunds are subtracted, and cells that
    net to zero or less stay. What gifts say of donors and recipients is gathered apart from the cells, which are many.

    Returns the counts of the alignment check; a matrix that does not fit its tables is an error.
    """
    gifts = _kept(latest.where("cid IS NOT NULL AND rid IS NOT NULL AND amount IS NOT NULL").select(
        "cid", "rid", "cycle", "amount", *RECENT, *DONOR, *RECIPIENT), "gifts")
    # The hot committee's gifts are summed before the shuffle.
    cells = _kept(gifts.groupBy("cid", "rid", "cycle").agg(F.sum("amount").alias("amount"), F.count("*").alias("n_gifts")), "cells")
    rows, cols = number_keys(cells, ["cid"], "matrix_row"), number_keys(cells, ["cycle", "rid"], "matrix_col")
    paths = {name: os.path.join(folder, f"{name}.parquet") for name in ("matrix_cells", "contributors", "recipient_cycles")}
    write_parquet(cells.join(rows, "cid").join(cols, ["cycle", "rid"]).select(
        "matrix_row", "matrix_col", "cid", "rid", "cycle", "amount", "n_gifts"), paths["matrix_cells"])
    donors = gifts.groupBy("cid").agg(F.max(F.struct(*RECENT, *DONOR)).alias("donor")).join(rows, "cid")
    write_parquet(donors.select("matrix_row", "cid", "donor.contributor_type", *[
        F.col(f"donor.{c}").alias(f"most_recent_{c}") for c in DONOR[1:]], F.lit(None).cast("double").alias("contributor_cfscore")),
        paths["contributors"])
    recipients = gifts.groupBy("cycle", "rid").agg(F.max(F.struct(*RECENT, *RECIPIENT)).alias("recipient")).join(cols, ["cycle", "rid"])
    write_parquet(recipients.select("matrix_col", "cycle", F.col("recipient.candidate_cfscore").alias("recipient_cfscore"),
                                    F.col("recipient.recipient_party").alias("party"), "recipient.seat", "rid"), paths["recipient_cycles"])
    report = check_alignment(*[latest.sparkSession.read.parquet(p) for p in paths.values()]).first().asDict()
    if not report["aligned"]:
        raise ValueError(f"matrix and tables do not fit: {report}")
    return report
