"""ZIP repair and allocation of donor dollars to counties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.functions.columns import clean_county_code, normalize_zip, state_of
from givingpanels.operators.joins import join_dimension

ALLOCATED_AMOUNTS = ["dem_amount", "rep_amount", "all_amount", "scored_amount",
                     "cf_weighted_amount"]


def clean_crosswalk(raw: DataFrame) -> DataFrame:
    """One row per cleaned (zip5, county_fips) with a usable weight.

    ZIPs and county codes that lost their leading zeros are padded back;
    rows without a ZIP, county or weight are dropped; repeated rows count once.
    Weights are not normalized.
    """
    cleaned = raw.select(
        normalize_zip("zip5").alias("zip5"),
        clean_county_code("county_fips").alias("county_fips"),
        F.col("county_state"), F.col("county_assignment_weight"),
    ).dropna(subset=["zip5", "county_fips", "county_assignment_weight"])
    return (cleaned.groupBy("zip5", "county_fips")
            .agg(F.min("county_state").alias("county_state"),
                 F.max("county_assignment_weight").alias("county_assignment_weight"))
            .select("zip5", "county_fips", "county_state",
                    state_of("county_fips").alias("state_fips"), "county_assignment_weight"))


def allocate_to_counties(donor_cycle: DataFrame, crosswalk: DataFrame,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Split each donor-cycle across the counties of its ZIP.

    Dollar columns are multiplied by the county weight; scores are copied
    unscaled, so a donor in a split ZIP counts fully in each county.
    ``(cid, cycle)`` is unique in the input and ``(zip5, county_fips)`` in the
    crosswalk, so the join output is already unique per donor, county and
    cycle and needs no further aggregation (and no shuffle). The crosswalk is
    bounded by the number of five-digit ZIP codes and is broadcast.
    Columns named in ``keep`` are carried along.
    """
    with_zip = donor_cycle.withColumn(
        "zip5", normalize_zip("contributor_zipcode", "contributor_state")
    ).filter(F.col("zip5").isNotNull())
    xw = crosswalk.select("zip5", "county_fips", "state_fips", "county_assignment_weight")
    joined = join_dimension(with_zip, xw, "zip5", "inner")
    w = F.col("county_assignment_weight")
    return joined.select(
        "cid", "county_fips", "state_fips", "cycle", "tilt", "republican_share",
        "cf_ideology", "contributor_cfscore",
        *[(F.col(c) * w).alias(c) for c in ("dem_amount", "rep_amount", "all_amount")],
        (F.col("two_party_total") * w).alias("total_amount"),
        *[(F.col(c) * w).alias(c) for c in ("scored_amount", "cf_weighted_amount")], *keep,
    )
