"""County panel of physicians placed by the addresses on their gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.functions import presets
from givingpanels.functions.columns import normalize_zip
from givingpanels.operators import panels
from givingpanels.operators.joins import join_dimension


def donor_homes(gifts: DataFrame) -> DataFrame:
    """(cid, cycle, tilt, zip5, previous_zip5, first_cycle) from gifts with a donor, a cycle and a positive amount.

    The home ZIP of a cycle is the one with the most dollars, the smallest on
    ties; ``previous_zip5`` is that of the latest earlier cycle that has one.
    """
    party = F.expr("try_cast(recipient_party AS double)")
    by_zip = gifts.where("cid IS NOT NULL AND cycle IS NOT NULL AND amount > 0").groupBy(
        "cid", "cycle", normalize_zip("contributor_zipcode", "contributor_state").alias("zip5")).agg(
        F.sum("amount").alias("amount"), F.sum(F.when(party == 100, F.col("amount")).otherwise(0.0)).alias("dem"),
        F.sum(F.when(party == 200, F.col("amount")).otherwise(0.0)).alias("rep"))
    rank = F.when(F.col("zip5").isNotNull(), F.struct(-F.col("amount"), "zip5"))
    cycles = by_zip.groupBy("cid", "cycle").agg(F.sum("dem").alias("dem"), F.sum("rep").alias("rep"), F.min_by("zip5", rank).alias("zip5"))
    both = F.col("dem") + F.col("rep")
    donor = Window.partitionBy("cid")
    earlier = donor.orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    return cycles.select("cid", "cycle", F.when(both > 0, (F.col("rep") - F.col("dem")) / both).alias("tilt"), "zip5",
                         F.last("zip5", ignorenulls=True).over(earlier).alias("previous_zip5"), F.min("cycle").over(donor).alias("first_cycle"))


def gift_address_county_panel(gifts: DataFrame, roster: DataFrame, crosswalk: DataFrame, cutoff: int = 2008,
                              min_donors: int = presets.MIN_DONORS) -> DataFrame:
    """County x cycle polarization of rostered donors who gave by ``cutoff``, counted where they lived.

    ``n_moved`` counts those whose home ZIP differs from their previous one.
    """
    rostered = gifts.join(roster.select("cid").dropna().distinct(), "cid", "left_semi")
    homes = donor_homes(rostered).where((F.col("first_cycle") <= cutoff) & F.col("tilt").isNotNull() & F.col("zip5").isNotNull())
    placed = join_dimension(homes, crosswalk.select("zip5", "county_fips"), "zip5", "inner")
    cells = placed.groupBy("county_fips", "cycle").agg(
        F.count(F.lit(1)).alias("n_donors"), F.count_if(F.col("zip5") != F.col("previous_zip5")).alias("n_moved"),
        *panels.dispersion_aggs("tilt", "sd_tilt", "polarization_tilt", "share_L_tilt", "share_R_tilt"))
    return cells.where(F.col("n_donors") >= min_donors).select(
        "county_fips", "cycle", "n_donors", "n_moved", "sd_tilt", "share_L_tilt", "share_R_tilt", "polarization_tilt")
