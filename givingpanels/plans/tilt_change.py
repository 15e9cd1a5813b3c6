"""Why a county's physicians tilt differently from one cycle to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decompose_tilt_change(allocated: DataFrame) -> DataFrame:
    """Each county's change in mean tilt since the cycle before, in three parts that add up to it.

    ``conversion`` is the change among donors with gifts in both cycles, ``entry``
    the effect of new donors and ``exit`` that of donors who stopped. Without
    donors in both cycles the parts are NULL.
    """
    own = Window.partitionBy("county_fips", "cid").orderBy("cycle")
    donors = allocated.where("tilt IS NOT NULL").select(
        "county_fips", "cycle", "tilt", (F.count("cycle").over(own.rangeBetween(-2, -2)) > 0).alias("came"),
        (F.count("cycle").over(own.rangeBetween(2, 2)) > 0).alias("stays"))
    cells = donors.groupBy("county_fips", "cycle").agg(
        F.count("tilt").alias("n"), F.avg("tilt").alias("mean"), F.count_if("came").alias("n_came"),
        F.avg(F.when(F.col("came"), F.col("tilt"))).alias("mean_came"), F.avg(F.when(F.col("stays"), F.col("tilt"))).alias("mean_stays"))
    # One row per county and cycle: a county's window holds a few dozen rows.
    county = Window.partitionBy("county_fips").orderBy("cycle").rangeBetween(-2, -2)
    both = cells.withColumn("before", F.first(F.struct("cycle", "n", "mean", "mean_stays")).over(county)).where("before IS NOT NULL")
    entrants, leavers = F.col("n") - F.col("n_came"), F.col("before.n") - F.col("n_came")
    stayed = F.col("n_came") > 0
    return both.select(
        "county_fips", F.col("before.cycle").alias("prev_cycle"), "cycle", F.col("n_came").alias("n_stayers"),
        leavers.alias("n_leavers"), entrants.alias("n_entrants"), (F.col("mean") - F.col("before.mean")).alias("change"),
        (F.col("mean_came") - F.col("before.mean_stays")).alias("conversion"),
        F.when(stayed & (entrants == 0), 0.0).otherwise(F.col("mean") - F.col("mean_came")).alias("entry"),
        F.when(stayed & (leavers == 0), 0.0).otherwise(F.col("before.mean_stays") - F.col("before.mean")).alias("exit"))
