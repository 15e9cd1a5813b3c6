"""Recipient-side jobs over itemized gift filings and a donor roster.

Amended filings are resolved first (latest filing per transaction id), then
dollars are summed per recipient. Partial aggregation before every shuffle
keeps the hot national committee (a tenth of all rows) from loading one
task; the roster is reduced to distinct ids and joined with a semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.functions.columns import numeric_party, strip_ws, try_number
from givingpanels.operators.describe import grouped_histogram, histogram, non_null_counts
from givingpanels.operators.sketches import approx_distinct

GIFT_COLUMNS = ["transaction_id", "cycle", "date", "filed_at", "amount", "contributor_cid",
                "contributor_type", "contributor_occupation", "contributor_zipcode",
                "contributor_state", "recipient_rid", "recipient_name", "recipient_party",
                "recipient_type", "recipient_state", "seat", "election_type", "candidate_cfscore"]
LATEST_COLUMNS = ["transaction_id", "cycle", "date", "filed_at", "amount", "cid",
                  "contributor_type", "contributor_occupation", "contributor_zipcode",
                  "contributor_state", "rid", "recipient_name", "recipient_party",
                  "recipient_type", "recipient_state", "seat", "election_type",
                  "candidate_cfscore", "n_versions"]


def version_order():
    """Ordering of filings of one transaction: later filing, then non-NULL, larger amount.

    Filings tied on both are settled by the remaining columns in table order
    (NULL lowest), so the kept row never depends on input order.
    """
    rest = [F.col(c) for c in GIFT_COLUMNS if c not in ("transaction_id", "filed_at", "amount")]
    return F.struct(F.col("filed_at"), F.col("amount").isNotNull(), F.col("amount"), *rest)


def filing_row():
    """All columns of a filing but its id, as a struct that compares like ``version_order``."""
    first = ("filed_at", "amount")
    return F.struct(*first, *[c for c in GIFT_COLUMNS if c not in ("transaction_id", *first)])


def latest_filing(gifts: DataFrame) -> DataFrame:
    """One row per transaction id: its latest filing, with the number of versions.

    The greatest struct of all columns, those that decide first, so a row is
    shuffled once and partial aggregation collapses repeats before that.
    """
    versions = F.count(F.lit(1))
    if "n_versions" in gifts.columns:
        versions = F.sum("n_versions")
    g = gifts.groupBy("transaction_id").agg(
        F.max(filing_row()).alias("g"), versions.alias("n_versions"))
    out = g.select("transaction_id", "g.*", F.col("n_versions").cast("long").alias("n_versions"))
    return out.withColumnsRenamed({"contributor_cid": "cid", "recipient_rid": "rid"}).select(
        *LATEST_COLUMNS)


def roster_ids(roster: DataFrame) -> DataFrame:
    return roster.filter(F.col("cid").isNotNull()).select("cid").distinct()


def positive_gifts(latest: DataFrame, cycle: int | None = None) -> DataFrame:
    g = latest.filter(F.col("amount") > 0)
    return g.filter(F.col("cycle") == cycle) if cycle is not None else g


GRAIN_KEYS = {
    "rid": ["rid"],
    "attributes": ["rid", "recipient_party_num", "recipient_type", "recipient_state", "seat",
                   "candidate_cfscore"],
    "full": ["rid", "recipient_party_num", "recipient_type", "recipient_state", "seat",
             "candidate_cfscore", "recipient_name", "election_type"],
}
ALL_KEYS = GRAIN_KEYS["full"]


def with_party_num(df: DataFrame) -> DataFrame:
    return df.withColumn("recipient_party_num", try_number("recipient_party"))


def totals_by_grain(latest: DataFrame, cycle: int = 2008) -> DataFrame:
    """Dollar totals at three grains in one grouping-sets aggregate.

    A row with a NULL key of a grain is left out of that grain only.
    """
    g = with_party_num(positive_gifts(latest, cycle))
    sets = {name: keys for name, keys in GRAIN_KEYS.items()}
    gid = F.grouping_id(*ALL_KEYS)
    agg = g.groupingSets([[F.col(k) for k in keys] for keys in sets.values()], *ALL_KEYS).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_gifts"), gid.alias("_gid"),
        *[F.max(F.col(k).isNull().cast("int")).alias(f"_null_{k}") for k in ALL_KEYS])
    name_by_gid = {}
    for name, keys in sets.items():
        bits = 0
        for i, k in enumerate(ALL_KEYS):
            if k not in keys:
                bits |= 1 << (len(ALL_KEYS) - 1 - i)
        name_by_gid[bits] = name
    grain = F.lit(None).cast("string")
    for bits, name in name_by_gid.items():
        grain = F.when(F.col("_gid") == bits, F.lit(name)).otherwise(grain)
    agg = agg.withColumn("grain", grain)
    keep = F.lit(False)
    for name, keys in sets.items():
        ok = F.col("grain") == name
        for k in keys:
            ok = ok & F.col(k).isNotNull()
        keep = keep | ok
    return agg.filter(keep).select("grain", *ALL_KEYS, "amount", "n_gifts")


def physician_share(latest: DataFrame, roster: DataFrame, cycle: int = 2008) -> DataFrame:
    """Each recipient's share of positive dollars from rostered donors."""
    g = positive_gifts(latest, cycle).filter(F.col("rid").isNotNull())
    ids = roster_ids(roster).withColumn("_phys", F.lit(True))
    tagged = g.join(ids, "cid", "left")
    agg = tagged.groupBy("rid").agg(
        F.coalesce(F.sum(F.when(F.col("_phys"), F.col("amount"))), F.lit(0.0)).alias("phys_amount"),
        F.sum("amount").alias("amount"))
    return agg.select("rid", "phys_amount", "amount",
                      (F.col("phys_amount") / F.col("amount")).alias("phys_share"))


ATTRIBUTE_COLUMNS = ["recipient_party_num", "recipient_type", "recipient_state", "seat",
                     "candidate_cfscore"]


def share_attributes(shares: DataFrame, latest: DataFrame, cycle: int = 2008) -> DataFrame:
    attrs = totals_by_grain(latest, cycle).filter(F.col("grain") == "attributes").select(
        "rid", *ATTRIBUTE_COLUMNS).distinct()
    j = shares.join(attrs, "rid", "left")
    informative = F.lit(False)
    for c in ("recipient_party_num", "recipient_state", "seat", "candidate_cfscore"):
        informative = informative | F.col(c).isNotNull()
    return j.filter(informative).select("rid", "phys_amount", "amount", "phys_share",
                                        *ATTRIBUTE_COLUMNS)


def share_histogram(shares: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(shares, "phys_share", bins)


def office_filter():
    seat = F.col("seat")
    return seat.contains("federal") | (seat.contains("state") & ~seat.contains("committee"))


def seat_histograms(latest: DataFrame, cycle: int = 2008, bins: int = 50) -> DataFrame:
    vals = totals_by_grain(latest, cycle).filter(
        (F.col("grain") == "attributes") & office_filter())
    h = grouped_histogram(vals, "amount", ["seat"], bins)
    return h.select("seat", "bin", "bin_lo", "bin_hi", "count",
                    (F.col("count") / F.col("n")).alias("share"), "n")


def facet_histograms(attributed: DataFrame, bins: int = 30) -> DataFrame:
    levels = F.filter(F.array(*[F.when(F.col("seat").contains(lv), F.lit(lv))
                                for lv in ("federal", "state", "local")]), lambda x: x.isNotNull())
    f = attributed.select(
        F.explode(levels).alias("level"),
        F.when(F.col("recipient_type") == "CAND", "CAND").otherwise("COMM").alias("kind"),
        "phys_share")
    return grouped_histogram(f, "phys_share", ["level", "kind"], bins).select(
        "level", "kind", "bin", "bin_lo", "bin_hi", "count", "n")


def attribute_conflicts(gifts: DataFrame) -> DataFrame:
    """Recipients filed under two or more exact attribute combinations."""
    g = gifts.filter(F.col("recipient_rid").isNotNull())
    combo = F.struct("recipient_name", "recipient_party", "recipient_type", "recipient_state",
                     "seat", "candidate_cfscore")
    per = g.groupBy("recipient_rid", combo.alias("combo")).agg(
        F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("recipient_rid").agg(
        F.count(F.lit(1)).alias("n_combinations"), F.sum("n").alias("n_rows"),
        F.count_distinct("combo.recipient_name").alias("n_names"),
        F.count_distinct("combo.seat").alias("n_seats"))
    return agg.filter(F.col("n_combinations") >= 2).select(
        F.col("recipient_rid").alias("rid"), "n_combinations", F.col("n_rows").cast("long"),
        "n_names", "n_seats")


SETTLED = ["recipient_name", "recipient_party_num", "recipient_type", "recipient_state", "seat",
           "candidate_cfscore"]


def directory(latest: DataFrame) -> DataFrame:
    """One record per recipient id, so that joins by it never add rows.

    Each attribute is settled by itself: the value on most gifts, the smallest
    on ties, NULL if there is none. Names are compared trimmed and upper-cased;
    an empty name and a NaN score count as missing. ``n_disputed`` is the number
    of attributes with two or more values.
    """
    name, score = F.upper(strip_ws("recipient_name")), F.col("candidate_cfscore")
    g = with_party_num(latest.filter(F.col("rid").isNotNull())).withColumns(
        {"recipient_name": F.when(name != "", name), "candidate_cfscore": F.when(~F.isnan(score), score)})
    # Few combinations are left per recipient before each is taken apart.
    combos = g.groupBy("rid", *SETTLED).agg(
        F.count(F.lit(1)).alias("n"), F.min("cycle").alias("first"), F.max("cycle").alias("last"))
    numeric = ("recipient_party_num", "candidate_cfscore")
    values = F.array(*[F.struct(
        F.lit(a).alias("attribute"), (F.col(a) if a in numeric else F.lit(None)).cast("double").alias("number"),
        (F.lit(None) if a in numeric else F.col(a)).cast("string").alias("text")) for a in SETTLED])
    votes = combos.select("rid", "n", "first", "last", F.explode(values).alias("v")).groupBy("rid", "v").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    known = F.coalesce(F.col("v.number").cast("string"), F.col("v.text")).isNotNull()

    def of(attribute: str):
        return F.col("v.attribute") == attribute

    best = [F.min(F.when(of(a) & known, F.struct(-F.col("n"), "v.number", "v.text"))).alias(a) for a in SETTLED]
    per = votes.groupBy("rid").agg(
        *best, F.sum(F.when(of(SETTLED[0]), F.col("n"))).alias("n_gifts"),
        F.min("first").alias("first_cycle"), F.max("last").alias("last_cycle"),
        *[(F.count_if(of(a) & known) > 1).cast("int").alias(f"_{a}") for a in SETTLED])
    return per.select("rid", *[F.col(f"{a}.{'number' if a in numeric else 'text'}").alias(a) for a in SETTLED],
                      "n_gifts", "first_cycle", "last_cycle", sum(F.col(f"_{a}") for a in SETTLED).cast("int").alias("n_disputed"))


def reason_expression():
    """The first failing check of a gift filing, NULL when every check passes."""
    c = F.col
    rid_blank = c("recipient_rid").isNull() | (strip_ws("recipient_rid") == "")
    start = F.make_date(c("cycle") - 1, F.lit(1), F.lit(1))
    end = F.make_date(c("cycle"), F.lit(12), F.lit(31))
    return (F.when(c("amount").isNull(), "amount_missing")
            .when(c("amount") <= 0, "amount_not_positive")
            .when(rid_blank, "recipient_missing")
            .when(c("contributor_cid").isNull(), "donor_missing")
            .when(c("date").isNull(), "date_missing")
            .when(~c("date").between(start, end), "date_outside_cycle")
            # Dates begin at midnight UTC, whatever the session's time zone.
            .when(F.unix_micros(c("filed_at")) < F.unix_date(c("date")) * F.lit(86_400_000_000), "filed_before_gift"))


def validate_gifts(gifts: DataFrame) -> DataFrame:
    """Each filing with the first failing check as its reason (NULL when valid)."""
    checked = gifts.select("transaction_id", "filed_at", "amount", reason_expression().alias("reason"))
    return checked.select("transaction_id", "filed_at", "amount",
                          F.col("reason").isNull().alias("valid"), "reason")


def column_profile(gifts: DataFrame) -> DataFrame:
    return non_null_counts(gifts, "recipient_rid", "rid")


def physician_totals(latest: DataFrame, roster: DataFrame) -> DataFrame:
    g = positive_gifts(latest).withColumn("party", numeric_party("recipient_party"))
    ids = roster_ids(roster).withColumn("_phys", F.lit(True))
    t = g.join(ids, "cid", "left")
    phys = F.coalesce(F.col("_phys"), F.lit(False))
    agg = t.groupBy("cycle", "party").agg(
        F.sum("amount").alias("all_amount"), F.count(F.lit(1)).alias("all_gifts"),
        F.coalesce(F.sum(F.when(phys, F.col("amount"))), F.lit(0.0)).alias("phys_amount"),
        F.count(F.when(phys, 1)).alias("phys_gifts"),
        F.count_distinct(F.when(phys, F.col("cid"))).alias("n_phys_donors"))
    return agg.select("cycle", "party", "all_amount", "all_gifts", "phys_amount", "phys_gifts",
                      F.try_divide(F.col("phys_amount"), F.col("all_amount")).alias("phys_share"),
                      "n_phys_donors")


def top_physician_recipients(latest: DataFrame, roster: DataFrame, top_n: int = 5) -> DataFrame:
    g = positive_gifts(latest).filter(F.col("rid").isNotNull()
                                      & F.col("recipient_state").isNotNull())
    g = g.join(roster_ids(roster), "cid", "left_semi").withColumn(
        "recipient_state", F.upper(strip_ws("recipient_state")))
    per = g.groupBy("recipient_state", "cycle", "rid").agg(F.sum("amount").alias("phys_amount"))
    w = Window.partitionBy("recipient_state", "cycle").orderBy(F.col("phys_amount").desc(),
                                                               F.col("rid").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n).select(
        "recipient_state", "cycle", "rank", "rid", "phys_amount")


def recipient_donor_counts(gifts: DataFrame) -> DataFrame:
    g = gifts.filter(F.col("recipient_rid").isNotNull() & F.col("contributor_cid").isNotNull()
                     & (F.col("amount") > 0))
    return g.groupBy(F.col("recipient_rid").alias("rid"), "cycle").agg(
        approx_distinct("contributor_cid").alias("approx_donors"),
        F.count(F.lit(1)).alias("n_gifts"))
