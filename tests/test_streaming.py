"""Gift streams: any batch split, stop and restart, and replay give the batch answer."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import date, datetime

from pyspark.sql import functions as F

from givingpanels.plans import recipients
from givingpanels.sources.tables import read_table
from givingpanels.streaming import gifts as stream
from tests.compare import assert_same_rows


def split_source(spark, base_dir: str, parts: int) -> str:
    """The gift table written as ``parts`` files in shuffled arrival order."""
    src = tempfile.mkdtemp(prefix="gift-src-")
    g = read_table(spark, base_dir, "itemized_gifts").withColumn("_p", F.abs(F.xxhash64("transaction_id", "filed_at", "amount")) % parts)
    for p in range(parts):
        g.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(src, f"part{p:02d}"))
    flat = tempfile.mkdtemp(prefix="gift-flat-")
    for p in range(parts):
        d = os.path.join(src, f"part{p:02d}")
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(flat, f"{p:02d}-{f}"))
    return flat


def test_upsert_survives_restart_and_matches_batch(spark, sf0001):
    src = split_source(spark, sf0001, 5)
    root = tempfile.mkdtemp(prefix="gift-stream-")
    target, ckpt = os.path.join(root, "t"), os.path.join(root, "c")
    # First run stops after two batches; the second run resumes from the checkpoint.
    q = stream.start_latest_filings(spark, src, target, ckpt, max_files_per_trigger=1,
                                    available_now=False, trigger_interval="1 second")
    deadline = time.time() + 120
    while time.time() < deadline and sum(
            1 for p in q.recentProgress if p["numInputRows"] > 0) < 2:
        time.sleep(0.5)
    q.stop()
    q = stream.start_latest_filings(spark, src, target, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = stream.current_gifts(spark, target)
    batch = recipients.latest_filing(read_table(spark, sf0001, "itemized_gifts")).select(
        *stream.CURRENT_COLUMNS)
    assert_same_rows(got.collect(), batch.collect())

    totals = stream.recipient_totals(spark, target)
    latest = recipients.latest_filing(read_table(spark, sf0001, "itemized_gifts"))
    pos = latest.filter((F.col("amount") > 0) & F.col("rid").isNotNull())
    want = pos.groupBy("rid", "cycle").agg(F.sum("amount").alias("amount"),
                                           F.count(F.lit(1)).alias("n_gifts"),
                                           F.count_distinct("cid").alias("n_donors"))
    assert_same_rows(totals.collect(), want.select("rid", "cycle", "amount", "n_gifts", "n_donors").collect())


def test_late_filings_match_batch(spark, sf0001):
    src = split_source(spark, sf0001, 3)
    root = tempfile.mkdtemp(prefix="late-")
    q = stream.start_late_filings(spark, src, os.path.join(root, "o"), os.path.join(root, "c"),
                                  max_files_per_trigger=1)
    q.awaitTermination()
    got = stream.late_filings(spark, os.path.join(root, "o"))
    g = read_table(spark, sf0001, "itemized_gifts")
    delay = F.unix_timestamp("filed_at") - F.unix_timestamp(F.col("date").cast("timestamp"))
    want = g.groupBy("cycle", "recipient_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("date").isNotNull() & (delay > 365 * 86400)).cast("long")).alias("late"),
        F.max(F.floor(delay / 86400).cast("int")).alias("mx"))
    want = want.select("cycle", "recipient_type", "n", "late", (F.col("late") / F.col("n")), "mx")
    assert_same_rows(got.collect(), want.collect())


def test_sink_replay_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="sink-")
    rows = [("t1", None, 10.0, 1, "r1", 2008, None, "100", 1)]
    schema = ("transaction_id string, filed_at timestamp, amount double, cid long, rid string, "
              "cycle int, date date, recipient_party string, n_versions long")
    batch = spark.createDataFrame(rows, schema)
    sink = stream.LatestFilingSink(root)
    sink(batch, 0)
    sink(batch, 0)
    assert stream.current_gifts(spark, root).count() == 1
    assert stream.recipient_totals(spark, root).first()["amount"] == 10.0
    amended = spark.createDataFrame([("t1", None, -5.0, 1, "r1", 2008, None, "100", 2)], schema)
    sink(amended, 1)
    sink(amended, 1)
    assert stream.recipient_totals(spark, root).count() == 0


def test_daily_totals_ignore_batches_late_filings_and_future_dates(spark):
    """The gifts are made up."""
    def gift(tid, day, filed, amount, rid="r1"):
        return {"transaction_id": tid, "date": date.fromisoformat(day), "filed_at": datetime.fromisoformat(filed),
                "amount": amount, "recipient_rid": rid}

    filings = [
        gift("a", "2008-01-01", "2008-01-05T00:00:00", 10.0),
        gift("b", "2008-01-01", "2008-01-06T00:00:00", 5.0),
        gift("future", "2030-01-01", "2008-01-07T00:00:00", 99.0),
        gift("a", "2008-01-01", "2008-01-20T00:00:00", 7.0),  # an amendment
        gift("c", "2008-01-02", "2008-01-21T00:00:00", 4.0, "r2"),
        gift("c", "2008-01-02", "2008-01-22T00:00:00", -4.0, "r2"),  # withdrawn
        gift("d", "2008-01-01", "2008-01-30T00:00:00", 1.0),
        gift("late", "2008-01-01", "2008-02-15T00:00:00", 50.0),
        gift("e", "2008-03-15", "2008-03-15T12:00:00", 2.0),
    ]
    root = tempfile.mkdtemp(prefix="daily-")
    for row in filings:
        rows = spark.createDataFrame([tuple(row.get(f.name) for f in stream.GIFT_SCHEMA)], stream.GIFT_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{root}/in")
    for files in (None, 1):
        stream.start_daily_totals(spark, f"{root}/in", f"{root}/out{files}", f"{root}/c{files}",
                                  max_files_per_trigger=files).awaitTermination()
        got = [tuple(r) for r in stream.daily_totals(spark, f"{root}/out{files}").collect()]
        assert got == [(date(2008, 1, 1), "r1", 13.0, 3)]
