"""Gift filings as a stream: latest-filing upsert, running totals, late filings, daily windows.

Design:

* The latest filing per transaction id is a streaming aggregation
  (the greatest row in version order, plus a count), so Spark's state store
  holds one row per transaction id, partitioned across executors and
  restored from the checkpoint after a restart.
* Each micro-batch's changed keys are written to ``changes/batch_id=<n>``.
  Writing a batch folder is idempotent, so a replayed batch overwrites its
  own output and never repeats rows. The current table is the newest change
  per key.
* Running totals need retractions: when a key changes, the batch also writes
  signed ``deltas`` (minus the previous version's contribution, plus the new
  one's), computed against changes of earlier batches only. Totals are sums
  of deltas, so an amendment that lowers or removes a gift lowers or removes
  its contribution, whatever the arrival order.
* Late-filing counts are a plain streaming aggregate in complete mode.
* Daily totals count filings made within a lateness bound of the gift date.
  That is decided by each filing's own dates, so it does not depend on
  batches; the watermark on the gift date only closes days and frees state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.functions.columns import numeric_party
from givingpanels.plans.recipients import filing_row, version_order
from givingpanels.sources.tables import SCHEMAS

GIFT_SCHEMA = SCHEMAS["itemized_gifts"]
CURRENT_COLUMNS = ["transaction_id", "filed_at", "amount", "cid", "rid", "cycle", "n_versions"]


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder.

    The source needs a folder or a glob; turning the last character into a
    one-letter character class makes a glob that matches exactly ``path``.
    """
    p = path.rstrip("/")
    return p[:-1] + f"[{p[-1]}]"


def read_gift_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The gift table read as a stream with its declared schema."""
    r = spark.readStream.schema(GIFT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(stream_path(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _read_batches(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    if not _exists(spark, folder):
        return None
    df = spark.read.parquet(folder)
    return df.filter(F.col("batch_id") < before) if before is not None else df


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    """Signed contribution rows of gift versions with a positive amount."""
    keep = F.col("amount") > 0
    return df.filter(keep).select(
        "transaction_id", "rid", "cycle", "cid", "date", "party",
        (F.col("amount") * sign).alias("d_amount"), F.lit(sign).cast("long").alias("d_gifts"))


def _latest_of_changes(changes: DataFrame) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in changes.columns if c not in ("transaction_id", "batch_id")])
    return changes.groupBy("transaction_id").agg(
        F.max_by(payload, F.col("batch_id")).alias("v")).select("transaction_id", "v.*")


class LatestFilingSink:
    """foreachBatch sink writing changed keys and signed deltas per batch."""

    def __init__(self, target: str):
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes_dir = os.path.join(self.target, "changes")
        deltas_dir = os.path.join(self.target, "deltas")
        new = batch.withColumn("party", numeric_party("recipient_party")).select(
            "transaction_id", "filed_at", "amount", "cid", "rid", "cycle", "date", "party",
            "n_versions")
        new.write.mode("overwrite").parquet(os.path.join(changes_dir, f"batch_id={batch_id}"))
        earlier = _read_batches(spark, changes_dir, before=batch_id)
        # Read back, so that the batch's stateful plan runs once.
        written = spark.read.parquet(os.path.join(changes_dir, f"batch_id={batch_id}"))
        plus = _contribution(written, 1)
        if earlier is not None:
            keys = written.select("transaction_id")
            old = _latest_of_changes(earlier.join(keys, "transaction_id", "left_semi"))
            deltas = plus.unionByName(_contribution(old, -1))
        else:
            deltas = plus
        deltas.write.mode("overwrite").parquet(os.path.join(deltas_dir, f"batch_id={batch_id}"))


def start_latest_filings(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         trigger_interval: str = "10 seconds"):
    """Start the upsert stream; returns the running StreamingQuery."""
    s = read_gift_stream(spark, source, max_files_per_trigger)
    agg = s.groupBy("transaction_id").agg(
        F.max(filing_row()).alias("g"), F.count(F.lit(1)).alias("n_versions"))
    out = agg.select("transaction_id", F.col("g.filed_at").alias("filed_at"),
                     F.col("g.amount").alias("amount"), F.col("g.contributor_cid").alias("cid"),
                     F.col("g.recipient_rid").alias("rid"), F.col("g.cycle").alias("cycle"),
                     F.col("g.date").alias("date"), F.col("g.recipient_party").alias("recipient_party"),
                     "n_versions")
    w = (out.writeStream.outputMode("update").foreachBatch(LatestFilingSink(target))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


def current_gifts(spark: SparkSession, target: str) -> DataFrame:
    """The current-gifts table: the newest change of every transaction id."""
    changes = spark.read.parquet(os.path.join(target, "changes"))
    return _latest_of_changes(changes).select(*CURRENT_COLUMNS)


def _deltas(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "deltas"))


def recipient_totals(spark: SparkSession, target: str) -> DataFrame:
    """Positive dollars, gifts and distinct donors per (rid, cycle) from the deltas."""
    d = _deltas(spark, target).filter(F.col("rid").isNotNull())
    per_donor = d.groupBy("rid", "cycle", "cid").agg(
        F.sum("d_amount").alias("amount"), F.sum("d_gifts").alias("n_gifts"))
    g = per_donor.groupBy("rid", "cycle").agg(
        F.sum("amount").alias("amount"), F.sum("n_gifts").alias("n_gifts"),
        F.count(F.when(F.col("cid").isNotNull() & (F.col("n_gifts") > 0), 1)).alias("n_donors"))
    return g.filter(F.col("n_gifts") > 0).select(
        "rid", "cycle", "amount", F.col("n_gifts").cast("long").alias("n_gifts"), "n_donors")


def weekly_physician_dollars(spark: SparkSession, target: str, roster: DataFrame) -> DataFrame:
    """Weekly (Monday-start, by gift date) dollars from rostered donors, by party."""
    ids = roster.filter(F.col("cid").isNotNull()).select("cid").distinct()
    d = _deltas(spark, target).filter(F.col("date").isNotNull()).join(ids, "cid", "left_semi")
    g = d.groupBy(F.date_trunc("week", F.col("date")).cast("date").alias("week_start"), "party").agg(
        F.sum("d_amount").alias("amount"), F.sum("d_gifts").alias("n_gifts"))
    return g.filter(F.col("n_gifts") > 0).select("week_start", "party", "amount",
                                                 F.col("n_gifts").cast("long").alias("n_gifts"))


def _late_columns() -> dict[str, Column]:
    # Microseconds, so a filing a fraction of a second past the bound is late.
    delay_us = F.unix_micros("filed_at") - F.unix_date("date") * F.lit(86400 * 1_000_000)
    day_us = 86400 * 1_000_000
    return {
        "late": F.coalesce(F.col("date").isNotNull() & (delay_us > 365 * day_us),
                           F.lit(False)).cast("long"),
        "delay_days": F.floor(delay_us / F.lit(day_us)).cast("int"),
    }


class BatchFolderSink:
    """foreachBatch sink writing each batch to its own folder (idempotent on replay)."""

    def __init__(self, target: str):
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.target, f"batch_id={batch_id}"))


def start_late_filings(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None):
    s = read_gift_stream(spark, source, max_files_per_trigger).withColumns(_late_columns())
    agg = s.groupBy("cycle", "recipient_type").agg(
        F.count(F.lit(1)).alias("n_filings"), F.sum("late").alias("n_late"),
        F.max("delay_days").alias("max_delay_days"))
    return (agg.writeStream.outputMode("complete").foreachBatch(BatchFolderSink(target))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def late_filings(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result of the late-filing aggregate."""
    df = spark.read.parquet(target)
    last = df.agg(F.max("batch_id")).first()[0]
    return df.filter(F.col("batch_id") == last).select(
        "cycle", "recipient_type", "n_filings", F.col("n_late").cast("long").alias("n_late"),
        (F.col("n_late") / F.col("n_filings")).alias("late_share"), "max_delay_days")


def start_daily_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                       lateness_days: int = 30, max_files_per_trigger: int | None = None):
    """Daily positive dollars per recipient by gift date, closed after ``lateness_days``.

    Filings made before the gift date or more than ``lateness_days`` after its
    midnight (UTC) never count. Of a transaction's other filings the latest
    counts, under its gift date; an amendment that moves a gift to another date
    counts there as well. If filings arrive in the order they were made, no
    timely one finds its day closed: no gift date seen is later than its filing.
    """
    gift_time = F.timestamp_seconds(F.unix_date("date") * F.lit(86400))
    s = read_gift_stream(spark, source, max_files_per_trigger).withColumn("gift_time", gift_time)
    delay_us = F.unix_micros("filed_at") - F.unix_micros("gift_time")
    timely = s.filter((delay_us >= 0) & (delay_us <= lateness_days * 86400 * 1_000_000))
    latest = timely.withWatermark("gift_time", f"{lateness_days} days").groupBy(
        F.window("gift_time", "1 day"), "transaction_id").agg(
        F.max_by(F.struct("recipient_rid", "amount"), version_order()).alias("g"))
    agg = latest.filter((F.col("g.amount") > 0) & F.col("g.recipient_rid").isNotNull()).groupBy(
        F.window("window", "1 day"), F.col("g.recipient_rid").alias("rid")).agg(
        F.sum("g.amount").alias("amount"), F.count(F.lit(1)).alias("n_gifts"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86400).cast("int"))
    out = agg.select(day.alias("day"), "rid", "amount", "n_gifts")
    return (out.writeStream.outputMode("append").foreachBatch(BatchFolderSink(target))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_totals(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("day", "rid", "amount", "n_gifts")
