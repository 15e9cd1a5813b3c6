"""File sinks and the headed-CSV reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.functions.columns import strip_ws


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace a Parquet output.

    All partitions of an earlier output go, also those that ``df`` no longer has.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, sort_by: Sequence[str] | None = None) -> None:
    """Replace a headed CSV output (values holding commas are quoted).

    Sorting uses a range-partitioned global sort, so part files come out in
    key order without funnelling rows through one task.
    """
    out = df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by]) if sort_by else df
    out.write.mode("overwrite").option("header", True).csv(path)


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
             missing: Sequence[str] = ("", "N/A", "NA")) -> DataFrame:
    """Read a headed CSV with every column as text.

    Leading zeros of codes survive; a byte-order mark and carriage returns
    are tolerated; header names are trimmed; cells in ``missing`` become NULL.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option(
        "encoding", "UTF-8").option("multiLine", False).csv(path)
    names = [c.replace("﻿", "").strip() for c in raw.columns]
    df = raw.toDF(*names)
    cleaned = []
    for c in df.columns:
        v = strip_ws(F.regexp_replace(F.col(f"`{c}`"), "\r", ""))
        cleaned.append(F.when(~v.isin(*missing), v).alias(c))
    out = df.select(*cleaned)
    return out.select(*columns) if columns else out


EXPANSION_COLUMNS = ["state", "state_fips", "expansion_date", "expanded", "trigger_law", "notes"]


def _header_key(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch.isalnum())


def read_expansion_dates(spark: SparkSession, path: str) -> DataFrame:
    """Read a per-state coverage-expansion date file.

    The file is headed CSV with the columns State, Date of Expansion, Notes,
    Trigger Law? and FIPS, found by name whatever their order, case or
    punctuation. State codes stay text with their leading zero (``01``);
    dates are month/day/year with a two- or four-digit year, and ``N/A``
    marks a state that did not expand. Rows without a state code are
    dropped.
    """
    raw = scan_csv(spark, path)
    by_key = {_header_key(c): c for c in raw.columns}

    def col(key: str):
        name = by_key.get(key)
        return F.col(f"`{name}`") if name else F.lit(None).cast("string")

    date_text = col("dateofexpansion")
    short_year = date_text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$")
    long_year = date_text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    parsed = (F.when(short_year, F.try_to_date(date_text, "M/d/yy"))
              .when(long_year, F.try_to_date(date_text, "M/d/yyyy")))
    digits = F.regexp_replace(col("fips"), "[^0-9]", "")
    fips = F.when(F.length(digits).between(1, 2), F.lpad(digits, 2, "0"))
    trigger = F.upper(col("triggerlaw"))
    out = raw.select(
        col("state").alias("state"),
        fips.alias("state_fips"),
        parsed.alias("expansion_date"),
        parsed.isNotNull().alias("expanded"),
        F.when(trigger.isin("Y", "YES"), True).when(trigger.isin("N", "NO"), False)
        .alias("trigger_law"),
        col("notes").alias("notes"),
    )
    return out.filter(F.col("state_fips").isNotNull())
