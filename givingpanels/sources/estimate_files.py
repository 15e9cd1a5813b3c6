"""Parser for yearly county insurance estimate files delivered as text lines.

Each file carries a prose preamble of varying length, one header line, CSV
data lines and trailing notes. The header is found by content (it names both
``statefips`` and ``geocat``), never by a fixed line count. Only one header
row per file is ever joined back to the lines, and that table is bounded by
the number of files, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.functions.columns import strip_ws, try_integer, try_number

# A double-quoted field (commas inside do not split). Quoted fields hold
# names only, so they are collapsed before a plain comma split, which keeps
# the split linear in the line length.
QUOTED = r'"[^"]*"'

INT_FIELDS = ["statefips", "countyfips", "geocat", "agecat", "racecat", "sexcat", "iprcat"]
DOUBLE_FIELDS = ["nipr", "nui", "nic", "pctui"]


# White space around a comma, as a Java character class (the same set strip_ws removes).
_WS = r"[ \t\n\r\x0B\f]"


def _names(line: Column) -> Column:
    """Comma-split fields, each trimmed and lower-cased.

    Written as whole-line string functions (no per-element lambda), so it
    stays inside generated code.
    """
    tight = F.regexp_replace(F.lower(line), f"{_WS}*,{_WS}*", ",")
    return F.split(strip_ws(tight), ",")


def find_headers(lines: DataFrame) -> DataFrame:
    """Per file: the first line naming both statefips and geocat, with its field names.

    Besides the names, the header row carries each parsed field's position,
    so data lines pick fields by a constant index instead of searching the
    names on every line.
    """
    names = _names(F.col("line"))
    low = F.lower(F.col("line"))
    maybe = low.contains("statefips") & low.contains("geocat")
    cand = lines.filter(maybe).filter(F.array_contains(names, "statefips")
                                      & F.array_contains(names, "geocat"))
    first = cand.groupBy("file_name").agg(
        F.min_by(F.struct(F.col("line_no").alias("header_line"), names.alias("names")),
                 F.col("line_no")).alias("h"))
    h = first.select("file_name", "h.header_line", "h.names")
    return h.select("file_name", "header_line", "names",
                    F.size("names").alias("n_fields"),
                    *[F.array_position("names", n).cast("int").alias(f"pos_{n}")
                      for n in ["version", *INT_FIELDS, *DOUBLE_FIELDS]])


def _field(fields: Column, name: str) -> Column:
    pos = F.col(f"pos_{name}")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def _classified_lines(lines: DataFrame) -> DataFrame:
    """Lines after their file's header, with fields and a data-line flag."""
    headers = find_headers(lines)
    # Fields are split once, before the join, so filters that later reach the
    # join condition read the split array instead of splitting the line again.
    line = F.col("line")
    unquoted = F.when(line.contains('"'), F.regexp_replace(line, QUOTED, "q")).otherwise(line)
    split = lines.select("file_name", "line_no", F.split(unquoted, ",").alias("fields"))
    body = split.join(F.broadcast(headers), "file_name").filter(
        F.col("line_no") > F.col("header_line"))
    geocat = _field(F.col("fields"), "geocat")
    is_data = (F.size("fields") == F.col("n_fields")) & strip_ws(geocat).rlike(r"^[+-]?[0-9]+$")
    return body.withColumn("is_data", F.coalesce(is_data, F.lit(False)))


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: year, header position, preamble, data and other line counts, columns."""
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_all"))
    headers = find_headers(lines)
    body = _classified_lines(lines)
    counts = body.groupBy("file_name").agg(
        F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count(F.when(~F.col("is_data"), 1)).alias("other_lines"))
    out = files.join(headers, "file_name", "left").join(counts, "file_name", "left")
    return out.select(
        "file_name",
        F.regexp_extract("file_name", r"([0-9]{4})", 1).try_cast("int").alias("year"),
        F.col("header_line").cast("int").alias("header_line"),
        (F.col("header_line") - 1).cast("int").alias("preamble_lines"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("other_lines", F.lit(0)).cast("long").alias("other_lines"),
        F.coalesce(F.array_contains("names", "version"), F.lit(False)).alias("has_version"),
        F.array_join("names", ",").alias("columns"),
    )


def parse_strata(lines: DataFrame) -> DataFrame:
    """Typed stratum rows, aligned to each file's header by name.

    ``year`` comes from the file name; junk numbers (``.``, blanks, text) are
    NULL and integer fields take whole numbers only.
    """
    body = _classified_lines(lines).filter("is_data")
    fields = F.col("fields")
    # Two projections: the raw text of each named field first, then the typed
    # values. Keeping them apart stops each field's lookup from being copied
    # into every check that reads it, which keeps the generated code small.
    text = body.select(
        "file_name", "line_no",
        *[strip_ws(_field(fields, n)).alias(n)
          for n in ["version", *INT_FIELDS, *DOUBLE_FIELDS]])
    version = F.col("version")
    cols = [
        "file_name", "line_no",
        F.regexp_extract("file_name", r"([0-9]{4})", 1).try_cast("int").alias("year"),
        F.when(version != "", version).alias("version"),
    ]
    cols += [try_integer(n).alias(n) for n in INT_FIELDS]
    cols += [try_number(n).alias(n) for n in DOUBLE_FIELDS]
    return text.select(*cols)


def read_estimate_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every yearly file in ``folder``.

    A file is read whole, since only that numbers its lines; each holds one
    year's counties, so its size does not grow with the number of files.
    """
    files = spark.read.text(folder, wholetext=True)
    lines = files.select(F.col("_metadata.file_name").alias("file_name"),
                         F.posexplode(F.split("value", "\r?\n")).alias("at", "line"))
    return lines.select("file_name", (F.col("at") + 1).alias("line_no"), "line")
