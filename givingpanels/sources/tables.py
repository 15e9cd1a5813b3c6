"""Typed scans of the raw input tables.

Each table is read from ``<base_dir>/<name>.parquet`` and projected onto a
declared schema, so column types never depend on inference and NaN scores
become NULL on entry (a NaN compares greater than every number in Spark and
would land in the right tail).
"""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "contributors": T.StructType([
        T.StructField("matrix_row", L), T.StructField("cid", L),
        T.StructField("contributor_type", S),
        T.StructField("most_recent_contributor_zipcode", S),
        T.StructField("most_recent_contributor_state", S),
        T.StructField("most_recent_contributor_occupation", S),
        T.StructField("contributor_cfscore", D),
    ]),
    "recipient_cycles": T.StructType([
        T.StructField("matrix_col", L), T.StructField("cycle", I),
        T.StructField("recipient_cfscore", D), T.StructField("party", S),
        T.StructField("seat", S),
    ]),
    "matrix_cells": T.StructType([
        T.StructField("matrix_row", L), T.StructField("matrix_col", L),
        T.StructField("amount", D),
    ]),
    "itemized_gifts": T.StructType([
        T.StructField("transaction_id", S), T.StructField("cycle", I),
        T.StructField("date", T.DateType()), T.StructField("filed_at", T.TimestampType()),
        T.StructField("amount", D), T.StructField("contributor_cid", L),
        T.StructField("contributor_type", S), T.StructField("contributor_occupation", S),
        T.StructField("contributor_zipcode", S), T.StructField("contributor_state", S),
        T.StructField("recipient_rid", S), T.StructField("recipient_name", S),
        T.StructField("recipient_party", S), T.StructField("recipient_type", S),
        T.StructField("recipient_state", S), T.StructField("seat", S),
        T.StructField("election_type", S), T.StructField("candidate_cfscore", D),
    ]),
    "donor_roster": T.StructType([
        T.StructField("cid", L), T.StructField("specialty", S),
        T.StructField("roster_year", I),
    ]),
    "zip_county": T.StructType([
        T.StructField("zip5", S), T.StructField("county_fips", S),
        T.StructField("county_state", S), T.StructField("county_assignment_weight", D),
    ]),
    "sahie_lines": T.StructType([
        T.StructField("file_name", S), T.StructField("line_no", I),
        T.StructField("line", S),
    ]),
    "state_expansions": T.StructType([T.StructField(c, S) for c in ("fips", "state", "expansion_date", "notes", "trigger_law")]),
    "acs_persons": T.StructType(
        [T.StructField("YEAR", I), T.StructField("SAMPLE", I), T.StructField("SERIAL", L),
         T.StructField("PERNUM", I), T.StructField("PERWT", D)]
        + [T.StructField(c, I) for c in (
            "STATEFIP", "COUNTYFIP", "CITYPOP", "SEX", "AGE", "RACE", "CITIZEN", "EDUC",
            "POVERTY", "HCOVANY", "HCOVPUB", "HCOVPRIV", "HINSCAID", "HINSCARE",
            "INCWAGE", "IND1990")]
        + [T.StructField("OCCSOC", S)]
    ),
}

# Double columns whose NaN means "missing".
NAN_AS_NULL = {
    "contributors": ("contributor_cfscore",),
    "recipient_cycles": ("recipient_cfscore",),
    "itemized_gifts": ("candidate_cfscore",),
}


def nan_to_null(c: Column) -> Column:
    """NULL for NaN, the value otherwise."""
    return F.when(~F.isnan(c), c)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None, keep_nan: bool = False) -> DataFrame:
    """Scan one input table with its declared types; keep only ``columns``.

    Selecting columns here lets the Parquet reader prune everything else.
    """
    schema = SCHEMAS[name]
    wanted = columns or [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    raw = spark.read.parquet(table_path(base_dir, name))
    exprs = []
    for c in wanted:
        e = F.col(c).cast(types[c]) if c in types else F.col(c)
        if not keep_nan and c in NAN_AS_NULL.get(name, ()):
            e = nan_to_null(e)
        exprs.append(e.alias(c))
    return raw.select(*exprs)


def resolve_columns(df: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """Rename the first alias of each target that exists in the schema.

    This resolves schema drift by column *presence*, not a row-wise coalesce.
    Each run of characters other than letters and digits in a name reads as one
    underscore.
    Columns whose names differ only in case are told apart by position.
    """
    names = [re.sub("[^A-Za-z0-9]+", "_", c) for c in df.columns]
    picked: dict[int, str] = {}
    for target, options in aliases.items():
        for opt in options:
            if opt in names:
                picked[names.index(opt)] = target
                break
        else:
            raise KeyError(f"none of {options} in {names}")
    positional = [f"_c{i}" for i in range(len(names))]
    renamed = df.toDF(*positional)
    return renamed.select(*[F.col(positional[i]).alias(t) for i, t in sorted(picked.items())])


# Alias lists, in priority order, for contribution-matrix metadata whose
# column names drift between releases.
RECIPIENT_ALIASES = {
    "matrix_col": ["matrix_col"],
    "cycle": ["cycle"],
    "recipient_cfscore": ["recipient_cfscore", "cfscore"],
    "party": ["party", "Party", "party_orig", "nimsp_party"],
}
CONTRIBUTOR_ALIASES = {
    "matrix_row": ["matrix_row"],
    "cid": ["cid", "bonica_cid"],
    "contributor_type": ["contributor_type"],
    "contributor_zipcode": ["most_recent_contributor_zipcode", "most_recent_zipcode", "zipcode"],
    "contributor_state": ["most_recent_contributor_state", "most_recent_state", "state"],
    "occupation": ["most_recent_contributor_occupation", "most_recent_occupation", "occupation"],
    "contributor_cfscore": ["contributor_cfscore"],
}


def read_aliased(spark: SparkSession, base_dir: str, name: str, aliases: dict[str, list[str]]) -> DataFrame:
    """Scan a table whose columns may go by other names; types as declared, NaN scores NULL."""
    return with_canonical_names(spark.read.parquet(table_path(base_dir, name)), name, aliases)


def with_canonical_names(raw: DataFrame, name: str, aliases: dict[str, list[str]]) -> DataFrame:
    """The columns of ``raw`` that stand for those of the table ``name``."""
    types = {f.name: f.dataType for f in SCHEMAS[name].fields}
    found = resolve_columns(raw, aliases)
    out = {}
    for target in found.columns:
        declared = next(a for a in aliases[target] if a in types)
        typed = F.col(target).cast(types[declared])
        out[target] = nan_to_null(typed) if declared in NAN_AS_NULL.get(name, ()) else typed
    return found.select(*[c.alias(t) for t, c in out.items()])


def merge_deliveries(deliveries: list[DataFrame]) -> DataFrame:
    """One donor table from deliveries with different column names, numbered by ``delivery``.

    Names are resolved for each delivery by itself, so a column that only one of
    them has never fills gaps in another.
    """
    parts = [with_canonical_names(d, "contributors", CONTRIBUTOR_ALIASES).select(*CONTRIBUTOR_ALIASES, F.lit(i).alias("delivery"))
             for i, d in enumerate(deliveries)]
    return reduce(DataFrame.unionByName, parts)
