"""Person survey extracts: compressed CSV files with one header each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.sources.tables import SCHEMAS
from givingpanels.sources.versions import list_folder, replace_table

VARIABLES = ("SERIAL PERNUM YEAR PERWT INCWAGE OCCSOC IND1990 COUNTYFIP STATEFIP CITYPOP SEX AGE POVERTY EDUC RACE CITIZEN "
             "HCOVANY HCOVPUB HCOVPRIV HINSCAID HINSCARE").split()


def read_survey_extract(spark: SparkSession, folder: str, variables: list[str] = VARIABLES) -> DataFrame:
    """The declared variables of all files in ``folder``, with the types of the person table.

    Each file's columns are found by its own header, whatever their order;
    others are passed over. Empty fields are NULL. A file without one of the
    variables is an error that names both, raised before any row is read.
    """
    files: dict[tuple[str, ...], list[str]] = {}
    # An extract has few files, and only their first lines are read here.
    for name in list_folder(spark, folder):
        if not name.startswith(("_", ".")):
            header = tuple(spark.read.option("header", True).csv(f"{folder}/{name}").columns)
            if missing := [v for v in variables if v not in header]:
                raise ValueError(f"{name} lacks {', '.join(missing)}")
            files.setdefault(header, []).append(f"{folder}/{name}")
    if not files:
        raise FileNotFoundError(f"no files in {folder}")
    types = {f.name: f.dataType for f in SCHEMAS["acs_persons"].fields}
    parts = [spark.read.option("header", True).csv(paths).select(
        *[F.nullif(F.col(v), F.lit("")).cast(types[v]).alias(v) for v in variables]) for paths in files.values()]
    return reduce(DataFrame.unionByName, parts)


def import_survey_extract(spark: SparkSession, folder: str, target: str) -> tuple[DataFrame, tuple[int, int]]:
    """Write the extract as a typed table that replaces an earlier one; returns it with its first and last year."""
    persons = replace_table(read_survey_extract(spark, folder), target)
    return persons, tuple(persons.agg(F.min("YEAR"), F.max("YEAR")).first())
