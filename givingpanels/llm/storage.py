"""Intermediate tables in the shared folder, and renaming that keeps column names apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps read the files instead of repeating the work, also after the
    loss of an executor.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apart(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with neutral column names, and the neutral name of each column.

    An operator can then add its own columns whatever the input calls its own.
    """
    names = {c: f"in_{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def back(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """The input's columns under their own names; added columns are left out."""
    return df.select(*[F.col(neutral).alias(own) for own, neutral in names.items()])


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
