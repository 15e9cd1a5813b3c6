"""Joins against dimension tables, and unions of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension.

    Adaptive execution picks the method by the dimension's measured size and
    splits skewed keys; building the plan starts no job.
    """
    return fact.join(dim, on, how)


def stack_tables(frames: list[DataFrame], tags: list[str] | None = None,
                 tag_column: str = "tag") -> DataFrame:
    """UNION ALL by column name, filling absent columns with NULL; optional tag per part."""
    parts = []
    for i, f in enumerate(frames):
        parts.append(f.withColumn(tag_column, F.lit(tags[i])) if tags else f)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
