"""Tables that are replaced as a whole, safely.

A table is a folder of versions. Spark writes its mark of success last, and only
that makes a version count: readers take the newest marked one, so a stop while
writing leaves the version before. Old versions stay until someone removes them.
One job at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system, sorted; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished version."""
    for name in reversed(list_folder(spark, path)):
        if "_SUCCESS" in list_folder(spark, f"{path}/{name}/rows"):
            return f"{path}/{name}"
    return None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of a table."""
    return spark.read.parquet(f"{current_version(spark, path)}/rows")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), notes: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as the table's new version and return it as read back.

    ``df`` may read the current version. ``notes`` is a table that belongs to
    this version and becomes valid with it, in the folder ``notes`` beside the rows.
    """
    spark = df.sparkSession
    latest = max([0, *(int(name[1:]) for name in list_folder(spark, path) if name[1:].isdigit())])
    version = f"{path}/v{latest + 1:09d}"
    if notes is not None:
        notes.write.parquet(f"{version}/notes")
    df.write.partitionBy(*partition_by).parquet(f"{version}/rows")
    return spark.read.schema(df.schema).parquet(f"{version}/rows").select(*df.columns)
