"""Written tables: single Parquet tables and all-or-nothing publication of table sets.

A single table is rewritten in full (``overwrite``), so a rerun after a stop rebuilds
the same table. A table *set* (the six loaded tables, or a fact and its successor) is
published as a numbered version: every table is written under ``v=<n>/``, then a commit
marker ``_commits/v=<n>`` is written. Readers take the highest committed version, so a
run that stops before its marker leaves the previous state in force, and the rerun
writes the same version number again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMITS = "_commits"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` and return the table as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a table set, ascending."""
    try:
        marks = spark.read.json(os.path.join(root, COMMITS))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    if "v" not in marks.columns:
        return []
    return sorted(int(r["v"]) for r in marks.select("v").distinct().collect())


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def next_version(spark: SparkSession, root: str) -> int:
    """The version number the next publication of the set at ``root`` takes."""
    last = latest_version(spark, root)
    return 0 if last is None else last + 1


def member_path(root: str, version: int, name: str) -> str:
    return os.path.join(root, f"v={version}", name)


def write_member(root: str, version: int, name: str, df: DataFrame) -> DataFrame:
    """Write one table of an uncommitted version and return it as read back."""
    return write_table(df, member_path(root, version, name))


def commit(spark: SparkSession, root: str, version: int, counts: dict[str, int]) -> None:
    """Make ``version`` current by writing its commit marker (table names and row counts)."""
    marker = spark.createDataFrame(
        [(name, int(n)) for name, n in counts.items()],
        T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())]),
    )
    marker.coalesce(1).write.mode("overwrite").json(os.path.join(root, COMMITS, f"v={version}"))


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` as the next version of the set at ``root`` and commit it."""
    version = next_version(spark, root)
    counts = {name: write_member(root, version, name, df).count() for name, df in tables.items()}
    commit(spark, root, version, counts)
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame] | None:
    """The tables of a committed version (the latest by default); None when none exists."""
    version = latest_version(spark, root) if version is None else version
    if version is None:
        return None
    marks = spark.read.json(os.path.join(root, COMMITS)).filter(F.col("v") == version)
    names = [r["table_name"] for r in marks.select("table_name").collect()]
    return {name: spark.read.parquet(os.path.join(root, f"v={version}", name)) for name in names}
