"""Spark session settings the engine relies on.

All business dates are UTC calendar dates, so the session time zone is pinned to UTC.
Adaptive execution stays on: it sizes shuffle partitions from real map output, turns a
sort-merge join into a broadcast join only when the measured side is small, and splits
skewed partitions (hot products, the wholesale customer) at run time.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(app_name: str = "kassa", master: str | None = None, **extra: str) -> SparkSession:
    """Return a session with the engine's settings; ``extra`` adds or overrides configs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings every job relies on.

    The session time zone is pinned to UTC, which every date rule assumes. Constraint
    propagation is switched off: the model-scoring plans alias each of 17 features
    through imputation and scaling, and inferring constraints over those aliases grows
    exponentially in the optimizer.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is ``kassa.work.dir`` when set, else the cluster's ``spark.checkpoint.dir``.
    A missing setting is an error: a machine-local folder would not survive the loss of
    an executor on a cluster.
    """
    configured = spark.conf.get("kassa.work.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        checkpoint = spark.sparkContext.getCheckpointDir()
        configured = checkpoint
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir (or kassa.work.dir) to a shared folder")
    return configured.rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a table under the shared folder."""
    return os.path.join(shared_dir(spark), "kassa", *parts)
