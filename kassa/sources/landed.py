"""Typed reads of the landed tables and selection of their current rows."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.sources import schemas as S


@dataclass(frozen=True)
class Landed:
    """The six landed tables, every version and copy as loaded."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    payments: DataFrame
    returns: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            S.CUSTOMERS.name: self.customers,
            S.PRODUCTS.name: self.products,
            S.ORDERS.name: self.orders,
            S.ORDER_LINES.name: self.lines,
            S.PAYMENTS.name: self.payments,
            S.RETURNS.name: self.returns,
        }

    def where_loaded(self, condition) -> "Landed":
        """Keep only the rows whose ``_loaded_at`` meets ``condition`` (a Column function)."""
        return Landed(*[df.filter(condition(F.col("_loaded_at"))) for df in self.by_name().values()])

    def loaded_through(self, instant: str) -> "Landed":
        """The tables as they stood after the batches loaded on or before ``instant``."""
        bound = F.lit(instant).cast("timestamp")
        return self.where_loaded(lambda c: c <= bound)

    def loaded_after(self, instant: str) -> "Landed":
        bound = F.lit(instant).cast("timestamp")
        return self.where_loaded(lambda c: c > bound)

    def with_table(self, name: str, df: DataFrame) -> "Landed":
        field = {
            S.CUSTOMERS.name: "customers",
            S.PRODUCTS.name: "products",
            S.ORDERS.name: "orders",
            S.ORDER_LINES.name: "lines",
            S.PAYMENTS.name: "payments",
            S.RETURNS.name: "returns",
        }[name]
        return replace(self, **{field: df})


def read_table(spark: SparkSession, folder: str, table: S.LandedTable) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(table.schema).parquet(os.path.join(folder, f"{table.name}.parquet"))


def read_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deletions that the source reported."""
    return spark.read.schema(S.DELETIONS_SCHEMA).parquet(os.path.join(folder, f"{S.DELETIONS_NAME}.parquet"))


def deleted_keys(deletions: DataFrame, table: S.LandedTable) -> DataFrame:
    """The deletions of one table's records: the key and ``_loaded_at``. Products are never deleted."""
    if table.key not in deletions.columns:
        return deletions.select(F.lit(None).cast("long").alias(table.key), "_loaded_at").limit(0)
    return deletions.filter(F.col(table.key).isNotNull()).select(table.key, "_loaded_at")


def read_landed(spark: SparkSession, folder: str) -> Landed:
    """Read the six landed tables of a folder holding ``<table>.parquet`` datasets."""
    return Landed(*[read_table(spark, folder, t) for t in S.LANDED_TABLES])


def landed_from_frames(frames: dict[str, DataFrame]) -> Landed:
    """Build a bundle from DataFrames keyed by landed table name, selecting declared columns."""
    return Landed(*[frames[t.name].select(*t.columns) for t in S.LANDED_TABLES])


def latest_per_key(df: DataFrame, key: str | list[str], order: str = "_loaded_at") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    Rows that share key and order value are copies, so any of them may win. Spark plans
    the filtered ``row_number`` as a partial group limit before the shuffle, so at most
    one row per key and map task crosses the network.
    """
    keys = ", ".join([key] if isinstance(key, str) else list(key))
    rank = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order} DESC) AS _version_rank"
    return df.selectExpr("*", rank).filter("_version_rank = 1").drop("_version_rank")


def current_rows(df: DataFrame, table: S.LandedTable) -> DataFrame:
    """Current state of a landed table: per key, the row of the latest load batch."""
    return latest_per_key(df, table.key)
