"""Copy landed tables and model tables to and from a relational database over JDBC.

Connection settings come from the caller (URL, user, password, driver class), for
example read from the environment by the application. Reads are split into
``partitions`` range queries on a numeric key so that every executor reads its own
slice; writes go out in batches from every partition in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.sources import schemas as S


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    schema: str | None = None

    def options(self) -> dict[str, str]:
        out = {"url": self.url}
        if self.user is not None:
            out["user"] = self.user
        if self.password is not None:
            out["password"] = self.password
        if self.driver is not None:
            out["driver"] = self.driver
        return out

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table


def write_table(df: DataFrame, conn: Connection, table: str, mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``; ``overwrite`` truncates instead of dropping the table."""
    (
        df.write.format("jdbc")
        .options(**conn.options())
        .option("dbtable", conn.qualified(table))
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .mode(mode)
        .save()
    )


def read_table(spark: SparkSession, conn: Connection, table: str, key: str | None = None,
               partitions: int = 1, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with a numeric ``key`` the read is split into ``partitions`` ranges."""
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", conn.qualified(table))
    reader = reader.option("fetchsize", fetch_size)
    if key is None or partitions <= 1:
        return reader.load()
    bounds = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {conn.qualified(table)}")
        .load()
        .first()
    )
    if bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", int(bounds["lo"]))
        .option("upperBound", int(bounds["hi"]) + 1)
        .option("numPartitions", partitions)
        .load()
    )


def export_landed(frames: dict[str, DataFrame], conn: Connection) -> None:
    """Write the six landed tables (parents first) under their own names."""
    for t in S.LANDED_TABLES:
        write_table(frames[t.name].select(*t.columns), conn, t.name)


def import_landed(spark: SparkSession, conn: Connection, partitions: int = 8) -> dict[str, DataFrame]:
    """Read the six landed tables back with their declared column types."""
    out = {}
    for t in S.LANDED_TABLES:
        df = read_table(spark, conn, t.name, key=t.key, partitions=partitions)
        out[t.name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in t.schema.fields])
    return out
