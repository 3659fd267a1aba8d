"""Streaming ingestion of landed tables into changelogs, and models maintained from them.

Each landed table is read as a file stream with its declared schema. Every micro-batch
is written to its own changelog folder ``batch_id=<n>``; a replayed batch (after a stop
between writing and committing the offset) overwrites the same folder, so with the
checkpointed offsets every row lands exactly once. The current table is merge-on-read:
the changelog read through latest-``_loaded_at``-per-key, so arrival order never
matters, copies change nothing, and an old version arriving late cannot replace a
newer-loaded one.

The order fact and the daily sales are maintained incrementally. After new batches
land, only the orders they touch (directly, or through their lines, products, payments
or returns) are recomputed from the current tables and upserted into a versioned fact
table; each fact version records those orders, and the daily sales recompute only the
(day, channel) rows they fall in, before and after the change.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.columns import utc_date
from kassa.operators import marts
from kassa.operators.constraints import loaded_form
from kassa.plans import loads
from kassa.plans.incremental import affected_orders, rows_behind
from kassa.plans.inputs import Warehouse
from kassa.sources import schemas as S
from kassa.sources import tables
from kassa.sources.landed import Landed, current_rows, latest_per_key

BATCH = "batch_id"
#: The table set that compaction publishes under a stream's root.
COMPACTED = "compacted"


def landed_stream(spark: SparkSession, folder: str, table: S.LandedTable) -> DataFrame:
    """The landed table as a stream: ``<folder>/<name>*.parquet``, each a file or a folder of
    part files, including files that arrive later under such names."""
    return (
        spark.readStream.schema(table.schema)
        .parquet(os.path.join(folder, f"{table.name}*.parquet"))
    )


def land(stream: DataFrame, changelog: str, checkpoint: str) -> StreamingQuery:
    """Start to append every micro-batch of ``stream`` to ``changelog``, until the data available
    now has landed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changelog, f"{BATCH}={batch_id}"))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def changelog_rows(spark: SparkSession, changelog: str, table: S.LandedTable, with_batch: bool = False) -> DataFrame:
    """Every landed row of a changelog (optionally with its batch id)."""
    schema = T.StructType([*table.schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        rows = spark.read.schema(schema).parquet(changelog)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows if with_batch else rows.select(*table.columns)


class StreamedTables:
    """The six landed tables kept current from their streams under one root folder."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark = spark
        self.folder = folder
        self.root = root

    def changelog(self, table: S.LandedTable) -> str:
        return os.path.join(self.root, "changelog", table.name)

    def ingest(self, table_list: tuple[S.LandedTable, ...] = S.LANDED_TABLES) -> None:
        """Run all tables' streams together until the files available now have landed."""
        started = [
            land(
                landed_stream(self.spark, self.folder, t),
                self.changelog(t),
                os.path.join(self.root, "checkpoints", t.name),
            )
            for t in table_list
        ]
        for query in started:
            query.awaitTermination()

    def compacted(self) -> dict[str, DataFrame] | None:
        """The latest compacted tables (``kassa.streaming.compaction``), if any."""
        return tables.read_version(self.spark, os.path.join(self.root, COMPACTED))

    def landed(self) -> Landed:
        """What has landed so far: the compacted tables and the rows of all batches after them. Only
        versions that a later load had replaced before the compaction are missing."""
        base = self.compacted()
        marks = applied_marks(base, S.LANDED_TABLES)

        def rows(table: S.LandedTable) -> DataFrame:
            later = self.rows_after(table, marks[table.name]).select(*table.columns)
            return later if base is None else base[table.name].unionByName(later)

        return Landed(*[rows(t) for t in S.LANDED_TABLES])

    def landed_after(self, applied: dict[str, int]) -> Landed:
        """The rows that landed after the given batches; none of tables that are not named."""
        return Landed(*[self.rows_after(t, applied.get(t.name, 2**62)).select(*t.columns) for t in S.LANDED_TABLES])

    def current(self, table: S.LandedTable) -> DataFrame:
        return current_rows(self.landed().by_name()[table.name], table)

    def rows_after(self, table: S.LandedTable, applied: int) -> DataFrame:
        rows = changelog_rows(self.spark, self.changelog(table), table, with_batch=True)
        return rows.filter(F.col(BATCH) > applied)

    def last_batch(self, table: S.LandedTable) -> int:
        rows = changelog_rows(self.spark, self.changelog(table), table, with_batch=True)
        value = rows.agg(F.max(BATCH)).first()[0]
        return -1 if value is None else int(value)


FACT_TABLE = "fct_orders"
MARKS_TABLE = "_applied_batches"
TOUCHED_TABLE = "_touched_orders"
DAILY_TABLE = "daily_sales"
DAILY_MARK_TABLE = "_fact_version"
FACT_SOURCES = (S.ORDERS, S.ORDER_LINES, S.PRODUCTS, S.PAYMENTS, S.RETURNS)


def refresh_order_fact(streamed: StreamedTables) -> DataFrame:
    """Upsert the fact rows of every order touched since the last refresh; returns the fact."""
    spark = streamed.spark
    root = os.path.join(streamed.root, "fact")
    state = tables.read_version(spark, root)
    marks = applied_marks(state, FACT_SOURCES)
    fact = None if state is None else state[FACT_TABLE]
    latest = {t.name: streamed.last_batch(t) for t in FACT_SOURCES}
    if fact is not None and latest == marks:
        return fact
    version = tables.next_version(spark, root)
    if fact is None:
        refreshed = tables.write_member(root, version, FACT_TABLE, Warehouse(streamed.landed()).order_fact)
        touched = tables.write_member(root, version, TOUCHED_TABLE, refreshed.select("order_id"))
    else:
        touched = tables.write_member(root, version, TOUCHED_TABLE, affected_orders(streamed.landed(), streamed.landed_after(marks)))
        recomputed = Warehouse(rows_behind(streamed.landed(), touched)).order_fact.join(touched, "order_id", "left_semi")
        kept = fact.join(touched, "order_id", "left_anti")
        refreshed = tables.write_member(root, version, FACT_TABLE, kept.unionByName(recomputed.select(*fact.columns)))
    applied = tables.write_member(root, version, MARKS_TABLE, marks_table(spark, latest))
    written = {FACT_TABLE: refreshed, MARKS_TABLE: applied, TOUCHED_TABLE: touched}
    tables.commit(spark, root, version, {name: df.count() for name, df in written.items()})
    return refreshed


def _day_channel(fact: DataFrame) -> DataFrame:
    return fact.select(utc_date("ordered_at").alias("order_date"), "sales_channel")


def refresh_daily_sales(streamed: StreamedTables) -> DataFrame:
    """Bring the stored daily sales up to the latest fact version, touching only the
    (day, channel) rows of orders changed since the version it reflects.

    A group whose orders all left paid or completed status loses its row.
    """
    spark = streamed.spark
    fact_root = os.path.join(streamed.root, "fact")
    root = os.path.join(streamed.root, "daily")
    latest = tables.latest_version(spark, fact_root)
    fact = tables.read_version(spark, fact_root, latest)[FACT_TABLE]
    state = tables.read_version(spark, root)
    if state is not None:
        applied = state[DAILY_MARK_TABLE].first()["version"]
        if applied == latest:
            return state[DAILY_TABLE]
        touched = None
        for v in range(applied + 1, latest + 1):
            ids = tables.read_version(spark, fact_root, v)[TOUCHED_TABLE]
            touched = ids if touched is None else touched.unionByName(ids)
        before = tables.read_version(spark, fact_root, applied)[FACT_TABLE]
        groups = (
            _day_channel(before.join(touched, "order_id", "left_semi"))
            .unionByName(_day_channel(fact.join(touched, "order_id", "left_semi")))
            .distinct()
        )
        with_day = fact.withColumn("_day", utc_date("ordered_at"))
        in_groups = with_day.join(
            groups.withColumnRenamed("order_date", "_day"), ["_day", "sales_channel"], "left_semi"
        ).drop("_day")
        recomputed = marts.daily_sales(in_groups)
        kept = state[DAILY_TABLE].join(groups, ["order_date", "sales_channel"], "left_anti")
        daily = kept.select(*recomputed.columns).unionByName(recomputed)
    else:
        daily = marts.daily_sales(fact)
    mark = spark.createDataFrame([(latest,)], "version long")
    tables.publish(spark, root, {DAILY_TABLE: daily, DAILY_MARK_TABLE: mark})
    return tables.read_version(spark, root)[DAILY_TABLE]


CURRENT_ORDERS = "current_orders"


def marks_table(spark: SparkSession, latest: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(latest.items()), "table_name string, applied long")


def applied_marks(state: dict[str, DataFrame] | None, table_list: tuple[S.LandedTable, ...]) -> dict[str, int]:
    """Per table the last batch that a stored state holds; -1 before the first."""
    if state is None:
        return {t.name: -1 for t in table_list}
    return {r["table_name"]: int(r["applied"]) for r in state[MARKS_TABLE].collect()}


def refresh_current_orders(streamed: StreamedTables) -> DataFrame:
    """Upsert the order rows landed since the last refresh into the stored current orders.

    The latest load of an order wins, whatever the order of arrival. The table and the batch
    it reflects are committed together, so a refresh that stops half-way is done again.
    """
    spark, root = streamed.spark, os.path.join(streamed.root, "current")
    state = tables.read_version(spark, root)
    applied = applied_marks(state, (S.ORDERS,))
    latest = {S.ORDERS.name: streamed.last_batch(S.ORDERS)}
    if state is not None and latest == applied:
        return state[CURRENT_ORDERS]
    arrived = streamed.rows_after(S.ORDERS, applied[S.ORDERS.name]).select(*S.ORDERS.columns)
    current = Warehouse(replace(streamed.landed(), orders=arrived)).stg_orders
    if state is not None:
        current = latest_per_key(state[CURRENT_ORDERS].unionByName(current), "order_id", "source_loaded_at")
    version = tables.publish(spark, root, {CURRENT_ORDERS: current, MARKS_TABLE: marks_table(spark, latest)})
    return tables.read_version(spark, root, version)[CURRENT_ORDERS]


def refresh_quarantine(streamed: StreamedTables) -> DataFrame:
    """Merge the rows landed since the last refresh into the stored state and validate it;
    returns the rule violations of all current rows.

    Each version of the state holds the accepted rows of every table and its quarantine.
    Rows leave the quarantine once a later version of them, or a missing parent, arrives.
    """
    spark, root = streamed.spark, os.path.join(streamed.root, "validated")
    state = tables.read_version(spark, root)
    applied = applied_marks(state, S.LANDED_TABLES)
    latest = {t.name: streamed.last_batch(t) for t in S.LANDED_TABLES}
    if state is not None and latest == applied:
        return state[loads.VIOLATIONS]
    current = {}
    for t in S.LANDED_TABLES:
        rows = loaded_form(streamed.rows_after(t, applied[t.name]).select(*t.columns), t)
        if state is not None:
            rows = latest_per_key(loads.state_rows(state, t).unionByName(rows), t.key)
        current[t.name] = rows
    version, _ = loads.publish_state(spark, root, current, {MARKS_TABLE: marks_table(spark, latest)})
    return tables.read_version(spark, root, version)[loads.VIOLATIONS]


def freshness_watch(streamed: StreamedTables) -> DataFrame:
    """Per table: latest load seen, rows received (copies included), distinct keys."""
    parts = []
    for t in S.LANDED_TABLES:
        rows = changelog_rows(streamed.spark, streamed.changelog(t), t)
        parts.append(
            rows.agg(
                F.max("_loaded_at").alias("max_loaded_at"),
                F.count(F.lit(1)).alias("rows_seen"),
                F.count_distinct(t.key).alias("keys_seen"),
            ).select(F.lit(t.name).alias("table_name"), "max_loaded_at", "rows_seen", "keys_seen")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

