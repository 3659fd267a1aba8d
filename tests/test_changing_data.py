"""Loads, incremental refresh and streaming agree with the full rebuild."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kassa.operators import constraints, facts, marts
from kassa.sources import schemas as S
from kassa.sources.landed import read_landed
from kassa.streaming import landing
from kassa.session import prepare_session

SINCE = "2026-06-01 00:00:00"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_violations_fixed_by_later_version_disappear(spark, odd):
    prepare_session(spark)
    landed = read_landed(spark, odd)
    everything = constraints.constraint_violations(landed)
    # each reported row is the current row of its key
    assert everything.groupBy("table_name", "key_value", "rule").count().filter("count > 1").count() == 0
    current = constraints.loaded_tables(landed)
    for t in S.LANDED_TABLES:
        keys = everything.filter(F.col("table_name") == t.name).select(F.col("key_value").alias(t.key), "_loaded_at")
        assert keys.join(current[t.name], [t.key, "_loaded_at"], "left_anti").count() == 0


def test_streams_match_batch_models(spark, odd):
    prepare_session(spark)
    root = tempfile.mkdtemp(prefix="kassa-stream-")
    streamed = landing.StreamedTables(spark, odd, root)
    streamed.ingest(landing.FACT_SOURCES)
    fact = landing.refresh_order_fact(streamed)
    assert _rows(fact) == _rows(facts.build_order_fact(read_landed(spark, odd)))
    # a restart with nothing new keeps the same table and lands nothing twice
    streamed.ingest(landing.FACT_SOURCES)
    assert streamed.last_batch(S.ORDERS) == 0
    assert _rows(landing.refresh_order_fact(streamed)) == _rows(fact)


def test_incremental_fact_maintenance_after_late_batches(spark, odd):
    """Land rows loaded up to a date, refresh, then land the rest and refresh again."""
    prepare_session(spark)
    landed = read_landed(spark, odd)
    root = tempfile.mkdtemp(prefix="kassa-late-")
    early, late = os.path.join(root, "early"), os.path.join(root, "late")
    for t in landing.FACT_SOURCES:
        df = landed.by_name()[t.name]
        df.filter(F.col("_loaded_at") <= F.lit(SINCE).cast("timestamp")).write.parquet(
            os.path.join(early, f"{t.name}.parquet"))
        df.filter(F.col("_loaded_at") > F.lit(SINCE).cast("timestamp")).write.parquet(
            os.path.join(late, f"{t.name}_late.parquet"))
    streamed = landing.StreamedTables(spark, early, os.path.join(root, "state"))
    streamed.ingest(landing.FACT_SOURCES)
    landing.refresh_order_fact(streamed)
    landing.refresh_daily_sales(streamed)
    streamed_late = landing.StreamedTables(spark, late, os.path.join(root, "state"))
    streamed_late.ingest(landing.FACT_SOURCES)
    fact = landing.refresh_order_fact(streamed_late)
    full_fact = facts.build_order_fact(landed)
    assert _rows(fact) == _rows(full_fact)
    daily = landing.refresh_daily_sales(streamed_late)
    assert _rows(daily) == _rows(marts.daily_sales(full_fact))
