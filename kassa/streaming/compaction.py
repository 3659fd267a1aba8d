"""Compaction of streamed changelogs into one current table per landed table.

A changelog gains a folder with every micro-batch, and each reader has to rank all versions again.
Compaction keeps the latest loaded row of every key, with all columns as they landed, and the last
batch it holds of each table. Readers then take the compacted table and the batches after it
(``StreamedTables.landed``). Ranking by load time makes the result independent of when compaction
runs: an older version that arrives later still loses.

Nothing is deleted. ``replaced`` lists what no new reader needs, for an explicit clean-up.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.sources import schemas as S
from kassa.sources import tables
from kassa.sources.landed import current_rows
from kassa.streaming.landing import BATCH, COMPACTED, FACT_SOURCES, MARKS_TABLE, StreamedTables, applied_marks, changelog_rows, marks_table


def _through(streamed: StreamedTables) -> dict[str, int]:
    """The last batch of each table that may be compacted. An order fact finds the orders it has to
    recompute by the versions that new rows replace, so these stay until it has read them."""
    latest = {t.name: streamed.last_batch(t) for t in S.LANDED_TABLES}
    fact = tables.read_version(streamed.spark, os.path.join(streamed.root, "fact"))
    return latest if fact is None else latest | applied_marks(fact, FACT_SOURCES)


def compact(streamed: StreamedTables) -> dict[str, DataFrame]:
    """Bring the compacted tables up to date and return them.

    All tables and the batches they reflect are committed as one version. A compaction that stops
    half-way leaves the version before in force and is done again.
    """
    spark, root = streamed.spark, os.path.join(streamed.root, COMPACTED)
    before = streamed.compacted()
    applied, through = applied_marks(before, S.LANDED_TABLES), _through(streamed)
    if before is not None and applied == through:
        return before
    current = {}
    for t in S.LANDED_TABLES:
        rows = changelog_rows(spark, streamed.changelog(t), t, with_batch=True)
        rows = rows.filter(F.col(BATCH).between(applied[t.name] + 1, through[t.name])).select(*t.columns)
        current[t.name] = current_rows(rows if before is None else before[t.name].unionByName(rows), t)
    version = tables.publish(spark, root, {**current, MARKS_TABLE: marks_table(spark, through)})
    return tables.read_version(spark, root, version)


def kept_versions(compacted: dict[str, DataFrame]) -> DataFrame:
    """One row per landed table and key: when its kept version changed at the source and was loaded."""
    parts = [compacted[t.name].select(F.lit(t.name).alias("table_name"), F.col(t.key).alias("key_value"), "updated_at", "_loaded_at") for t in S.LANDED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def replaced(streamed: StreamedTables) -> list[str]:
    """Folders that the latest compaction replaced: its earlier versions, and the changelog batches it
    holds. They stay readable until someone deletes them, which is safe once no query reads them and
    every table kept from the stream has been refreshed."""
    spark, root = streamed.spark, os.path.join(streamed.root, COMPACTED)
    versions = tables.committed_versions(spark, root)
    marks = applied_marks(streamed.compacted(), S.LANDED_TABLES)
    batches = [os.path.join(streamed.changelog(t), f"{BATCH}={k}") for t in S.LANDED_TABLES for k in range(marks[t.name] + 1)]
    return [os.path.join(root, f"v={v}") for v in versions[:-1]] + batches
