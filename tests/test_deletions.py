"""Records deleted at the source: the periods in which they existed, and a warehouse without them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kassa.operators import history
from kassa.session import prepare_session
from kassa.sources import schemas as S
from tests.shop import at, landed

DAYS = [f"2025-01-{k:02d} 02:15:00" for k in range(1, 10)]


def deletions(spark, *rows: tuple[str, int, str]):
    """Made-up deletions: key column, key and load time."""
    keys = S.DELETIONS_SCHEMA.names[1:-2]
    return spark.createDataFrame([(i, *[k if c == name else None for c in keys], at(t), at(t)) for i, (name, k, t) in enumerate(rows)], S.DELETIONS_SCHEMA)


@pytest.fixture(scope="module")
def payments(spark):
    prepare_session(spark)
    rows = [
        (1, "failed", 0), (1, "failed", 0), (1, " Failed", 1), (1, "succeeded", 2), (1, "succeeded", 5),
        (2, "failed", 0), (2, "failed", 3),  # deleted with its latest row
        (3, "failed", 4),  # deleted before it landed
    ]
    return landed(spark, payment_attempts=[{"payment_id": k, "payment_status": s, "time": DAYS[0], "updated_at": DAYS[d], "loaded": DAYS[d]} for k, s, d in rows]).payments


@pytest.fixture(scope="module")
def removed(spark):
    return deletions(spark, *[("payment_id", k, DAYS[d]) for k, d in ((1, 3), (1, 4), (2, 3), (2, 3), (3, 3), (9, 3))], ("order_id", 1, DAYS[1]))


def periods(rows):
    day = {at(t): i for i, t in enumerate(DAYS)} | {None: None}
    return sorted((r.payment_id, day[r.valid_from], day[r.valid_to], r.payment_status, r.changed_columns) for r in rows.collect())


EXPECTED = [
    (1, 0, 2, "failed", []),
    (1, 2, 3, "succeeded", ["payment_status"]),
    (1, 5, None, "succeeded", []),  # back with equal values
    (2, 0, 3, "failed", []),
    (3, 4, None, "failed", []),
]


def test_record_history(payments, removed):
    assert periods(history.record_history(payments, removed, S.PAYMENTS)) == EXPECTED


def test_batches_one_by_one(spark, payments, removed, tmp_path):
    known = history.record_history(payments.limit(0), removed.limit(0), S.PAYMENTS)
    for i, day in enumerate(DAYS[:6]):
        batch = F.col("_loaded_at") == F.lit(day).cast("timestamp")
        history.extend_record_history(known, payments.filter(batch), removed.filter(batch), S.PAYMENTS).write.parquet(str(tmp_path / str(i)))
        known = spark.read.parquet(str(tmp_path / str(i)))
    assert periods(known) == EXPECTED
