"""Physical plans keep the shapes the engine relies on at scale, and results do not
depend on how many partitions Spark uses."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from kassa.operators import point_in_time
from kassa.plans import jobs
from kassa.session import prepare_session


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_sales,
        jobs.customer_360,
        jobs.qualifying_orders_as_of,
        jobs.orders_as_of,
        jobs.payment_success_rate_90d,
        jobs.customer_features_frame,
        jobs.training_dataset_frame,
        jobs.constraint_violations,
        jobs.check_relationships,
    ],
    ids=lambda f: f.__name__,
)
def test_no_cartesian_or_nested_loop_joins(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_current_rows_limit_before_the_shuffle(spark, sf0001):
    plan = plan_text(jobs.stg_orders(spark, sf0001))
    assert "WindowGroupLimit" in plan
    assert plan.index("Partial") > 0


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.daily_sales(spark, sf0001))
    line_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "order_item_id" in line]
    assert line_scan and all("created_at" not in line for line in line_scan)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(jobs.training_dataset_frame(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(jobs.training_dataset_frame(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_short_history_gives_no_cutoffs(spark):
    """Two months of made-up orders: no month start has 90 days behind and 30 ahead."""
    prepare_session(spark)
    orders = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 5, 10)), (2, dt.datetime(2025, 2, 20, 10))],
        "order_id long, ordered_at timestamp",
    )
    cutoffs = point_in_time.prediction_cutoffs(orders)
    assert cutoffs.count() == 0
    assert point_in_time.CutoffCalendar.of(cutoffs).empty


def test_cutoffs_are_collected_in_tasks_of_a_bounded_number_of_records(spark, sf0001, monkeypatch):
    expected = sorted(jobs.training_dataset_frame(spark, sf0001).collect())
    shop = jobs._stored(spark, sf0001, "bounded_tasks")
    records = shop.orders_enriched.count() + shop.stg_payments.count() + shop.stg_returns.count()
    monkeypatch.setattr(point_in_time, "RECORDS_PER_TASK", 50)
    panel = shop.feature_panel(with_label=True)
    tasks = -(-records // 50)
    assert tasks > spark.sparkContext.defaultParallelism
    exchange = re.search(r"hashpartitioning\(order_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_text(panel))
    assert exchange and int(exchange[1]) == tasks
    assert sorted(panel.collect()) == expected
