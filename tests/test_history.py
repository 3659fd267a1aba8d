"""Earlier states of the landed tables: hand-worked histories, and equality with a rebuild of
each earlier state."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa.operators import constraints, history, marts
from kassa.plans import jobs
from kassa.plans.inputs import Warehouse
from kassa.session import prepare_session
from tests.shop import at, landed

D1, D2, D3, D4, D5 = (f"2025-01-0{k} 02:15:00" for k in range(1, 6))


@pytest.fixture(scope="module")
def shop(spark):
    prepare_session(spark)
    return landed(
        spark,
        shop_customers=[
            {"customer_id": 1, "email": "a@x", "loaded": D1},
            {"customer_id": 2, "email": " A@X", "loaded": D2},  # the same address until the next load
            {"customer_id": 2, "email": "b@x", "loaded": D3},
            {"customer_id": 3, "email": "a@x", "loaded": D4},
        ],
        catalog_products=[{"product_id": 1, "loaded": D1}],
        shop_orders=[
            {"order_id": 1, "order_status": "odd", "loaded": D2},
            {"order_id": 1, "order_status": "odd", "loaded": D2},  # a copy
            {"order_id": 1, "order_status": "strange", "loaded": D3},
            {"order_id": 1, "loaded": D4},
            {"order_id": 1, "order_status": "odd", "loaded": D5},
        ],
        order_lines=[{"order_item_id": 1, "loaded": D1}, {"order_item_id": 2, "order_id": 9, "loaded": D3}],
    )


def periods(rows):
    return {tuple(r) for r in rows.collect()}


def test_violations_open_and_close(shop):
    t1, t2, t3, t4, t5 = map(at, (D1, D2, D3, D4, D5))
    assert periods(history.violation_history(history.loaded_versions(shop))) == {
        ("shop_customers", 1, "unique.email", t2, t3),
        ("shop_customers", 2, "unique.email", t2, t3),
        ("shop_customers", 1, "unique.email", t4, None),
        ("shop_customers", 3, "unique.email", t4, None),
        ("shop_orders", 1, "accepted.order_status", t2, t4),  # a second odd status continues it
        ("shop_orders", 1, "accepted.order_status", t5, None),
        ("order_lines", 1, "references.order_id", t1, t2),  # the line landed before its order
        ("order_lines", 2, "references.order_id", t3, None),
    }


def test_history_equals_every_earlier_state(shop):
    found = periods(history.violation_history(history.loaded_versions(shop)))
    for instant in (D1, D2, D3, D4, D5):
        then = {tuple(r)[:3] for r in constraints.constraint_violations(shop.loaded_through(instant)).collect()}
        open_then = {r[:3] for r in found if r[3] <= at(instant) and (r[4] is None or r[4] > at(instant))}
        assert open_then == then


def test_open_periods_are_the_current_violations(spark, odd):
    still_open = jobs.violation_history(spark, odd).filter("closed_at IS NULL").drop("opened_at", "closed_at")
    assert still_open.count() > 0
    now = jobs.constraint_violations(spark, odd).drop("_loaded_at")
    assert still_open.exceptAll(now).isEmpty() and now.exceptAll(still_open).isEmpty()


@pytest.fixture(scope="module")
def sales(spark):
    """Orders of January, closed on 4 February at midnight."""
    prepare_session(spark)
    early, late = "2025-02-01 02:15:00", "2025-02-04 00:00:00"
    times = {1: "2025-01-10 12:00:00", 2: "2025-01-31 23:59:59", 3: "2025-01-20 08:00:00", 4: "2025-02-01 00:00:00"}
    return landed(
        spark,
        catalog_products=[{"product_id": 1, "loaded": "2025-03-01 02:15:00"}],
        shop_orders=[
            {"order_id": 1, "ordered_at": times[1], "loaded": early},
            {"order_id": 2, "ordered_at": times[2], "order_status": " Paid", "loaded": early},
            {"order_id": 2, "ordered_at": times[2], "order_status": "cancelled", "loaded": late},
            {"order_id": 3, "ordered_at": times[3], "loaded": late},  # at the close itself: too late
            {"order_id": 4, "ordered_at": times[4], "sales_channel": "mobile", "loaded": late},
            {"order_id": 5, "ordered_at": times[1], "loaded": early},  # no lines
        ],
        order_lines=[
            {"order_item_id": 1, "order_id": 1, "quantity": 3, "discount_amount": None, "loaded": early},
            {"order_item_id": 1, "order_id": 1, "quantity": 2, "discount_amount": "1.00", "loaded": late},
            {"order_item_id": 2, "order_id": 2, "loaded": early},
            {"order_item_id": 3, "order_id": 3, "loaded": late},
            {"order_item_id": 4, "order_id": 4, "loaded": late},
            {"order_item_id": 5, "order_id": 1, "product_id": 7, "loaded": early},  # an unknown product
        ],
        item_returns=[
            {"return_id": 1, "order_item_id": 1, "refund_amount": "5.00", "loaded": early},
            {"return_id": 1, "order_item_id": 1, "refund_amount": "6.00", "loaded": late},
            {"return_id": 2, "order_item_id": 1, "refund_amount": "2.00", "loaded": late},
        ],
    )


def test_months_as_reported_and_as_known_now(sales):
    rows = {tuple(r) for r in history.month_close_restatement(sales).collect()}
    assert rows == {
        # Reported: 30 - 5 and 10. Now: 19 - 8 and, arrived late, 10.
        (dt.date(2025, 1, 1), "web", 2, 2, *map(Decimal, ("5.00", "8.00", "35.00", "21.00", "-14.00"))),
        (dt.date(2025, 2, 1), "mobile", 1, 1, *map(Decimal, ("0.00", "0.00", "10.00", "10.00", "0.00"))),
    }


def test_restatement_agrees_with_daily_sales(spark, odd):
    landed = Warehouse.read(spark, odd).landed
    rows = history.month_close_restatement(landed)
    month = "trunc(order_date, 'month') AS sales_month"
    sums = ["sum(order_count) AS n", "sum(refunds) AS refunds", "sum(post_refund_revenue) AS revenue"]

    def of(tables):
        daily = marts.daily_sales(Warehouse(tables).order_fact).selectExpr("*", month)
        return {tuple(r) for r in daily.groupBy("sales_month", "sales_channel").agg(*map(F.expr, sums)).collect()}

    found = rows.collect()
    assert {(r[0], r[1], r[3], r[5], r[7]) for r in found if r[3]} == of(landed)
    close = "2025-07-04 00:00:00"
    then = landed.where_loaded(lambda loaded: loaded < close).with_table("catalog_products", landed.products)
    june = dt.date(2025, 6, 1)
    assert {(r[0], r[1], r[2], r[4], r[6]) for r in found if r[0] == june and r[2]} == {r for r in of(then) if r[0] == june}
