"""Hand-built rows for the payment and line-money rules and the point-in-time edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kassa.operators import facts, point_in_time
from kassa.operators.point_in_time import CutoffCalendar
from kassa.session import prepare_session

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


STG_PAYMENTS = (
    "payment_id long, order_id long, payment_method string, payment_status string, amount decimal(12,2), "
    "attempted_at timestamp, updated_at timestamp, source_loaded_at timestamp"
)


def test_payment_retry(spark):
    prepare_session(spark)
    rows = [
        (1, 100, "card", "failed", Decimal("125.00"), ts("2025-01-01 10:00:00"), ts("2025-01-01 10:00:00"),
         ts("2025-01-01 10:01:00")),
        (2, 100, "card", "succeeded", Decimal("125.00"), ts("2025-01-01 10:05:00"), ts("2025-01-01 10:05:00"),
         ts("2025-01-01 10:06:00")),
    ]
    got = facts.payments_by_order(spark.createDataFrame(rows, STG_PAYMENTS)).first()
    assert (got.payment_attempt_count, got.successful_payment_count, got.successful_paid_amount) == (
        2, 1, Decimal("125.00"))
    assert got.latest_payment_status == "succeeded"
    assert got.payment_updated_at == ts("2025-01-01 10:06:00")


def test_latest_status_ties_go_to_higher_id(spark):
    prepare_session(spark)
    same = ts("2025-01-01 10:00:00")
    rows = [
        (7, 1, "card", "succeeded", Decimal("1.00"), same, same, same),
        (9, 1, "card", "failed", Decimal("1.00"), ts("2024-12-01 10:00:00"), same, same),
    ]
    got = facts.payments_by_order(spark.createDataFrame(rows, STG_PAYMENTS)).first()
    assert got.latest_payment_status == "failed"


def test_discounted_partly_returned_line(spark):
    prepare_session(spark)
    line = spark.createDataFrame(
        [(10, 20, 30, 2, Decimal("100.00"), Decimal("20.00"), ts("2025-01-01 10:00:00"), ts("2025-01-01 10:00:00"),
          ts("2025-01-01 10:01:00"))],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), "
        "discount_amount decimal(12,2), created_at timestamp, updated_at timestamp, source_loaded_at timestamp",
    )
    product = spark.createDataFrame(
        [(30, Decimal("40.00"), ts("2025-01-01 09:00:00"), ts("2025-01-01 09:01:00"))],
        "product_id long, unit_cost decimal(12,2), updated_at timestamp, source_loaded_at timestamp",
    )
    returns = spark.createDataFrame(
        [(10, 1, Decimal("90.00"), 1, ts("2025-01-02 10:00:00"))],
        "order_item_id long, returned_quantity int, refund_amount decimal(14,2), return_event_count int, "
        "return_updated_at timestamp",
    )
    got = facts.order_item_financials(line, product, returns).first()
    assert [got.gross_amount, got.discount_amount, got.net_sales, got.refund_amount, got.post_refund_revenue,
            got.cost, got.margin] == [Decimal(x) for x in ("200.00", "20.00", "180.00", "90.00", "90.00", "80.00",
                                                           "10.00")]
    assert got.source_updated_at == ts("2025-01-02 10:00:00")


def test_label_window_edges(spark):
    """Orders dated on the cutoff, c + 30 and c + 31 (made-up keys)."""
    prepare_session(spark)
    cal = CutoffCalendar(dt.date(2025, 3, 1), dt.date(2025, 4, 1), dt.date(2025, 6, 30))
    orders = spark.createDataFrame(
        [
            (1, 1, "paid", ts("2025-03-01 23:59:00")),
            (2, 2, "completed", ts("2025-03-31 12:00:00")),
            (3, 3, "paid", ts("2025-04-01 00:00:00")),
        ],
        "order_id long, customer_id long, order_status string, ordered_at timestamp",
    )
    pays = spark.createDataFrame(
        [(i, i, "card", "succeeded", Decimal("1.00"), ts(t), ts(t), ts(t))
         for i, t in ((1, "2025-03-01 23:59:30"), (2, "2025-03-31 12:00:00"), (3, "2025-04-01 00:00:00"))],
        STG_PAYMENTS,
    )
    labels = {(r.customer_id, r.prediction_cutoff_date) for r in point_in_time.label_events(cal, orders, pays).collect()}
    # customer 1 orders on 1 March: no label at the 1 March cutoff (and none before it exists)
    assert (1, dt.date(2025, 3, 1)) not in labels
    # 31 March is c + 30 for 1 March: labelled
    assert (2, dt.date(2025, 3, 1)) in labels
    # 1 April is c + 31 for 1 March: not labelled at 1 March
    assert (3, dt.date(2025, 3, 1)) not in labels


def test_rounding_of_rates_and_means(spark):
    from kassa.functions.columns import mean_money, rate

    rows = spark.createDataFrame(
        [(1, 32, Decimal("100.00"), 20001), (1, 3, Decimal("1.25"), 2), (2, 3, Decimal("-1.25"), 2)],
        "num long, den long, total decimal(16,2), n long",
    )
    got = rows.select(rate("num", "den").alias("r"), mean_money("total", "n").alias("m")).collect()
    assert [r.r for r in got] == [Decimal("0.0313"), Decimal("0.3333"), Decimal("0.6667")]
    assert [r.m for r in got] == [Decimal("0.00"), Decimal("0.63"), Decimal("-0.63")]


def test_freshness_limits_are_not_crossed_at_equality(spark, sf0001):
    from pyspark.sql import functions as F

    from kassa.operators.checks import source_freshness
    from kassa.sources.landed import read_landed

    prepare_session(spark)
    landed = read_landed(spark, sf0001)
    latest = landed.orders.agg(F.max("_loaded_at")).first()[0]
    at_limit = source_freshness(landed, (latest + dt.timedelta(hours=12)).isoformat(sep=" "))
    orders = at_limit.filter("table_name = 'shop_orders'").first()
    assert (orders.age_seconds, orders.status) == (43200, "pass")
    past = source_freshness(landed, (latest + dt.timedelta(hours=12, seconds=1)).isoformat(sep=" "))
    assert past.filter("table_name = 'shop_orders'").first().status == "warn"
