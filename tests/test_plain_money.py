"""Facts, reports and reconciliation checks against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kassa.plans import jobs
from tests import plain


@pytest.fixture(scope="module", params=["odd", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(df, key: str, columns) -> dict:
    """Rows by key; times as instants of UTC."""
    times = [c for c, kind in df.dtypes if kind == "timestamp"]
    found = df.withColumns({c: F.unix_micros(c) for c in times}).collect() if times else df.collect()
    return {r[key]: {c: r[c] for c in columns} for r in found}


def instants(expected: dict[int, dict]) -> dict:
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def value(v):
        if not isinstance(v, dt.datetime):
            return v
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)) - start

    def micros(v):
        v = value(v)
        return v // dt.timedelta(microseconds=1) if isinstance(v, dt.timedelta) else v

    return {key: {c: micros(v) for c, v in row.items()} for key, row in expected.items()}


def test_line_and_order_money(spark, folder):
    lines = instants(plain.line_money(folder))
    assert rows(jobs.order_item_financials(spark, folder), "order_item_id", next(iter(lines.values()))) == lines
    orders = instants(plain.order_money(folder))
    assert rows(jobs.order_fact_full(spark, folder), "order_id", next(iter(orders.values()))) == orders


def test_daily_sales(spark, folder):
    days = defaultdict(list)
    for order in plain.order_money(folder).values():
        if order["order_status"] in ("paid", "completed"):
            days[f"{order['ordered_at']:%Y-%m-%d}-{order['sales_channel']}"].append(order)
    expected = {
        key: {
            "order_count": len(orders),
            "unique_customers": len({o["customer_id"] for o in orders}),
            "refunds": sum(o["refund_amount"] for o in orders),
            "margin": sum(o["margin"] for o in orders),
        }
        for key, orders in days.items()
    }
    assert rows(jobs.daily_sales(spark, folder), "daily_sales_key", ("order_count", "unique_customers", "refunds", "margin")) == expected


def test_customer_360(spark, folder):
    orders, lines = plain.order_money(folder), plain.grouped(plain.line_money(folder).values(), "order_id")
    bought = defaultdict(list)
    for key, order in orders.items():
        if order["order_status"] in ("paid", "completed"):
            bought[order["customer_id"]].append((order, lines[key]))
    expected = {}
    for customer in plain.current(folder, "shop_customers"):
        own = bought.get(customer, [])
        units, back = (sum(o[c] for o, _ in own) for c in ("units", "returned_quantity"))
        days = [o["ordered_at"].date() for o, _ in own]
        expected[customer] = {
            "total_orders": len(own),
            "average_order_value": plain.rounded(sum(o["post_refund_revenue"] for o, _ in own), len(own), "0.01") if own else 0,
            "recency_days": (dt.date(2026, 7, 1) - max(days)).days if own else None,
            "returned_order_count": sum(o["refund_amount"] > 0 for o, _ in own),
            "distinct_products_purchased": len({x["product_id"] for _, ls in own for x in ls}),
            "return_event_count": sum(x["return_event_count"] for _, ls in own for x in ls),
            "unit_return_rate": plain.rounded(back, units, "0.0001") if units else 0,
        }
    assert rows(jobs.customer_360(spark, folder), "customer_id", next(iter(expected.values()))) == expected


def test_unpaid_and_overreturned(spark, folder):
    orders = plain.order_money(folder)
    sold = {k: o for k, o in orders.items() if o["order_status"] in ("paid", "completed")}
    unpaid = {k for k, o in sold.items() if abs(o["successful_paid_amount"] - o["net_sales"]) > plain.Decimal("0.01")}
    assert {r["order_id"] for r in jobs.check_payment_reconciliation(spark, folder).collect()} == unpaid
    assert jobs.check_order_line_reconciliation(spark, folder).isEmpty()
    returned = plain.grouped(plain.current(folder, "item_returns").values(), "order_item_id")
    lines = plain.current(folder, "order_lines")
    over = {k for k, rs in returned.items() if k in lines and sum(r["return_quantity"] for r in rs) > lines[k]["quantity"]}
    assert {r["order_item_id"] for r in jobs.check_return_quantity(spark, folder).collect()} == over
