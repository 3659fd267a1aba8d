"""Cohorts and product months worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kassa.operators import marts
from kassa.plans.inputs import Warehouse
from kassa.session import prepare_session
from tests.shop import landed

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.fixture(scope="module")
def shop(spark):
    """Two customers buy in January, one of them again in February, after the list price has doubled."""
    prepare_session(spark)
    loaded = "2025-03-01 02:15:00"
    orders = {1: (1, "2025-01-10 12:00:00"), 2: (2, "2025-01-20 12:00:00"), 3: (1, "2025-02-20 12:00:00")}
    return Warehouse(
        landed(
            spark,
            shop_customers=[{"customer_id": 1, "loaded": loaded}, {"customer_id": 2, "loaded": loaded}],
            catalog_products=[
                {"product_id": 1, "time": "2025-01-01 00:00:00", "loaded": "2025-01-02 02:15:00"},
                {"product_id": 1, "list_price": "20.00", "time": "2025-02-15 00:00:00", "loaded": loaded},
            ],
            shop_orders=[{"order_id": k, "customer_id": c, "ordered_at": t, "loaded": loaded} for k, (c, t) in orders.items()],
            order_lines=[{"order_item_id": k, "order_id": k, "loaded": loaded} for k in orders],
            item_returns=[{"return_id": 1, "order_item_id": 2, "refund_amount": "4.00", "loaded": loaded}],
        )
    )


def test_cohort_retention(shop):
    rows = sorted(map(tuple, marts.cohort_retention(shop.dim_customers, shop.order_fact).collect()))
    assert rows == [
        (JAN, "organic", 0, 2, 2, 2, Decimal("16.00"), Decimal("16.00"), Decimal("1.0000")),
        (JAN, "organic", 1, 2, 1, 1, Decimal("10.00"), Decimal("26.00"), Decimal("0.5000")),
    ]


def test_product_performance(shop):
    table = marts.product_performance(shop.dim_products, shop.order_fact, shop.order_item_financials, shop.landed.products)
    columns = ("sales_month", "order_count", "returned_quantity", "net_sales", "refunds", "margin", "list_value", "price_realization", "unit_return_rate")
    rows = sorted(map(tuple, table.select(*columns).collect()))
    assert rows == [
        (JAN, 2, 1, *map(Decimal, ("20.00", "4.00", "8.00", "20.00", "1.0000", "0.5000"))),
        (FEB, 1, 0, *map(Decimal, ("10.00", "0.00", "6.00", "20.00", "0.5000", "0.0000"))),
    ]


def test_products_bought_together(spark):
    """Orders of the products 1 and 2 (twice), 2 and 3, and 3 alone. A second line of a product, an
    unknown product and a cancelled order change nothing."""
    prepare_session(spark)
    bought = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 2), (3, 3), (4, 3), (4, 9), (5, 1), (5, 3)]
    loaded = "2025-03-01"
    shop = Warehouse(
        landed(
            spark,
            catalog_products=[{"product_id": p, "loaded": loaded} for p in (1, 2, 3)],
            shop_orders=[{"order_id": o, "order_status": "cancelled" if o == 5 else " Paid", "loaded": loaded} for o in range(1, 6)],
            order_lines=[{"order_item_id": i, "order_id": o, "product_id": p, "loaded": loaded} for i, (o, p) in enumerate(bought)],
        )
    )
    pairs = marts.products_bought_together(marts.baskets(shop.stg_orders, shop.stg_order_items, shop.stg_products)).collect()
    assert sorted((*r[:3], *(round(x, 4) for x in r[3:])) for r in pairs) == [(1, 2, 2, 1.0, 0.6667, 1.3333), (2, 3, 1, 0.3333, 0.5, 0.6667)]
