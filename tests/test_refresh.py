"""A stored warehouse brought up to date equals one built anew, and says what changed."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa.plans import warehouse
from kassa.session import prepare_session
from tests.shop import landed

EARLY, LATE = "2025-05-01 02:15:00", "2025-06-02 02:15:00"
SINCE = "2025-06-01 00:00:00"


@pytest.fixture(scope="module")
def shop(spark):
    """Order 1 gets a return, line 3 moves from order 2 to order 4, order 3 stays, order 5 is new."""
    prepare_session(spark)
    return landed(
        spark,
        shop_customers=[{"customer_id": 1, "loaded": EARLY}, {"customer_id": 2, "loaded": LATE}],
        catalog_products=[{"product_id": 1, "loaded": EARLY}],
        shop_orders=[*({"order_id": k, "loaded": EARLY} for k in (1, 2, 3, 4)), {"order_id": 5, "customer_id": 2, "loaded": LATE}],
        order_lines=[
            *({"order_item_id": k, "order_id": k, "loaded": EARLY} for k in (1, 2, 3)),
            {"order_item_id": 4, "order_id": 2, "loaded": EARLY},
            {"order_item_id": 4, "order_id": 4, "loaded": LATE},
            {"order_item_id": 5, "order_id": 5, "quantity": 2, "loaded": LATE},
        ],
        payment_attempts=[{"payment_id": 1, "order_id": 1, "loaded": EARLY}],
        item_returns=[{"return_id": 1, "order_item_id": 1, "refund_amount": "3.00", "loaded": LATE}],
    )


def test_failed_models_are_named_with_their_cause(spark, shop, tmp_path):
    current = warehouse.checks.current_landed(shop)
    models = {}
    build = warehouse.builders(current, models, "2026-07-01")
    build["payments_by_order"] = lambda: models["stg_payments"].select("no_such_column")
    counts, report = warehouse.write_models(spark, current, models, build, str(tmp_path))
    causes = dict(map(tuple, spark.read.parquet(str(tmp_path / warehouse.FAILURES)).collect()))
    assert "no_such_column" in causes["payments_by_order"]
    assert causes["orders_enriched"] == "its input payments_by_order was not built"
    assert "order_item_financials" in counts and "fct_orders" not in counts
    assert report.filter(F.col("check_name") == "check_payment_reconciliation").first()["status"] == "error"
