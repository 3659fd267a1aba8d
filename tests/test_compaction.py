"""Compacted changelogs: the same current rows and the same order fact, whatever arrives when."""

from __future__ import annotations

import os

import pytest

from kassa.operators import facts
from kassa.session import prepare_session
from kassa.sources import schemas as S
from kassa.sources.landed import Landed, current_rows
from kassa.streaming import compaction, landing
from tests.shop import landed

D1, D2, D3 = (f"2025-01-0{k} 02:15:00" for k in (1, 2, 3))


@pytest.fixture(scope="module")
def shop(spark):
    """Line 1 moves from order 1 to order 2, and back; order 3 has an unknown customer and status."""
    prepare_session(spark)
    return landed(
        spark,
        shop_customers=[{"customer_id": 1, "email": " A@x ", "loaded": D1}, {"customer_id": 1, "email": "b@x", "loaded": D2}],
        catalog_products=[{"product_id": 1, "loaded": D1}, {"product_id": 1, "unit_cost": "5.00", "loaded": D3}],
        shop_orders=[{"order_id": 1, "loaded": D1}, {"order_id": 2, "loaded": D2}, {"order_id": 3, "customer_id": 9, "order_status": "odd", "loaded": D1}],
        order_lines=[
            {"order_item_id": 1, "order_id": 1, "loaded": D1},
            {"order_item_id": 1, "order_id": 2, "loaded": D2},
            {"order_item_id": 1, "order_id": 1, "quantity": 3, "loaded": D3},
            {"order_item_id": 2, "order_id": 2, "loaded": D1},
            {"order_item_id": 3, "order_id": 3, "loaded": D1},
        ],
        payment_attempts=[{"payment_id": 1, "order_id": 1, "loaded": D2}, {"payment_id": 1, "order_id": 2, "loaded": D3}],
        item_returns=[{"return_id": 1, "order_item_id": 1, "refund_amount": "2.00", "loaded": D3}],
    )


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("order", [(D1, D2, D3), (D3, D1, D2)])
@pytest.mark.parametrize("fact_first", [True, False])
def test_arrival_and_compaction_in_any_order(spark, shop, tmp_path, order, fact_first):
    state = str(tmp_path / "state")
    for k, loaded in enumerate(order):
        folder = str(tmp_path / f"batch{k}")
        for name, table in shop.by_name().items():
            table.filter(table["_loaded_at"] == loaded).write.parquet(os.path.join(folder, f"{name}_{k}.parquet"))
        streamed = landing.StreamedTables(spark, folder, state)
        streamed.ingest()
        if fact_first:
            fact = landing.refresh_order_fact(streamed)
            compacted = compaction.compact(streamed)
        else:
            compaction.compact(streamed)
            fact = landing.refresh_order_fact(streamed)
            compacted = compaction.compact(streamed)
        assert compaction.replaced(streamed)
    for t in S.LANDED_TABLES:
        assert rows(compacted[t.name]) == rows(current_rows(shop.by_name()[t.name], t))
    assert rows(fact) == rows(facts.build_order_fact(shop))
    from_compacted = facts.build_order_fact(Landed(*[compacted[t.name] for t in S.LANDED_TABLES]))
    assert rows(from_compacted) == rows(fact)
    # Nothing new: the same version stays; what it replaced can still be read.
    assert rows(compaction.kept_versions(compaction.compact(streamed))) == rows(compaction.kept_versions(compacted))
    assert all(os.path.isdir(path) for path in compaction.replaced(streamed))
