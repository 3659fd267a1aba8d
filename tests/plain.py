"""The money of lines, orders, days and customers, worked out row by row in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

SUMMED = ("gross_amount", "discount_amount", "net_sales", "refund_amount", "post_refund_revenue", "cost", "margin")
ZERO = Decimal("0.00")


def current(folder: str, table: str) -> dict[int, dict]:
    """The latest loaded row of every key, text trimmed and in lower case."""
    rows: dict[int, dict] = {}
    for row in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
        key = next(iter(row.values()))
        if key not in rows or rows[key]["_loaded_at"] < row["_loaded_at"]:
            rows[key] = {c: v.strip(" ").lower() if isinstance(v, str) else v for c, v in row.items()}
    return rows


def changed(row: dict):
    return max(row["updated_at"], row["_loaded_at"])


def grouped(rows, key: str) -> dict[int, list[dict]]:
    found = defaultdict(list)
    for row in rows:
        found[row[key]].append(row)
    return found


def line_money(folder: str) -> dict[int, dict]:
    products = current(folder, "catalog_products")
    returns = grouped(current(folder, "item_returns").values(), "order_item_id")
    lines = {}
    for key, line in current(folder, "order_lines").items():
        product = products.get(line["product_id"])
        if product is None:
            continue
        sent_back = returns.get(key, [])
        gross, discount = line["quantity"] * line["unit_price"], line["discount_amount"] or ZERO
        refund, cost = sum((r["refund_amount"] for r in sent_back), ZERO), line["quantity"] * product["unit_cost"]
        money = (gross, discount, gross - discount, refund, gross - discount - refund, cost, gross - discount - refund - cost)
        lines[key] = {
            "order_id": line["order_id"],
            "product_id": line["product_id"],
            "quantity": line["quantity"],
            "returned_quantity": sum(r["return_quantity"] for r in sent_back),
            "return_event_count": len(sent_back),
            **dict(zip(SUMMED, money, strict=True)),
            "source_updated_at": max(map(changed, [line, product, *sent_back])),
        }
    return lines


def order_money(folder: str) -> dict[int, dict]:
    lines = grouped(line_money(folder).values(), "order_id")
    payments = grouped(current(folder, "payment_attempts").values(), "order_id")
    orders = {}
    for key, order in current(folder, "shop_orders").items():
        if key not in lines:
            continue
        own, tries = lines[key], payments.get(key, [])
        paid = [p for p in tries if p["payment_status"] == "succeeded"]
        last = max(tries, key=lambda p: (changed(p), p["payment_id"]), default=None)
        orders[key] = {
            **{c: order[c] for c in ("customer_id", "order_status", "sales_channel", "ordered_at")},
            "order_line_count": len(own),
            "units": sum(x["quantity"] for x in own),
            "returned_quantity": sum(x["returned_quantity"] for x in own),
            **{c: sum(x[c] for x in own) for c in SUMMED},
            "payment_attempt_count": len(tries),
            "successful_payment_count": len(paid),
            "successful_paid_amount": sum((p["amount"] for p in paid), ZERO),
            "latest_payment_status": last and last["payment_status"],
            "source_updated_at": max([changed(order), *(x["source_updated_at"] for x in own), *map(changed, tries)]),
        }
    return orders


def rounded(total, count, places: str) -> Decimal:
    return (Decimal(total) / Decimal(count)).quantize(Decimal(places), ROUND_HALF_UP)
