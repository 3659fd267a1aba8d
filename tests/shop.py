"""Small landed tables made up for tests: each row names only the columns that matter."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kassa.sources import schemas as S
from kassa.sources.landed import Landed


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


#: Values that break no rule.
DEFAULTS = {
    "email": None, "country_code": "DE", "acquisition_channel": "organic", "sku": None, "product_name": "thing", "category": "home",
    "list_price": "10.00", "unit_cost": "4.00", "is_active": True, "order_status": "paid", "sales_channel": "web", "currency": "EUR",
    "quantity": 1, "unit_price": "10.00", "discount_amount": "0.00", "payment_method": "card", "payment_status": "succeeded", "amount": "10.00",
    "return_quantity": 1, "refund_amount": "0.00", "return_reason": "unwanted", "customer_id": 1, "product_id": 1, "order_id": 1, "order_item_id": 1,
}


def landed(spark, **tables: list[dict]) -> Landed:
    """The six tables from rows by table name. ``loaded`` is the load time; every other time is the
    row's own ``time`` or else the load time. Emails and codes follow from the key."""

    def value(table: S.LandedTable, field, row: dict):
        kind = field.dataType.typeName()
        if field.name == "_loaded_at":
            return at(row["loaded"])
        if kind == "timestamp":
            return at(row.get(field.name) or row.get("time") or row["loaded"])
        found = row.get(field.name, DEFAULTS.get(field.name))
        if field.name in table.unique and field.name not in row:
            return f"{field.name}-{row[table.key]}".lower()
        return Decimal(found) if kind == "decimal" and found is not None else found

    frames = []
    for t in S.LANDED_TABLES:
        rows = [tuple(value(t, f, row) for f in t.schema.fields) for row in tables.get(t.name, [])]
        frames.append(spark.createDataFrame(rows, t.schema))
    return Landed(*frames)
