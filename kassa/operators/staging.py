"""Staging and dimensions: the current, normalised row of every key.

Staging keeps every current row, rule-breaking or not, trims leading and trailing
spaces, applies the declared casing and defaults, and renames ``_loaded_at`` to
``source_loaded_at``. Dimensions are staging without the load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kassa.sources import schemas as S
from kassa.sources.landed import Landed, current_rows


_CASE_SQL = {"lower": "lower(trim({c}))", "upper": "upper(trim({c}))", "trim": "trim({c})"}


#: SQL of the values that stand in for nulls.
_DEFAULTS = {"is_active": "true", "discount_amount": "CAST(0 AS DECIMAL(12,2))"}


def staged(current: DataFrame, table: S.LandedTable) -> DataFrame:
    """Current rows of a landed table with text normalised, defaults filled in, and the load time
    renamed; built as one projection of SQL expressions."""
    exprs = []
    for name in table.columns:
        if name == "_loaded_at":
            exprs.append("_loaded_at AS source_loaded_at")
        elif name in table.text:
            exprs.append(f"{_CASE_SQL[table.text[name]].format(c=name)} AS {name}")
        elif name in _DEFAULTS:
            exprs.append(f"coalesce({name}, {_DEFAULTS[name]}) AS {name}")
        else:
            exprs.append(name)
    return current.selectExpr(*exprs)


def _stage(df: DataFrame, table: S.LandedTable) -> DataFrame:
    return staged(current_rows(df, table), table)


def stg_customers(landed: Landed) -> DataFrame:
    return _stage(landed.customers, S.CUSTOMERS)


def stg_products(landed: Landed) -> DataFrame:
    return _stage(landed.products, S.PRODUCTS)


def stg_orders(landed: Landed) -> DataFrame:
    return _stage(landed.orders, S.ORDERS)


def stg_order_items(landed: Landed) -> DataFrame:
    return _stage(landed.lines, S.ORDER_LINES)


def stg_payments(landed: Landed) -> DataFrame:
    return _stage(landed.payments, S.PAYMENTS)


def stg_returns(landed: Landed) -> DataFrame:
    return _stage(landed.returns, S.RETURNS)


def dim_customers(landed: Landed) -> DataFrame:
    return stg_customers(landed).drop("source_loaded_at")


def dim_products(landed: Landed) -> DataFrame:
    return stg_products(landed).drop("source_loaded_at")

