"""The loader's validation: every rule a current landed row breaks.

Rows are taken in their loaded form: current version per key, text trimmed and cased,
``is_active`` defaulted to true and ``discount_amount`` to 0. Rules:

- ``not_null.<column>``: a null in any column;
- ``accepted.<column>``: a value outside its declared domain;
- ``unique.email`` / ``unique.sku``: a value shared with another current key;
- ``references.<column>``: a foreign key that is not a current key of the parent;
- ``check.<column>``: negative prices and amounts, cost above price, quantities below 1,
  discounts below 0 or above the line value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.columns import normalised
from kassa.sources import schemas as S
from kassa.sources.landed import Landed, current_rows

# Loaded form of the text columns: trimmed, and cased where the domain is cased.
LOADED_CASE = {
    "email": "lower",
    "acquisition_channel": "lower",
    "category": "lower",
    "order_status": "lower",
    "sales_channel": "lower",
    "payment_method": "lower",
    "payment_status": "lower",
    "return_reason": "lower",
    "country_code": "upper",
    "sku": "upper",
    "currency": "upper",
}

def _defaults() -> dict[str, Column]:
    return {"is_active": F.lit(True), "discount_amount": F.lit(0).cast(S.MONEY)}


def as_loaded(df: DataFrame, table: S.LandedTable) -> DataFrame:
    """Rows of a landed table as the loader stores them: text trimmed and cased, defaults filled."""
    cols = []
    defaults = _defaults()
    for f in table.schema.fields:
        name = f.name
        if name in LOADED_CASE:
            cols.append(normalised(name, LOADED_CASE[name]).alias(name))
        elif f.dataType.typeName() == "string":
            cols.append(F.trim(F.col(name)).alias(name))
        elif name in defaults:
            cols.append(F.coalesce(F.col(name), defaults[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def loaded_form(df: DataFrame, table: S.LandedTable) -> DataFrame:
    """Current rows of a landed table as the loader stores them."""
    return as_loaded(current_rows(df, table), table)


def row_checks(table: S.LandedTable) -> list[tuple[str, Column]]:
    """(rule, broken) pairs decided by the row alone."""
    checks: list[tuple[str, Column]] = [(f"not_null.{c}", F.col(c).isNull()) for c in table.columns]
    for column, values in table.domains.items():
        checks.append((f"accepted.{column}", F.col(column).isNotNull() & ~F.col(column).isin(*values)))
    if table is S.PRODUCTS:
        checks.append(("check.list_price", F.col("list_price") < 0))
        checks.append(("check.unit_cost", (F.col("unit_cost") < 0) | (F.col("unit_cost") > F.col("list_price"))))
    if table is S.ORDER_LINES:
        checks.append(("check.quantity", F.col("quantity") < 1))
        checks.append(("check.unit_price", F.col("unit_price") < 0))
        line_value = F.col("quantity") * F.col("unit_price")
        checks.append(
            ("check.discount_amount", (F.col("discount_amount") < 0) | (F.col("discount_amount") > line_value))
        )
    if table is S.PAYMENTS:
        checks.append(("check.amount", F.col("amount") < 0))
    if table is S.RETURNS:
        checks.append(("check.return_quantity", F.col("return_quantity") < 1))
        checks.append(("check.refund_amount", F.col("refund_amount") < 0))
    return checks


def table_violations(table: S.LandedTable, loaded: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Violations of one table's loaded rows; ``parents`` maps parent names to loaded rows."""
    checks = row_checks(table)
    rules = F.filter(
        F.array(*[F.when(broken, F.lit(rule)) for rule, broken in checks]), lambda r: r.isNotNull()
    )
    base = loaded.select(F.col(table.key).alias("key_value"), "_loaded_at", F.explode(rules).alias("rule"))
    parts = [base]
    for column in table.unique:
        shared = (
            loaded.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("holders"))
            .filter(F.col("holders") > 1)
            .select(column)
        )
        parts.append(
            loaded.join(shared, column, "left_semi").select(
                F.col(table.key).alias("key_value"), "_loaded_at", F.lit(f"unique.{column}").alias("rule")
            )
        )
    for column, parent_name in table.references.items():
        parent = S.BY_NAME[parent_name]
        keys = parents[parent_name].select(F.col(parent.key).alias(column))
        parts.append(
            loaded.filter(F.col(column).isNotNull())
            .join(keys, column, "left_anti")
            .select(F.col(table.key).alias("key_value"), "_loaded_at", F.lit(f"references.{column}").alias("rule"))
        )
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(F.lit(table.name).alias("table_name"), "key_value", "rule", "_loaded_at")


def loaded_tables(landed: Landed) -> dict[str, DataFrame]:
    frames = landed.by_name()
    return {t.name: loaded_form(frames[t.name], t) for t in S.LANDED_TABLES}


def constraint_violations(landed: Landed, loaded: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per current landed row and rule it breaks."""
    loaded = loaded or loaded_tables(landed)
    parts = [table_violations(t, loaded[t.name], loaded) for t in S.LANDED_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)
