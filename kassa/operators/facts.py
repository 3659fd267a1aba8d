"""Financial facts: returns and payments reduced per key, line and order money.

Events (returns, payment attempts) are aggregated to one row per parent key before any
join, so a line with two returns or an order with three attempts never fans out.
All money is exact decimal; line and order totals are decimal(14,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.columns import as_int, later_of, money
from kassa.operators import staging
from kassa.sources.landed import Landed

MONEY_COLUMNS = (
    "gross_amount",
    "discount_amount",
    "net_sales",
    "refund_amount",
    "post_refund_revenue",
    "cost",
    "margin",
)

ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "sales_channel",
    "currency",
    "ordered_at",
    "order_line_count",
    "units",
    "returned_quantity",
    *MONEY_COLUMNS,
    "payment_attempt_count",
    "successful_payment_count",
    "successful_paid_amount",
    "latest_payment_status",
    "source_updated_at",
)


def returns_by_order_item(stg_returns: DataFrame) -> DataFrame:
    """One row per order line with a current return: units, refunds, events, last change."""
    return stg_returns.groupBy("order_item_id").agg(
        as_int(F.sum("return_quantity")).alias("returned_quantity"),
        money(F.sum("refund_amount")).alias("refund_amount"),
        as_int(F.count(F.lit(1))).alias("return_event_count"),
        F.max(later_of("updated_at", "source_loaded_at")).alias("return_updated_at"),
    )


def payments_by_order(stg_payments: DataFrame) -> DataFrame:
    """One row per order with a current attempt.

    The latest status belongs to the attempt with the greatest later-of(updated_at,
    load time), ties going to the higher payment_id; the attempt time plays no part.
    """
    changed = later_of("updated_at", "source_loaded_at")
    succeeded = F.col("payment_status") == "succeeded"
    return stg_payments.groupBy("order_id").agg(
        as_int(F.count(F.lit(1))).alias("payment_attempt_count"),
        as_int(F.count_if(succeeded)).alias("successful_payment_count"),
        money(F.coalesce(F.sum(F.when(succeeded, F.col("amount"))), F.lit(0))).alias("successful_paid_amount"),
        F.max_by("payment_status", F.struct(changed, F.col("payment_id"))).alias("latest_payment_status"),
        F.max(changed).alias("payment_updated_at"),
    )


def order_item_financials(
    stg_order_items: DataFrame, stg_products: DataFrame, returns_by_item: DataFrame
) -> DataFrame:
    """Money of every current line whose product is a current product.

    gross = quantity x price; net = gross - discount; post-refund revenue = net - refunds;
    cost = quantity x current unit cost (returns do not reverse it); margin = revenue - cost.
    """
    products = stg_products.select(
        "product_id",
        "unit_cost",
        F.col("updated_at").alias("product_updated_at"),
        F.col("source_loaded_at").alias("product_loaded_at"),
    )
    joined = stg_order_items.join(products, "product_id", "inner").join(returns_by_item, "order_item_id", "left")
    gross = F.col("quantity") * F.col("unit_price")
    net = gross - F.col("discount_amount")
    refund = F.coalesce(F.col("refund_amount"), F.lit(0))
    cost = F.col("quantity") * F.col("unit_cost")
    return joined.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.coalesce(F.col("returned_quantity"), F.lit(0)).alias("returned_quantity"),
        F.coalesce(F.col("return_event_count"), F.lit(0)).alias("return_event_count"),
        "unit_price",
        "unit_cost",
        money(gross).alias("gross_amount"),
        money("discount_amount").alias("discount_amount"),
        money(net).alias("net_sales"),
        money(refund).alias("refund_amount"),
        money(money(net) - money(refund)).alias("post_refund_revenue"),
        money(cost).alias("cost"),
        money(money(net) - money(refund) - money(cost)).alias("margin"),
        later_of(
            "updated_at", "source_loaded_at", "product_updated_at", "product_loaded_at", "return_updated_at"
        ).alias("source_updated_at"),
    )


def orders_enriched(stg_orders: DataFrame, line_financials: DataFrame, payments: DataFrame) -> DataFrame:
    """Totals, payment state and latest change of every current order that has lines."""
    totals = line_financials.groupBy("order_id").agg(
        as_int(F.count(F.lit(1))).alias("order_line_count"),
        as_int(F.sum("quantity")).alias("units"),
        as_int(F.sum("returned_quantity")).alias("returned_quantity"),
        *[money(F.sum(c)).alias(c) for c in MONEY_COLUMNS],
        F.max("source_updated_at").alias("lines_updated_at"),
    )
    joined = stg_orders.join(totals, "order_id", "inner").join(payments, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "sales_channel",
        "currency",
        "ordered_at",
        F.col("updated_at").alias("order_updated_at"),
        "order_line_count",
        "units",
        "returned_quantity",
        *MONEY_COLUMNS,
        F.coalesce(F.col("payment_attempt_count"), F.lit(0)).alias("payment_attempt_count"),
        F.coalesce(F.col("successful_payment_count"), F.lit(0)).alias("successful_payment_count"),
        money(F.coalesce(F.col("successful_paid_amount"), F.lit(0))).alias("successful_paid_amount"),
        "latest_payment_status",
        later_of("updated_at", "source_loaded_at", "lines_updated_at", "payment_updated_at").alias(
            "source_updated_at"
        ),
    )


def order_fact(orders_enriched_df: DataFrame) -> DataFrame:
    """The order fact: orders_enriched without the header's own update time."""
    return orders_enriched_df.select(*ORDER_FACT_COLUMNS)


# Builders from the landed tables.


def build_line_financials(landed: Landed) -> DataFrame:
    return order_item_financials(
        staging.stg_order_items(landed),
        staging.stg_products(landed),
        returns_by_order_item(staging.stg_returns(landed)),
    )


def build_orders_enriched(landed: Landed, line_financials: DataFrame | None = None) -> DataFrame:
    lines = line_financials if line_financials is not None else build_line_financials(landed)
    return orders_enriched(staging.stg_orders(landed), lines, payments_by_order(staging.stg_payments(landed)))


def build_order_fact(landed: Landed) -> DataFrame:
    return order_fact(build_orders_enriched(landed))
