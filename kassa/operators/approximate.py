"""Approximate counts for very large inputs, with stated error bounds.

The counts come from HyperLogLog sketches with 2^14 registers, whose standard error is 0.8 %.
A sketch holds small sets as a list and grows with the count, so small counts are almost exact
and a customer with few products costs few bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.columns import as_int, utc_date
from kassa.operators.marts import sold_orders

SKETCH_BITS = 14


def approx_daily_unique_customers(order_fact: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Daily distinct buyers per channel, estimated; order counts exact."""
    sold = sold_orders(order_fact).withColumn("order_date", utc_date("ordered_at"))
    return sold.groupBy("order_date", "sales_channel").agg(
        as_int(F.count(F.lit(1))).alias("order_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", bits)).cast(T.DoubleType()).alias("unique_customers_approx"),
    )


def approx_distinct_products_per_customer(
    dim_customers: DataFrame, order_fact: DataFrame, line_financials: DataFrame, bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimated distinct products per current customer over sold orders; 0 for non-buyers."""
    bought = (
        sold_orders(order_fact)
        .select("order_id", "customer_id")
        .join(line_financials.select("order_id", "product_id"), "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", bits)).alias("n"))
    )
    return dim_customers.select("customer_id").join(bought, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("n"), F.lit(0)).cast(T.DoubleType()).alias("distinct_products_approx")
    )
