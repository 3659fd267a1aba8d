"""The customer 360 view at every month end, from what was known by then.

Orders and returns enter a customer's totals in the month in which they became known, and
running sums over the months give every month end at once. No order is repeated for later
months: only the result has a row for each customer and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.columns import utc_date
from kassa.operators.marts import CUSTOMER_COLUMNS, customer_measures
from kassa.operators.point_in_time import admitted_orders, observed_dates, returns_of_orders

SUMS = (
    "n_orders", "units_sum", "returned_sum", "gross_sum", "discount_sum", "net_sum", "refund_sum", "cost_sum",
    "n_discounted", "n_refunded", "n_products", "n_return_events",
)


def _months(stg_orders: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The first days of the first and last month whose end lies within the order dates."""
    first, last = observed_dates(stg_orders).first()
    if first is None:
        return None
    if (last + dt.timedelta(days=1)).day > 1:  # the last month is not over
        last = last.replace(day=1) - dt.timedelta(days=1)
    return first.replace(day=1), last.replace(day=1)


def _refunded_orders(returns: DataFrame) -> DataFrame:
    """+1 in the month in which an order's known refunds rise above 0 (-1 if they fall back)."""
    by_month = Window.partitionBy("order_id").orderBy("month")
    known = returns.groupBy("customer_id", "order_id", "month").agg(F.sum("refund_amount").alias("refund"))
    known = known.withColumn("refunded", (F.sum("refund").over(by_month) > 0).cast("int"))
    return known.select("customer_id", "month", (F.col("refunded") - F.lag("refunded", 1, 0).over(by_month)).alias("n_refunded"))


def customer_360_history(
    dim_customers: DataFrame,
    stg_orders: DataFrame,
    orders_enriched: DataFrame,
    stg_payments: DataFrame,
    stg_returns: DataFrame,
    line_financials: DataFrame,
) -> DataFrame:
    """One row per month end and customer created by then, buyers or not.

    Orders count from the day on which they, their latest change and a successful payment
    were known, returns likewise. So orders, payments and returns of later days leave a month
    end as it is. Prices, quantities and the customer's own data are today's.
    """
    months = _months(stg_orders)
    first, last = (F.lit(m).cast("date") for m in months or (None, None))
    every = F.sequence(F.greatest(first, F.trunc(utc_date("created_at"), "month")), last, F.expr("interval 1 month"))
    created_in_time = F.trunc(utc_date("created_at"), "month") <= last
    listed = dim_customers.filter(created_in_time & (first <= last)).select("customer_id", F.explode(every).alias("month"), F.lit(1).alias("listed"))

    orders = admitted_orders(orders_enriched, stg_payments, "gross_amount", "cost").withColumn("month", F.trunc("visible_date", "month"))
    bought = orders.select(
        "customer_id",
        "month",
        F.lit(1).alias("n_orders"),
        F.col("units").alias("units_sum"),
        F.col("gross_amount").alias("gross_sum"),
        F.col("discount_amount").alias("discount_sum"),
        F.col("net_sales").alias("net_sum"),
        F.col("cost").alias("cost_sum"),
        (F.col("discount_amount") > 0).cast("int").alias("n_discounted"),
        F.col("order_date").alias("first_order_date"),
        F.col("order_date").alias("latest_order_date"),
    )
    known = orders.select("order_id", "customer_id", "month")
    products = line_financials.select("order_id", "product_id").join(known, "order_id")
    products = products.groupBy("customer_id", "product_id").agg(F.min("month").alias("month"))
    products = products.select("customer_id", "month", F.lit(1).alias("n_products"))
    returns = returns_of_orders(stg_returns, line_financials).join(known, "order_id")
    returns = returns.withColumn("month", F.greatest("month", F.trunc("return_visible_date", "month")))
    sent_back = returns.select(
        "customer_id",
        "month",
        F.col("return_quantity").alias("returned_sum"),
        F.col("refund_amount").alias("refund_sum"),
        F.lit(1).alias("n_return_events"),
    )

    rows = listed
    for part in (bought, products, sent_back, _refunded_orders(returns)):
        rows = rows.unionByName(part, allowMissingColumns=True)
    cells = rows.groupBy("customer_id", "month").agg(
        F.max("listed").alias("listed"),
        *[F.sum(c).alias(c) for c in SUMS],
        F.min("first_order_date").alias("first_order_date"),
        F.max("latest_order_date").alias("latest_order_date"),
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = cells.select(
        "customer_id",
        F.last_day("month").alias("month_end"),
        "listed",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in SUMS],
        F.min("first_order_date").over(so_far).alias("first_order_date"),
        F.max("latest_order_date").over(so_far).alias("latest_order_date"),
    ).filter("listed = 1")
    totals = totals.withColumn("revenue_sum", F.col("net_sum") - F.col("refund_sum"))
    totals = totals.withColumn("margin_sum", F.col("revenue_sum") - F.col("cost_sum"))
    return totals.join(dim_customers.select(*CUSTOMER_COLUMNS), "customer_id").select(
        "month_end", *CUSTOMER_COLUMNS, *customer_measures(F.col("month_end"))
    )
