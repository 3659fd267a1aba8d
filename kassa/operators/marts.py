"""Reporting marts: daily sales by channel, the customer 360 view, cohort retention, product
performance and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.columns import as_int, mean_money, money, rate, utc_date
from kassa.sources.schemas import SOLD_STATUSES

DEFAULT_AS_OF = "2026-07-01"
CUSTOMER_COLUMNS = ("customer_id", "email", "country_code", "acquisition_channel")


def sold_orders(order_fact: DataFrame) -> DataFrame:
    """Orders that count as sales: normalised status paid or completed."""
    return order_fact.filter(F.col("order_status").isin(*SOLD_STATUSES))


def daily_sales(order_fact: DataFrame) -> DataFrame:
    """Sales per UTC order date and sales channel; refunds land on the order's date."""
    sold = sold_orders(order_fact).withColumn("order_date", utc_date("ordered_at"))
    out = sold.groupBy("order_date", "sales_channel").agg(
        as_int(F.count(F.lit(1))).alias("order_count"),
        as_int(F.count_distinct("customer_id")).alias("unique_customers"),
        as_int(F.sum("units")).alias("units"),
        money(F.sum("gross_amount"), 16).alias("gross_sales"),
        money(F.sum("discount_amount"), 16).alias("discounts"),
        money(F.sum("refund_amount"), 16).alias("refunds"),
        money(F.sum("post_refund_revenue"), 16).alias("post_refund_revenue"),
        money(F.sum("margin"), 16).alias("margin"),
    )
    return out.select(
        F.concat(F.date_format("order_date", "yyyy-MM-dd"), F.lit("-"), F.col("sales_channel")).alias(
            "daily_sales_key"
        ),
        *[c for c in out.columns],
    )


def customer_measures(as_of: Column) -> list[Column]:
    """The measures of the customer 360 view on a date, from a customer's sums up to then.

    Without orders, the dates and the recency are null and all else is 0.
    """
    zero = F.lit(0)
    total_units = F.coalesce(F.col("units_sum"), zero)
    return [
        as_int(F.coalesce(F.col("n_orders"), zero)).alias("total_orders"),
        as_int(total_units).alias("total_units"),
        as_int(F.coalesce(F.col("returned_sum"), zero)).alias("returned_quantity"),
        money(F.coalesce(F.col("gross_sum"), zero), 16).alias("gross_sales"),
        money(F.coalesce(F.col("discount_sum"), zero), 16).alias("discounts"),
        money(F.coalesce(F.col("net_sum"), zero), 16).alias("net_sales"),
        money(F.coalesce(F.col("refund_sum"), zero), 16).alias("refunds"),
        money(F.coalesce(F.col("revenue_sum"), zero), 16).alias("post_refund_revenue"),
        money(F.coalesce(F.col("margin_sum"), zero), 16).alias("margin"),
        F.coalesce(mean_money("revenue_sum", "n_orders"), money(zero, 16)).alias("average_order_value"),
        F.col("first_order_date"),
        F.col("latest_order_date"),
        F.datediff(as_of, F.col("latest_order_date")).alias("recency_days"),
        as_int(F.coalesce(F.col("n_orders"), zero)).alias("frequency"),
        as_int(F.coalesce(F.col("n_discounted"), zero)).alias("discounted_order_count"),
        as_int(F.coalesce(F.col("n_refunded"), zero)).alias("returned_order_count"),
        as_int(F.coalesce(F.col("n_products"), zero)).alias("distinct_products_purchased"),
        as_int(F.coalesce(F.col("n_return_events"), zero)).alias("return_event_count"),
        F.when(total_units == 0, F.lit(0).cast(T.DecimalType(10, 4)))
        .otherwise(rate("returned_sum", "units_sum"))
        .alias("unit_return_rate"),
    ]


def customer_360(
    dim_customers: DataFrame, order_fact: DataFrame, line_financials: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Recency, frequency, value, breadth and returns of every current customer.

    Measures cover paid and completed orders, with or without a successful payment.
    Non-buyers get null dates and recency and zeros elsewhere.
    """
    sold = sold_orders(order_fact)
    per_order = sold.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("units").alias("units_sum"),
        F.sum("returned_quantity").alias("returned_sum"),
        F.sum("gross_amount").alias("gross_sum"),
        F.sum("discount_amount").alias("discount_sum"),
        F.sum("net_sales").alias("net_sum"),
        F.sum("refund_amount").alias("refund_sum"),
        F.sum("post_refund_revenue").alias("revenue_sum"),
        F.sum("margin").alias("margin_sum"),
        F.min(utc_date("ordered_at")).alias("first_order_date"),
        F.max(utc_date("ordered_at")).alias("latest_order_date"),
        F.count_if(F.col("discount_amount") > 0).alias("n_discounted"),
        F.count_if(F.col("refund_amount") > 0).alias("n_refunded"),
    )
    per_line = (
        sold.select("order_id", "customer_id")
        .join(line_financials.select("order_id", "product_id", "return_event_count"), "order_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("product_id").alias("n_products"),
            F.sum("return_event_count").alias("n_return_events"),
        )
    )
    joined = (
        dim_customers.select(*CUSTOMER_COLUMNS)
        .join(per_order, "customer_id", "left")
        .join(per_line, "customer_id", "left")
    )
    return joined.select(*CUSTOMER_COLUMNS, *customer_measures(F.lit(as_of).cast(T.DateType())))


def cohort_retention(dim_customers: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Buyers, orders and revenue in each month after the first purchase, by the month of that
    purchase and acquisition channel.

    Every cohort has a row for each month up to the latest purchase by anyone, with zeros
    where nobody bought. Orders are first reduced to a row per customer and month; all that
    follows holds at most one row per cohort and month.
    """
    month = F.trunc(utc_date("ordered_at"), "month")
    monthly = (
        sold_orders(order_fact)
        .groupBy("customer_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("post_refund_revenue").alias("revenue"))
        .join(dim_customers.select("customer_id", "acquisition_channel"), "customer_id", "inner")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort = ["cohort_month", "acquisition_channel"]
    active = monthly.groupBy(*cohort, "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    latest = F.max("month").over(Window.partitionBy(F.lit(1)))
    since_first = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    active = active.withColumn("last_month", F.months_between(latest, F.col("cohort_month")).cast("int"))
    # One row of each cohort is its first month; it also brings the empty months.
    later = F.when(F.col("month") == F.col("cohort_month"), F.sequence(F.lit(0), "last_month")).otherwise(F.array(since_first))
    active = active.select("*", since_first.alias("since"), F.explode(later).alias("months_since_first"))
    own = F.col("since") == F.col("months_since_first")
    filled = active.groupBy(*cohort, "months_since_first").agg(
        *[F.sum(F.when(own, F.col(c)).otherwise(0)).alias(c) for c in ("customers", "orders", "revenue")]
    )
    whole = Window.partitionBy(*cohort).orderBy("months_since_first")
    out = filled.withColumns({"size": F.first("customers").over(whole), "total": F.sum("revenue").over(whole)})
    return out.select(
        *cohort,
        "months_since_first",
        as_int("size").alias("cohort_customers"),
        as_int("customers").alias("active_customers"),
        as_int("orders").alias("order_count"),
        money("revenue", 16).alias("post_refund_revenue"),
        money("total", 16).alias("cumulative_revenue"),
        rate("customers", "size").alias("retention_rate"),
    )


def list_price_history(products: DataFrame) -> DataFrame:
    """Per product_id of the landed catalogue: ``prices``, its list prices with the time from
    which each held, in order. Of equal times the latest load decides."""
    revisions = products.groupBy("product_id", "updated_at").agg(F.max_by("list_price", "_loaded_at").alias("list_price"))
    return revisions.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("updated_at", "list_price"))).alias("prices"))


def product_performance(
    dim_products: DataFrame, order_fact: DataFrame, line_financials: DataFrame, products: DataFrame
) -> DataFrame:
    """Sales, returns and margin per product and month of the order, and the net sales as a
    share of what the units cost by the list price that held when they were ordered.

    ``products`` are the landed catalogue rows, all versions. A product ordered before its
    first known price takes that price.
    """
    orders = sold_orders(order_fact).select("order_id", "ordered_at")
    catalogue = dim_products.select("product_id", "category").join(list_price_history(products), "product_id", "inner")
    lines = line_financials.join(orders, "order_id", "inner").join(catalogue, "product_id", "inner")
    held = F.try_element_at(F.filter("prices", lambda p: p["updated_at"] <= F.col("ordered_at")), F.lit(-1))
    price = F.coalesce(held, F.get("prices", F.lit(0)))["list_price"]
    lines = lines.withColumns({"sales_month": F.trunc(utc_date("ordered_at"), "month"), "listed": F.col("quantity") * price})
    out = lines.groupBy("product_id", "sales_month", "category").agg(
        as_int(F.count_distinct("order_id")).alias("order_count"),
        as_int(F.sum("quantity")).alias("units"),
        as_int(F.sum("returned_quantity")).alias("returned_quantity"),
        money(F.sum("net_sales"), 16).alias("net_sales"),
        money(F.sum("refund_amount"), 16).alias("refunds"),
        money(F.sum("post_refund_revenue"), 16).alias("post_refund_revenue"),
        money(F.sum("margin"), 16).alias("margin"),
        money(F.sum("listed"), 16).alias("list_value"),
    )
    realised = F.try_divide(F.col("net_sales"), F.col("list_value"))
    return out.withColumns(
        {
            "price_realization": F.coalesce(realised, F.lit(0)).cast(T.DecimalType(16, 4)),
            "unit_return_rate": F.coalesce(rate("returned_quantity", "units"), F.lit(0)).cast(T.DecimalType(10, 4)),
        }
    )


def baskets(stg_orders: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """The distinct known products of every sold order: order_id, product_id."""
    lines = stg_order_items.select("order_id", "product_id").join(stg_products.select("product_id"), "product_id", "left_semi")
    return lines.join(sold_orders(stg_orders).select("order_id"), "order_id", "left_semi").select("order_id", "product_id").distinct()


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products found in one order: how many orders hold both, their share of the
    orders with either product, and the lift, which is 1 where both meet as often as by chance.

    ``baskets`` is read several times, so callers store it first.
    """
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
    pairs = pairs.join(sold.toDF("product_a", "sold_a"), "product_a").join(sold.toDF("product_b", "sold_b"), "product_b")
    both = F.col("order_count").cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        "order_count",
        (both / F.col("sold_a")).alias("share_of_a"),
        (both / F.col("sold_b")).alias("share_of_b"),
        (both * F.lit(orders) / (F.col("sold_a").cast("double") * F.col("sold_b"))).alias("lift"),
    )
